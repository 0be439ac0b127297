"""Load, monitor and query a sales warehouse that is fed by change data capture."""

import argparse
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tidemart.measures import (
    MEASURES,
    Selection,
    all_of,
    between,
    evaluate,
    one_of,
    periods,
)
from tidemart.measures.details import drill_through
from tidemart.model.batch import utc_now
from tidemart.model.calendar import Calendar
from tidemart.model.feeds import DIMENSIONS, FEEDS, SILVER_TABLES, get_source_feeds
from tidemart.operators import runs
from tidemart.plans import gold, maintenance
from tidemart.plans.bronze import compact_bronze
from tidemart.plans.catch_up import catch_up
from tidemart.plans.change_sources import DatabaseSource, rename_source_columns
from tidemart.plans.late_changes import replay_quarantine
from tidemart.plans.monitoring import check_health
from tidemart.plans.refresh import LAYERS, refresh
from tidemart.plans.resync import resync
from tidemart.plans.setup import add_feed, adopt_silver, get_max_input_batch_id, set_up
from tidemart.plans.warehouse import Warehouse
from tidemart.queries.index import discover_queries
from tidemart.session import create_session_builder
from tidemart.sources.bronze import BronzeFeed
from tidemart.sources.database import Database
from tidemart.sources.frames import read_parquet
from tidemart.sources.inputs import InputTables
from tidemart.sources.location import Location
from tidemart.sources.scratch import scratch_scope
from tidemart.streaming.refresh import start_refresh

Options = argparse.Namespace
Settings = TypeVar("Settings")

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidemart").setLevel(logging.INFO)
    spark = create_session_builder().getOrCreate()
    with scratch_scope(spark):
        options.run(spark, options)


def run_setup(spark: SparkSession, options: Options) -> None:
    """Create missing tables and save the configuration used by all later jobs."""
    calendar = Calendar.of_years(*options.years) if options.years else None
    try:
        base_warehouse = _open_warehouse(spark, options)
    except FileNotFoundError:
        if calendar is None:
            raise SystemExit("A new warehouse needs its calendar's --years") from None
        base_warehouse = Warehouse(spark, options.warehouse, calendar)
    merge_options = _apply_overrides(
        base_warehouse.merge_options,
        reopen_deleted=options.reopen_deleted,
        ignore_case_and_padding=options.ignore_case,
    )
    overrides = {
        "merge_options": merge_options,
        "correction_days": options.correction_days,
    }
    warehouse = _apply_overrides(base_warehouse, calendar=calendar, **overrides)
    set_up(warehouse, options.at)
    if options.adopt_silver:
        existing = InputTables(spark, options.adopt_silver)
        adopt_silver(
            warehouse, existing, last_batch_id=get_max_input_batch_id(existing)
        )


def run_add_feed(spark: SparkSession, options: Options) -> None:
    """Register a new change feed, or set the column mapping of an existing one."""
    config = json.loads(Location(spark, options.config).read_text())
    add_feed(_open_warehouse(spark, options), config, options.at)


def run_refresh(spark: SparkSession, options: Options) -> None:
    """Load new changes through the bronze, silver and gold layers."""
    warehouse = _open_warehouse(spark, options)
    inputs = InputTables(spark, options.input)
    source = (
        _build_database_source(warehouse, options.database)
        if options.database
        else None
    )
    refresh(
        warehouse, inputs, options.at, options.layers, _read_run_log(inputs), source
    )
    if options.expire_to is not None:
        maintenance.expire_editions(warehouse, options.expire_to)


def run_gold(spark: SparkSession, options: Options) -> None:
    """Rebuild only the star schema, audited under the latest silver batch."""
    warehouse = _open_warehouse(spark, options)
    inputs = InputTables(spark, options.input)
    batch_id = gold.resolve_silver_batch_id(warehouse, _read_run_log(inputs))
    gold.rebuild_star(warehouse, inputs, options.at, batch_id)


def run_catch_up(spark: SparkSession, options: Options) -> None:
    """Load the change backlog into silver, one completed ingest date at a time."""
    warehouse = _open_warehouse(spark, options)
    inputs = InputTables(spark, options.input)
    for table in SILVER_TABLES:
        raw_changes = inputs.changes(
            feed for feed in warehouse.feeds() if feed in get_source_feeds(table)
        )
        changes = {
            feed: rename_source_columns(df, feed) for feed, df in raw_changes.items()
        }
        catch_up(warehouse, table, changes, options.at, options.through)


def run_replay(spark: SparkSession, options: Options) -> None:
    """Replay quarantined changes whose missing values are supplied by `quarantine_fix`."""
    fixes_df = InputTables(spark, options.input)["quarantine_fix"]
    replay_quarantine(_open_warehouse(spark, options), fixes_df, options.at)


def run_resync(spark: SparkSession, options: Options) -> None:
    """Resynchronize the dimensions from full source extracts."""
    extracts = {
        dim: read_parquet(
            spark, dim.feed.payload, [f"{options.extracts}/{dim.name}.parquet"]
        )
        for dim in DIMENSIONS
    }
    resync(_open_warehouse(spark, options), extracts, options.lsn, options.at)


def run_stream(spark: SparkSession, options: Options) -> None:
    """Refresh the warehouse whenever change files are delivered."""
    landing_dir = Location(spark, options.deliveries)
    streams = {
        feed: BronzeFeed(landing_dir / feed.name, feed).stream() for feed in FEEDS
    }
    interval = None if options.every is None else timedelta(seconds=options.every)
    warehouse = _open_warehouse(spark, options)
    lookups = InputTables(spark, options.input)
    query = start_refresh(
        warehouse, streams, lookups, interval, keep_editions=options.expire_to
    )
    query.awaitTermination()


def run_monitor(spark: SparkSession, options: Options) -> None:
    """Check the health of recent runs and the silver tables, and save the report."""
    inputs = InputTables(spark, options.input)
    report = check_health(
        _open_warehouse(spark, options),
        inputs["etl_run_log"],
        inputs["sales_territory"],
        options.at,
        options.hours,
        options.threshold_minutes,
        options.force_alert,
    )
    report.summary.show(vertical=True, truncate=False)


def run_measure(spark: SparkSession, options: Options) -> None:
    """Evaluate sales measures on the published star schema."""
    conditions = defaultdict(list)
    for column, *values in options.equals:
        conditions[column].append(one_of(*values))
    for column, lower_bound, upper_bound in options.between:
        conditions[column].append(between(lower_bound, upper_bound))
    filters = {column: all_of(*predicates) for column, predicates in conditions.items()}

    moving_average_args = {
        "average_days": options.average_days,
        "anchor": options.average_anchor,
    }
    measure_args = {"sales_moving_average": moving_average_args}
    if options.top is not None:
        measure_args["top_products"] = {"count": options.top}
    if options.segment:
        measure_args["customer_segment"] = {
            "limits": {name: int(min_sales) for name, min_sales in options.segment}
        }
    selection = Selection(
        gold.open_star(_open_warehouse(spark, options)), options.by, filters
    )
    _write_or_show(
        evaluate(selection, options.measures, options.sold_only, **measure_args),
        options,
    )


def run_lines(spark: SparkSession, options: Options) -> None:
    """Fetch order lines from the star schema, filtered by date range or product."""
    star = gold.open_star(_open_warehouse(spark, options))
    _write_or_show(drill_through(star, options.days, options.products), options)


def run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(discover_queries()[options.name](spark, options.input), options)


def run_repair(spark: SparkSession, options: Options) -> None:
    """Repair overlapping and inconsistent history in both dimensions."""
    for dimension in DIMENSIONS:
        maintenance.repair_dimension(_open_warehouse(spark, options), dimension)


def run_compact(spark: SparkSession, options: Options) -> None:
    """Deduplicate bronze and compact the small data folders in silver and gold."""
    warehouse = _open_warehouse(spark, options)
    if "bronze" in options.layers:
        for feed in warehouse.feeds():
            compact_bronze(warehouse, feed)
    if "silver" in options.layers:
        maintenance.compact_silver(warehouse)
    if "gold" in options.layers:
        maintenance.compact_star(warehouse, options.at)


def run_retired(spark: SparkSession, options: Options) -> None:
    """List the data folders not referenced by any recent table snapshot (edition)."""
    for folder in maintenance.find_unreferenced_folders(
        _open_warehouse(spark, options), options.keep_editions
    ):
        print(folder)


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse.open(spark, options.warehouse)


def _apply_overrides(settings: Settings, **overrides: Any) -> Settings:
    """Return a copy of `settings` with the non-None overrides applied."""
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_database_source(warehouse: Warehouse, settings_file: str) -> DatabaseSource:
    settings = json.loads(Location(warehouse.spark, settings_file).read_text())
    tables = settings.pop("tables", {})
    return DatabaseSource(
        Database(warehouse.spark, **settings), tables, warehouse.feeds()
    )


def _read_run_log(inputs: InputTables) -> DataFrame | None:
    return inputs["etl_run_log"] if inputs.location("etl_run_log").exists() else None


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, input_args, time_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    input_args.add_argument(
        "--input", required=True, help="the folder of <table>.parquet inputs"
    )
    time_args.add_argument(
        "--at", type=_parse_utc_time, default=utc_now(), help="the time, by default now"
    )
    output_args.add_argument(
        "--output", help="a new folder to write to, instead of showing rows"
    )

    retention_args = argparse.ArgumentParser(add_help=False)
    retention_args.add_argument(
        "--expire-to",
        type=int,
        metavar="EDITIONS",
        help="free what this job wrote before those",
    )

    parser = argparse.ArgumentParser(prog="tidemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    add_option = add_command("setup", run_setup, warehouse_args, time_args)
    bool_action = argparse.BooleanOptionalAction
    add_option(
        "--years", nargs=2, type=int, help="first and last year of gold's calendar"
    )
    add_option("--reopen-deleted", action=bool_action, help="let deleted keys return")
    add_option(
        "--ignore-case", action=bool_action, help="and trailing spaces, in merges"
    )
    add_option(
        "--correction-days", type=int, help="how long an order line can be corrected"
    )
    add_option(
        "--adopt-silver",
        metavar="FOLDER",
        help="start from the silver tables in this folder",
    )

    add_option = add_command("add-feed", run_add_feed, warehouse_args, time_args)
    add_option(
        "config",
        metavar="FILE",
        help="JSON with the table's name, key, types and column names",
    )

    add_option = add_command(
        "refresh", run_refresh, warehouse_args, input_args, time_args, retention_args
    )
    add_option("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    add_option(
        "--database",
        metavar="FILE",
        help="JSON settings of a database to copy changes from",
    )

    add_command("gold", run_gold, warehouse_args, input_args, time_args)

    add_option = add_command(
        "catch-up", run_catch_up, warehouse_args, input_args, time_args
    )
    add_option(
        "--through",
        type=date.fromisoformat,
        default=date.max,
        help="the last day to load",
    )

    add_command("replay", run_replay, warehouse_args, input_args, time_args)

    add_option = add_command("resync", run_resync, warehouse_args, time_args)
    add_option(
        "--extracts",
        required=True,
        help="the folder of product.parquet and customer.parquet",
    )
    add_option(
        "--lsn", required=True, type=bytes.fromhex, help="their log position, in hex"
    )

    add_option = add_command(
        "stream", run_stream, warehouse_args, input_args, retention_args
    )
    add_option(
        "--deliveries",
        required=True,
        help="<feed>/YYYY/MM/DD files with the columns of bronze",
    )
    add_option(
        "--every",
        type=float,
        help="seconds between looks; without it, stop when caught up",
    )

    add_option = add_command(
        "monitor", run_monitor, warehouse_args, input_args, time_args
    )
    add_option(
        "--hours", type=float, default=runs.LOOKBACK_HOURS, help="how far to look back"
    )
    add_option("--threshold-minutes", type=float, default=runs.LONG_RUN_MINUTES)
    add_option("--force-alert", action="store_true")

    add_option = add_command("measure", run_measure, warehouse_args, output_args)
    add_option(
        "measures", nargs="+", choices=MEASURES, metavar="measure", help="%(choices)s"
    )
    add_option("--by", nargs="+", default=[], metavar="COLUMN")
    add_option(
        "--equals", nargs="+", action="append", default=[], metavar=("COLUMN", "VALUE")
    )
    add_option(
        "--between",
        nargs=3,
        action="append",
        default=[],
        metavar=("COLUMN", "LOW", "HIGH"),
    )
    add_option(
        "--sold-only", action="store_true", help="leave out groups without lines"
    )
    add_option("--top", type=int, help="how many products top_products lists")
    add_option(
        "--segment",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "LEAST_SALES"),
    )
    add_option("--average-days", type=int, default=periods.MOVING_AVERAGE_DAYS)
    add_option("--average-anchor", choices=periods.ANCHORS, default=periods.ANCHORS[0])

    add_option = add_command("lines", run_lines, warehouse_args, output_args)
    add_option("--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST"))
    add_option("--products", nargs="+", type=int, metavar="ID")

    add_option = add_command("query", run_query, input_args, output_args)
    add_option(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )

    add_command("repair", run_repair, warehouse_args)

    add_option = add_command("compact", run_compact, warehouse_args, time_args)
    add_option("--layers", nargs="+", choices=LAYERS, default=LAYERS)

    add_option = add_command("retired", run_retired, warehouse_args)
    add_option("--keep-editions", type=int, default=maintenance.RETAINED_EDITIONS)
    return parser
