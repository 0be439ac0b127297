"""Queries that ingest CDC feeds into the bronze and staging layers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemart.model.batch import Batch, end_of
from tidemart.model.feeds import (
    DETAIL_FEED,
    FEEDS,
    HEADER_FEED,
    LOG_ORDER,
    TARGET_TABLES,
)
from tidemart.operators import changes
from tidemart.operators.changes import CHANGE_KEY_COLUMNS, get_max_lsn, union_feeds
from tidemart.operators.watermarks import compute_daily_lsn_bounds
from tidemart.plans import bronze, staging
from tidemart.plans.change_sources import FrameSource
from tidemart.plans.setup import seed_watermarks
from tidemart.queries.common import (
    NOW,
    create_warehouse,
    create_next_batch,
    format_output,
)
from tidemart.session import run_concurrently
from tidemart.sources.bronze import source_batch, source_folder
from tidemart.sources.inputs import InputTables

FIRST_COPY_DAY = date(2024, 11, 30)
DAYS_TO_READ = (date(2024, 11, 30), date(2024, 12, 2), date(2024, 12, 3))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds into bronze in two runs and return each change with its run number.

    The first run reads up to the maximum LSN as of `FIRST_COPY_DAY`. The second reads to the end
    of the log.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    source = FrameSource(inputs.changes())
    first_run_predicate = f"ingest_date <= DATE '{FIRST_COPY_DAY}'"
    first_run_dfs = [df.filter(first_run_predicate) for df in source.changes.values()]
    first_batch = Batch(1, end_of(FIRST_COPY_DAY))
    seed_watermarks(warehouse, first_batch.process_time)
    bronze.ingest(warehouse, source, first_batch, get_max_lsn(first_run_dfs))
    bronze.ingest(warehouse, source, Batch(2, NOW), source.end_of_log())

    bronze_dfs = {feed: warehouse.bronze(feed).read_all() for feed in FEEDS}
    changes_df = union_feeds(bronze_dfs, *CHANGE_KEY_COLUMNS, "source_file")
    numbered_df = changes_df.withColumn("run_number", source_batch().cast("int"))
    return format_output(
        numbered_df, "feed", "run_number", "row_key", *CHANGE_KEY_COLUMNS
    )


def bronze_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage product, customer and order-line after-images from bronze, with row hashes."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    feeds = staging.NEW_VALUE_OPERATIONS
    run_concurrently(
        spark, (partial(warehouse.bronze(f).land_by_day, inputs[f.name]) for f in feeds)
    )
    bronze_dfs = {feed: warehouse.bronze(feed).read_all() for feed in feeds}
    staging.stage_changes(
        warehouse,
        bronze_dfs,
        create_next_batch(warehouse),
        staging.NEW_VALUE_OPERATIONS,
    )

    staged_dfs = {feed: warehouse.staging(feed).read() for feed in feeds}
    metadata_cols = ("operation_type", "row_hash", "processing_date")
    return format_output(union_feeds(staged_dfs, "start_lsn", "seqval", *metadata_cols))


def bronze_day_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze order-line changes for `DAYS_TO_READ`, with each row's partition directory."""
    inputs = InputTables(spark, data_dir)
    bronze_feed = create_warehouse(inputs).bronze(DETAIL_FEED)
    bronze_feed.land_by_day(inputs[DETAIL_FEED.name])
    staged_df = changes.stage(bronze_feed.read_days(DAYS_TO_READ), DETAIL_FEED, NOW)
    return format_output(
        staged_df.withColumn("source_folder", source_folder()),
        *DETAIL_FEED.payload.names,
        *CHANGE_KEY_COLUMNS,
        "source_folder",
        "processing_date",
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate the bronze order-header partitions, counting copies per change."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    bronze_feed = warehouse.bronze(HEADER_FEED)
    bronze_feed.land_by_day(inputs[HEADER_FEED.name])
    bronze.compact_bronze(warehouse, HEADER_FEED)
    output_cols = (
        "revision_number",
        "order_date",
        "customer_id",
        "total_due",
        "copies",
    )
    compacted_df = bronze_feed.read_counted(bronze_feed.raw_entries(bronze_feed.days()))
    return format_output(compacted_df, HEADER_FEED.key, *LOG_ORDER, *output_cols)


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed, quarantine invalid rows and return the distinct validation errors."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    validate_feed = partial(
        staging.stage_validated, warehouse, batch=create_next_batch(warehouse)
    )
    run_concurrently(
        spark, (partial(validate_feed, feed, inputs[feed.name]) for feed in FEEDS)
    )

    invalid_dfs = {
        feed: staging.get_validation_quarantine(warehouse, feed).read()
        for feed in FEEDS
    }
    return format_output(
        union_feeds(invalid_dfs, *LOG_ORDER, "inline(faults)").distinct()
    )


def cdc_unprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's changes not yet in silver, with operation type and position by LSN."""
    inputs = InputTables(spark, data_dir)
    target_dfs = {feed: inputs[table] for feed, table in TARGET_TABLES.items()}
    pending_df = changes.get_unprocessed_changes(inputs.changes(), target_dfs)
    return format_output(
        pending_df,
        "feed",
        "row_key",
        *CHANGE_KEY_COLUMNS,
        "operation_type",
        "lsn_position",
    )


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the order-line feed to one net change per line."""
    return format_output(
        changes.compute_net_changes(
            InputTables(spark, data_dir)[DETAIL_FEED.name], DETAIL_FEED
        )
    )


def watermark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the watermarks for each ingest date and return the table snapshot after each run."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    for day, feed_names, lsn_bound in sorted(
        compute_daily_lsn_bounds(inputs.changes()).collect()
    ):
        ingested_feeds = [feed for feed in FEEDS if feed.name in feed_names]
        bronze.set_watermarks(warehouse, ingested_feeds, lsn_bound, end_of(day))

    table = warehouse.table("control_watermarks")
    snapshots_df = table.read_folders(
        name for snapshot in table.history() for name in snapshot.folders
    )
    snapshot_dir_expr = "regexp_replace(input_file_name(), '[^/]+$', '') AS edition"
    run_date_expr = (
        "date(max(last_processed) OVER (PARTITION BY edition)) - 1 AS run_date"
    )
    history_df = snapshots_df.selectExpr("*", snapshot_dir_expr).selectExpr(
        "*", run_date_expr
    )
    return format_output(
        history_df, "run_date", "table_name AS feed", "last_lsn", "last_processed"
    )
