"""Queries that run the streaming jobs as they would run on initial deployment.

The first run processes the backlog. The latest day's data is then delivered, and a second run
resumes from the first run's checkpoint, as any subsequent scheduled run would.
"""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemart.functions.times import timestamp_ntz_sql
from tidemart.model.batch import end_of
from tidemart.model.feeds import (
    CUSTOMERS,
    DETAIL_FEED,
    FACT_TABLE,
    FEEDS,
    HEADER_FEED,
    SILVER_TABLES,
    Feed,
)
from tidemart.operators.changes import CHANGE_KEY_COLUMNS, union_feeds
from tidemart.operators.facts import LINE
from tidemart.operators.membership import prefilter_by_keys
from tidemart.plans.warehouse import Warehouse
from tidemart.queries.common import (
    FACT_COLUMNS,
    NOW,
    create_resumed_warehouse,
    create_warehouse,
    format_output,
    format_versions,
)
from tidemart.queries.loads import summarize_star
from tidemart.session import run_concurrently
from tidemart.sources.bronze import BronzeFeed
from tidemart.sources.inputs import InputTables
from tidemart.streaming import health, orders, staging
from tidemart.streaming.refresh import start_refresh
from tidemart.streaming.silver import flush_buffered_days, start_silver_load


def stream_cdc_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every delivered file of all four feeds exactly once."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)

    def stage_feed(feed: Feed, changes_df: DataFrame) -> None:
        staging.start_staging(warehouse, feed, changes_df).awaitTermination()

    for _, streams in _simulate_deliveries(warehouse, inputs, FEEDS):
        run_concurrently(
            spark, (partial(stage_feed, feed, streams[feed]) for feed in FEEDS)
        )
    staged_dfs = {
        feed: staging.read_streamed_staging(warehouse, feed) for feed in FEEDS
    }
    output_cols = ("start_lsn", "seqval", "ingest_date", "operation_type", "row_hash")
    return format_output(union_feeds(staged_dfs, *output_cols))


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order-line change stream, however often or late a change arrives."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    for _, streams in _simulate_deliveries(warehouse, inputs, [DETAIL_FEED]):
        staging.start_deduplication(
            warehouse, DETAIL_FEED, streams[DETAIL_FEED]
        ).awaitTermination()
    deduplicated_df = staging.get_distinct_changes_table(warehouse, DETAIL_FEED).read()
    return format_output(
        deduplicated_df, *DETAIL_FEED.payload.names, *CHANGE_KEY_COLUMNS
    )


def stream_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after a streaming SCD2 merge with one batch per ingest date."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_resumed_warehouse(inputs, CUSTOMERS.table)
    for _, streams in _simulate_deliveries(warehouse, inputs, [CUSTOMERS.feed]):
        start_silver_load(warehouse, CUSTOMERS.table, streams).awaitTermination()
    return format_versions(warehouse[CUSTOMERS.table], CUSTOMERS)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both order feeds into the fact table and return the inserted or updated lines."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_resumed_warehouse(inputs, FACT_TABLE)
    first_batch_id = warehouse.next_batch_id()
    for _, streams in _simulate_deliveries(
        warehouse, inputs, [HEADER_FEED, DETAIL_FEED]
    ):
        start_silver_load(warehouse, FACT_TABLE, streams).awaitTermination()
    flush_buffered_days(warehouse, FACT_TABLE)

    upserted_df = warehouse[FACT_TABLE].filter(f"batch_id >= {first_batch_id}")
    existing_keys_df = prefilter_by_keys(
        inputs[FACT_TABLE], upserted_df, LINE
    ).selectExpr(LINE, "true AS was_stored")
    flagged_df = upserted_df.join(existing_keys_df, LINE, "left").selectExpr(
        "*", "was_stored IS NULL AS is_new"
    )
    return format_output(flagged_df, *FACT_COLUMNS, "is_new")


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source's orders from their CDC stream and return the non-deleted orders."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    for _, streams in _simulate_deliveries(warehouse, inputs, [HEADER_FEED]):
        orders.start_mirror(
            warehouse, HEADER_FEED, streams[HEADER_FEED]
        ).awaitTermination()
    current_orders_df = orders.read_mirror(warehouse, HEADER_FEED)
    return format_output(current_orders_df, *HEADER_FEED.payload.names, "start_lsn")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current sales by order date and territory from the two order streams."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    for _, streams in _simulate_deliveries(
        warehouse, inputs, [HEADER_FEED, DETAIL_FEED]
    ):
        headers_df, details_df = streams.values()
        orders.start_daily_sales(warehouse, headers_df, details_df).awaitTermination()
    return orders.read_daily_sales(warehouse)


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream run status counts and success rate over a 24-hour window sliding every 5 minutes."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    run_log_df = inputs["etl_run_log"]
    landing_path = (warehouse.folder / "deliveries/etl_run_log").path
    last_day_predicate = (
        f"coalesce(last_updated >= {timestamp_ntz_sql(NOW - timedelta(days=1))}, false)"
    )
    for predicate in (f"NOT {last_day_predicate}", last_day_predicate):
        run_log_df.filter(predicate).write.parquet(landing_path, mode="append")
        run_stream = spark.readStream.schema(run_log_df.schema).parquet(landing_path)
        health.start_run_health(warehouse, run_stream).awaitTermination()
    return health.read_run_health(warehouse)


def stream_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each delivery through bronze, silver and gold, and summarise the star schema."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_resumed_warehouse(inputs, *SILVER_TABLES)
    for day, streams in _simulate_deliveries(warehouse, inputs, FEEDS):
        start_refresh(
            warehouse, streams, inputs, clock=partial(end_of, day)
        ).awaitTermination()
    return summarize_star(warehouse)


def _simulate_deliveries(
    warehouse: Warehouse, inputs: InputTables, feeds: Sequence[Feed]
) -> Iterator[tuple[date, dict[Feed, DataFrame]]]:
    """Deliver the backlog, then the latest day, yielding the cutoff date and streams after each."""
    bronze_feeds = [
        BronzeFeed(warehouse.folder / "deliveries" / feed.name, feed) for feed in feeds
    ]
    split_tasks = (
        partial(bronze_feed.split_by_day, inputs[bronze_feed.feed.name])
        for bronze_feed in bronze_feeds
    )
    pending_partitions = run_concurrently(warehouse.spark, split_tasks)
    streams = {bronze_feed.feed: bronze_feed.stream() for bronze_feed in bronze_feeds}
    latest_date = max(
        (day for partitions in pending_partitions for day in partitions),
        default=NOW.date(),
    )
    for cutoff_date in (latest_date - timedelta(days=1), latest_date):
        for bronze_feed, partitions in zip(
            bronze_feeds, pending_partitions, strict=True
        ):
            bronze_feed.deliver(
                {
                    day: partitions.pop(day)
                    for day in sorted(partitions)
                    if day <= cutoff_date
                }
            )
        yield cutoff_date, streams
