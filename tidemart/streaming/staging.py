"""Streaming queries that write change records to append-only tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.changes import has_operation
from tidemart.model.feeds import EFFECTIVE_OPERATIONS, LOG_ORDER, Feed
from tidemart.operators.changes import stage
from tidemart.operators.joins import join_groups
from tidemart.operators.membership import prefilter_by_keys
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.frames import read_parquet
from tidemart.sources.published import PublishedTable
from tidemart.streaming.running import start, start_foreach_batch


def start_staging(
    warehouse: Warehouse,
    feed: Feed,
    changes: DataFrame,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that appends labelled, hashed deletes, inserts and updates to staging.

    Spark's file sink commits each input file exactly once, even across restarts.
    """
    staged_df = stage(changes, feed, process_time=None, operations=EFFECTIVE_OPERATIONS)
    writer = staged_df.writeStream.format("parquet").option(
        "path", _get_staging_path(warehouse, feed)
    )
    return start(writer, warehouse, f"staging_{feed.name}", trigger_interval)


def read_streamed_staging(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the rows committed by a feed's staging stream."""
    schema = warehouse.staging(feed).schema
    return read_parquet(warehouse.spark, schema, [_get_staging_path(warehouse, feed)])


def _get_staging_path(warehouse: Warehouse, feed: Feed) -> str:
    return (warehouse.folder / "streamed" / feed.name).path


def start_deduplication(
    warehouse: Warehouse,
    feed: Feed,
    changes: DataFrame,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Stream deduplicated deletes, inserts and updates into the distinct changes table.

    Duplicates can arrive arbitrarily late, so a state store could never evict entries. Each
    micro-batch is deduplicated against the target table instead. A duplicate has the same LSN
    as its original, so only the LSN range covered by the micro-batch needs to be read.
    """
    table = get_distinct_changes_table(warehouse, feed)
    dedup_columns = [name for name in feed.schema.names if name != "ingest_date"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_version = table.before(batch_id)
        existing_df = prefilter_by_keys(
            table.read(previous_version), batch_df, "start_lsn"
        ).select(*dedup_columns)
        deduplicated_df = batch_df.groupBy(*dedup_columns).agg(
            expr("min(ingest_date) AS ingest_date")
        )
        table.append(
            previous_version,
            join_groups(deduplicated_df, existing_df, dedup_columns, "left_anti"),
            batch_id,
        )

    effective_changes_df = changes.filter(has_operation(EFFECTIVE_OPERATIONS)).select(
        *feed.schema.names
    )
    return start_foreach_batch(
        effective_changes_df, process_batch, warehouse, table.name, trigger_interval
    )


def get_distinct_changes_table(warehouse: Warehouse, feed: Feed) -> PublishedTable:
    """Return the table of deduplicated changes, each with its first-seen `ingest_date`."""
    return warehouse.table(f"live_distinct_{feed.name}", feed.schema)


def compact_distinct_changes(warehouse: Warehouse, feed: Feed) -> None:
    """Compact all micro-batch directories, sorting in log order. The stream must be stopped."""
    table = get_distinct_changes_table(warehouse, feed)
    latest_version = table.latest()
    table.replace(
        table.read(latest_version).orderBy(*LOG_ORDER), latest_version.batch_id
    )
