"""Helpers for starting checkpointed streaming queries and processing their micro-batches."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemart.model.feeds import Feed
from tidemart.operators.joins import union_all
from tidemart.plans.upsert import AppendedTable, KeyedTable, UpsertResult
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.scratch import scratch_scope


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: timedelta | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`, or with `availableNow` if it is None."""
    writer = writer.option(
        "checkpointLocation", (warehouse.folder / "checkpoints" / name).path
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds():.3f} seconds").start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    Spark replays the micro-batch after a failure, so `process_batch` must be idempotent.
    Its scratch data is deleted after each call.
    """

    def process_with_cleanup(batch_df: DataFrame, micro_batch: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, micro_batch)

    return start(
        stream.writeStream.foreachBatch(process_with_cleanup), warehouse, name, every
    )


def upsert_micro_batch(
    target: KeyedTable | AppendedTable, batch_df: DataFrame, micro_batch: int
) -> UpsertResult:
    """Upsert rows against the snapshot preceding this micro-batch, so retries are idempotent."""
    return target.upsert(target.table.before(micro_batch), batch_df, micro_batch)


def multiplex_feeds(streams: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union feeds into one stream tagged by `feed`, so a single checkpoint covers them all."""
    return union_all(
        df.selectExpr("*", f"'{f.name}' AS feed") for f, df in streams.items()
    )


@contextmanager
def read_once(micro_batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch to executor disk for the duration of the context.

    Filters aren't pushed down to a micro-batch's scans, so each `extract_feed_rows` result would
    otherwise read the files of every feed.
    """
    micro_batch.persist(StorageLevel.DISK_ONLY)
    try:
        micro_batch.count()
        yield
    finally:
        micro_batch.unpersist()


def extract_feed_rows(multiplexed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's rows from a micro-batch of a `multiplex_feeds` stream."""
    return multiplexed_df.filter(f"feed = '{feed.name}'").select(*feed.schema.names)
