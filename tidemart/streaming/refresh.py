"""A single streaming job that refreshes the bronze, silver and gold layers."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.changes import has_operation
from tidemart.model.batch import Batch, utc_now
from tidemart.model.feeds import EFFECTIVE_OPERATIONS, Feed
from tidemart.plans.gold_update import update_star
from tidemart.plans.maintenance import expire_editions
from tidemart.plans.refresh import load_pending_bronze
from tidemart.plans.warehouse import TABLE_SCHEMAS, Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.inputs import InputTables
from tidemart.streaming.running import (
    multiplex_feeds,
    read_once,
    extract_feed_rows,
    start_foreach_batch,
)


def start_refresh(
    warehouse: Warehouse,
    changes: Mapping[Feed, DataFrame],
    lookups: InputTables,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = utc_now,
    keep_editions: int | None = None,
) -> StreamingQuery:
    """Process each micro-batch of the feeds through all three layers as one audited batch.

    The checkpoint ensures that each file is processed once. Changes may be late or duplicated,
    but never overwrite a newer change for the same key.

    Args:
        keep_editions: Number of snapshots to retain. If set, `expire_editions` cleans up the
            stream's older output after each batch.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        batch = _get_or_create_batch(warehouse, micro_batch_id, clock)
        with warehouse.audit.step(batch.id, "refresh"):
            with read_once(batch_df):
                ingest_tasks = (
                    partial(
                        _ingest_to_bronze,
                        warehouse,
                        f,
                        extract_feed_rows(batch_df, f),
                        batch,
                    )
                    for f in changes
                )
                run_concurrently(warehouse.spark, ingest_tasks)
            load_pending_bronze(warehouse, batch, any_order=True)
            update_star(warehouse, lookups, batch.process_time, batch.id)
        if keep_editions is not None:
            expire_editions(warehouse, keep_editions, only=TABLE_SCHEMAS)

    stream = (
        multiplex_feeds(changes)
        .filter(has_operation(EFFECTIVE_OPERATIONS))
        .drop("source_file")
    )
    return start_foreach_batch(stream, process_batch, warehouse, "refresh", every)


def _get_or_create_batch(
    warehouse: Warehouse, micro_batch_id: int, clock: Callable[[], datetime]
) -> Batch:
    """Reuse a retried micro-batch's batch if no other has run since; otherwise create a new one."""
    records_folder = warehouse.folder / f"checkpoints/refresh/batches/{micro_batch_id}"
    next_id = warehouse.next_batch_id()
    for batch_id in (next_id - 1, next_id):
        if (record_file := records_folder / str(batch_id)).exists():
            return Batch(batch_id, datetime.fromisoformat(record_file.read_text()))
    batch = Batch(next_id, clock())
    (records_folder / str(batch.id)).write_text(batch.process_time.isoformat())
    return batch


def _ingest_to_bronze(
    warehouse: Warehouse, feed: Feed, changes: DataFrame, batch: Batch
) -> None:
    with warehouse.audit.step(batch.id, "bronze.copy", feed.name) as step:
        step.rows_inserted = warehouse.bronze(feed).land(changes, batch)
