"""Incremental refresh from the source CDC feeds through to the star schema."""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tidemart.model.batch import Batch
from tidemart.model.feeds import (
    EFFECTIVE_OPERATIONS,
    SILVER_TABLES,
    TARGET_TABLES,
    Feed,
)
from tidemart.operators.runs import get_max_batch_id
from tidemart.plans.bronze import ingest
from tidemart.plans.change_sources import ChangeSource, FrameSource
from tidemart.plans.gold_update import update_star
from tidemart.plans.late_changes import in_log_order
from tidemart.plans.silver import validate_process_time, load_silver
from tidemart.plans.staging import stage_changes
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.inputs import InputTables

LAYERS = ("bronze", "silver", "gold")


def refresh(
    warehouse: Warehouse,
    inputs: InputTables,
    process_time: datetime,
    layers: Collection[str] = LAYERS,
    run_log: DataFrame | None = None,
    source: ChangeSource | None = None,
) -> Batch:
    """Run the selected layers in order as one new, audited batch.

    A layer runs only if the previous one succeeded; failures are logged and raised. To resume,
    call this again: each layer determines its pending work from the warehouse's persisted state.

    Args:
        inputs: Provides the lookup tables for gold and, if `source` is omitted, the feeds for bronze.
        run_log: A scheduler's log of previous runs, whose batch ids must not be reused.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"Expected some of {LAYERS}, got {sorted(unknown_layers)}")
    max_logged_id = None if run_log is None else get_max_batch_id(run_log)
    batch = Batch(warehouse.next_batch_id(after=max_logged_id), process_time)

    with warehouse.audit.step(batch.id, "refresh"):
        # Silver only scans bronze from its last load date onward, so no batch may land on an earlier date.
        for name in SILVER_TABLES:
            validate_process_time(warehouse.table(name).latest(), process_time)
        if "bronze" in layers:
            with warehouse.audit.step(batch.id, "bronze"):
                source = source or FrameSource(inputs.changes(warehouse.feeds()))
                ingest(warehouse, source, batch, source.end_of_log())
        if "silver" in layers:
            load_pending_bronze(warehouse, batch)
            stage_added_feeds(warehouse, batch)
        if "gold" in layers:
            update_star(warehouse, inputs, process_time, batch.id)
    return batch


def load_pending_bronze(
    warehouse: Warehouse, batch: Batch, any_order: bool = False
) -> None:
    """Load all unprocessed bronze batches into silver as a single batch.

    Watermarks advance before silver runs, so they can't track its progress. Instead, each silver
    table records the last bronze batch it loaded.

    Args:
        any_order: Whether bronze was ingested without watermarks and may hold late or duplicate changes.
    """
    pending = {
        feed: _read_pending_bronze(warehouse, feed, batch) for feed in TARGET_TABLES
    }
    if any_order:
        ordering_tasks = (
            partial(in_log_order, warehouse, *entry, batch) for entry in pending.items()
        )
        pending = dict(
            zip(pending, run_concurrently(warehouse.spark, ordering_tasks), strict=True)
        )
    process_date = batch.process_time.date().isoformat()
    load_silver(
        warehouse, pending, batch, bronze_batch=batch.id, bronze_day=process_date
    )


def stage_added_feeds(warehouse: Warehouse, batch: Batch) -> None:
    """Stage new bronze batches for feeds without a silver table, replacing the previously staged batch."""
    for feed in (feed for feed in warehouse.feeds() if feed not in TARGET_TABLES):
        bronze, staged_snapshot = warehouse.bronze(feed), warehouse.staging(
            feed
        ).before(batch.id)
        new_paths = [
            path
            for batch_id, path in bronze.copies().items()
            if not staged_snapshot.includes(batch_id)
        ]
        stage_changes(
            warehouse,
            {feed: bronze.read(new_paths)},
            batch,
            {feed: EFFECTIVE_OPERATIONS},
        )


def _read_pending_bronze(warehouse: Warehouse, feed: Feed, batch: Batch) -> DataFrame:
    bronze = warehouse.bronze(feed)
    notes = warehouse.table(TARGET_TABLES[feed]).latest().notes
    last_loaded_id = notes.get("bronze_batch", float("-inf"))
    batch_paths = bronze.copies(
        since=date.fromisoformat(notes.get("bronze_day", str(date.min)))
    )
    return bronze.read(
        [
            path
            for batch_id, path in batch_paths.items()
            if last_loaded_id < batch_id <= batch.id
        ]
    )
