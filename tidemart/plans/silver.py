"""Silver layer: merge staged changes into the two dimensions and the fact table.

Each table commits a batch atomically. Its snapshot records the batch id and the audit row, so a
job killed at any point can safely be rerun: tables that already contain the batch are skipped,
and missing audit rows are backfilled.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from tidemart.model.batch import Batch
from tidemart.model.feeds import FACT_TABLE, SILVER_TABLES, Feed, get_source_feeds
from tidemart.plans.staging import truncate_staging, stage_changes
from tidemart.plans.table_loads import DimensionLoad, FactLoad
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.published import Snapshot


def load_silver(
    warehouse: Warehouse,
    changes: Mapping[Feed, DataFrame],
    batch: Batch,
    **progress: Any,
) -> None:
    """Stage a batch, load the product, customer and fact tables in order, and truncate staging.

    The first failure aborts the layer and leaves staging intact for inspection.
    """
    with warehouse.audit.step(batch.id, "silver"):
        counts = stage_changes(warehouse, changes, batch)
        staged = {
            feed: warehouse.staging(feed).read()
            for feed in changes
            if counts[feed].kept
        }
        for name in SILVER_TABLES:
            load_table(warehouse, name, staged, batch, **progress)
        truncate_staging(warehouse, batch)


def load_table(
    warehouse: Warehouse,
    name: str,
    changes: Mapping[Feed, DataFrame],
    batch: Batch,
    **progress: Any,
) -> None:
    """Load one silver table from its source feeds in `changes`, unless it already contains the batch.

    Changes missing a required value go to the feed's quarantine table. `progress` is published in
    the snapshot's `notes` metadata, so callers can use it as a checkpoint.
    """
    table = warehouse.table(name)
    snapshot = get_audited_snapshot(warehouse, name)
    if snapshot.includes(batch.id):
        return
    with warehouse.audit.step(batch.id, "silver.load", name) as step:
        validate_process_time(snapshot, batch.process_time)
        loader_cls = FactLoad if name == FACT_TABLE else DimensionLoad
        loader = loader_cls(warehouse, table, snapshot, batch, step)
        folders = loader.write(
            {feed: changes[feed] for feed in get_source_feeds(name) if feed in changes}
        )
        if table.latest().number != snapshot.number:
            raise RuntimeError(
                f"Another job published {name} while batch {batch.id} was loading"
            )
        notes = {
            "audit": step.audit_row(),
            "process_time": batch.process_time.isoformat(),
        }
        table.publish(
            folders, batch.id, loader.companions, **loader.notes, **notes, **progress
        )


def get_audited_snapshot(warehouse: Warehouse, name: str) -> Snapshot:
    """Return a silver table's latest snapshot, after ensuring its load is recorded in the audit log."""
    snapshot = warehouse.table(name).latest()
    if "audit" in snapshot.notes:
        warehouse.audit.entries.append(snapshot.notes["audit"])
    return snapshot


def validate_process_time(snapshot: Snapshot, process_time: datetime) -> None:
    """Reject a process time before the table's last load, since versions would end before they start."""
    loaded_at = snapshot.notes.get("process_time")
    if loaded_at and process_time < datetime.fromisoformat(loaded_at):
        raise ValueError(
            f"Can't load at {process_time}: silver was loaded at {loaded_at} already"
        )
