"""Table maintenance: history repair, compaction and snapshot expiration."""

from collections import Counter
from collections.abc import Callable, Collection, Iterator
from datetime import datetime
from itertools import islice
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tidemart.model.feeds import (
    DIMENSIONS,
    FACT_TABLE,
    LOG_ORDER,
    TARGET_TABLES,
    Dimension,
)
from tidemart.model.schemas import TEXT, columns
from tidemart.operators.facts import ORDER, get_latest_headers
from tidemart.operators.history import repair_history
from tidemart.plans import gold_layout
from tidemart.plans.gold import STAR_FACT
from tidemart.plans.silver_layout import write_clustered, write_dimension_versions
from tidemart.plans.warehouse import TABLE_SCHEMAS, Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.location import Location
from tidemart.sources.own_folders import remove_if_owned
from tidemart.sources.published import PublishedTable, parse_partition_value

# Retain enough snapshots for in-flight readers.
RETAINED_EDITIONS = 10


def get_dropped_versions_table(
    warehouse: Warehouse, dimension: Dimension
) -> PublishedTable:
    """Return the table of dimension versions dropped by repairs, each with its `drop_reason`."""
    schema = columns(warehouse.table(dimension.table).schema, drop_reason=TEXT)
    return warehouse.table(f"quarantine_{dimension.name}_versions", schema)


def repair_dimension(warehouse: Warehouse, dimension: Dimension) -> None:
    """Repair a dimension's SCD2 history, setting `merge_action` to `repaired` on modified versions."""
    table = warehouse.table(dimension.table)
    batch_id = warehouse.next_batch_id()
    with warehouse.audit.step(batch_id, "maintenance.repair", dimension.table) as step:
        dropped_table = get_dropped_versions_table(warehouse, dimension)
        dropped_snapshot = dropped_table.companion_of(table.latest())
        retained_df, dropped_df = repair_history(table.read(), dimension.key)
        audit_columns = {
            "merge_action": expr("if(repaired, 'repaired', merge_action)"),
            "batch_id": expr(f"if(repaired, {batch_id}, batch_id)"),
        }
        repaired_count_sql = (
            f"count_if(merge_action = 'repaired' AND batch_id = {batch_id})"
        )
        pending_write, step.rows_deleted = run_concurrently(
            warehouse.spark,
            [
                lambda: write_dimension_versions(
                    table,
                    retained_df.withColumns(audit_columns),
                    repaired=repaired_count_sql,
                ),
                lambda: dropped_table.append(dropped_snapshot, dropped_df, batch_id),
            ],
        )
        table.publish(
            pending_write.folders,
            batch_id,
            [dropped_table],
            row_count=pending_write.rows,
        )
        step.rows_updated, step.rows_total = (
            pending_write.metrics["repaired"],
            pending_write.rows,
        )


def compact_silver(warehouse: Warehouse) -> None:
    """Compact the folders that incremental loads add to the silver and quarantine tables."""
    for dimension in DIMENSIONS:
        _compact_dimension(warehouse, dimension)
    recluster_fact(warehouse, by="order_date")
    fact_table = warehouse.table(FACT_TABLE)
    headers_table = warehouse.table("silver_known_headers")
    _compact_companion(
        warehouse,
        fact_table,
        headers_table,
        lambda df: get_latest_headers(df).orderBy(ORDER),
    )
    for feed, name in TARGET_TABLES.items():
        parent_table = warehouse.table(name)
        quarantine = warehouse.quarantine(feed)
        _compact_companion(
            warehouse, parent_table, quarantine, lambda df: df.orderBy(*LOG_ORDER)
        )


def compact_star(warehouse: Warehouse, now: datetime) -> None:
    """Compact monthly partitions fragmented by updates, preserving surrogate keys."""
    table = warehouse.table(STAR_FACT)
    snapshot = table.latest()
    partitions = {
        name: tuple(
            parse_partition_value(name, column)
            for column in gold_layout.PARTITIONS.names
        )
        for name in snapshot.folders
    }
    folder_counts = Counter(partitions.values())
    if fragmented_folders := [
        name for name in snapshot.folders if folder_counts[partitions[name]] > 1
    ]:
        with warehouse.audit.step(None, "maintenance.compact", table.name) as step:
            lines_df = table.read_folders(fragmented_folders)
            pending_write = gold_layout.write_lines(
                table, lines_df, warehouse.cutoff(now)
            )
            unchanged_folders = sorted(set(snapshot.folders) - set(fragmented_folders))
            table.publish(
                [*unchanged_folders, *pending_write.folders], snapshot.batch_id
            )
            step.rows_read = pending_write.rows


def recluster_fact(warehouse: Warehouse, by: str) -> None:
    """Rewrite the entire fact table, clustering each order-date partition on the column `by`.

    `order_date` maximizes file skipping during loads; `product_id` suits single-product queries.
    """
    table = warehouse.table(FACT_TABLE)
    snapshot = table.latest()
    with warehouse.audit.step(None, "maintenance.compact", table.name) as step:
        pending_write = write_clustered(table, snapshot, by)
        table.publish(pending_write.folders, snapshot.batch_id)
        step.rows_total = pending_write.rows


def _compact_dimension(warehouse: Warehouse, dimension: Dimension) -> None:
    table = warehouse.table(dimension.table)
    snapshot = table.latest()
    with warehouse.audit.step(None, "maintenance.compact", table.name) as step:
        pending_write = write_dimension_versions(
            table, table.read(snapshot).orderBy("is_current", dimension.key)
        )
        table.publish(pending_write.folders, snapshot.batch_id)
        step.rows_total = pending_write.rows


def _compact_companion(
    warehouse: Warehouse,
    parent_table: PublishedTable,
    companion: PublishedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    snapshot = companion.companion_of(parent_table.latest())
    if len(snapshot.folders) > 1:
        with warehouse.audit.step(None, "maintenance.compact", companion.name) as step:
            step.rows_total = companion.replace(
                transform(companion.read(snapshot)), snapshot.batch_id
            )
            parent_table.take_companion(companion)


def find_unreferenced_folders(
    warehouse: Warehouse,
    keep_editions: int = RETAINED_EDITIONS,
    only: Collection[str] | None = None,
) -> list[str]:
    """Return data paths not referenced by any table's last `keep_editions` snapshots or their companions.

    These hold superseded snapshots and failed writes, and can be deleted while no job is running.
    """
    if keep_editions < 1:
        raise ValueError("The latest edition must be kept")
    tables = {
        name: warehouse.table(name, StructType()) for name in warehouse.table_names()
    }
    referenced_snapshots = set()
    for table in tables.values():
        retained_snapshots = list(islice(table.history(), keep_editions))
        last_batch_id = table.latest().batch_id
        if last_batch_id is not None and table.name not in TABLE_SCHEMAS:
            # Every retry of a stream's last batch starts from this snapshot, however many attempts were made.
            retained_snapshots.append(table.before(last_batch_id))
        for snapshot in retained_snapshots:
            referenced_snapshots |= {
                (table.name, snapshot.number),
                *snapshot.companions.items(),
            }
    referenced_paths = {name: set() for name in tables}
    for name, number in referenced_snapshots:
        referenced_paths[name].update(tables[name].edition(number).folders)
    return [
        (table.folder / folder).path
        for table in tables.values()
        if only is None or table.name in only
        for folder in _find_unused_paths(table, referenced_paths[table.name])
    ]


def expire_editions(
    warehouse: Warehouse,
    keep_editions: int = RETAINED_EDITIONS,
    only: Collection[str] | None = None,
) -> list[str]:
    """Delete the paths from `find_unreferenced_folders` that this process wrote, and return the rest.

    Call this between loads, or use `only` to select tables that are not being written. The library
    never deletes data written by another process, so the rest must be removed with storage tooling.
    """
    unreferenced_paths = find_unreferenced_folders(warehouse, keep_editions, only)
    return [
        path
        for path in unreferenced_paths
        if not remove_if_owned(Location(warehouse.spark, path))
    ]


def _find_unused_paths(
    table: PublishedTable, referenced_paths: set[str]
) -> Iterator[str]:
    """Yield unreferenced write folders, plus unreferenced partitions and files within the other folders."""
    ancestor_paths = {
        str(parent)
        for path in referenced_paths
        for parent in PurePosixPath(path).parents
    }
    pending = table.written_folders()
    while pending:
        path = pending.pop()
        if path in ancestor_paths and path not in referenced_paths:
            pending += table.folder.glob(f"{path}/[^_.]*")
        elif path not in referenced_paths:
            yield path
