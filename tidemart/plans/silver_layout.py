"""Silver partition layout, designed so that loads never rewrite immutable rows.

Dimensions are partitioned into closed and current versions. The fact table is partitioned by
order-date range, and *settled* lines (too old to be corrected) are stored separately from those of
the last few days. The snapshot's `settled_before` note records that cutoff. Loads sort their files
by line id, which later loads use as the lookup key.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.operators import facts
from tidemart.sources.frames import gathered
from tidemart.sources.published import (
    PendingWrite,
    Snapshot,
    PublishedTable,
    parse_partition_value,
)

SETTLED_BEFORE = "settled_before"

_PARTITION_COLUMNS = ["range_id", "settled"]


def get_closed_partitions(snapshot: Snapshot) -> list[str]:
    """Return the dimension partitions known to contain only closed versions."""
    return [
        name
        for name in snapshot.folders
        if parse_partition_value(name, "closed") == "true"
    ]


def write_dimension_versions(
    table: PublishedTable, versions_df: DataFrame, **metrics: str
) -> PendingWrite:
    """Write dimension versions partitioned by `closed`, collecting `metrics` during the write."""
    return table.write(
        versions_df.selectExpr("*", "NOT is_current AS closed"), ["closed"], **metrics
    )


def get_settled_partitions(snapshot: Snapshot, cutoff: date) -> list[str]:
    """Return the fact partitions known to contain only lines with an order date before `cutoff`."""
    if _get_settled_cutoff(snapshot) > cutoff:
        return []
    return [
        name
        for name in snapshot.folders
        if parse_partition_value(name, "settled") == "true"
    ]


def write_fact_lines(
    table: PublishedTable, lines_df: DataFrame, cutoff: date, is_whole: bool
) -> PendingWrite:
    """Write partitioned fact rows. Only partial writes are shuffled, to reduce the file count."""
    partitioned_df = _with_partition_columns(lines_df, cutoff)
    if not is_whole:
        partitioned_df = gathered(partitioned_df, _PARTITION_COLUMNS, [facts.LINE])
    return table.write(
        partitioned_df.sortWithinPartitions(*_PARTITION_COLUMNS, facts.LINE),
        _PARTITION_COLUMNS,
    )


def read_date_range(table: PublishedTable, range_id: int) -> DataFrame:
    """Read the lines in one order-date range, pruning the partitions of all other ranges."""
    partition_values = (str(range_id), None)
    folders = [
        f
        for f in table.latest().folders
        if parse_partition_value(f, "range_id") in partition_values
    ]
    return table.read_folders(folders).filter(facts.bucket_order_date() == range_id)


def write_clustered(table: PublishedTable, snapshot: Snapshot, by: str) -> PendingWrite:
    """Rewrite a fact table snapshot with each partition sorted by the column `by`.

    Files are split by size along the sort order, so a heavily skewed value is spread across
    multiple files and tasks.
    """
    lines_df = _with_partition_columns(
        table.read(snapshot), _get_settled_cutoff(snapshot)
    )
    sort_keys = [*_PARTITION_COLUMNS, by, facts.LINE]
    return table.write(
        lines_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        _PARTITION_COLUMNS,
    )


def _get_settled_cutoff(snapshot: Snapshot) -> date:
    return date.fromisoformat(snapshot.notes.get(SETTLED_BEFORE, date.max.isoformat()))


def _with_partition_columns(lines_df: DataFrame, cutoff: date) -> DataFrame:
    is_settled = expr(f"order_date < DATE '{cutoff}'")
    return lines_df.withColumns(
        {"range_id": facts.bucket_order_date(), "settled": is_settled}
    )
