"""Storage layout of the gold fact table, designed to minimize I/O for reports and updates.

Lines are partitioned by `order_month`, which is exposed to readers. Lines that can still be
corrected are stored separately from settled ones. Files are sorted by product, so that product
filters can skip data using Parquet statistics.
"""

from collections.abc import Collection
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, trunc

from tidemart.model.schemas import DATE, FLAG, columns
from tidemart.operators.facts import LINE
from tidemart.operators.joins import union_all
from tidemart.sources.frames import gathered
from tidemart.sources.published import PendingWrite, Snapshot, PublishedTable

PARTITIONS = columns(order_month=DATE, settled=FLAG)
FILE_SORT_COLUMNS = ("product_id", LINE)


def with_partitions(lines: DataFrame, cutoff: date) -> DataFrame:
    is_settled = col("order_date") < cutoff
    return lines.withColumns(
        {"order_month": trunc("order_date", "month"), "settled": is_settled}
    )


def read_lines(table: PublishedTable, snapshot: Snapshot) -> DataFrame:
    """Read the fact table, including `order_month` so that filters on it prune partitions."""
    return table.read_folders(snapshot.folders, PARTITIONS).drop("settled")


def write_lines(
    table: PublishedTable,
    lines: DataFrame,
    cutoff: date,
    existing_lines: DataFrame | None = None,
) -> PendingWrite:
    """Write fact lines that already have their keys, producing few files per partition.

    Args:
        existing_lines: Additional lines read directly from the table, which need no shuffle.
    """
    partitioned_df = gathered(with_partitions(lines, cutoff), PARTITIONS.names, [LINE])
    if existing_lines is not None:
        partitioned_df = union_all(
            [partitioned_df, with_partitions(existing_lines, cutoff)]
        )
    sorted_df = partitioned_df.sortWithinPartitions(
        *PARTITIONS.names, *FILE_SORT_COLUMNS
    )
    return table.write(sorted_df, PARTITIONS.names)


def get_source_file() -> Column:
    """Return each line's source file path, in the relative form that snapshots use."""
    return regexp_extract("_metadata.file_path", "/(data(/[^/]+){4})$", 1)


def list_paths_excluding_files(
    table: PublishedTable, snapshot: Snapshot, files: Collection[str]
) -> list[str]:
    """List a snapshot's paths without `files`, expanding affected folders to their other files."""
    affected_folders = {path.rpartition("/")[0] for path in files}
    expanded_paths = (
        table.folder.glob(f"{p}/*.parquet") if p in affected_folders else [p]
        for p in snapshot.folders
    )
    return [path for path in chain.from_iterable(expanded_paths) if path not in files]
