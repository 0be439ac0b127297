"""Parquet tables with atomic commits.

A job writes to a new folder and then publishes a *snapshot*: a small manifest in `editions/` that
lists the folders now making up the table. Readers use the latest snapshot, so they never see an
in-progress or failed write, and a job can read the table it is replacing. A snapshot can reuse
folders or individual files from the previous one, so a job rewrites only the parts it changes.

Each table supports one writer at a time. Files are never overwritten.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemart.sources.frames import read_parquet, write_parquet
from tidemart.sources.location import Location
from tidemart.sources.own_folders import create_owned_folder


@dataclass(frozen=True)
class Snapshot:
    """A published version of a table. Snapshot 0 is the initial empty table.

    Attributes:
        companions: Snapshot numbers of other tables pinned by this snapshot. A job that writes
            several tables publishes its main table last and pins the others here, so the next
            job never builds on a partially committed result.
        notes: Progress metadata for the next job.

    Entries in both carry over to later snapshots until they are overwritten.
    """

    number: int = 0
    folders: Sequence[str] = ()
    batch_id: int | None = None
    companions: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def includes(self, batch_id: int) -> bool:
        """Return whether this snapshot was published by the given batch or a later one."""
        return self.batch_id is not None and self.batch_id >= batch_id


@dataclass(frozen=True)
class PendingWrite:
    """Folders that are written but not yet published, along with their write metrics."""

    folders: Sequence[str]
    metrics: Mapping[str, Any]

    @property
    def rows(self) -> int:
        return self.metrics["rows"]


def parse_partition_value(folder: str, column: str) -> str | None:
    """Return a partition column's value from a folder path, or None if the column is absent."""
    segments = (name.partition("=") for name in folder.split("/"))
    return {name: value for name, separator, value in segments if separator}.get(column)


@dataclass(frozen=True)
class PublishedTable:
    """A versioned table stored in its own folder. It reads as empty until first published."""

    name: str
    folder: Location
    schema: StructType

    def edition(self, number: int) -> Snapshot:
        if number == 0:
            return Snapshot()
        return Snapshot(**json.loads(self._edition_file(number).read_text()))

    def history(self) -> Iterator[Snapshot]:
        """Iterate over the snapshots, newest first."""
        return map(self.edition, range(self._latest_number(), 0, -1))

    def latest(self) -> Snapshot:
        return self.edition(self._latest_number())

    def before(self, batch_id: int) -> Snapshot:
        """Return the latest snapshot before a batch, ignoring earlier attempts at that batch."""
        return next((s for s in self.history() if not s.includes(batch_id)), Snapshot())

    def companion_of(self, other: Snapshot) -> Snapshot:
        """Return the snapshot of this table that is pinned by another table's snapshot."""
        return self.edition(other.companions.get(self.name, 0))

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, defaulting to the latest."""
        return self.read_folders((snapshot or self.latest()).folders)

    def read_folders(
        self, folders: Iterable[str], partition_schema: StructType | None = None
    ) -> DataFrame:
        """Read the given folders. Paths with a URI scheme are external to the table's folder.

        `partition_schema` adds the partition columns, which enables partition pruning.
        """
        paths = [
            name if ":/" in name else (self.folder / name).path for name in folders
        ]
        if partition_schema is None:
            return read_parquet(self.folder.spark, self.schema, paths)
        # Read partitions from separate writes as one table, even though their parents differ.
        options = {
            "basePath": (self.folder / "data").path,
            "ignoreInvalidPartitionPaths": "true",
        }
        schema = StructType([*self.schema, *partition_schema])
        return read_parquet(self.folder.spark, schema, paths, **options)

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metrics: str
    ) -> PendingWrite:
        """Write the columns in the table schema without publishing a snapshot.

        `partition_by` lists additional columns, which are stored only in the partition paths.
        """
        target = create_owned_folder(self.folder / "data")
        relative_path = f"data/{target.path.rpartition('/')[2]}"
        projected_df = rows.selectExpr(*self.schema.names, *partition_by)
        self._check_types(projected_df.schema)
        write_metrics = write_parquet(
            projected_df, target.path, partition_by, **metrics
        )
        if not partition_by:
            return PendingWrite([relative_path], write_metrics)
        partitions = target.glob("/".join(f"{column}=*" for column in partition_by))
        return PendingWrite(
            [f"{relative_path}/{partition}" for partition in partitions], write_metrics
        )

    def publish(
        self,
        folders: Iterable[str],
        batch_id: int | None = None,
        companions: Iterable[Self] = (),
        **notes: Any,
    ) -> Snapshot:
        """Atomically publish `folders` as a new snapshot, pinning each companion's latest one."""
        previous = self.latest()
        pinned = previous.companions | {
            table.name: table.latest().number for table in companions
        }
        number = previous.number + 1
        snapshot = Snapshot(
            number, list(folders), batch_id, pinned, previous.notes | notes
        )
        self._edition_file(number).write_text(json.dumps(asdict(snapshot), indent=2))
        return snapshot

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Replace the whole table and return its row count."""
        pending = self.write(rows)
        self.publish(pending.folders, batch_id)
        return pending.rows

    def append(self, base: Snapshot, rows: DataFrame, batch_id: int) -> int:
        """Publish the `base` snapshot with `rows` appended, and return the appended row count."""
        pending = self.write(rows)
        self.publish(
            [*base.folders, *pending.folders] if pending.rows else base.folders,
            batch_id,
        )
        return pending.rows

    def clear(self, batch_id: int | None = None) -> None:
        self.publish([], batch_id)

    def take_companion(self, table: Self) -> None:
        """Republish the current data with the latest snapshot of `table` pinned as a companion."""
        current = self.latest()
        self.publish(current.folders, current.batch_id, [table])

    def written_folders(self) -> list[str]:
        """Return the folders of all writes, published or not."""
        return self.folder.glob("data/*")

    def data_folders(self) -> list[Location]:
        """Return the table's data folder and any external paths in its latest snapshot."""
        external = (name for name in self.latest().folders if ":/" in name)
        return [
            self.folder / "data",
            *(Location(self.folder.spark, name) for name in external),
        ]

    def _check_types(self, actual_schema: StructType) -> None:
        """Fail fast on type mismatches, which Parquet would otherwise surface only at read time."""
        for column in self.schema:
            expected, actual = (
                c.dataType.simpleString() for c in (column, actual_schema[column.name])
            )
            if actual != expected:
                raise TypeError(
                    f"{self.name}.{column.name} is declared {expected}, not {actual}"
                )

    def _latest_number(self) -> int:
        """Find the latest snapshot number by exponential search, as numbers are contiguous."""

        def is_missing(number: int) -> bool:
            return not self._edition_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _edition_file(self, number: int) -> Location:
        return self.folder / f"editions/{number:010d}.json"
