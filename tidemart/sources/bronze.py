"""Bronze layer: a feed's raw changes, stored as Parquet in `YYYY/MM/DD` folders.

A day folder can contain two kinds of data. Files delivered for that day sit directly in the folder
and derive their `ingest_date` from its path. Data copied by a batch on that day is stored in a
`batch-<id>.<attempt>` subfolder; only the batch's latest completed attempt is used.

Compaction rewrites the days and records the original files and batch copies under `replaces`.
Reads by day then use the compacted folders instead, plus any data that has arrived since.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, regexp_extract, to_date, translate
from pyspark.sql.types import DataType

from tidemart.model.batch import Batch
from tidemart.model.feeds import Feed
from tidemart.model.schemas import COUNT, TEXT, columns
from tidemart.sources.frames import create_empty_df, read_parquet, write_parquet
from tidemart.sources.location import Location
from tidemart.sources.published import Snapshot, PublishedTable, parse_partition_value

_DAY_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
_DAY_PATH_PATTERN = r"[/=](\d{4}[/-]\d{2}[/-]\d{2})/(?:batch-[^/]+/)?[^/]+$"
_BATCH_PATH_PATTERN = r"batch-(-?\d+)\.(\d+)/[^/]+$"

# Marks a completed batch copy. Spark's own _SUCCESS marker can be disabled cluster-wide.
_COMPLETION_MARKER = "_complete"


def source_folder() -> Column:
    """Return the day folder a bronze row was read from, e.g. `2024/12/02`."""
    return translate(regexp_extract("source_file", _DAY_PATH_PATTERN, 1), "-", "/")


def source_batch() -> Column:
    """Return the ID of the batch that copied a bronze row, or null for a delivered file."""
    return regexp_extract("source_file", _BATCH_PATH_PATTERN, 1).try_cast("bigint")


@dataclass(frozen=True)
class BronzeFeed:
    """Bronze storage for a single feed. All reads add a `source_file` column."""

    folder: Location
    feed: Feed
    compacted: PublishedTable | None = None

    def land(self, changes: DataFrame, batch: Batch) -> int:
        """Write a batch copy that supersedes any earlier attempt, and return its row count."""
        day_folder = self._day_folder(batch.process_time.date())
        attempts = [
            int(name.rpartition(".")[2])
            for name in day_folder.glob(f"batch-{batch.id}.*")
        ]
        target = day_folder / f"batch-{batch.id}.{max(attempts, default=0) + 1:04d}"
        row_count = write_parquet(changes, target.path)["rows"]
        (target / _COMPLETION_MARKER).write_text(str(row_count))
        return row_count

    def split_by_day(self, changes: DataFrame) -> dict[date, Location]:
        """Partition changes by `ingest_date` in one pass, into hidden staging folders for `deliver`."""
        staging = self.folder / f"_incoming/{uuid.uuid4().hex}"
        write_parquet(changes, staging.path, ["ingest_date"])
        names = staging.glob("ingest_date=*")
        return {
            date.fromisoformat(name.partition("=")[2]): staging / name for name in names
        }

    def deliver(self, staged_days: Mapping[date, Location]) -> None:
        """Move `split_by_day` output into place, oldest first. Each new day appears atomically."""
        for day, staging in sorted(staged_days.items()):
            target = self._day_folder(day)
            if target.exists():
                for name in staging.glob("*.parquet"):
                    (staging / name).move_to(target / name)
            else:
                staging.move_to(target)

    def land_by_day(self, changes: DataFrame) -> None:
        """Write each change to the folder for its `ingest_date`."""
        self.deliver(self.split_by_day(changes))

    def days(self) -> list[date]:
        """Return the sorted days that have a raw or compacted folder."""
        raw_days = (
            name.replace("/", "-") for name in self.folder.glob(_DAY_FOLDER_GLOB)
        )
        compacted_days = (
            parse_partition_value(name, "day") for name in self._compaction().folders
        )
        return sorted(map(date.fromisoformat, {*raw_days, *compacted_days}))

    def copies(self, since: date = date.min) -> dict[int, str]:
        """Return copy paths by batch ID, for batches that ran on or after `since`."""
        return self._copies_of(day for day in self.days() if day >= since)

    def read_days(
        self, days: Iterable[date], before_batch: float = math.inf
    ) -> DataFrame:
        """Read the changes for `days` without listing or opening any other day's folder.

        A missing day folder is treated as empty, but an unreadable file raises an error.
        """
        requested_days = set(days)
        compaction = self._compaction()
        entries = self.raw_entries(requested_days, before_batch)
        return self.read(self._paths(entries, compaction, requested_days))

    def read_counted(self, entries: Iterable[str]) -> DataFrame:
        """Read the compacted changes and the given `raw_entries`, with a `copies` count per row."""
        paths = self._paths(entries, self._compaction(), set(self.days()))
        return self.read(paths, copies=COUNT).fillna({"copies": 1})

    def raw_entries(
        self, days: Iterable[date], before_batch: float = math.inf
    ) -> Iterator[str]:
        """Yield the delivered files and batch copies for `days`, relative to the feed's folder."""
        for day in sorted(days):
            files = [
                name
                for name in self._day_folder(day).glob("*")
                if _is_delivered_file(name)
            ]
            batch_paths = self._copies_of([day])
            folders = [
                batch_paths[n].rpartition("/")[2]
                for n in batch_paths
                if n < before_batch
            ]
            yield from (
                f"{_format_day_path(day)}/{name}" for name in (*files, *folders)
            )

    def read_all(self) -> DataFrame:
        return self.read_days(self.days())

    def read(self, paths: Sequence[str], **extra_columns: DataType) -> DataFrame:
        """Read changes from the files directly under `paths`."""
        spark = self.folder.spark
        schema = columns(self.feed.schema, **extra_columns)
        if not paths:
            return create_empty_df(spark, columns(schema, source_file=TEXT))
        return _with_lineage(read_parquet(spark, schema, paths))

    def stream(self, **options: str) -> DataFrame:
        """Stream changes from existing and new files, passing `options` to Spark's file source.

        A stream can't retract rows, so a retried batch copy appears as a duplicate delivery.
        """
        self.folder.make_folder()
        reader = self.folder.spark.readStream.schema(self.feed.schema).options(
            **options
        )
        return _with_lineage(reader.parquet(self.folder.path, recursiveFileLookup=True))

    def _day_folder(self, day: date) -> Location:
        return self.folder / _format_day_path(day)

    def _compaction(self) -> Snapshot:
        return self.compacted.latest() if self.compacted else Snapshot()

    def _paths(
        self, entries: Iterable[str], compaction: Snapshot, days: set[date]
    ) -> list[str]:
        """Return the paths of uncompacted raw entries and of the compacted folders for `days`."""
        uncompacted = sorted(set(entries) - set(compaction.notes.get("replaces", ())))
        iso_days = set(map(str, days))
        compacted = [
            name
            for name in compaction.folders
            if parse_partition_value(name, "day") in iso_days
        ]
        return [
            *((self.folder / name).path for name in uncompacted),
            *((self.compacted.folder / name).path for name in compacted),
        ]

    def _copies_of(self, days: Iterable[date]) -> dict[int, str]:
        batch_paths = {}
        for folder in map(self._day_folder, days):
            for marker in folder.glob(f"batch-*/{_COMPLETION_MARKER}"):
                batch_id = int(re.match(_BATCH_PATH_PATTERN, marker).group(1))
                batch_paths[batch_id] = (folder / marker.partition("/")[0]).path
        return batch_paths


def _format_day_path(day: date) -> str:
    return day.isoformat().replace("-", "/")


def _is_delivered_file(name: str) -> bool:
    return not (name.startswith(("_", ".")) or re.fullmatch(r"batch--?\d+\.\d+", name))


def _with_lineage(df: DataFrame) -> DataFrame:
    folder_date = to_date(source_folder(), "yyyy/MM/dd")
    lineage_df = df.selectExpr("*", "_metadata.file_path AS source_file")
    return lineage_df.withColumn("ingest_date", coalesce("ingest_date", folder_date))
