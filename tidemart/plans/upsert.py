"""Upsert a batch into a keyed table, using copy-on-write buckets or merge-on-read appends."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.operators.joins import join_groups, union_all
from tidemart.operators.membership import filter_by_keys
from tidemart.sources.frames import gathered
from tidemart.sources.published import (
    PendingWrite,
    Snapshot,
    PublishedTable,
    parse_partition_value,
)
from tidemart.sources.scratch import materialize, materialize_with_metrics

# Maximum number of sorted runs (folders) in an `AppendedTable` before the newest are compacted.
MAX_SORTED_RUNS = 16


class UpsertResult(NamedTuple):
    """The new snapshot, and the rows for the batch's keys `before` and `after` the upsert."""

    edition: Snapshot
    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table with one row per key, partitioned by bucket.

    Attributes:
        bucket: A low-cardinality SQL expression over the keys that co-locates the keys of a
            typical batch.
        combine: Aggregates rows to one per key. It must give the same result whether rows are
            aggregated all at once or incrementally, as sum and max do.
        keep: The SQL predicate that an aggregated row must satisfy to stay in the table.
    """

    table: PublishedTable
    keys: Sequence[str]
    bucket: str
    combine: Callable[[DataFrame], DataFrame]
    keep: str = "true"

    def upsert(
        self, base_snapshot: Snapshot, df: DataFrame, batch_id: int | None
    ) -> UpsertResult:
        """Merge `df` into `base_snapshot` and publish the result. Idempotent for the same arguments."""
        affected_folders = []
        if base_snapshot.folders:
            buckets_sql = f"collect_set(string({self.bucket}))"
            df, metrics = materialize_with_metrics(
                self.combine(df), buckets=buckets_sql
            )
            affected_folders = [
                f
                for f in base_snapshot.folders
                if parse_partition_value(f, "bucket") in metrics["buckets"]
            ]

        existing_df = self.table.read_folders(affected_folders)
        keys_df = df.select(*self.keys)
        before_df = join_groups(existing_df, keys_df, self.keys, "left_semi")
        unchanged_df = join_groups(existing_df, keys_df, self.keys, "left_anti")
        after_df = self.combine(union_all([before_df, df])).filter(self.keep)
        bucket_col = expr(self.bucket)
        changed_df = _cast_to_table_schema(after_df, self.table).withColumn(
            "bucket", bucket_col
        )
        output_dfs = [
            unchanged_df.withColumn("bucket", bucket_col),
            gathered(changed_df, ["bucket"], self.keys),
        ]
        pending_write = self.table.write(union_all(output_dfs), ["bucket"])
        retained_folders = [
            folder for folder in base_snapshot.folders if folder not in affected_folders
        ]
        snapshot = self.table.publish(
            [*retained_folders, *pending_write.folders], batch_id
        )
        return UpsertResult(
            snapshot,
            before_df,
            after_df if base_snapshot.folders else self.table.read(),
        )


@dataclass(frozen=True)
class AppendedTable:
    """A merge-on-read table with one row per integer key, for batches that span the whole key range.

    Each batch appends a sorted run (one folder) with only its own keys, and readers `combine` the
    rows for each key. The newest runs are periodically compacted into one, but never with a run
    larger than their combined size, so each row is rewritten only O(log n) times.
    """

    table: PublishedTable
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.combine(self.table.read())

    def append(
        self, base_snapshot: Snapshot, df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Append `df` to `base_snapshot`, publish, and return the new rows as stored, one per key."""
        pending_write = self._write(df)
        new_runs = (
            dict.fromkeys(pending_write.folders, pending_write.rows)
            if pending_write.rows
            else {}
        )
        runs = base_snapshot.notes.get("runs", {}) | new_runs
        if len(runs) > MAX_SORTED_RUNS:
            runs_to_compact = dict(runs.popitem() for _ in range(2))
            while runs and runs[next(reversed(runs))] <= sum(runs_to_compact.values()):
                runs_to_compact.update([runs.popitem()])
            compacted_write = self._write(self.table.read_folders(runs_to_compact))
            runs |= dict.fromkeys(compacted_write.folders, compacted_write.rows)
        self.table.publish(runs, batch_id, runs=runs)
        return self.table.read_folders(pending_write.folders)

    def upsert(
        self, base_snapshot: Snapshot, df: DataFrame, batch_id: int
    ) -> UpsertResult:
        """Like `append`, but also look up the previous rows for the batch's keys."""
        appended_df = self.append(base_snapshot, df, batch_id)
        existing_df = self.table.read(base_snapshot)
        if base_snapshot.folders:
            existing_df = materialize(
                self.combine(filter_by_keys(existing_df, appended_df, self.key))
            )
        return UpsertResult(
            self.table.latest(),
            existing_df,
            self.combine(union_all([existing_df, appended_df])),
        )

    def _write(self, df: DataFrame) -> PendingWrite:
        combined_df = _cast_to_table_schema(self.combine(df), self.table)
        return self.table.write(combined_df.sortWithinPartitions(self.key))


def make_sum_combiner(
    keys: Sequence[str], *sum_columns: str, **other_aggs: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a `combine` function that sums `sum_columns` and applies the SQL aggregates in `other_aggs`."""
    aggregates = {name: f"sum({name})" for name in sum_columns} | other_aggs
    return lambda df: df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def _cast_to_table_schema(df: DataFrame, table: PublishedTable) -> DataFrame:
    casts = (
        f"cast({column.name} AS {column.dataType.simpleString()})"
        for column in table.schema
    )
    return df.selectExpr(*casts)
