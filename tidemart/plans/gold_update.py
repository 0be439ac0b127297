"""Incremental updates to the published star schema.

Existing rows keep their surrogate keys, and new rows get keys above the highest ever assigned. An
update starts from the star schema returned by `open_star` and publishes the fact table last, so a
failure leaves that version consistent and a retry starts from it again.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemart.functions.times import timestamp_ntz_literal
from tidemart.model.feeds import FACT_TABLE
from tidemart.operators import star
from tidemart.operators.facts import CORRECTED_COLUMNS, LINE
from tidemart.operators.joins import join_unique, union_all
from tidemart.operators.membership import (
    try_drop_without_shuffle,
    prefilter_by_keys,
    filter_by_keys,
)
from tidemart.operators.ordering import with_surrogate_key
from tidemart.plans import gold, gold_layout
from tidemart.plans.audit import AuditStep
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.inputs import InputTables
from tidemart.sources.published import Snapshot
from tidemart.sources.scratch import materialize_with_metrics

_KEYED_DIMENSIONS = ("product", "customer", "territory")
_ACTION_COUNTS = {
    name: f"count_if(action = '{name}')" for name in ("inserted", "updated", "deleted")
}


def update_star(
    warehouse: Warehouse,
    lookups: InputTables,
    load_time: datetime,
    batch_id: int | None,
) -> None:
    """Apply all silver and lookup changes made since the star schema was last published.

    Nothing is written if there are no changes. The first run or a calendar change triggers a full
    rebuild. If territories are inserted or deleted, only the fact table is fully reloaded.
    """
    fact_snapshot = warehouse.table(gold.STAR_FACT).latest()
    date_table = warehouse.table("gold_dim_date")
    stored_digest = date_table.companion_of(fact_snapshot).notes.get("inputs")
    if stored_digest != gold.compute_inputs_digest(warehouse, lookups, date_table.name):
        gold.rebuild_star(warehouse, lookups, load_time, batch_id)
        return
    with warehouse.audit.step(batch_id, "gold"):
        update = _StarUpdate(warehouse, lookups, fact_snapshot, load_time, batch_id)
        key_changes = run_concurrently(
            warehouse.spark, (partial(update.dimension, n) for n in _KEYED_DIMENSIONS)
        )
        update.fact(dict(zip(_KEYED_DIMENSIONS, key_changes, strict=True)))


@dataclass(frozen=True)
class _StarUpdate:
    """A single incremental update, based on the fact table snapshot `published`."""

    warehouse: Warehouse
    lookups: InputTables
    published: Snapshot
    load_time: datetime
    batch_id: int | None

    def dimension(self, entity: str) -> dict[str, DataFrame]:
        """Update a dimension and return its `inserted` and `deleted` natural keys, if any."""
        table = self.warehouse.table(f"gold_dim_{entity}")
        snapshot, natural_key, surrogate_key = table.companion_of(
            self.published
        ), *_get_key_columns(entity)
        inputs_digest = gold.compute_inputs_digest(
            self.warehouse, self.lookups, table.name
        )
        with self.warehouse.audit.step(
            self.batch_id, "gold.update", table.name
        ) as step:
            if inputs_digest == snapshot.notes["inputs"]:
                if table.latest().number != snapshot.number:
                    table.publish(snapshot.folders, self.batch_id, **snapshot.notes)
                return {}
            source_df = gold.build_dimension_rows(
                self.warehouse, self.lookups, table.name, with_keys=False
            )
            diff_df, counts = materialize_with_metrics(
                star.compare_members(
                    table.read(snapshot), source_df, natural_key, surrogate_key
                ),
                **_ACTION_COUNTS,
            )
            merged_df = self._after(
                diff_df, surrogate_key, natural_key, snapshot.notes["last_key"]
            )
            pending_write = table.write(merged_df)
            last_key = snapshot.notes["last_key"] + counts["inserted"]
            table.publish(
                pending_write.folders,
                self.batch_id,
                inputs=inputs_digest,
                last_key=last_key,
            )
            _record_row_counts(step, counts, pending_write.rows)
        actions = (action for action in ("inserted", "deleted") if counts[action])
        return {
            action: diff_df.filter(f"action = '{action}'").select(natural_key)
            for action in actions
        }

    def fact(self, key_changes: Mapping[str, Mapping[str, DataFrame]]) -> None:
        """Rewrite fact files that contain deleted or updated rows, and write inserts to new files."""
        silver_snapshot = self.warehouse.table(FACT_TABLE).latest()
        table = self.warehouse.table(gold.STAR_FACT)
        notes = self.published.notes
        # Rows with no matching territory are kept, so the fact table can't identify a new territory's rows.
        if (
            key_changes["territory"]
            or not notes["last_key"]
            or self._was_adopted_anew(silver_snapshot)
        ):
            gold.reload_fact(self.warehouse, self.load_time, self.batch_id)
            return
        with self.warehouse.audit.step(
            self.batch_id, "gold.update", table.name
        ) as step:
            folders, counts = self._write_lines(silver_snapshot, key_changes, step)
            total_rows = notes["row_count"] + counts["inserted"] - counts["deleted"]
            table.publish(
                folders,
                self.batch_id,
                map(self.warehouse.table, gold.STAR_DIMENSIONS),
                silver_edition=silver_snapshot.number,
                last_key=notes["last_key"] + counts["inserted"],
                row_count=total_rows,
            )
            _record_row_counts(step, counts, total_rows)

    def _write_lines(
        self,
        silver_snapshot: Snapshot,
        key_changes: Mapping[str, Mapping[str, DataFrame]],
        step: AuditStep,
    ) -> tuple[list[str], dict[str, int]]:
        """Write the fact changes and return the next snapshot's paths and the row count per action."""
        table = self.warehouse.table(gold.STAR_FACT)
        counts = dict.fromkeys(_ACTION_COUNTS, 0)
        silver_df = self.warehouse.table(FACT_TABLE).read(silver_snapshot)
        candidates = [
            *self._loaded_since(silver_snapshot),
            *_find_affected_lines(silver_df, key_changes, "inserted"),
        ]
        changes = [
            lines_df.selectExpr(LINE, "file", "'deleted' AS action")
            for lines_df in _find_affected_lines(
                self._stored_lines, key_changes, "deleted"
            )
        ]
        if candidates:
            changes.append(self._entering(union_all(candidates), step))
        if not changes:
            return list(self.published.folders), counts
        changes_df, counts = materialize_with_metrics(
            union_all(changes).distinct(), **_ACTION_COUNTS, files="collect_set(file)"
        )

        # Filter on the deleted dimension keys, which are far fewer than the fact rows referencing them.
        deleted_keys = {
            f"{name}_id": ids["deleted"]
            for name, ids in key_changes.items()
            if "deleted" in ids
        }
        affected_df = table.read_folders(counts["files"])
        retained_df = try_drop_without_shuffle(
            affected_df, {**deleted_keys, LINE: changes_df.filter("action = 'updated'")}
        )
        upserts_df = self._after(
            changes_df, "fact_key", LINE, self.published.notes["last_key"]
        )
        # Even when empty, this supplies the fact schema, which a delete-only change set lacks.
        shuffled_df = affected_df.limit(0)
        if retained_df is None:
            superseded_df = changes_df.filter("action != 'inserted'").select(LINE)
            shuffled_df = join_unique(affected_df, superseded_df, LINE, "left_anti")
        lines_df = union_all([shuffled_df, upserts_df])
        pending_write = gold_layout.write_lines(
            table, lines_df, self.warehouse.cutoff(self.load_time), retained_df
        )
        unchanged_paths = gold_layout.list_paths_excluding_files(
            table, self.published, set(counts["files"])
        )
        return [*unchanged_paths, *pending_write.folders], counts

    def _entering(self, candidates_df: DataFrame, step: AuditStep) -> DataFrame:
        """Return the candidate silver rows to upsert: those missing from gold or with different amounts."""
        calendar = self.warehouse.calendar
        outside_calendar_sql = (
            f"count_if(NOT {star.build_calendar_predicate('order_date', calendar)})"
        )
        lines_df, metrics = materialize_with_metrics(
            candidates_df.distinct(), undated=outside_calendar_sql
        )
        step.rows_read, step.rows_rejected = metrics["rows"], metrics["undated"]
        gold.warn_outside_calendar(metrics["undated"], calendar)

        amounts_sql = f"struct({', '.join(CORRECTED_COLUMNS)})"
        prefiltered_df = prefilter_by_keys(self._stored_lines, lines_df, LINE)
        existing_df = prefiltered_df.selectExpr(
            LINE, "fact_key", "file", f"{amounts_sql} AS amounts"
        )
        dimensions = (
            self.warehouse[f"gold_dim_{entity}"] for entity in _KEYED_DIMENSIONS
        )
        return (
            star.resolve_dimension_keys(lines_df, *dimensions, calendar)
            .join(existing_df, LINE, "left")
            .filter(f"NOT amounts <=> {amounts_sql}")
            .selectExpr("*", "if(fact_key IS NULL, 'inserted', 'updated') AS action")
        )

    def _after(
        self, df: DataFrame, surrogate_key: str, natural_key: str, last_key: int
    ) -> DataFrame:
        """Drop deleted rows, assign surrogate keys to inserts, and set `load_ts` on inserts and updates."""
        numbered_df = with_surrogate_key(
            df.filter("action = 'inserted'"), surrogate_key, [natural_key]
        )
        inserted_df = numbered_df.withColumn(
            surrogate_key, col(surrogate_key) + last_key
        )
        upserts_df = union_all([inserted_df, df.filter("action = 'updated'")])
        timestamped_df = upserts_df.withColumn(
            "load_ts", timestamp_ntz_literal(self.load_time)
        )
        return union_all([timestamped_df, df.filter("action = 'unchanged'")])

    @cached_property
    def _stored_lines(self) -> DataFrame:
        lines_df = self.warehouse.table(gold.STAR_FACT).read(self.published)
        source_file = (
            gold_layout.get_source_file()
            if self.published.folders
            else expr("string(NULL)")
        )
        return lines_df.withColumn("file", source_file)

    @cached_property
    def _applied_silver(self) -> Snapshot:
        return self.warehouse.table(FACT_TABLE).edition(
            self.published.notes["silver_edition"]
        )

    def _was_adopted_anew(self, silver_snapshot: Snapshot) -> bool:
        return silver_snapshot.notes.get("adopted") != self._applied_silver.notes.get(
            "adopted"
        )

    def _loaded_since(self, silver_snapshot: Snapshot) -> list[DataFrame]:
        """Return silver rows upserted since the last applied snapshot, reading only the new folders."""
        table = self.warehouse.table(FACT_TABLE)
        applied_snapshot = self._applied_silver
        newer_snapshots = map(
            table.edition,
            range(applied_snapshot.number + 1, silver_snapshot.number + 1),
        )
        first_batch_id = next(
            (
                s.batch_id
                for s in newer_snapshots
                if s.batch_id != applied_snapshot.batch_id
            ),
            None,
        )
        new_folders = sorted(
            set(silver_snapshot.folders) - set(applied_snapshot.folders)
        )
        if first_batch_id is None or not new_folders:
            return []
        return [table.read_folders(new_folders).filter(f"batch_id >= {first_batch_id}")]


def _find_affected_lines(
    lines_df: DataFrame, key_changes: Mapping[str, Mapping[str, DataFrame]], action: str
) -> list[DataFrame]:
    """Return, per dimension, the order lines referencing keys with the given `action` (inserted or deleted)."""
    return [
        filter_by_keys(lines_df, ids[action], f"{entity}_id")
        for entity, ids in key_changes.items()
        if action in ids
    ]


def _get_key_columns(entity: str) -> tuple[str, str]:
    return f"{entity}_id", f"{entity}_key"


def _record_row_counts(
    step: AuditStep, counts: Mapping[str, int], total_rows: int
) -> None:
    step.rows_inserted, step.rows_updated, step.rows_deleted = (
        counts[name] for name in _ACTION_COUNTS
    )
    step.rows_total = total_rows
