"""Write the next snapshot of a silver table. `silver.load_table` is responsible for publishing it."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tidemart.model.batch import Batch
from tidemart.model.feeds import DETAIL_FEED, DIMENSIONS, HEADER_FEED, Feed
from tidemart.operators import facts, scd2
from tidemart.operators.validation import (
    filter_valid_changes,
    build_required_checks,
    validate_changes,
)
from tidemart.plans import silver_layout, summary
from tidemart.plans.audit import AuditStep
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.frames import create_empty_df
from tidemart.sources.published import PendingWrite, Snapshot, PublishedTable
from tidemart.sources.scratch import materialize_with_metrics


@dataclass
class TableLoad(ABC):
    """Base class for loading one batch into one table, starting from the `stored` snapshot.

    While writing, the load records row counts on its audit `step` and collects the companion
    tables (`companions`) and metadata (`notes`) that must be published with the table.
    """

    warehouse: Warehouse
    table: PublishedTable
    stored: Snapshot
    batch: Batch
    step: AuditStep
    companions: list[PublishedTable] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def write(self, changes: Mapping[Feed, DataFrame]) -> Sequence[str]:
        """Apply valid changes, quarantine invalid ones, and return the next snapshot's folders."""
        folders = self.stored.folders
        if changes:
            valid_changes = {
                feed: filter_valid_changes(df, feed) for feed, df in changes.items()
            }
            quarantine_tasks = [
                partial(self._quarantine, *entry) for entry in changes.items()
            ]
            tasks = [partial(self._apply, valid_changes), *quarantine_tasks]
            folders, *rejected_counts = run_concurrently(self.warehouse.spark, tasks)
            self.step.rows_rejected = sum(rejected_counts)
        if self.step.rows_total is None:
            self.step.rows_total = self._stored_row_count() + self.step.rows_inserted
        self.notes["row_count"] = self.step.rows_total
        return folders

    @abstractmethod
    def _apply(self, changes: Mapping[Feed, DataFrame]) -> Sequence[str]:
        """Apply validated changes, write the result, and return the next snapshot's folders."""

    def _read_except(self, retained_folders: Sequence[str]) -> DataFrame:
        """Read the existing rows outside `retained_folders`, which must be rewritten."""
        return self.table.read_folders(
            sorted(set(self.stored.folders) - set(retained_folders))
        )

    def _next_folders(
        self, retained_folders: Sequence[str], pending_write: PendingWrite
    ) -> list[str]:
        if not retained_folders:
            self.step.rows_total = pending_write.rows
        return [*retained_folders, *pending_write.folders]

    def _quarantine(self, feed: Feed, changes: DataFrame) -> int:
        invalid_df = validate_changes(changes, build_required_checks(feed)).faulty
        quarantine_df = invalid_df.selectExpr("*", f"{self.batch.id}L AS batch_id")
        return self._add_to(self.warehouse.quarantine(feed), quarantine_df)

    def _read_companion(self, companion: PublishedTable) -> DataFrame:
        return companion.read(companion.companion_of(self.stored))

    def _add_to(self, companion: PublishedTable, df: DataFrame) -> int:
        self.companions.append(companion)
        return companion.append(companion.companion_of(self.stored), df, self.batch.id)

    def _stored_row_count(self) -> int:
        if "row_count" in self.stored.notes:
            return self.stored.notes["row_count"]
        return self.table.read(self.stored).count()


class DimensionLoad(TableLoad):
    """SCD Type 2 merge into a dimension. Skips the write if the batch changes nothing."""

    def _apply(self, changes: Mapping[Feed, DataFrame]) -> Sequence[str]:
        dimension = next(dim for dim in DIMENSIONS if dim.table == self.table.name)
        versions_df = self.table.read(self.stored)
        actions_df, metrics = materialize_with_metrics(
            scd2.determine_merge_actions(
                versions_df,
                changes[dimension.feed],
                dimension,
                self.warehouse.merge_options,
            )
        )
        if not metrics["rows"]:
            return self.stored.folders

        predicate_prefix = f"batch_id = {self.batch.id} AND merge_action"
        closed_partitions = silver_layout.get_closed_partitions(self.stored)
        pending_write = silver_layout.write_dimension_versions(
            self.table,
            scd2.apply(
                self._read_except(closed_partitions), actions_df, dimension, self.batch
            ),
            added=f"count_if({predicate_prefix} IN {scd2.ADD_ACTIONS})",
            closed=f"count_if({predicate_prefix} IN {scd2.CLOSE_REASONS})",
            deleted=f"count_if({predicate_prefix} = 'deleted')",
        )
        self.step.rows_inserted = pending_write.metrics["added"]
        self.step.rows_closed = pending_write.metrics["closed"]
        self.step.rows_deleted = pending_write.metrics["deleted"]
        return self._next_folders(closed_partitions, pending_write)


class FactLoad(TableLoad):
    """Order line load. Lines and headers may arrive in different batches, so both are kept as state."""

    @property
    def _cutoff(self) -> date:
        return self.warehouse.cutoff(self.batch.process_time)

    def _apply(self, changes: Mapping[Feed, DataFrame]) -> Sequence[str]:
        spark = self.warehouse.spark
        waiting_lines = self.warehouse.table("silver_waiting_lines")
        known_headers = self.warehouse.table("silver_known_headers")
        details_df, headers_df = (
            changes[feed] if feed in changes else create_empty_df(spark, feed.schema)
            for feed in (DETAIL_FEED, HEADER_FEED)
        )

        carryover = facts.CarryoverState(
            *map(self._read_companion, (waiting_lines, known_headers))
        )
        plan_df, _ = run_concurrently(
            spark,
            [
                lambda: self._plan(details_df, headers_df, carryover),
                lambda: self._add_to(
                    known_headers, facts.get_latest_headers(headers_df)
                ),
            ],
        )
        folders, *_ = run_concurrently(
            spark,
            [
                lambda: self._write_lines(plan_df),
                lambda: waiting_lines.replace(
                    facts.waiting_inserts(plan_df), self.batch.id
                ),
                lambda: self._update_summary(plan_df),
            ],
        )
        self.companions.append(waiting_lines)
        return folders

    def _plan(
        self,
        details_df: DataFrame,
        headers_df: DataFrame,
        carryover: facts.CarryoverState,
    ) -> DataFrame:
        plan_df, metrics = materialize_with_metrics(
            facts.plan_load(
                self.table.read(self.stored),
                details_df,
                headers_df,
                self._cutoff,
                carryover,
            ),
            inserted="count_if(insert_outcome = 'inserted')",
            corrected="count_if(update_outcome = 'corrected')",
        )
        self.step.rows_inserted = metrics["inserted"]
        self.step.rows_updated = metrics["corrected"]
        return plan_df

    def _write_lines(self, plan_df: DataFrame) -> list[str]:
        settled_partitions = silver_layout.get_settled_partitions(
            self.stored, self._cutoff
        )
        lines_df = facts.apply_plan(
            self._read_except(settled_partitions), plan_df, self.batch, self._cutoff
        )
        pending_write = silver_layout.write_fact_lines(
            self.table, lines_df, self._cutoff, is_whole=not settled_partitions
        )
        self.notes[silver_layout.SETTLED_BEFORE] = self._cutoff.isoformat()
        return self._next_folders(settled_partitions, pending_write)

    def _update_summary(self, plan_df: DataFrame) -> None:
        summary_table = summary.get_monthly_summary_table(self.warehouse).table
        if summary_table.name in self.stored.companions:
            summary.update_summary(self.warehouse, plan_df, self.batch)
            self.companions.append(summary_table)
