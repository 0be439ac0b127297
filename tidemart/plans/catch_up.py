"""Backfill silver tables one day at a time, so that the history captures each day's state."""

import logging
from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from tidemart.model.batch import Batch, end_of
from tidemart.model.feeds import Feed
from tidemart.operators.joins import union_all
from tidemart.plans.silver import get_audited_snapshot, load_table
from tidemart.plans.warehouse import Warehouse

logger = logging.getLogger(__name__)


def catch_up(
    warehouse: Warehouse,
    table: str,
    changes: Mapping[Feed, DataFrame],
    now: datetime,
    through: date = date.max,
) -> dict[date, int]:
    """Load each pending `ingest_date` that has ended by `now` into a silver table.

    A day that is still in progress is deferred to a later run. Late-arriving rows for days that
    are already loaded can't be applied in order: they are audited as rejected, logged, and
    returned as a count per day.
    """
    ingest_dates = union_all(df.select("ingest_date") for df in changes.values())
    row_counts = dict(ingest_dates.groupBy("ingest_date").count().collect())
    recorded_counts = get_audited_snapshot(warehouse, table).notes.get("day_rows", {})
    loaded_counts = {day: recorded_counts.get(str(day), 0) for day in row_counts}
    last_day = get_last_loaded_day(warehouse, table)

    # Only check the date range that this job has loaded; other days were another job's to load.
    tracked_days = [
        day
        for day in row_counts
        if recorded_counts and min(recorded_counts) <= str(day) <= max(recorded_counts)
    ]
    late_counts = {
        day: row_counts[day] - loaded_counts[day]
        for day in tracked_days
        if row_counts[day] > loaded_counts[day]
    }
    if late_counts:
        logger.warning(
            "Rows arrived for days that %s had loaded already: %s", table, late_counts
        )
        with warehouse.audit.step(None, "silver.late_rows", table) as step:
            step.rows_rejected = sum(late_counts.values())

    updated_counts = {str(day): loaded_counts[day] for day in tracked_days}
    for day in sorted(
        day for day in row_counts if last_day < day <= through and day < now.date()
    ):
        daily_changes = {
            feed: df.filter(f"ingest_date = DATE '{day}'")
            for feed, df in changes.items()
        }
        updated_counts[str(day)] = row_counts[day]
        load_day(warehouse, table, daily_changes, day, day_rows=updated_counts)
    return late_counts


def load_day(
    warehouse: Warehouse,
    table: str,
    changes: Mapping[Feed, DataFrame],
    day: date,
    **metadata: Any,
) -> None:
    """Load a day's changes as one batch, timestamped at midnight at the end of that day.

    The loaded day is committed along with the data, so an interrupted job resumes on the next day.
    """
    batch = Batch(warehouse.next_batch_id(), end_of(day))
    load_table(warehouse, table, changes, batch, loaded_day=day.isoformat(), **metadata)


def get_last_loaded_day(warehouse: Warehouse, table: str) -> date:
    """Return the last day that `load_day` published for a table, or `date.min` if there is none."""
    metadata = get_audited_snapshot(warehouse, table).notes
    return date.fromisoformat(metadata.get("loaded_day", date.min.isoformat()))
