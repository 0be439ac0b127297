"""Reports on job run history and audit log entries."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, ceil, coalesce, col, expr, floor

from tidemart.functions.ratios import rounded_percent
from tidemart.functions.times import (
    seconds_between,
    timestamp_ntz_literal,
    timestamp_ntz_sql,
    whole_minutes_between,
)

LOOKBACK_HOURS = 24
LONG_RUN_MINUTES = 30
SHORT_MESSAGE_LENGTH = 100
MIN_HEALTHY_SCORE = 95

# Maps each count column to its run status. Any other spelling counts only toward the total.
STATUSES = {
    "succeeded": "Succeeded",
    "failed": "Failed",
    "in_progress": "InProgress",
    "cancelled": "Cancelled",
}
STATUS_COUNT_COLUMNS = ("total_runs", *STATUSES)

_IS_SILVER_SUCCESS = "audit_status = 'SUCCESS' AND process_name RLIKE '(?i)silver'"


def filter_runs_in_window(
    runs: DataFrame, now: datetime, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Return runs last updated within `hours` before `now`, inclusive of both bounds."""
    start = now - timedelta(hours=hours)
    return runs.filter(
        f"last_updated BETWEEN {timestamp_ntz_sql(start)} AND {timestamp_ntz_sql(now)}"
    )


def count_runs_by_status(runs: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count the runs in each group, in total and by status."""
    counts = [
        f"count_if(run_status = '{status}') AS {name}"
        for name, status in STATUSES.items()
    ]
    return runs.groupBy(*by).agg(*map(expr, ["count(*) AS total_runs", *counts]))


def with_success_rate(counts: DataFrame) -> DataFrame:
    """Add the success percentage to `count_runs_by_status` output; null if there are no runs."""
    return counts.withColumn("success_rate", rounded_percent("succeeded", "total_runs"))


def failed_runs(runs: DataFrame) -> DataFrame:
    """Return failed runs with their error messages truncated for reporting."""
    message_sql = (
        f"coalesce(left(run_message, {SHORT_MESSAGE_LENGTH}), 'Unknown error')"
    )
    failed = runs.filter(f"run_status = '{STATUSES['failed']}'")
    return failed.selectExpr(
        "run_id", "process_name", f"{message_sql} AS short_message"
    )


def long_running_runs(
    runs: DataFrame, now: datetime, minutes: float = LONG_RUN_MINUTES
) -> DataFrame:
    """Return runs in progress for over `minutes`, measured from `run_end` or else `run_start`."""
    seconds = seconds_between(
        coalesce("run_end", "run_start"), timestamp_ntz_literal(now)
    )
    duration = bround(seconds / 60, 2).cast("decimal(18,2)").alias("duration_minutes")
    in_progress = runs.filter(f"run_status = '{STATUSES['in_progress']}'")
    return in_progress.filter(seconds > minutes * 60).select(
        "run_id", "process_name", duration
    )


def summarize_durations(runs: DataFrame) -> DataFrame:
    """Summarize the durations of finished runs in whole minutes, by process and start date."""
    minutes = whole_minutes_between(col("run_start"), col("run_end"))
    return (
        runs.filter("run_start IS NOT NULL AND run_end IS NOT NULL")
        .withColumn("minutes", minutes)
        .groupBy("process_name", expr("date(run_start) AS run_date"))
        .agg(
            expr("count(*) AS run_count"),
            expr("min(minutes) AS min_minutes"),
            expr("max(minutes) AS max_minutes"),
            expr("sum(minutes) AS total_minutes"),
        )
    )


def count_runs_at_check_times(
    runs: DataFrame,
    interval: timedelta,
    lookback: timedelta = timedelta(hours=LOOKBACK_HOURS),
) -> DataFrame:
    """Count runs by status over a sliding `lookback` window ending at each multiple of `interval`.

    Runs are pre-aggregated by the first and last check that includes them, so only the counts,
    rather than individual runs, are exploded across the checks in between.
    """
    epoch = datetime(1970, 1, 1)
    step_seconds = int(interval.total_seconds())
    updated_at = seconds_between(timestamp_ntz_literal(epoch), col("last_updated"))
    first_check = ceil(updated_at / step_seconds).cast("long").alias("first_check")
    expires_at = updated_at + int(lookback.total_seconds())
    last_check = floor(expires_at / step_seconds).cast("long").alias("last_check")
    return (
        count_runs_by_status(
            runs.filter("last_updated IS NOT NULL"), [first_check, last_check]
        )
        .filter("first_check <= last_check")
        .selectExpr(
            "explode(sequence(first_check, last_check)) AS check_number",
            *STATUS_COUNT_COLUMNS,
        )
        .groupBy("check_number")
        .agg(*(expr(f"sum({name}) AS {name}") for name in STATUS_COUNT_COLUMNS))
        .selectExpr(
            f"{timestamp_ntz_sql(epoch)} + check_number * INTERVAL {step_seconds} SECONDS AS check_time",
            *STATUS_COUNT_COLUMNS,
        )
    )


def with_alert_status(metrics: DataFrame, force_alert: bool = False) -> DataFrame:
    """Add `severity` and `alert` based on the `failed`, `long_running` and `quality_score` columns.

    Severity depends only on the runs, so a low quality score alone alerts with severity `good`.
    """
    severity_sql = """CASE WHEN failed > 0 THEN 'danger'
                       WHEN long_running > 0 THEN 'warning'
                       ELSE 'good' END AS severity"""
    alert_sql = (
        f"severity != 'good' OR quality_score < {MIN_HEALTHY_SCORE} OR {force_alert}"
    )
    return metrics.selectExpr("*", severity_sql).selectExpr(
        "*", f"({alert_sql}) AS alert"
    )


def get_max_batch_id(df: DataFrame) -> int | None:
    """Return the highest `batch_id` in any DataFrame with that column, or None if none is set."""
    return df.agg(F.max("batch_id")).first()[0]


def get_latest_silver_batch(audit_log: DataFrame) -> int | None:
    """Return the highest batch ID with at least one successful silver step."""
    return get_max_batch_id(audit_log.filter(_IS_SILVER_SUCCESS))


def summarize_batches(audit_log: DataFrame) -> DataFrame:
    """Count steps and rows per batch, flag the latest silver batch and add the next batch ID."""
    row_count_cols = ("rows_inserted", "rows_updated", "rows_deleted", "rows_closed")
    latest_silver = audit_log.filter(_IS_SILVER_SUCCESS).agg(F.max("batch_id")).scalar()
    return (
        audit_log.filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(
            expr("count(*) AS step_count"),
            expr("count_if(audit_status = 'FAILED') AS failed_steps"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in row_count_cols),
            expr(f"count_if({_IS_SILVER_SUCCESS}) > 0 AS silver_succeeded"),
        )
        .withColumns(
            {
                "is_latest_silver": col("batch_id").eqNullSafe(latest_silver),
                "next_batch_id": audit_log.selectExpr("max(batch_id) + 1").scalar(),
            }
        )
    )
