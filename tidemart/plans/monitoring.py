"""Pipeline health checks. Results are persisted; downstream consumers are responsible for alerting."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemart.functions.times import timestamp_ntz_sql
from tidemart.model.feeds import SILVER_TABLES
from tidemart.operators import quality, runs
from tidemart.operators.joins import combine_single_rows
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently


class HealthReport(NamedTuple):
    """The persisted single-row `summary` and run details, each with a `checked_at` column."""

    summary: DataFrame
    failed_runs: DataFrame
    long_running_runs: DataFrame


def check_health(
    warehouse: Warehouse,
    run_log: DataFrame,
    territories_df: DataFrame,
    now: datetime,
    hours: float = runs.LOOKBACK_HOURS,
    threshold_minutes: float = runs.LONG_RUN_MINUTES,
    force_alert: bool = False,
) -> HealthReport:
    """Check the last `hours` of runs and silver's quality and freshness, and overwrite the stored report."""
    products_df, customers_df, fact_df = silver_dfs = [
        warehouse[name] for name in SILVER_TABLES
    ]
    recent_runs_df = runs.filter_runs_in_window(run_log, now, hours)
    long_running_df = runs.long_running_runs(recent_runs_df, now, threshold_minutes)
    metrics_df = combine_single_rows(
        runs.with_success_rate(runs.count_runs_by_status(recent_runs_df)),
        long_running_df.selectExpr("count(*) AS long_running"),
        quality.compute_fact_quality(
            fact_df, products_df, customers_df, territories_df, warehouse.calendar
        ),
        quality.compute_staleness(silver_dfs, now),
    )
    report = HealthReport(
        runs.with_alert_status(metrics_df, force_alert),
        runs.failed_runs(recent_runs_df),
        long_running_df,
    )

    def store_section(section: str, df: DataFrame) -> DataFrame:
        timestamped_df = df.selectExpr("*", f"{timestamp_ntz_sql(now)} AS checked_at")
        return warehouse.store(f"health_{section}", timestamped_df)

    write_tasks = (
        partial(store_section, section, df) for section, df in report._asdict().items()
    )
    return HealthReport(*run_concurrently(warehouse.spark, write_tasks))
