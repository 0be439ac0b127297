"""Queries that monitor ETL run health."""

from pyspark.sql import DataFrame, SparkSession

from tidemart.model.feeds import SILVER_TABLES
from tidemart.operators import runs
from tidemart.operators.lineage import trace_to_roots
from tidemart.plans.monitoring import check_health
from tidemart.queries.common import NOW, create_warehouse
from tidemart.sources.inputs import InputTables


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the last day's runs and the silver tables, and return metrics and alert status."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs, *SILVER_TABLES)
    report = check_health(
        warehouse, inputs["etl_run_log"], inputs["sales_territory"], NOW
    )
    run_metrics = ("total_runs", "succeeded", "failed", "success_rate", "long_running")
    return report.summary.select(
        *run_metrics, "quality_score", "latency_minutes", "severity", "alert"
    )


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last day's runs by process and status, and add the success rate."""
    return runs.with_success_rate(
        runs.count_runs_by_status(
            _read_last_day_runs(spark, data_dir), ["process_name"]
        )
    )


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's failed runs, each with a short error message."""
    return runs.failed_runs(_read_last_day_runs(spark, data_dir))


def long_running_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's runs that have been in progress for more than 30 minutes."""
    return runs.long_running_runs(_read_last_day_runs(spark, data_dir), NOW)


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run durations in whole minutes by process and day."""
    return runs.summarize_durations(_read_run_log(spark, data_dir))


def batch_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit log by batch, flag the latest silver batch and add the next batch ID."""
    return runs.summarize_batches(_read_run_log(spark, data_dir))


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run through its parent runs and retries to its root run."""
    return trace_to_roots(_read_run_log(spark, data_dir))


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["etl_run_log"]


def _read_last_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.filter_runs_in_window(_read_run_log(spark, data_dir), NOW)
