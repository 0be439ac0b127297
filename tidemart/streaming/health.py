"""Streaming health metrics for pipeline runs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemart.model.schemas import COUNT, TIME, columns
from tidemart.operators.runs import (
    STATUS_COUNT_COLUMNS,
    count_runs_at_check_times,
    with_success_rate,
)
from tidemart.plans.upsert import KeyedTable, make_sum_combiner
from tidemart.plans.warehouse import Warehouse
from tidemart.streaming.running import upsert_micro_batch, start_foreach_batch

CHECK_INTERVAL = timedelta(minutes=5)


def start_run_health(
    warehouse: Warehouse, runs: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the run health table from a stream that delivers each run once, in any order.

    Counts accumulate in the table rather than in window state, so late runs are never dropped.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        upsert_micro_batch(
            _get_status_counts_table(warehouse),
            count_runs_at_check_times(batch_df, CHECK_INTERVAL),
            micro_batch_id,
        )

    stream = runs.select("run_status", "last_updated")
    return start_foreach_batch(
        stream, process_batch, warehouse, "live_run_health", every
    )


def read_run_health(warehouse: Warehouse) -> DataFrame:
    """Return the trailing 24-hour status counts and success rate for each check time."""
    return with_success_rate(_get_status_counts_table(warehouse).table.read())


def _get_status_counts_table(warehouse: Warehouse) -> KeyedTable:
    schema = columns(check_time=TIME, **dict.fromkeys(STATUS_COUNT_COLUMNS, COUNT))
    return KeyedTable(
        warehouse.table("live_run_health", schema),
        ["check_time"],
        bucket="trunc(date(check_time), 'month')",
        combine=make_sum_combiner(["check_time"], *STATUS_COUNT_COLUMNS),
    )
