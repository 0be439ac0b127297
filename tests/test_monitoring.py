from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support.compare import values
from tests.support.rows import NOW, line, run
from tidemart.operators import runs
from tidemart.operators.lineage import trace_to_roots
from tidemart.plans.monitoring import check_health
from tidemart.plans.setup import adopt_silver


def make_in_progress_run(seconds):
    return run(str(seconds), "InProgress", run_start=NOW - timedelta(seconds=seconds))


def test_run_is_long_running_only_above_threshold(given):
    log_df = given(
        etl_run_log=[make_in_progress_run(s) for s in (1800, 1800.3, 1800.9)]
    )["etl_run_log"]
    assert values(
        runs.long_running_runs(log_df, NOW), "run_id", "duration_minutes"
    ) == [
        ("1800.3", Decimal("30.00")),
        ("1800.9", Decimal("30.02")),
    ]


def test_success_rate_rounds_half_to_even(spark):
    counts_df = spark.sql("VALUES (1, 16), (3, 16), (0, 0) AS t(succeeded, total_runs)")
    rates = values(runs.with_success_rate(counts_df), "success_rate")
    assert rates == [None, Decimal("6.2"), Decimal("18.8")]


@pytest.mark.parametrize(
    ("tables", "options", "verdict"),
    [
        ({"etl_run_log": [make_in_progress_run(600)]}, {}, ("good", False)),
        (
            {"etl_run_log": [make_in_progress_run(600)]},
            {"threshold_minutes": 5},
            ("warning", True),
        ),
        (
            {"etl_run_log": [make_in_progress_run(9000), run("a", "Failed")]},
            {},
            ("danger", True),
        ),
        ({"silver_fact": [line(1)]}, {}, ("good", True)),
        ({}, {"force_alert": True}, ("good", True)),
    ],
    ids=["healthy", "long run", "failure", "low score", "forced"],
)
def test_health_check_reports_severity_and_alert(
    given, warehouse, tables, options, verdict
):
    inputs = given(**tables)
    adopt_silver(warehouse, inputs)
    log_df = inputs["etl_run_log"]
    territories_df = inputs["sales_territory"]
    report = check_health(warehouse, log_df, territories_df, NOW, **options)
    (summary,) = report.summary.collect()
    assert (summary.severity, summary.alert) == verdict
    assert (
        values(report.failed_runs, "short_message")
        == ["Unknown error"] * summary.failed
    )
    assert report.long_running_runs.count() == summary.long_running


def test_lineage_resolves_long_chains_and_returns_null_for_cycles(given):
    chain = [run(f"r{n}", "Failed", parent_run_id=f"r{n - 1}") for n in range(130)]
    cycle = [
        run(run_id, parent_run_id=parent)
        for run_id, parent in ("ab", "bc", "ca", "da", "ee")
    ]
    lineage_df = trace_to_roots(given(etl_run_log=chain + cycle)["etl_run_log"])
    assert {row[0]: row[1:] for row in values(lineage_df)} == {
        **{f"r{n}": ("r0", n, n) for n in range(130)},
        **dict.fromkeys("abcde", (None, None, None)),
    }
