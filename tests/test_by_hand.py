"""Edge-case tests for data quality checks and reports, with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.compare import values
from tests.support.rows import (
    NOW,
    make_change,
    customer,
    detail,
    header,
    line,
    product,
    run,
    make_version,
)
from tidemart.queries.index import discover_queries

FIRST = date(2024, 11, 30)
SECOND = date(2024, 12, 1)
DIMENSION_ROWS = {
    "silver_product": [make_version(product(key)) for key in range(1, 4)],
    "silver_customer": [make_version(customer(key)) for key in range(1, 6)],
}


@pytest.fixture
def answer(spark, given):
    """Return a function that runs a named query against the given rows."""
    return lambda name, **tables: discover_queries()[name](
        spark, given(**tables).folder
    )


def test_cdc_chain_breaks_are_detected_at_both_ends(answer):
    chains = {
        1: [(4, 1)],
        2: [(2, 1), (3, 2)],
        3: [(3, 1), (4, 1), (1, 2), (2, 3)],
        4: [(3, 1), (4, 2)],
        5: [(2, 1), (2, 2), (1, 3), (1, 4)],
    }
    rows = [
        make_change(op, position, product(key))
        for key in chains
        for op, position in chains[key]
    ]
    rows += [
        make_change(2, 1, product(6)),
        *(make_change(op, 2, product(6, color="Red")) for op in (3, 4)),
    ]
    breaks_df = answer("cdc_chain_breaks", product_cdc=rows * 2)
    assert values(breaks_df, "row_key", "cdc_op", "missing") == [
        (1, 4, "before_image"),
        (2, 3, "after_image"),
        (4, 3, "after_image"),
        (4, 4, "before_image"),
        (5, 1, "insert"),
        (5, 2, "delete"),
        (6, 3, "update"),
    ]


def test_late_change_detection_uses_watermark_shared_by_all_feeds(answer):
    customers = [
        make_change(op, n, customer(n), SECOND)
        for op, n in ((2, 5), (3, 4), (2, 6), (2, 6))
    ]
    products = [make_change(3, 5, product(1), day) for day in (FIRST, SECOND)]
    report_df = answer(
        "feed_delivery_report", product_cdc=products, customer_cdc=customers
    )
    assert values(
        report_df, "feed", "new_changes", "repeated_rows", "late_changes"
    ) == [
        ("customer_cdc", 3, 1, 1),
        ("product_cdc", 0, 1, 0),
        ("product_cdc", 1, 0, 0),
    ]


def test_drift_and_misstatement_report_changes_skipped_by_load_rules(answer):
    updated_values = {"order_qty": 2, "line_total": 25}
    tables = DIMENSION_ROWS | {
        "silver_fact": [
            line(n, date(2024, 11, day)) for n, day in enumerate([25, 25, 26, 26])
        ],
        "order_detail_cdc": [
            make_change(1, 2, detail(0, 0)),
            make_change(4, 2, detail(1, 1, **updated_values)),
            make_change(4, 2, detail(2, 2, **updated_values)),
            make_change(4, 2, detail(3, 3, line_total=7)),
        ],
        "product_cdc": [
            make_change(4, 2, product(1, color="")),
            make_change(4, 2, product(9)),
        ],
    }
    assert values(answer("source_silver_drift", **tables)) == [
        ("order_detail_cdc", 0, "not_deleted"),
        ("order_detail_cdc", 1, "differs"),
        ("order_detail_cdc", 3, "differs"),
        ("product_cdc", 1, "differs"),
        ("product_cdc", 9, "missing"),
    ]
    misstatements = values(
        answer("sales_misstatement", **tables), "reason", "overstated_sales"
    )
    assert misstatements == [("deleted", 10), ("not_applied", 3), ("too_late", -15)]


def test_order_totals_reconcile_against_final_order_lines(answer):
    headers = [
        make_change(2, 1, header(n, sub_total=total))
        for n, total in enumerate([10, 0, None, 5])
    ]
    headers += [make_change(1, 2, header(3)), make_change(4, 1, header(4))]
    details = [make_change(2, 1, detail(n, order_id=0)) for n in range(3)]
    details += [
        make_change(1, 2, detail(1, order_id=0)),
        make_change(4, 2, detail(2, order_id=1)),
    ]
    feeds = {"order_header_cdc": headers, "order_detail_cdc": details}
    assert values(answer("order_total_reconciliation", **feeds)) == [
        (0, 10, 1, 10, 0, True),
        (1, 0, 1, 10, -10, False),
        (2, None, 0, 0, None, False),
    ]


def test_tied_customers_get_equal_rfm_scores(answer):
    purchases = [(1, 1, -5), (2, 1, 10), (3, 2, 10), (4, 3, 20), (5, 4, 15), (5, 1, 15)]
    lines = [
        line(n, date(2024, 12, day), total, customer_id=key)
        for n, (key, day, total) in enumerate(purchases)
    ]
    assert values(answer("customer_rfm", silver_fact=lines, **DIMENSION_ROWS)) == [
        (1, 2, 1, -5, 1, 1, 1),
        (2, 2, 1, 10, 1, 1, 2),
        (3, 1, 1, 10, 3, 1, 2),
        (4, 0, 1, 20, 4, 1, 4),
        (5, -1, 2, 30, 5, 5, 5),
    ]


def test_segment_migration_at_threshold_boundaries(answer):
    lines = [line(1, date(2021, 12, 31), 10000), line(2, date(2022, 1, 1), 4999)]
    migration_df = answer("segment_migration", silver_fact=lines, **DIMENSION_ROWS)
    assert values(migration_df.filter("order_year < 2024")) == [
        (2022, "At Risk", "At Risk", 4, 0),
        (2022, "High Value", "Low Value", 1, -5001),
        (2023, "At Risk", "At Risk", 4, 0),
        (2023, "Low Value", "At Risk", 1, -4999),
    ]


def test_pareto_breaks_ties_by_id_and_cumulative_share_can_exceed_one(answer):
    lines = [
        line(n, line_total=total, product_id=n)
        for n, total in ((1, -20), (2, 30), (3, 30))
    ]
    pareto_df = answer("product_pareto", silver_fact=lines, **DIMENSION_ROWS)
    assert values(pareto_df) == [
        (1, -20, 3, 40, 1),
        (2, 30, 1, 30, 0.75),
        (3, 30, 2, 60, 1.5),
    ]


def test_line_is_open_from_order_date_until_ship_date(answer):
    ship_dates = {1: SECOND, 10: FIRST, 100: date(2024, 11, 29), 1000: date(2025, 1, 1)}
    lines = [
        line(total, FIRST, total, ship_date=day) for total, day in ship_dates.items()
    ]
    sales_df = answer(
        "sales_by_order_and_ship_date", silver_fact=lines, **DIMENSION_ROWS
    )
    daily_rows = values(
        sales_df.filter("calendar_date BETWEEN '2024-11-29' AND '2024-12-01'")
    )
    assert [metrics for _, *metrics in daily_rows] == [
        [0, 100, 0],
        [1111, 10, 1001],
        [0, 1, 1000],
    ]


def test_null_counts_exclude_blank_strings_and_ratio_is_null_for_empty_table(answer):
    rows = [
        make_change(3, 1, product(1, color=color)) for color in (None, None, "", " ")
    ]
    counts_df = answer("dq_null_counts", product_cdc=rows).filter(
        "column_name = 'color'"
    )
    expected = [("product_cdc", 4, 2, 0.5), ("silver_product", 0, 0, None)]
    assert values(counts_df.drop("column_name")) == expected


def test_row_counts_are_compared_with_distinct_keys_or_explicit_counts(spark, given):
    products = [make_version(product(1), valid_to=NOW), make_version(product(1), NOW)]
    products.append(make_version(product(2), valid_to=NOW))
    tables = {
        "silver_product": products,
        "silver_fact": [line(1), line(2, product_id=2)],
    }
    input_dir = given(**DIMENSION_ROWS | tables).folder
    counts_df = discover_queries()["dq_row_counts"](
        spark, input_dir, expected={"gold_dim_customer": 8}
    )
    assert values(counts_df) == [
        ("gold_dim_customer", 8, 5, -3),
        ("gold_dim_product", 2, 1, -1),
        ("gold_fact_sales", 2, 1, -1),
        ("silver_customer", 5, 5, 0),
        ("silver_fact", 2, 2, 0),
        ("silver_product", 2, 3, 1),
    ]


def test_run_durations_are_truncated_toward_zero(answer):
    end_times = [NOW + timedelta(seconds=seconds) for seconds in (-119, -59, 59, 179)]
    runs = [run(str(end), run_start=NOW, run_end=end) for end in (*end_times, None)]
    assert values(answer("run_durations", etl_run_log=runs)) == [
        ("load", NOW.date(), 4, -1, 2, 1)
    ]


def test_audit_summary_flags_batches_with_any_successful_silver_step(answer):
    steps = [
        (1, "Silver", "SUCCESS"),
        (2, "to SILVER", "SUCCESS"),
        (2, "silver", "FAILED"),
    ]
    steps += [
        (3, "silver", "success"),
        (3, "gold", "SUCCESS"),
        (None, "silver", "SUCCESS"),
    ]
    runs = [
        run(
            str(n),
            batch_id=batch_id,
            process_name=name,
            audit_status=status,
            rows_inserted=n or None,
        )
        for n, (batch_id, name, status) in enumerate(steps)
    ]
    assert values(answer("batch_audit_summary", etl_run_log=runs)) == [
        (1, 1, 0, 0, 0, 0, 0, True, False, 4),
        (2, 2, 1, 3, 0, 0, 0, True, True, 4),
        (3, 2, 0, 7, 0, 0, 0, False, False, 4),
    ]


def test_run_health_24_hour_window_includes_both_bounds(answer):
    runs = [run("good"), *(run(f"bad {n}", "Failed") for n in range(15))]
    runs += [
        run("later", last_updated=NOW + timedelta(seconds=1)),
        run("never", last_updated=None),
    ]
    checks = values(answer("stream_run_health", etl_run_log=runs))
    assert len(checks) == 24 * 12 + 1
    assert checks[0] == (NOW, 16, 1, 15, 0, 0, Decimal("6.2"))
    assert checks[-1] == (datetime(2024, 12, 4), 17, 2, 15, 0, 0, Decimal("11.8"))
