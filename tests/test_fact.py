from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from tests.support.compare import values
from tests.support.outage import SimulatedFailure, outage_at_publishing
from tests.support.rows import NOW, TODAY, make_change, detail, header, line
from tidemart.model.batch import Batch
from tidemart.model.feeds import DETAIL_FEED, FACT_TABLE, HEADER_FEED
from tidemart.operators import facts
from tidemart.plans import silver_layout, maintenance, summary
from tidemart.plans.setup import adopt_silver
from tidemart.plans.silver import load_table

LINE_KEY = facts.LINE
DOUBLED_LINE_VALUES = {"order_qty": 2, "line_total": 20}


@pytest.fixture
def load(given):
    """Return a function that loads order detail and header changes as the next batch."""

    def load_batch(warehouse, details=(), headers=(), process_time=NOW):
        inputs = given(order_detail_cdc=details, order_header_cdc=headers)
        feeds = [
            feed
            for feed, rows in ((DETAIL_FEED, details), (HEADER_FEED, headers))
            if rows
        ]
        batch = Batch(warehouse.next_batch_id(), process_time)
        load_table(warehouse, FACT_TABLE, inputs.changes(feeds), batch)

    return load_batch


def test_correction_window_includes_seven_day_old_orders_only_at_midnight():
    assert facts.get_correction_cutoff(datetime(2024, 1, 10)) == date(2024, 1, 3)
    assert facts.get_correction_cutoff(datetime(2024, 1, 10, 0, 0, 1)) == date(
        2024, 1, 4
    )


def test_classifies_all_change_outcomes(given):
    details = [
        make_change(1, 1, detail(1)),
        make_change(2, 1, detail(1)),
        make_change(4, 2, detail(1, line_total=99)),
        make_change(4, 2, detail(2, **DOUBLED_LINE_VALUES)),
        make_change(2, 1, detail(3, line_total=7)),
        make_change(4, 2, detail(3, **DOUBLED_LINE_VALUES)),
        make_change(4, 3, detail(3, order_qty=None)),
        make_change(2, 1, detail(4, order_id=9)),
        make_change(4, 2, detail(4, order_id=9)),
        make_change(2, 1, detail(5, product_id=None)),
    ]
    inputs = given(
        silver_fact=[line(1, date(2024, 11, 26)), line(2, date(2024, 11, 25))],
        order_detail_cdc=details,
        order_header_cdc=[
            make_change(2, 1, header(1)),
            make_change(2, 1, header(9, customer_id=None)),
        ],
    )
    tables = (inputs[name] for name in (FACT_TABLE, DETAIL_FEED.name, HEADER_FEED.name))
    assert values(
        facts.compute_change_outcomes(*tables, facts.get_correction_cutoff(NOW))
    ) == [
        (1, 1, "ignored", 0),
        (1, 2, "already_loaded", 0),
        (1, 4, "unchanged", 0),
        (2, 4, "too_late", 0),
        (3, 2, "inserted", 7),
        (3, 4, "corrected", 13),
        (4, 2, "waiting", 0),
        (4, 4, "unknown_line", 0),
        (5, 2, "rejected", 0),
    ]


def test_late_arriving_lines_and_headers_are_joined_after_failure_and_compaction(
    warehouse, load
):
    early_headers = [
        make_change(2, 1, header(1)),
        make_change(4, 2, header(1, customer_id=7)),
    ]
    load(warehouse, [make_change(2, 3, detail(20, order_id=2))], early_headers)
    assert warehouse[FACT_TABLE].isEmpty()

    late_changes = (
        [make_change(2, 4, detail(10, order_id=1))],
        [make_change(2, 5, header(2, customer_id=8))],
    )
    with pytest.raises(SimulatedFailure), outage_at_publishing(FACT_TABLE):
        load(warehouse, *late_changes)
    assert warehouse[FACT_TABLE].isEmpty()
    maintenance.compact_silver(warehouse)
    load(warehouse, *late_changes)
    loaded_rows = values(warehouse[FACT_TABLE], LINE_KEY, "customer_id", "batch_id")
    assert loaded_rows == [(10, 7, 3), (20, 8, 3)]
    assert warehouse["silver_waiting_lines"].isEmpty()


def test_compaction_preserves_known_headers_and_quarantined_rows(warehouse, load):
    for n in (1, 2):
        invalid_header = make_change(2, n, header(9, customer_id=None))
        load(
            warehouse,
            headers=[make_change(4, n, header(1, customer_id=n)), invalid_header],
        )
    maintenance.compact_silver(warehouse)
    load(warehouse, [make_change(2, 3, detail(1))], [make_change(2, 3, header(2))])
    assert values(warehouse[FACT_TABLE], "customer_id") == [2]
    quarantine_table = warehouse.quarantine(HEADER_FEED)
    assert values(quarantine_table.read(), "batch_id") == [1, 2]
    assert len(quarantine_table.latest().folders) == 1


def test_finalized_lines_are_not_rewritten_unless_correction_window_grows(
    given, warehouse, load
):
    existing_lines = [
        line(1, date(2023, 5, 1)),
        line(2, date(2024, 11, 1)),
        line(3, TODAY),
    ]
    adopt_silver(warehouse, given(silver_fact=existing_lines), [FACT_TABLE])

    def get_files_and_totals():
        return values(
            warehouse[FACT_TABLE], LINE_KEY, "_metadata.file_path", "line_total"
        )

    load(warehouse, [make_change(2, 1, detail(1))])
    before = get_files_and_totals()
    corrections = [
        make_change(4, 2, detail(line_id, **DOUBLED_LINE_VALUES))
        for line_id in (1, 2, 3)
    ]
    load(warehouse, corrections, process_time=NOW + timedelta(days=1))
    after = get_files_and_totals()
    assert after[:2] == before[:2]
    assert after[2][2] == 20

    load(
        replace(warehouse, correction_days=60),
        corrections,
        process_time=NOW + timedelta(days=2),
    )
    assert values(warehouse[FACT_TABLE], LINE_KEY, "line_total") == [
        (1, 10),
        (2, 20),
        (3, 20),
    ]
    assert values(warehouse.audit.entries.read(), "rows_total") == [3, 3, 3]


def test_reclustering_sorts_by_product_within_date_range_partitions(given, warehouse):
    days = [date(2021, 12, 31), date(2022, 1, 1), date(2024, 1, 1)]
    lines = [line(n, days[n % 3], product_id=n % 2) for n in range(12)]
    adopt_silver(warehouse, given(silver_fact=lines), [FACT_TABLE])
    for column in ("order_date", "product_id"):
        maintenance.recluster_fact(warehouse, by=column)
    assert values(warehouse[FACT_TABLE], LINE_KEY) == list(range(12))
    partition_df = silver_layout.read_date_range(warehouse.table(FACT_TABLE), 1)
    assert all("range_id=1" in file for file in partition_df.inputFiles())
    assert [(row.order_date, row.product_id) for row in partition_df.collect()] == [
        (days[1], product_id) for product_id in (0, 0, 1, 1)
    ]
    assert silver_layout.read_date_range(warehouse.table(FACT_TABLE), 2).isEmpty()


def test_incremental_summary_matches_full_recompute_after_retry(given, warehouse, load):
    adopt_silver(
        warehouse, given(silver_fact=[line(1, date(2023, 5, 1)), line(2)]), [FACT_TABLE]
    )
    summary.build_summary(warehouse)
    details = [
        make_change(4, 1, detail(2, **DOUBLED_LINE_VALUES)),
        make_change(2, 1, detail(3, product_id=2)),
    ]
    with pytest.raises(SimulatedFailure), outage_at_publishing(FACT_TABLE):
        load(warehouse, details, [make_change(2, 1, header(1))])
    load(warehouse, details, [make_change(2, 1, header(1))])
    summary_df = summary.get_monthly_summary_table(warehouse).table.read()
    recomputed_df = facts.aggregate_monthly_product_sales(warehouse[FACT_TABLE])
    assert values(summary_df.drop("batch_id")) == values(recomputed_df)
    assert values(summary_df, "total_sales", "batch_id") == [
        (10, None),
        (10, 2),
        (20, 2),
    ]
