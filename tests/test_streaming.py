"""Tests for streaming jobs with late, split or interrupted deliveries."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.brute_force import (
    load_silver,
    midnight_after,
    drop_superseded_changes,
)
from tests.support.compare import assert_matches_sql, values
from tests.support.outage import outage_at_publishing
from tests.support.rows import (
    NOW,
    TODAY,
    make_change,
    customer,
    detail,
    header,
    product,
    read_table,
)
from tidemart.model.feeds import (
    CUSTOMER_FEED,
    DETAIL_FEED,
    FACT_TABLE,
    FEEDS,
    HEADER_FEED,
)
from tidemart.plans.maintenance import find_unreferenced_folders
from tidemart.queries.sql import expand_subqueries, load_statement
from tidemart.queries.streams import stream_warehouse_refresh
from tidemart.sources.bronze import BronzeFeed
from tidemart.sources.inputs import InputTables
from tidemart.sources.scratch import create_scratch_folder
from tidemart.streaming import orders, staging
from tidemart.streaming.refresh import start_refresh
from tidemart.streaming.silver import (
    flush_buffered_days,
    start_silver_load,
    get_late_arrivals_table,
)

YESTERDAY = date(2024, 12, 1)


@pytest.fixture
def folders(warehouse):
    return {
        feed: BronzeFeed(warehouse.folder / "deliveries" / feed.name, feed)
        for feed in FEEDS
    }


@pytest.fixture
def deliver(given, folders):
    def deliver_rows(feed, *rows):
        folders[feed].land_by_day(given(**{feed.name: rows})[feed.name])

    return deliver_rows


def test_staging_processes_each_new_file_once(warehouse, folders, deliver):
    changes = folders[DETAIL_FEED].stream()
    query = staging.start_staging(
        warehouse, DETAIL_FEED, changes, timedelta(milliseconds=100)
    )
    try:
        for line_id in (1, 2):
            deliver(DETAIL_FEED, make_change(2, line_id, detail(line_id)))
            query.processAllAvailable()
    finally:
        query.stop()
    staging.start_staging(warehouse, DETAIL_FEED, changes).awaitTermination()
    staged_df = staging.read_streamed_staging(warehouse, DETAIL_FEED)
    has_lineage = "source_file LIKE '%/2024/12/02/%' AND processing_date IS NOT NULL"
    assert values(staged_df, DETAIL_FEED.key, has_lineage) == [(1, True), (2, True)]


def test_deduplication_drops_arbitrarily_late_duplicates(
    warehouse, folders, deliver, as_if_large
):
    first = detail(1, order_qty=None)
    other = detail(1, order_qty=2)
    changes = folders[DETAIL_FEED].stream()
    for day, rows in ((date(2020, 1, 1), [first, first]), (TODAY, [first, other])):
        deliver(DETAIL_FEED, *(make_change(4, 7, row, day) for row in rows))
        staging.start_deduplication(warehouse, DETAIL_FEED, changes).awaitTermination()
        staging.compact_distinct_changes(warehouse, DETAIL_FEED)
    distinct_df = staging.get_distinct_changes_table(warehouse, DETAIL_FEED).read()
    assert values(distinct_df, "order_qty", "ingest_date") == [
        (None, date(2020, 1, 1)),
        (2, TODAY),
    ]


def test_silver_load_buffers_day_until_both_feeds_arrive(warehouse, folders, deliver):
    streams = {feed: folders[feed].stream() for feed in (HEADER_FEED, DETAIL_FEED)}

    def load_and_collect():
        start_silver_load(warehouse, FACT_TABLE, streams).awaitTermination()
        return values(warehouse[FACT_TABLE], DETAIL_FEED.key, "order_qty")

    deliver(
        DETAIL_FEED,
        make_change(2, 1, detail(1), YESTERDAY),
        make_change(4, 2, detail(1, order_qty=5), YESTERDAY),
        make_change(2, 3, detail(2), TODAY),
    )
    assert load_and_collect() == []
    deliver(HEADER_FEED, make_change(2, 1, header(1), YESTERDAY))
    assert load_and_collect() == [(1, 5)]
    flush_buffered_days(warehouse, FACT_TABLE)
    assert load_and_collect() == [(1, 5), (2, 1)]

    deliver(HEADER_FEED, make_change(2, 4, header(2), TODAY))
    with pytest.raises(
        StreamingQueryException, match="after it had completed that day"
    ):
        load_and_collect()


def test_silver_load_merges_each_day_once_on_retry_and_rejects_split_day(
    warehouse, folders, deliver
):
    def merge(**options):
        streams = {CUSTOMER_FEED: folders[CUSTOMER_FEED].stream()}
        start_silver_load(
            warehouse, "silver_customer", streams, **options
        ).awaitTermination()

    deliver(
        CUSTOMER_FEED,
        make_change(2, 1, customer(1), YESTERDAY),
        make_change(1, 2, customer(1), TODAY),
    )
    with pytest.raises(StreamingQueryException), outage_at_publishing(
        "silver_customer"
    ):
        merge()
    merge()
    validity = values(warehouse["silver_customer"], "valid_from", "valid_to")
    assert validity == [(datetime(2024, 12, 2), NOW)]
    statuses = values(warehouse.audit.entries.read(), "audit_status")
    assert statuses == ["FAILED", "SUCCESS", "SUCCESS"]

    deliver(CUSTOMER_FEED, make_change(2, 3, customer(2), TODAY))
    with pytest.raises(StreamingQueryException, match="2024-12-02"):
        merge()
    deliver(CUSTOMER_FEED, make_change(2, 4, customer(3), NOW.date()))
    merge(set_aside_late=True)
    assert values(warehouse["silver_customer"], "customer_id") == [1, 3]
    assert values(
        get_late_arrivals_table(warehouse, "silver_customer").read(), "customer_id"
    ) == [2]


def test_late_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    warehouse, folders, deliver
):
    newer = [make_change(4, 5, header(1, customer_id=9)), make_change(1, 5, header(2))]
    older = [make_change(2, 1, header(1)), make_change(2, 1, header(2))]
    changes = folders[HEADER_FEED].stream()
    for rows in (newer, older):
        deliver(HEADER_FEED, *rows)
        orders.start_mirror(warehouse, HEADER_FEED, changes).awaitTermination()
    mirror_df = orders.read_mirror(warehouse, HEADER_FEED)
    assert values(mirror_df, HEADER_FEED.key, "customer_id") == [(1, 9)]


def test_daily_sales_are_correct_after_out_of_order_deliveries_and_failure(
    spark, awkward_dir, warehouse, folders
):
    changes = InputTables(spark, awkward_dir).changes([HEADER_FEED, DETAIL_FEED])

    def run_daily_sales():
        streams = (folders[feed].stream() for feed in changes)
        orders.start_daily_sales(warehouse, *streams).awaitTermination()

    for bucket in range(3):
        for feed, df in changes.items():
            folders[feed].land_by_day(
                df.filter(f"pmod(hash(start_lsn, {feed.key}), 3) = {bucket}")
            )
        if bucket == 1:
            with pytest.raises(StreamingQueryException):
                with outage_at_publishing("live_daily_sales"):
                    run_daily_sales()
        else:
            run_daily_sales()
    assert_matches_sql(
        orders.read_daily_sales(warehouse),
        awkward_dir,
        load_statement("stream_daily_sales"),
    )


def test_streaming_refresh_resumes_batch_after_failure(
    given, warehouse, folders, deliver
):
    for feed, row in zip(
        FEEDS, (product(1), customer(1), header(1), detail(1)), strict=True
    ):
        deliver(feed, make_change(2, 1, row))

    def refresh():
        streams = {feed: folders[feed].stream() for feed in FEEDS}
        start_refresh(warehouse, streams, given()).awaitTermination()

    with pytest.raises(StreamingQueryException), outage_at_publishing(
        "silver_customer"
    ):
        refresh()
    refresh()
    assert values(warehouse["gold_fact_sales"], "line_total") == [10]
    loads_df = warehouse.audit.entries.read().filter("process_name = 'silver.load'")
    successful_loads_df = loads_df.filter("audit_status = 'SUCCESS'")
    assert values(successful_loads_df, "batch_id", "rows_inserted") == [(1, 1)] * 3


def test_streaming_refresh_ignores_stale_changes_and_cleans_up_folders(
    spark, given, warehouse, folders, deliver
):
    inserts = [
        make_change(2, 1, row)
        for row in (product(1), customer(1), header(1), detail(1))
    ]
    renamed = product(1, product_name="new")
    corrected = detail(1, order_qty=5)
    updates = [
        make_change(4, 3, row) for row in (renamed, customer(1), header(1), corrected)
    ]
    lookups = given()
    streams = {feed: folders[feed].stream() for feed in FEEDS}
    scratch = Path(
        create_scratch_folder(spark, "unused").path.removeprefix("file:")
    ).parent
    paths_before = set(scratch.glob("*"))

    late_changes = [*inserts[:3], make_change(4, 2, detail(1, order_qty=2))]
    for rows in (updates, inserts, late_changes):
        for feed, row in zip(FEEDS, rows, strict=True):
            deliver(feed, row)
        start_refresh(
            warehouse, streams, lookups, None, lambda: NOW, 1
        ).awaitTermination()
    assert values(warehouse["gold_dim_product"], "product_name") == ["new"]
    assert values(warehouse["gold_fact_sales"], "order_qty") == [5]
    assert set(scratch.glob("*")) == paths_before and not find_unreferenced_folders(
        warehouse, 1
    )


def test_each_delivery_loads_into_star_schema_as_one_batch(spark, given):
    tables = EdgeCaseTableGenerator(2).tables()
    inputs = given(**tables)
    stored = {name: read_table(inputs.folder, name) for name in tables}
    for row in (row for feed in FEEDS for row in stored[feed.name]):
        row["ingest_date"] = max(row["ingest_date"], YESTERDAY)
    for day in (YESTERDAY, TODAY):
        ingested = {
            f: [row for row in stored[f.name] if row["ingest_date"] <= day]
            for f in FEEDS
        }
        changes = {
            feed: drop_superseded_changes(rows, feed, stored)
            for feed, rows in ingested.items()
        }
        changes[DETAIL_FEED] += [
            row for row in ingested[DETAIL_FEED] if row["cdc_op"] == 2
        ]
        stored |= load_silver(stored, changes, midnight_after(day))
    expected = given(**stored)

    summary_sql = """
        SELECT order_year, category_name, country_region_name, territory_name,
               count(*) AS line_count, sum(order_qty) AS total_quantity,
               sum(line_total) AS total_sales, count(DISTINCT customer_id) AS unique_customers
        FROM {{star_lines}} GROUP BY ALL"""
    result = stream_warehouse_refresh(spark, inputs.folder)
    assert_matches_sql(result, expected.folder, expand_subqueries(summary_sql))


def test_streaming_refresh_reads_each_input_row_once(
    given, warehouse, folders, deliver
):
    for feed, row in zip(
        FEEDS, (product(1), customer(1), header(1), detail(1)), strict=True
    ):
        deliver(feed, make_change(2, 1, row))
    query = start_refresh(
        warehouse, {feed: folders[feed].stream() for feed in FEEDS}, given()
    )
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == len(
        FEEDS
    )
    assert values(warehouse["gold_fact_sales"], "line_total") == [10]
