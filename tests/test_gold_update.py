"""Tests for incremental updates to the gold star schema."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support.compare import values
from tests.support.outage import SimulatedFailure, outage_at_publishing
from tests.support.rows import (
    NOW,
    make_address,
    make_change,
    customer,
    detail,
    header,
    line,
    product,
    make_territory,
    make_version,
)
from tidemart.model.batch import Batch
from tidemart.model.calendar import Calendar
from tidemart.model.feeds import FEEDS, TARGET_TABLES
from tidemart.operators.facts import LINE
from tidemart.plans import gold, gold_layout
from tidemart.plans.gold_update import update_star
from tidemart.plans.maintenance import compact_star, expire_editions
from tidemart.plans.setup import adopt_silver
from tidemart.plans.silver import load_table


@pytest.fixture
def inputs(given, warehouse):
    """Build the star schema and return its input tables.

    Line 4 references a product that has not arrived yet, and line 5 predates the calendar.
    """
    tables = given(
        silver_product=[make_version(product(1)), make_version(product(2))],
        silver_customer=[make_version(customer(1))],
        silver_fact=[
            line(1, date(2022, 3, 1), territory_id=7),
            line(2, date(2023, 5, 1), product_id=2),
            line(3),
            line(4, date(2022, 3, 2), product_id=3),
            line(5, date(2020, 1, 1)),
        ],
    )
    adopt_silver(warehouse, tables)
    update_star(warehouse, tables, NOW, None)
    return tables


@pytest.fixture
def load(given, warehouse):
    def load_batch(**feeds):
        changes = given(**feeds).changes(feed for feed in FEEDS if feed.name in feeds)
        batch = Batch(warehouse.next_batch_id(), NOW)
        for table in {TARGET_TABLES[feed] for feed in changes}:
            load_table(warehouse, table, changes, batch)
        return batch.id

    return load_batch


def star_lines(warehouse):
    tables = gold.open_star(warehouse).tables
    fact_df = tables[gold.STAR_FACT].selectExpr("*", "_metadata.file_path AS file")
    joined_df = fact_df.join(tables["gold_dim_product"], ["product_key", "product_id"])
    return {row[LINE]: row for row in joined_df.collect()}


def test_update_preserves_surrogate_keys_and_unaffected_files_after_retry(
    warehouse, inputs, load
):
    before = star_lines(warehouse)
    batch_id = load(
        product_cdc=[
            make_change(4, 2, product(1, list_price=12)),
            make_change(1, 2, product(2)),
            make_change(2, 2, product(3)),
        ],
        order_header_cdc=[make_change(2, 2, header(1))],
        order_detail_cdc=[
            make_change(4, 2, detail(3, order_qty=2)),
            make_change(2, 2, detail(6)),
        ],
    )
    with pytest.raises(SimulatedFailure), outage_at_publishing(gold.STAR_FACT):
        update_star(warehouse, inputs, NOW, batch_id)
    assert star_lines(warehouse) == before

    update_star(warehouse, inputs, NOW, batch_id)
    after = star_lines(warehouse)
    assert {key: row.order_qty for key, row in after.items()} == {
        1: 1,
        3: 2,
        4: 1,
        6: 1,
    }
    assert (after[1].file, after[1].list_price) == (before[1].file, 12)
    assert after[3].fact_key == before[3].fact_key
    assert {after[4].fact_key, after[6].fact_key} == {4, 5} and after[
        4
    ].product_key == 3
    audit_df = warehouse.audit.entries.read_batch(batch_id).filter(
        "audit_status = 'SUCCESS'"
    )
    fact_audit_df = audit_df.filter(f"table_name = '{gold.STAR_FACT}'")
    assert values(fact_audit_df, "rows_inserted", "rows_updated", "rows_deleted") == [
        (2, 1, 1)
    ]

    data_paths = warehouse.folder.glob("gold/*/data/*")
    update_star(warehouse, inputs, NOW, batch_id)
    assert warehouse.folder.glob("gold/*/data/*") == data_paths
    assert star_lines(warehouse) == after

    rows = values(warehouse[gold.STAR_FACT])
    compact_star(warehouse, NOW)
    assert values(warehouse[gold.STAR_FACT]) == rows
    assert len(warehouse.table(gold.STAR_FACT).latest().folders) == 2


def test_surrogate_keys_of_deleted_rows_are_not_reused(warehouse, inputs, load):
    deletes = [make_change(1, 2, product(1)), make_change(1, 2, product(2))]
    for changes in (deletes, [make_change(2, 3, product(3))]):
        update_star(warehouse, inputs, NOW, load(product_cdc=changes))
    assert values(warehouse[gold.STAR_FACT], LINE, "fact_key", "product_key") == [
        (4, 4, 3)
    ]


def test_lookup_and_calendar_changes_propagate_to_star_schema(given, warehouse, inputs):
    before = star_lines(warehouse)
    update_star(
        warehouse, given(customer_address=[make_address(1, 1, "Lake")]), NOW, None
    )
    assert values(warehouse["gold_dim_customer"], "state_province_name") == ["Lake"]
    assert star_lines(warehouse) == before

    lookups = given(sales_territory=[make_territory(7, "North")])
    update_star(warehouse, lookups, NOW, None)
    assert star_lines(warehouse)[1].territory_id == 7
    update_star(
        replace(warehouse, calendar=Calendar.of_years(2020, 2022)), lookups, NOW, None
    )
    assert star_lines(warehouse).keys() == {1, 5}


def test_customer_delete_rewrites_only_affected_file(
    given, warehouse, load, as_if_large
):
    lines = [line(n, date(2022, 3, 1), customer_id=1 + (n == 0)) for n in range(60)]
    products = [make_version(product(1))]
    customers = [make_version(customer(1)), make_version(customer(2))]
    inputs = given(
        silver_product=products, silver_customer=customers, silver_fact=lines
    )
    adopt_silver(warehouse, inputs)
    update_star(warehouse, inputs, NOW, None)
    before = star_lines(warehouse)

    update_star(
        warehouse, inputs, NOW, load(customer_cdc=[make_change(1, 2, customer(2))])
    )
    assert expire_editions(warehouse, keep_editions=1) == []
    after = star_lines(warehouse)
    affected_keys = {
        key for key in before if key not in after or after[key].file != before[key].file
    }
    assert affected_keys == {
        key for key in before if before[key].file == before[0].file
    }
    assert after.keys() == set(range(1, 60)) and len(affected_keys) < 30


def test_unchanged_lines_in_rewritten_file_are_not_shuffled(
    given, warehouse, load, monkeypatch
):
    inputs = given(
        silver_product=[make_version(product(1)), make_version(product(2))],
        silver_customer=[make_version(customer(1)), make_version(customer(2))],
        silver_fact=[
            line(n, customer_id=1 + (n == 0), product_id=1 + (n == 1))
            for n in range(60)
        ],
    )
    adopt_silver(warehouse, inputs)
    update_star(warehouse, inputs, NOW, None)
    batch_id = load(
        customer_cdc=[make_change(1, 2, customer(2))],
        product_cdc=[make_change(1, 2, product(2))],
        order_detail_cdc=[make_change(4, 2, detail(n, order_qty=2)) for n in (1, 2)],
    )
    shuffled_keys = []
    original_shuffle = gold_layout.gathered

    def record_shuffle(df, *columns):
        shuffled_keys.extend(values(df, LINE))
        return original_shuffle(df, *columns)

    monkeypatch.setattr(gold_layout, "gathered", record_shuffle)
    update_star(warehouse, inputs, NOW, batch_id)
    assert shuffled_keys == [2]
    fact_rows = sorted(values(warehouse[gold.STAR_FACT], LINE, "order_qty"))
    assert fact_rows == [(2, 2), *((n, 1) for n in range(3, 60))]
