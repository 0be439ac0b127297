"""Tests for recovering rejected or missing records by quarantine replay and full-extract resync."""

from datetime import timedelta

import pytest

from tests.support.compare import values
from tests.support.outage import SimulatedFailure, outage_at_publishing
from tests.support.rows import (
    NOW,
    make_change,
    detail,
    header,
    lsn,
    product,
    make_version,
)
from tidemart.model.feeds import FACT_TABLE, HEADER_FEED, PRODUCTS
from tidemart.plans.late_changes import replay_quarantine
from tidemart.plans.refresh import refresh
from tidemart.plans.resync import resync
from tidemart.plans.setup import adopt_silver, seed_watermarks

LATER = NOW + timedelta(days=1)


def test_replay_loads_fixed_changes_once_and_keeps_unfixed_in_quarantine(
    given, warehouse
):
    null_name_changes = [
        make_change(2, 1, product(key, product_name=None)) for key in (1, 2, 3)
    ]
    null_customer_change = make_change(2, 1, header(1, customer_id=None))
    name_fixes = [(0, "first try"), (0, ""), (0, None), (1, "outdated")]
    fixes = [
        null_name_changes[i] | {"feed": "product_cdc", "product_name": name}
        for i, name in name_fixes
    ]
    fixes.append(null_customer_change | {"feed": HEADER_FEED.name, "customer_id": 8})
    inputs = given(
        product_cdc=[*null_name_changes, make_change(4, 2, product(2))],
        order_header_cdc=[null_customer_change],
        order_detail_cdc=[
            make_change(2, 1, detail(1)),
            make_change(4, 2, detail(1, order_qty=3)),
        ],
        quarantine_fix=[row | {"fix_id": fix_id} for fix_id, row in enumerate(fixes)],
    )
    seed_watermarks(warehouse, NOW)
    refresh(warehouse, inputs, NOW, ["bronze", "silver"])
    with pytest.raises(SimulatedFailure), outage_at_publishing(FACT_TABLE):
        replay_quarantine(warehouse, inputs["quarantine_fix"], LATER)
    assert warehouse[FACT_TABLE].isEmpty()

    replay_quarantine(warehouse, inputs["quarantine_fix"], LATER)
    assert values(warehouse[PRODUCTS.table], "product_name") == ["", "product 2"]
    assert values(warehouse[FACT_TABLE], "customer_id", "order_qty") == [(8, 3)]
    quarantined_df = warehouse.quarantine(PRODUCTS.feed).read()
    assert values(quarantined_df, "product_id", "faults.column_name") == [
        (3, ["product_name"])
    ]
    assert warehouse.quarantine(HEADER_FEED).read().isEmpty()


def test_dimension_resync_is_idempotent(given, warehouse):
    existing_rows = [
        *(make_version(product(key)) for key in range(4)),
        make_version(product(4), valid_to=NOW),
    ]
    source_rows = [
        product(0, color=""),
        product(1, list_price=11),
        product(2, list_price=None),
    ]
    inputs = given(silver_product=existing_rows, product_cdc=[*source_rows, product(4)])
    adopt_silver(warehouse, inputs, [PRODUCTS.table])

    diff_df = resync(warehouse, {PRODUCTS: inputs["product_cdc"]}, lsn(9), LATER)[
        PRODUCTS
    ]
    expected_actions = ["unchanged", "changed", "rejected", "deleted", "inserted"]
    assert values(diff_df, "product_id", "action") == list(enumerate(expected_actions))
    resync(warehouse, {PRODUCTS: inputs["product_cdc"]}, lsn(9), LATER)
    assert values(warehouse[PRODUCTS.table].filter("is_current"), "product_id") == [
        0,
        1,
        2,
        4,
    ]
    assert values(warehouse.quarantine(PRODUCTS.feed).read(), "product_id") == [2]
    loads_df = warehouse.audit.entries.read().filter("process_name = 'silver.load'")
    assert values(loads_df, "rows_inserted", "rows_deleted", "rows_closed") == [
        (0, 0, 0),
        (2, 1, 2),
    ]
