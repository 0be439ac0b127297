from datetime import date, datetime

import pytest

from tests.support.compare import values
from tests.support.rows import (
    LONG_AGO,
    NOW,
    make_change,
    customer,
    line,
    product,
    make_version,
)
from tidemart.functions.times import END_OF_TIME
from tidemart.model.batch import Batch
from tidemart.model.feeds import CUSTOMERS, PRODUCTS
from tidemart.operators import point_in_time, scd2, scd2_steps
from tidemart.operators.history import find_history_errors
from tidemart.plans.catch_up import catch_up
from tidemart.plans.maintenance import (
    compact_silver,
    get_dropped_versions_table,
    repair_dimension,
)
from tidemart.plans.setup import adopt_silver
from tidemart.plans.silver import load_table

BATCH = Batch(5, NOW.replace(microsecond=123456))
DELETED_AT = datetime(2022, 1, 1)

# One product per case, as (is_current, changes). is_current is None if the product is not stored.
# Each change is a (CDC operation, column overrides) pair.
CASES = {
    "price changes twice": (True, [(4, {"list_price": 11}), (4, {"list_price": 12})]),
    "change is undone": (True, [(4, {"list_price": 11}), (4, {})]),
    "only an untracked column changes": (True, [(4, {"product_model_id": 3})]),
    "null becomes its stand-in": (
        True,
        [(4, {"color": "", "product_subcategory_id": -1})],
    ),
    "case and padding change": (True, [(4, {"product_name": "ÄXLE  "})]),
    "update, then delete": (True, [(4, {"list_price": 11}), (1, {})]),
    "delete, then the same insert": (True, [(1, {}), (2, {})]),
    "insert after an earlier delete": (False, [(2, {})]),
    "insert, then update": (None, [(2, {}), (4, {"list_price": 12})]),
    "update of an unknown key": (None, [(4, {})]),
    "insert, then delete": (None, [(2, {}), (1, {})]),
}
KEY_BY_CASE = {case: key for key, case in enumerate(CASES)}


@pytest.fixture
def inputs(given):
    existing_versions, changes = [], []
    for key, (is_current, steps) in enumerate(CASES.values()):
        row = product(key, product_name="äxle")
        if is_current is not None:
            existing_versions.append(
                make_version(row, valid_to=END_OF_TIME if is_current else DELETED_AT)
            )
        changes += [
            make_change(op, 10 + n, row | overrides)
            for n, (op, overrides) in enumerate(steps)
        ]
    return given(silver_product=existing_versions, product_cdc=changes[::-1])


def get_merge_actions(versions_df):
    actions = {}
    for key, action in values(
        versions_df.dropna(subset="merge_action"), "product_id", "merge_action"
    ):
        actions.setdefault(list(CASES)[key], []).append(action)
    return actions


def test_scd2_merge_with_default_options(inputs):
    merged_df = scd2.merge(
        inputs[PRODUCTS.table], inputs["product_cdc"], PRODUCTS, BATCH
    )
    assert get_merge_actions(merged_df) == {
        "price changes twice": ["changed", "superseded"],
        "case and padding change": ["changed", "superseded"],
        "update, then delete": ["deleted"],
        "insert, then update": ["created"],
    }
    repriced_df = merged_df.filter(f"product_id = {KEY_BY_CASE['price changes twice']}")
    assert values(
        repriced_df, "list_price", "valid_from", "valid_to", "load_ts", "batch_id"
    ) == [
        (10, LONG_AGO, BATCH.process_time, LONG_AGO, 5),
        (12, BATCH.process_time, END_OF_TIME, BATCH.process_time, 5),
    ]


def test_merge_options_reopen_deleted_keys_and_ignore_case_and_padding(inputs):
    options = scd2.MergeOptions(reopen_deleted=True, ignore_case_and_padding=True)
    merged_df = scd2.merge(
        inputs[PRODUCTS.table], inputs["product_cdc"], PRODUCTS, BATCH, options
    )
    actions = get_merge_actions(merged_df)
    assert actions["insert after an earlier delete"] == ["reopened"]
    assert "case and padding change" not in actions


def test_stepwise_merge_does_not_compute_net_changes(inputs):
    merge_args = (inputs[PRODUCTS.table], inputs["product_cdc"], PRODUCTS, BATCH)
    actions = get_merge_actions(scd2_steps.merge_stepwise(*merge_args))
    assert actions["price changes twice"] == ["changed", "changed", "superseded"]
    assert actions["update, then delete"] == ["changed", "deleted"]
    assert get_merge_actions(scd2_steps.insert_new(*merge_args)) == {
        "insert, then update": ["created"],
        "insert, then delete": ["created"],
    }


def test_load_is_audited_and_idempotent(inputs, given, warehouse):
    invalid_inputs = given(
        product_cdc=[make_change(4, 99, product(0, list_price=None))] * 2
    )
    changes = {
        PRODUCTS.feed: inputs["product_cdc"].union(invalid_inputs["product_cdc"])
    }
    adopt_silver(warehouse, inputs, [PRODUCTS.table])
    load_table(warehouse, PRODUCTS.table, changes, BATCH)
    merged_rows = values(warehouse[PRODUCTS.table])
    load_table(warehouse, PRODUCTS.table, changes, BATCH)
    rejected_rows = values(
        warehouse.quarantine(PRODUCTS.feed).read(), "batch_id", "inline(faults)"
    )
    assert rejected_rows == [(5, "list_price", "missing", None)] * 2

    load_table(warehouse, PRODUCTS.table, changes, Batch(6, datetime(2025, 1, 1)))
    assert values(warehouse[PRODUCTS.table]) == merged_rows
    count_columns = (
        "rows_inserted",
        "rows_closed",
        "rows_deleted",
        "rows_rejected",
        "rows_total",
    )
    audit_rows = values(warehouse.audit.entries.read(), "batch_id", *count_columns)
    assert audit_rows == [(5, 3, 3, 1, 2, 11), (6, 0, 0, 0, 2, 11)]
    with pytest.raises(ValueError, match="loaded at 2025-01-01"):
        load_table(warehouse, PRODUCTS.table, changes, Batch(7, NOW))


def test_catch_up_resumes_after_last_processed_day(given, warehouse):
    days = [date(2024, 12, day) for day in (1, 2)]
    price_changes = [
        make_change(2, day.day, product(1, list_price=day.day), day) for day in days
    ]
    changes = given(product_cdc=price_changes).changes([PRODUCTS.feed])
    catch_up(warehouse, PRODUCTS.table, changes, NOW, through=days[0])
    assert values(warehouse[PRODUCTS.table], "list_price") == [1]
    for _ in range(2):
        catch_up(warehouse, PRODUCTS.table, changes, NOW)
    assert values(
        warehouse[PRODUCTS.table], "list_price", "valid_from", "valid_to"
    ) == [
        (1, datetime(2024, 12, 2), NOW),
        (2, NOW, END_OF_TIME),
    ]
    assert values(warehouse.audit.entries.read(), "batch_id") == [1, 2]


def test_closed_versions_are_not_rewritten_until_compaction(given, warehouse):
    days = [date(2024, 11, day) for day in (1, 2, 3)]
    price_changes = [
        make_change(2, day.day, product(1, list_price=day.day), day) for day in days
    ]
    changes = given(product_cdc=price_changes).changes([PRODUCTS.feed])

    def get_files_by_price():
        return dict(
            values(warehouse[PRODUCTS.table], "list_price", "_metadata.file_path")
        )

    catch_up(warehouse, PRODUCTS.table, changes, NOW, through=days[1])
    first_file = get_files_by_price()[1]
    catch_up(warehouse, PRODUCTS.table, changes, NOW)
    assert get_files_by_price()[1] == first_file != get_files_by_price()[2]
    assert values(warehouse.audit.entries.read(), "rows_total") == [1, 2, 3]

    versions = values(warehouse[PRODUCTS.table])
    compact_silver(warehouse)
    assert get_files_by_price()[1] == get_files_by_price()[2]
    assert values(warehouse[PRODUCTS.table]) == versions


def test_repair_fixes_all_errors_except_gaps_and_archives_dropped_versions(
    given, warehouse
):
    years = {year: datetime(year, 1, 1) for year in range(2020, 2025)}
    history = [
        make_version(customer(1), years[2020]),
        make_version(customer(1), years[2021], years[2024], position=1),
        make_version(customer(1), years[2021], years[2022], position=2),
        make_version(customer(1), years[2022], years[2022]),
        make_version(customer(1), years[2023], is_current=False),
    ]
    adopt_silver(warehouse, given(silver_customer=history), [CUSTOMERS.table])
    for _ in range(2):
        repair_dimension(warehouse, CUSTOMERS)
        repaired_df = warehouse[CUSTOMERS.table]
        assert values(
            repaired_df, "year(valid_from)", "year(valid_to)", "is_current", "batch_id"
        ) == [
            (2020, 2021, False, 1),
            (2021, 2022, False, None),
            (2023, 9999, True, 1),
        ]
    assert values(find_history_errors({CUSTOMERS: repaired_df}), "fault") == ["gap"]
    dropped_df = get_dropped_versions_table(warehouse, CUSTOMERS).read()
    assert values(dropped_df, "drop_reason") == ["empty", "same_start"]


def test_point_in_time_join_falls_back_to_earlier_version_after_overlap(given):
    product_versions = [
        make_version(
            product(1, standard_cost=1), datetime(2021, 6, 2), datetime(2024, 6, 2)
        ),
        make_version(
            product(1, standard_cost=2), datetime(2022, 1, 1), datetime(2023, 1, 1)
        ),
    ]
    sales = [line(year, date(year, 6, 1)) for year in range(2020, 2025)]
    inputs = given(silver_product=product_versions, silver_fact=sales)
    margins_df = point_in_time.compute_margin_at_historic_cost(
        inputs["silver_fact"], inputs["silver_product"], inputs["product_subcategory"]
    )
    cost_by_year = dict(values(margins_df, "order_year", "total_cost"))
    assert cost_by_year == {2020: None, 2021: 1, 2022: 2, 2023: 1, 2024: None}
