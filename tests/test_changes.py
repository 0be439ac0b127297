from datetime import date
from decimal import Decimal
from hashlib import sha256

from tests.support.compare import values
from tests.support.rows import NOW, make_change, customer, detail, lsn, product
from tidemart.model.batch import Batch
from tidemart.model.feeds import CUSTOMER_FEED, DETAIL_FEED, HEADER_FEED, PRODUCT_FEED
from tidemart.operators import changes
from tidemart.plans import staging

BATCH = Batch(1, NOW)


def test_extract_range_excludes_lower_bound_and_before_images(given):
    rows = [make_change(2, n, detail(n)) for n in (5, 6, 7, 8)] + [
        make_change(3, 7, detail(70))
    ]
    cdc_df = given(order_detail_cdc=rows)[DETAIL_FEED.name]
    assert values(changes.extract_range(cdc_df, lsn(5), lsn(7)), DETAIL_FEED.key) == [
        6,
        7,
    ]
    assert values(changes.extract_range(cdc_df, None, lsn(7)), DETAIL_FEED.key) == [
        5,
        6,
        7,
    ]


def test_lsns_compare_as_unsigned_bytes(given):
    inputs = given(
        product_cdc=[make_change(2, 2**78, product(1))],
        customer_cdc=[make_change(3, 2**79, customer(1))],
    )
    assert changes.get_max_lsn(inputs.changes().values()) == lsn(2**79)
    assert changes.get_max_lsn([inputs[DETAIL_FEED.name]]) is None


def test_stage_adds_operation_type_and_row_hash(given):
    rows = [
        make_change(3, 1, product(1, color="")),
        make_change(9, 2, product(2, product_name=None)),
    ]
    staged_df = changes.stage(
        given(product_cdc=rows)[PRODUCT_FEED.name], PRODUCT_FEED, NOW
    )
    assert values(staged_df, "operation_type", "row_hash") == [
        ("UNKNOWN", sha256(b"10.0000|6.0000").hexdigest()),
        ("UPDATE_BEFORE", sha256(b"product 1|10.0000|6.0000|").hexdigest()),
    ]


def test_computes_net_operation_per_key(given):
    ops_by_key = {1: [2, 4, 4], 2: [2, 1], 3: [1, 2], 4: [4, 3]}
    rows = [
        make_change(op, n, detail(key))
        for key in ops_by_key
        for n, op in enumerate(ops_by_key[key])
    ]
    net_df = changes.compute_net_changes(
        given(order_detail_cdc=rows * 2)[DETAIL_FEED.name], DETAIL_FEED
    )
    assert values(net_df, DETAIL_FEED.key, "net_op", "last_op", "change_count") == [
        (1, 2, 4, 3),
        (2, 1, 1, 2),
        (3, 4, 2, 2),
        (4, 4, 4, 1),
    ]


def test_staging_overwrites_table_and_returns_counts(given, warehouse):
    def stage(*operations):
        inputs = given(
            product_cdc=[make_change(op, op, product(op)) for op in operations]
        )
        changes_by_feed = inputs.changes([PRODUCT_FEED])
        counts = staging.stage_changes(
            warehouse, changes_by_feed, BATCH, staging.NEW_VALUE_OPERATIONS
        )
        return counts[PRODUCT_FEED], values(
            warehouse.staging(PRODUCT_FEED).read(), "product_id"
        )

    assert stage(1, 2, 3) == ((3, 1), [2])
    assert stage(4) == ((1, 1), [4])
    assert stage() == ((0, 0), [])


def test_every_row_is_either_staged_or_quarantined(given, warehouse):
    rows = [
        make_change(2, 1, customer(1, account_number="\U0001f6b2" * 10)),
        make_change(1, 2, customer(2, account_number=None)),
        make_change(4, 3, customer(3, account_number=None, customer_type="I ")),
        make_change(4, 4, customer(4, account_number="0123456789A")),
        make_change(7, 5, customer(5)),
    ]
    cdc_df = given(customer_cdc=rows + rows[-1:])[CUSTOMER_FEED.name]
    staging_table = warehouse.staging(CUSTOMER_FEED)
    quarantine_table = staging.get_validation_quarantine(warehouse, CUSTOMER_FEED)

    staging.stage_validated(warehouse, CUSTOMER_FEED, cdc_df, BATCH)
    assert values(staging_table.read(), "customer_id") == [1, 2]
    assert values(quarantine_table.read(), "customer_id", "faults.fault") == [
        (3, ["missing", "too_long"]),
        (4, ["too_long"]),
        (5, ["unknown_op"]),
        (5, ["unknown_op"]),
    ]

    staging.stage_validated(warehouse, CUSTOMER_FEED, cdc_df, BATCH, cut_text=True)
    assert values(staging_table.read(), "customer_id", "account_number")[-1] == (
        4,
        "0123456789",
    )
    assert values(quarantine_table.read(), "customer_id") == [3, 5, 5]


def test_text_extract_maps_columns_by_name_and_quarantines_malformed_rows(
    warehouse, tmp_path
):
    # The errors in this extract are synthetic.
    extract_path = tmp_path / "headers.csv"
    extract_path.write_text(
        "sub_total,free text,sales_order_id,order_date,start_lsn,order_status\n"
        '1.5,"a, ""b""",1,2024-02-29,0000000000000000000A,\n'
        "n/a,,2,2024,0A,99999\n"
        "7,,3\n"
    )
    staging.stage_text_extract(
        warehouse, HEADER_FEED, str(extract_path), BATCH, {"freight": 0}
    )

    staged_df = warehouse.staging(HEADER_FEED).read()
    columns = (
        "sub_total",
        "order_date",
        "start_lsn",
        "order_status",
        "freight",
        "tax_amt",
    )
    assert values(staged_df, *columns) == [
        (Decimal("1.5"), date(2024, 2, 29), lsn(10), None, 0, None)
    ]
    quarantined_df = staging.get_conversion_quarantine(warehouse, HEADER_FEED).read()
    invalid_row, incomplete_row = values(
        quarantined_df, "sales_order_id", "bad_columns", "original_text"
    )
    assert invalid_row[1] == "order_date,order_status,start_lsn,sub_total"
    assert '"sub_total":"n/a"' in invalid_row[2]
    assert incomplete_row == (3, None, "7,,3")
