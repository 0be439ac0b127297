"""End-to-end pipeline tests covering setup, failure handling, recovery and the CLI."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import values
from tests.support.outage import SimulatedCrash, SimulatedFailure, outage_at_publishing
from tests.support.rows import (
    NOW,
    make_change,
    customer,
    detail,
    header,
    line,
    lsn,
    product,
    make_version,
)
from tidemart.cli import main
from tidemart.model.batch import Batch
from tidemart.model.feeds import (
    DETAIL_FEED,
    DIMENSIONS,
    FACT_TABLE,
    FEEDS,
    PRODUCTS,
    SILVER_TABLES,
)
from tidemart.plans import gold
from tidemart.plans.catch_up import catch_up
from tidemart.plans.maintenance import find_unreferenced_folders
from tidemart.plans.refresh import refresh
from tidemart.plans.setup import adopt_silver, seed_watermarks, set_up
from tidemart.plans.silver import load_table
from tidemart.plans.table_loads import DimensionLoad
from tidemart.plans.warehouse import TABLE_SCHEMAS, Warehouse

SINGLE_SALE_TABLES = {
    "product_cdc": [make_change(2, 1, product(1, color="Red"))],
    "customer_cdc": [make_change(2, 1, customer(1))],
    "order_header_cdc": [make_change(2, 2, header(1))],
    "order_detail_cdc": [make_change(2, 2, detail(1))],
}


def test_setup_creates_all_tables_and_preserves_existing_rows(given, warehouse):
    set_up(warehouse, NOW)
    assert all(warehouse.table(name).latest().number == 1 for name in TABLE_SCHEMAS)
    assert values(warehouse["control_watermarks"], "last_lsn") == [None] * 4
    assert warehouse["gold_dim_date"].count() == 1461
    assert (
        warehouse.audit.entries.read().isEmpty()
        and warehouse.audit.errors.read().isEmpty()
    )

    load_table(
        warehouse, PRODUCTS.table, given(**SINGLE_SALE_TABLES).changes(), Batch(1, NOW)
    )
    set_up(warehouse, NOW)
    assert values(warehouse[PRODUCTS.table], "product_id") == [1]


def test_failed_refresh_is_logged_and_resumed_by_next_run(given, warehouse):
    inputs = given(**SINGLE_SALE_TABLES)
    seed_watermarks(warehouse, NOW)
    with pytest.raises(SimulatedFailure), outage_at_publishing(FACT_TABLE):
        refresh(warehouse, inputs, NOW)

    errors_df = warehouse.audit.errors.read()
    logged_errors = values(
        errors_df, "batch_id", "process_name", "table_name", "error_message"
    )
    assert logged_errors == [(1, "silver.load", FACT_TABLE, "made-up outage")]
    layer_audit_df = warehouse.audit.entries.read().filter("table_name IS NULL")
    statuses = dict(values(layer_audit_df, "process_name", "audit_status"))
    assert statuses == {"bronze": "SUCCESS", "silver": "FAILED", "refresh": "FAILED"}
    assert warehouse[FACT_TABLE].isEmpty() and warehouse[gold.STAR_FACT].isEmpty()
    assert not warehouse.staging(DETAIL_FEED).read().isEmpty()

    refresh(warehouse, inputs, NOW + timedelta(days=2))
    assert values(warehouse[gold.STAR_FACT], "line_total") == [10]
    assert all(warehouse.staging(feed).read().isEmpty() for feed in FEEDS)
    succeeded_df = warehouse.audit.entries.read().filter("audit_status = 'SUCCESS'")
    loads_df = succeeded_df.filter("process_name = 'silver.load'")
    assert values(loads_df, "batch_id", "table_name", "rows_inserted") == [
        (1, "silver_customer", 1),
        (1, "silver_product", 1),
        (2, "silver_customer", 0),
        (2, "silver_fact", 1),
        (2, "silver_product", 0),
    ]
    (duration,) = values(
        succeeded_df.filter("process_name = 'refresh'"), "duration_seconds"
    )
    assert duration > 0


def test_layers_can_be_refreshed_independently(given, warehouse):
    seed_watermarks(warehouse, NOW)
    price_changes = [
        make_change(2, 1, product(1)),
        make_change(4, 2, product(1, list_price=12)),
    ]
    refresh(warehouse, given(product_cdc=price_changes[:1]), NOW, ["bronze"])
    refresh(warehouse, given(product_cdc=price_changes), NOW, ["bronze"])
    assert warehouse[PRODUCTS.table].isEmpty()
    refresh(warehouse, given(), NOW, ["silver"])
    assert values(warehouse[PRODUCTS.table], "list_price", "batch_id") == [(12, 3)]
    assert warehouse["gold_dim_product"].isEmpty()
    with pytest.raises(ValueError, match="loaded at 2024-12-03"):
        refresh(warehouse, given(), NOW - timedelta(days=1), ["bronze"])
    with pytest.raises(ValueError, match="platinum"):
        refresh(warehouse, given(), NOW, ["platinum"])


def test_missing_audit_row_is_backfilled_once_after_crash(given, warehouse):
    load_args = (
        warehouse,
        PRODUCTS.table,
        given(**SINGLE_SALE_TABLES).changes(),
        Batch(1, NOW),
    )
    with pytest.raises(SimulatedCrash), outage_at_publishing(
        PRODUCTS.table, kill_after=True
    ):
        load_table(*load_args)
    assert warehouse.audit.entries.read().isEmpty()
    assert warehouse.next_batch_id() == 2
    for _ in range(2):
        load_table(*load_args)
    audit_rows = values(warehouse.audit.entries.read(), "audit_status", "rows_inserted")
    assert audit_rows == [("SUCCESS", 1)]


def test_load_does_not_overwrite_concurrent_commit(given, warehouse, monkeypatch):
    original_write = DimensionLoad.write

    def write_after_concurrent_commit(load, changes):
        load.table.clear(batch_id=2)
        return original_write(load, changes)

    monkeypatch.setattr(DimensionLoad, "write", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job published silver_product"):
        load_table(
            warehouse,
            PRODUCTS.table,
            given(**SINGLE_SALE_TABLES).changes(),
            Batch(1, NOW),
        )
    assert warehouse.table(PRODUCTS.table).latest().batch_id == 2


def test_readers_see_consistent_star_schema_after_failed_rebuild(
    spark, given, warehouse
):
    def rebuild(product_ids):
        inputs = given(
            silver_product=[make_version(product(key)) for key in product_ids],
            silver_customer=[make_version(customer(1))],
            silver_fact=[line(1, product_id=product_ids[0])],
        )
        adopt_silver(warehouse, inputs, SILVER_TABLES)
        gold.rebuild_star(warehouse, inputs, NOW, None)

    rebuild([7])
    with pytest.raises(SimulatedFailure), outage_at_publishing(gold.STAR_FACT):
        rebuild([8, 9])
    gold.register_views(warehouse)
    sales_df = spark.sql(
        "SELECT * FROM gold_fact_sales JOIN gold_dim_product USING (product_key)"
    )
    assert values(sales_df, "product_name") == ["product 7"]


def test_cli_runs_from_setup_to_report(spark, given, warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    input_args = ["--input", given(**SINGLE_SALE_TABLES).folder]
    main(["setup", *warehouse_args, "--years", "2024", "2024"])
    main(["refresh", *warehouse_args, *input_args, "--at", "2024-12-03T01:00+01:00"])
    assert values(warehouse[FACT_TABLE], "load_ts") == [NOW]

    report_path = str(tmp_path / "report")
    filters = "--equals color Red Blue --between calendar_month 9 12".split()
    filters += "--equals calendar_month 1 11 12".split()
    main(
        [
            "measure",
            "sales_ytd",
            *warehouse_args,
            "--by",
            "month_name",
            *filters,
            "--output",
            report_path,
        ]
    )
    assert values(spark.read.parquet(report_path)) == [
        ("December", 10),
        ("November", None),
    ]
    main(["query", "cdc_net_changes", *input_args])
    assert "net_op" in capsys.readouterr().out


def test_jobs_use_warehouse_config_persisted_by_setup(spark, given, warehouse):
    warehouse_args = ["--warehouse", warehouse.root]
    with pytest.raises(SystemExit, match="--years"):
        main(["setup", *warehouse_args])
    main(["setup", *warehouse_args, "--years", "2018", "2024", "--reopen-deleted"])
    main(["setup", *warehouse_args, "--correction-days", "30"])
    reopened = Warehouse.open(spark, warehouse.root)
    assert (reopened.merge_options.reopen_deleted, reopened.correction_days) == (
        True,
        30,
    )

    orders = {
        "order_header_cdc": [
            make_change(2, 2, header(y, date(y, 5, 1))) for y in (2017, 2019)
        ],
        "order_detail_cdc": [
            make_change(2, 2, detail(y, order_id=y)) for y in (2017, 2019)
        ],
    }
    main(
        [
            "refresh",
            *warehouse_args,
            "--input",
            given(**SINGLE_SALE_TABLES | orders).folder,
        ]
    )
    assert values(warehouse[gold.STAR_FACT], "order_date_key") == [20190501]
    audit_df = warehouse.audit.entries.read().filter(f"table_name = '{gold.STAR_FACT}'")
    assert values(audit_df, "rows_read", "rows_inserted", "rows_rejected") == [
        (2, 1, 1)
    ]


def test_catch_up_skips_incomplete_day_and_reports_late_arriving_rows(given, warehouse):
    first_day = date(2024, 12, 1)
    second_day = date(2024, 12, 2)
    noon = datetime(2024, 12, 2, 12)
    days = [first_day, second_day, second_day, first_day]
    rows = [make_change(2, key, product(key), day) for key, day in enumerate(days)]

    def run_catch_up(delivered_count, now):
        changes = given(product_cdc=rows[:delivered_count]).changes([PRODUCTS.feed])
        late_counts = catch_up(warehouse, PRODUCTS.table, changes, now)
        return values(warehouse[PRODUCTS.table], "product_id"), late_counts

    assert run_catch_up(2, noon) == ([0], {})
    refresh(warehouse, given(), noon, ["silver"])
    assert run_catch_up(3, NOW) == ([0, 1, 2], {})
    assert run_catch_up(4, NOW) == ([0, 1, 2], {first_day: 1})
    audit_df = warehouse.audit.entries.read().filter(
        "process_name = 'silver.late_rows'"
    )
    assert values(audit_df, "rows_rejected") == [1]


def test_feed_can_be_added_through_config_only(given, warehouse, tmp_path):
    config = {
        "name": "parcel",
        "key": "parcel_id",
        "types": {"weight": "decimal(6,1)", "parcel_id": "bigint"},
        "source_names": {"parcel_id": "Parcel ID", "start_lsn": "__$lsn"},
    }
    (tmp_path / "parcel.json").write_text(json.dumps(config))
    set_up(warehouse, NOW)
    inputs = given(**SINGLE_SALE_TABLES)
    for row_count in (1, 2):
        main(["add-feed", str(tmp_path / "parcel.json"), "--warehouse", warehouse.root])
        rows = [
            {"Parcel ID": n, "__$lsn": lsn(5 + n), "cdc_op": 2}
            for n in range(row_count)
        ]
        types = {"Parcel ID": pa.int64(), "__$lsn": pa.binary(), "cdc_op": pa.int32()}
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)), inputs.location("parcel").path
        )
        refresh(warehouse, inputs, NOW, ["bronze", "silver"])
        staged_df = warehouse.staging(warehouse.feeds()[-1]).read()
        assert values(staged_df, "parcel_id", "ingest_date") == [
            (row_count - 1, NOW.date())
        ]
    assert warehouse.bronze(DETAIL_FEED).read_all().count() == 1


def test_cli_recovery_and_maintenance_commands(spark, given, warehouse, tmp_path):
    inputs = given(**SINGLE_SALE_TABLES)
    warehouse_args = ["--warehouse", warehouse.root]
    input_args = ["--input", inputs.folder]
    for dim in DIMENSIONS:
        extract_df = inputs[dim.feed.name].replace("product 1", "axle")
        extract_df.write.parquet(str(tmp_path / f"extracts/{dim.name}.parquet"))
    set_up(warehouse, NOW)
    main(["catch-up", *warehouse_args, *input_args])
    main(["replay", *warehouse_args, *input_args])
    main(
        [
            "resync",
            *warehouse_args,
            "--extracts",
            str(tmp_path / "extracts"),
            "--lsn",
            lsn(9).hex(),
        ]
    )
    main(["compact", *warehouse_args])
    main(
        [
            "refresh",
            *warehouse_args,
            *input_args,
            "--layers",
            "gold",
            "--expire-to",
            "1",
        ]
    )
    assert not find_unreferenced_folders(warehouse, keep_editions=1)

    def run_report(*args):
        main([*args, *warehouse_args, "--output", str(tmp_path / args[0])])
        return spark.read.parquet(str(tmp_path / args[0]))

    lines_df = run_report(
        "lines", "--days", "2024-12-01", "2024-12-02", "--products", "1"
    )
    assert values(lines_df, "product_name", "line_total") == [("axle", 10)]
    segments_df = run_report(
        "measure", "customer_segment", "--segment", "Some", "10", "--top", "1"
    )
    assert values(segments_df) == [("Some",)]
