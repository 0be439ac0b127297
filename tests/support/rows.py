"""Factories that build input rows as dictionaries, with defaults that tests can override."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidemart.functions.times import END_OF_TIME
from tidemart.model import schemas
from tidemart.sources.inputs import INPUT_SCHEMAS

NOW = datetime(2024, 12, 3)
TODAY = date(2024, 12, 2)
LONG_AGO = datetime(2020, 1, 1)


def lsn(position):
    return position.to_bytes(10)


def product(product_id, **overrides):
    return {
        "product_id": product_id,
        "product_name": f"product {product_id}",
        "product_number": f"P-{product_id}",
        "standard_cost": 6,
        "list_price": 10,
        "sell_start_date": date(2020, 1, 1),
    } | overrides


def customer(customer_id, **overrides):
    return {
        "customer_id": customer_id,
        "account_number": "A-1",
        "customer_type": "I",
    } | overrides


def header(order_id, order_date=TODAY, **overrides):
    dates = {"order_date": order_date, "due_date": TODAY}
    return {"sales_order_id": order_id, "customer_id": 1} | dates | overrides


def detail(line_id, order_id=1, **overrides):
    return {
        "sales_order_detail_id": line_id,
        "sales_order_id": order_id,
        "product_id": 1,
        "order_qty": 1,
        "unit_price": 10,
        "unit_price_discount": 0,
        "line_total": 10,
    } | overrides


def make_change(operation, position, row, ingest_date=TODAY, seqval=1):
    log_position = {"start_lsn": lsn(position), "seqval": seqval}
    return row | log_position | {"cdc_op": operation, "ingest_date": ingest_date}


def make_version(
    row, valid_from=LONG_AGO, valid_to=END_OF_TIME, position=1, **overrides
):
    validity = {"valid_from": valid_from, "valid_to": valid_to}
    load_metadata = {"load_lsn": lsn(position), "load_ts": valid_from}
    return (
        row
        | validity
        | load_metadata
        | {"is_current": valid_to == END_OF_TIME}
        | overrides
    )


def line(line_id, order_date=TODAY, line_total=10, **overrides):
    load_metadata = {"load_lsn": lsn(1), "load_ts": LONG_AGO}
    detail_row = detail(line_id, line_id, line_total=line_total)
    return header(line_id, order_date) | detail_row | load_metadata | overrides


def make_address(customer_id, address_id, state=None, country=None, **overrides):
    return {
        "customer_id": customer_id,
        "address_id": address_id,
        "address_type_id": 2,
        "state_province_name": state,
        "country_region_name": country,
    } | overrides


def make_subcategory(subcategory_id, category_name):
    return {
        "product_subcategory_id": subcategory_id,
        "subcategory_name": f"subcategory {subcategory_id % 3}",
        "product_category_id": subcategory_id,
        "category_name": category_name,
    }


def make_territory(territory_id, name):
    attributes = {
        "territory_name": name,
        "country_region_code": "XX",
        "group_name": "World",
    }
    return {"territory_id": territory_id} | attributes


def run(run_id, run_status="Succeeded", **overrides):
    row = {
        "run_id": run_id,
        "process_name": "load",
        "run_status": run_status,
        "last_updated": NOW,
    }
    return row | overrides


def to_arrow_table(rows, schema):
    """Build an Arrow table with `schema`. Missing columns are null; money may be numeric or str."""

    def convert_value(row, field):
        value = row.get(field.name)
        is_money = field.dataType == schemas.MONEY and value is not None
        return Decimal(str(value)) if is_money else value

    records = [
        {field.name: convert_value(row, field) for field in schema} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    assert tables.keys() <= INPUT_SCHEMAS.keys()
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
