"""Live order tables built from CDC events that may be late, duplicated or out of order.

A mirror table keeps the latest change per key in log order, including deletes, so a late-arriving
older change has no effect. The tables are the only state: each micro-batch builds on the previous
micro-batch's snapshots, which makes retries idempotent. A micro-batch writes only the rows for the
orders and lines it affects, regardless of where they fall in the table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemart.functions.changes import has_operation
from tidemart.model import schemas
from tidemart.model.feeds import (
    DELETE,
    DETAIL_FEED,
    EFFECTIVE_OPERATIONS,
    HEADER_FEED,
    LOG_ORDER,
    Feed,
)
from tidemart.model.schemas import COUNT, DATE, ID, MONEY, TOTAL, columns
from tidemart.operators.joins import union_all
from tidemart.operators.ordering import get_last_per_key
from tidemart.plans.upsert import (
    AppendedTable,
    KeyedTable,
    UpsertResult,
    make_sum_combiner,
)
from tidemart.plans.warehouse import Warehouse
from tidemart.streaming.running import (
    upsert_micro_batch,
    multiplex_feeds,
    extract_feed_rows,
    start_foreach_batch,
)

_LINE_STATE_SCHEMA = columns(
    columns(sales_order_detail_id=ID, sales_order_id=ID, line_total=MONEY),
    schemas.LOG_POSITION,
)
_HEADER_STATE_SCHEMA = columns(schemas.LOG_POSITION, order_date=DATE, territory_id=ID)
_ORDER_STATE_SCHEMA = columns(
    sales_order_id=ID, header=_HEADER_STATE_SCHEMA, line_count=COUNT, total_sales=TOTAL
)
_DAILY_SALES_SCHEMA = columns(
    order_date=DATE,
    territory_id=ID,
    order_count=COUNT,
    line_count=COUNT,
    total_sales=TOTAL,
)


def start_mirror(
    warehouse: Warehouse, feed: Feed, changes: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Replicate the feed's source table to a mirror table, readable with `read_mirror`."""
    mirror = _get_mirror_table(warehouse, f"live_{feed.name}", feed.schema)
    effective_changes = changes.filter(has_operation(EFFECTIVE_OPERATIONS)).select(
        *feed.schema.names
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        mirror.append(mirror.table.before(micro_batch_id), batch_df, micro_batch_id)

    return start_foreach_batch(
        effective_changes, process_batch, warehouse, f"live_{feed.name}", every
    )


def read_mirror(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the latest change for each key, excluding deleted keys."""
    mirror = _get_mirror_table(warehouse, f"live_{feed.name}", feed.schema)
    return mirror.read().filter(f"cdc_op != {DELETE}")


def start_daily_sales(
    warehouse: Warehouse,
    headers: DataFrame,
    details: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain daily sales incrementally, retracting corrected, moved or cancelled amounts.

    Changes propagate through three tables: lines, orders and daily sales. Each passes on only the
    delta between the new and old values of its affected rows. Lines are aggregated per order before
    being combined with their header, so the two can arrive arbitrarily far apart and even a very
    large order is a single row.
    """
    lines_table = _get_mirror_table(warehouse, "live_line_amounts", _LINE_STATE_SCHEMA)
    orders_table = AppendedTable(
        warehouse.table("live_order_amounts", _ORDER_STATE_SCHEMA),
        HEADER_FEED.key,
        make_sum_combiner(
            [HEADER_FEED.key], "line_count", "total_sales", header="max(header)"
        ),
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        line_changes = extract_feed_rows(batch_df, DETAIL_FEED).select(
            *_LINE_STATE_SCHEMA.names
        )
        header_changes = extract_feed_rows(batch_df, HEADER_FEED).selectExpr(
            HEADER_FEED.key,
            f"struct({', '.join(_HEADER_STATE_SCHEMA.names)}) AS header",
        )
        order_deltas = _compute_order_deltas(
            upsert_micro_batch(lines_table, line_changes, micro_batch_id)
        )
        orders_result = upsert_micro_batch(
            orders_table, union_all([order_deltas, header_changes]), micro_batch_id
        )
        upsert_micro_batch(
            _get_daily_sales_table(warehouse),
            _compute_daily_deltas(orders_result),
            micro_batch_id,
        )

    stream = multiplex_feeds({HEADER_FEED: headers, DETAIL_FEED: details})
    effective_changes = stream.filter(has_operation(EFFECTIVE_OPERATIONS))
    return start_foreach_batch(
        effective_changes, process_batch, warehouse, "live_daily_sales", every
    )


def read_daily_sales(warehouse: Warehouse) -> DataFrame:
    """Return current order counts, line counts and sales totals by order date and territory."""
    return _get_daily_sales_table(warehouse).table.read()


def _get_mirror_table(
    warehouse: Warehouse, name: str, schema: StructType
) -> AppendedTable:
    key = schema.names[0]
    table = warehouse.table(name, schema)
    return AppendedTable(table, key, lambda df: get_last_per_key(df, [key], LOG_ORDER))


def _get_daily_sales_table(warehouse: Warehouse) -> KeyedTable:
    keys = ["order_date", "territory_id"]
    return KeyedTable(
        warehouse.table("live_daily_sales", _DAILY_SALES_SCHEMA),
        keys,
        bucket="coalesce(year(order_date), 0)",
        combine=make_sum_combiner(keys, "order_count", "line_count", "total_sales"),
        keep="line_count > 0",
    )


def _to_signed_rows(result: UpsertResult) -> DataFrame:
    return union_all(
        [
            result.after.selectExpr("*", "1 AS sign"),
            result.before.selectExpr("*", "-1 AS sign"),
        ]
    )


def _compute_order_deltas(lines_result: UpsertResult) -> DataFrame:
    active_lines = _to_signed_rows(lines_result).filter(
        f"cdc_op != {DELETE} AND sales_order_id IS NOT NULL"
    )
    sales_expr = "coalesce(if(sign > 0, line_total, -line_total), 0) AS total_sales"
    return active_lines.selectExpr("sales_order_id", "sign AS line_count", sales_expr)


def _compute_daily_deltas(orders_result: UpsertResult) -> DataFrame:
    return (
        _to_signed_rows(orders_result)
        .filter(f"header.cdc_op != {DELETE} AND line_count > 0")
        .selectExpr(
            "header.order_date",
            "header.territory_id",
            "sign AS order_count",
            "sign * line_count AS line_count",
            "if(sign > 0, total_sales, -total_sales) AS total_sales",
        )
    )
