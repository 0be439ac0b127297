"""Drill-through from a measure to its underlying order lines."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tidemart.measures.selection import Selection, between, one_of
from tidemart.measures.star import Star

DETAIL_COLUMNS = (
    "sales_order_detail_id",
    "sales_order_id",
    "order_date",
    "product_id",
    "product_name",
    "customer_id",
    "full_name",
    "territory_name",
    "order_qty",
    "line_total",
)


def drill_through(
    star: Star,
    date_range: tuple[date, date] | None = None,
    product_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return order lines with dimension names, filtered by inclusive date range and product.

    On the persisted star schema, the date range prunes monthly partitions, and the product filter
    skips the parts of each file that can't contain a matching product.
    """
    selection = Selection(star, DETAIL_COLUMNS)
    if date_range is not None:
        selection = selection.filtered(calendar_date=between(*date_range))
    if product_ids is not None:
        selection = selection.filtered(product_id=one_of(*product_ids))
    return selection.lines().select(*DETAIL_COLUMNS)
