"""Add measure columns to *cells*: one row per group with sales, holding the group's total.

A share, rank or running total compares a cell with its peers, which differ from it only by product
or only by customer. One shuffle colocates the peers for all measures on an axis. Peer groups too
large for one task (hot keys) fall back to each measure's distributed table implementation.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    dense_rank,
    expr,
    isnotnull,
    isnull,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from tidemart.functions.labels import SEGMENT_THRESHOLDS, value_segment
from tidemart.functions.ratios import safe_divide
from tidemart.measures.rankings import DEFAULT_TOP_N
from tidemart.measures.selection import CellSelection, Selection
from tidemart.measures.star import CUSTOMER, PRODUCT
from tidemart.operators.joins import find_hot_keys
from tidemart.sources.scratch import materialize

_SALES_OR_ZERO = "coalesce(total_sales, 0)"


def with_measures(
    cells_df: DataFrame,
    selection: Selection,
    measures: Collection[str],
    measure_args: Mapping[str, Mapping],
) -> tuple[DataFrame, dict[str, Selection]]:
    """Add the requested measures that can be derived from the cells' `total_sales`.

    Also returns the selection still to be computed for each pending measure: the full selection if
    the measure needs sales outside the cells, or just the skewed cells where it was left null.
    """
    pending = dict.fromkeys(measures, selection)
    measures_by_axis = {
        axis: [name for name in axis_measures if name in measures]
        for axis, axis_measures in _WINDOW_MEASURES.items()
        if selection.filters.keys().isdisjoint(axis.columns)
        and selection.without(axis.columns).by
    }
    df = cells_df = (
        materialize(cells_df) if any(measures_by_axis.values()) else cells_df
    )
    for axis, names in measures_by_axis.items():
        if not names:
            continue
        partition_keys = selection.without(axis.columns).by
        column_builders = {
            name: partial(
                _WINDOW_MEASURES[axis][name], selection, **measure_args.get(name, {})
            )
            for name in names
        }
        keyed_df = cells_df.withColumn("_group", struct(*partition_keys))
        hot_keys_df = broadcast(find_hot_keys(keyed_df, "_group"))
        salt = pmod(xxhash64(*selection.by), "_salts")
        joined_df = df.withColumn("_group", struct(*partition_keys)).join(
            hot_keys_df, "_group", "left"
        )
        salted_df = joined_df.withColumn("_salt", salt).drop("_group", "_salts")
        window_columns = {
            name: when(isnull("_salt"), build())
            for name, build in column_builders.items()
        }
        df = (
            salted_df.repartition(*partition_keys, "_salt")
            .withColumns(window_columns)
            .drop("_salt")
        )

        pending = {name: sel for name, sel in pending.items() if name not in names}
        if not hot_keys_df.isEmpty():
            skewed_df = keyed_df.join(hot_keys_df, "_group", "left_semi").drop("_group")
            pending |= dict.fromkeys(names, CellSelection.of(selection, skewed_df))

    row_measures = _build_row_measures(
        selection, **measure_args.get("customer_segment", {})
    )
    df = df.withColumns(
        {name: row_measures[name] for name in measures if name in row_measures}
    )
    return df, {name: sel for name, sel in pending.items() if name not in row_measures}


def _build_row_measures(
    selection: Selection, limits: Mapping[str, int] = SEGMENT_THRESHOLDS
) -> dict[str, Column]:
    """Build expressions for the measures that depend only on the current row."""
    row_measures = dict.fromkeys(
        ["sales_by_category", "sales_by_region"], col("total_sales")
    )
    row_measures["customer_segment"] = value_segment("total_sales", limits)
    if CUSTOMER.key in selection.by:
        # A customer belongs to one state, so the total across states equals the cell's total.
        row_measures["regional_contribution"] = safe_divide(
            "total_sales", "total_sales"
        )
    return row_measures


def _build_peer_window(
    selection: Selection, excluded_columns: Collection[str]
) -> WindowSpec:
    return Window.partitionBy(*selection.without(excluded_columns).by, "_salt")


def _product_contribution(selection: Selection) -> Column:
    group_total = F.sum("total_sales").over(
        _build_peer_window(selection, PRODUCT.columns)
    )
    return try_divide(col("total_sales").cast("double"), group_total.cast("double"))


def _top_rank(selection: Selection, count: int = DEFAULT_TOP_N) -> Column:
    rank = F.rank().over(
        _build_peer_window(selection, ["product_name"]).orderBy(
            expr(_SALES_OR_ZERO).desc()
        )
    )
    return when(rank <= count, rank.cast("long"))


def _running_total(selection: Selection) -> Column:
    total = F.sum("total_sales").over(
        _build_peer_window(selection, PRODUCT.columns).orderBy("product_name")
    )
    # With other product grouping keys, the total is looked up by name, so null names get no total.
    by_name_only = set(selection.by).intersection(PRODUCT.columns) == {"product_name"}
    return total if by_name_only else when(isnotnull("product_name"), total)


def _customer_rank(selection: Selection) -> Column:
    sales = expr(_SALES_OR_ZERO)
    rank_window = _build_peer_window(selection, CUSTOMER.columns).orderBy(sales.desc())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    all_customers_df = selection.without(CUSTOMER.columns).members(CUSTOMER)
    has_inactive = (
        F.count("*").over(full_window)
        < all_customers_df.selectExpr("count(*)").scalar()
    )
    # Customers without order lines have no cell, but their zero sales still occupy a rank.
    ranks_below_inactive = (
        (sales < 0) & has_inactive & ~bool_or(sales == 0).over(full_window)
    )
    return dense_rank().over(rank_window) + ranks_below_inactive.cast("long")


_WINDOW_MEASURES = {
    PRODUCT: {
        "product_contribution": _product_contribution,
        "running_total_product": _running_total,
        "top_products": _top_rank,
    },
    CUSTOMER: {"customer_rank": _customer_rank},
}
