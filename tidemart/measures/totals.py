"""Sums, averages and shares over the selected order lines."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tidemart.functions.labels import SEGMENT_THRESHOLDS, value_segment
from tidemart.functions.ratios import safe_divide
from tidemart.measures.selection import Selection
from tidemart.measures.star import CUSTOMER, DATE, PRODUCT, Axis
from tidemart.operators.joins import join_groups, union_all, with_group_aggregates

_DISTINCT_CUSTOMERS_SQL = "count(DISTINCT customer_id)"

# Metrics computed directly from a group's order lines. Average order value is total sales divided
# by the order count, so it needs no per-order aggregation.
LINE_METRICS = {
    "total_sales": "cast(sum(line_total) AS decimal(29,4))",
    "total_quantity": "sum(order_qty)",
    "line_count": "count(*)",
    "order_count": "count(DISTINCT sales_order_id)",
    "unique_customers": _DISTINCT_CUSTOMERS_SQL,
    "average_order_value": "try_divide(double(sum(line_total)), count(DISTINCT sales_order_id))",
    "sales_per_customer": f"try_divide(double(sum(line_total)), {_DISTINCT_CUSTOMERS_SQL})",
}


def compute_line_metrics(selection: Selection, *metrics: str) -> DataFrame:
    """Compute the named `LINE_METRICS` for each group that has order lines."""
    only_sums = set(metrics) <= {"total_sales", "total_quantity"}
    return _aggregate_by_group(
        selection.amounts() if only_sums else selection.lines(), selection, *metrics
    )


def _aggregate_by_group(
    df: DataFrame, selection: Selection, *metrics: str
) -> DataFrame:
    exprs = [f"{LINE_METRICS[name]} AS {name}" for name in metrics]
    if CUSTOMER.key in selection.by:
        # Each group has one customer, and a second distinct count would triple the shuffled rows.
        exprs = [
            sql.replace(_DISTINCT_CUSTOMERS_SQL, "least(count(customer_id), 1)")
            for sql in exprs
        ]
    return df.groupBy(*selection.by).agg(*map(expr, exprs))


def with_subtotals(selection: Selection) -> DataFrame:
    """Roll up sales and quantity per group, with subtotals per prefix of `by` and a grand total.

    `group_level` is the number of columns a row is grouped by, which distinguishes a subtotal from
    a null group value. The rollup runs on the group totals, so each line is aggregated only once.
    """
    group_level_sql = " + ".join(f"(1 - grouping({name}))" for name in selection.by)
    return (
        compute_line_metrics(selection, "total_sales", "total_quantity")
        .rollup(*selection.by)
        .agg(
            expr(f"{group_level_sql} AS group_level"),
            expr("sum(total_sales) AS total_sales"),
            expr("sum(total_quantity) AS total_quantity"),
        )
    )


def compute_member_sales(selection: Selection, axis: Axis) -> DataFrame:
    """Compute `total_sales` per group, including groups with no sales if `by` is within `axis`.

    Groups that span multiple dimensions are included only if they have order lines.
    """
    sales_df = selection.amounts().select(*selection.by, "line_total")
    if selection.by and set(selection.by) <= set(axis.columns):
        sales_df = union_all([sales_df, selection.members(axis).select(*selection.by)])
    return _aggregate_by_group(sales_df, selection, "total_sales")


def sales_by_category(selection: Selection) -> DataFrame:
    """Compute `total_sales` per category that has a product; null if it has no sales."""
    return compute_member_sales(selection.grouped_by("category_name"), PRODUCT)


def sales_by_region(selection: Selection) -> DataFrame:
    """Compute `total_sales` per state or province that has a customer; null if it has no sales."""
    return compute_member_sales(selection.grouped_by("state_province_name"), CUSTOMER)


def customer_segment(
    selection: Selection, limits: Mapping[str, int] = SEGMENT_THRESHOLDS
) -> DataFrame:
    """Compute each group's `total_sales` and assign the corresponding value `segment`."""
    totals_df = compute_member_sales(selection, CUSTOMER)
    return totals_df.withColumn("segment", value_segment("total_sales", limits))


def whole_sales(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the `total_sales` of `parts` per group into a `whole` column."""
    return parts.groupBy(*by).agg(expr("sum(total_sales) AS whole"))


def compute_contribution(
    selection: Selection, ignored_columns: Collection[str]
) -> DataFrame:
    """Compute each group's `total_sales` and its `contribution` as a share of the parent total.

    The parent total is computed without any grouping or filters on `ignored_columns`.
    """
    parent = selection.without(ignored_columns)
    sales_df = compute_line_metrics(selection, "total_sales")

    def compute_parent_totals(df: DataFrame) -> DataFrame:
        if selection.filters.keys().isdisjoint(ignored_columns):
            return whole_sales(df, parent.by)
        return compute_line_metrics(parent, "total_sales").withColumnRenamed(
            "total_sales", "whole"
        )

    if parent.by and set(parent.by) <= set(DATE.columns):
        # Safe to broadcast: there is at most one row per calendar day.
        joined_df = join_groups(
            sales_df, broadcast(compute_parent_totals(sales_df)), parent.by
        )
    else:
        joined_df = with_group_aggregates(sales_df, compute_parent_totals, parent.by)
    return joined_df.withColumn(
        "contribution", safe_divide("total_sales", "whole")
    ).drop("whole")


def product_contribution(selection: Selection) -> DataFrame:
    """Compute the share of sales across all products. The denominator ignores product columns."""
    return compute_contribution(selection, PRODUCT.columns)


def regional_contribution(selection: Selection) -> DataFrame:
    """Compute the share of sales across all states, or within the country if also grouped by it."""
    return compute_contribution(selection, ["state_province_name"])
