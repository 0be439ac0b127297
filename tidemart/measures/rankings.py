"""Product and customer ranking measures that avoid sorting a whole dimension in a single task."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tidemart.functions.ratios import safe_divide
from tidemart.measures.selection import Selection
from tidemart.measures.star import CUSTOMER, PRODUCT, Axis
from tidemart.measures.totals import (
    compute_line_metrics,
    compute_member_sales,
    whole_sales,
)
from tidemart.operators.joins import union_all, with_group_aggregates
from tidemart.operators.ordering import with_dense_rank, with_running_totals
from tidemart.sources.scratch import materialize

DEFAULT_TOP_N = 10


def top_products(selection: Selection, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the best-selling product names per group, with `total_sales` and `sales_rank`.

    Ties at the cutoff are kept, and null sales are treated as 0. Only the top `count` totals are
    ranked; they are then joined back to find every name with one of those totals.
    """
    partition_keys = selection.without(["product_name"]).by
    totals_df = compute_member_sales(selection.grouped_by("product_name"), PRODUCT)
    scored_df = totals_df.selectExpr("*", "coalesce(total_sales, 0) AS score")
    rank_window = Window.partitionBy(*partition_keys).orderBy(desc("score"))

    def rank_top_scores(df: DataFrame) -> DataFrame:
        if partition_keys:
            # Spark also applies this limit to each partition before the shuffle.
            numbered_df = df.withColumn("place", row_number().over(rank_window))
            top_df = numbered_df.filter(f"place <= {count}")
        else:
            top_df = df.orderBy(desc("score")).limit(count)
        rank = F.rank().over(rank_window).cast("long").alias("sales_rank")
        return top_df.select(*partition_keys, "score", rank).distinct()

    return with_group_aggregates(
        scored_df, rank_top_scores, [*partition_keys, "score"], "inner"
    ).drop("score")


def running_total_product(selection: Selection) -> DataFrame:
    """Compute the `running_total` of sales in product name order, including the current name.

    Product filters determine which rows are returned, but don't affect `running_total` or the
    name's own `total_sales`.
    """
    all_products = selection.without(PRODUCT.columns)
    totals_df = compute_member_sales(all_products.grouped_by("product_name"), PRODUCT)
    cumulative_df = with_running_totals(
        totals_df,
        ["product_name"],
        {"running_total": "total_sales"},
        within=all_products.by,
    )
    return _join_selected_members(cumulative_df, selection, PRODUCT, "product_name")


def customer_rank(selection: Selection) -> DataFrame:
    """Compute each customer's `total_sales` and dense `sales_rank`, highest sales first.

    Null sales are treated as 0. Customer filters determine which rows are returned; the rank is
    always computed over all customers.
    """
    all_customers = selection.without(CUSTOMER.columns)
    totals_df = compute_member_sales(all_customers.grouped_by(CUSTOMER.key), CUSTOMER)
    if all_customers.by:
        # Customers without order lines in a group are omitted, but their zero sales occupy a rank.
        totals_df = materialize(totals_df)
        customer_count = all_customers.members(CUSTOMER).selectExpr("count(*)").scalar()
        groups_with_inactive_df = (
            totals_df.groupBy(*all_customers.by)
            .count()
            .filter(col("count") < customer_count)
        )
        totals_df = union_all([totals_df, groups_with_inactive_df.drop("count")])
    negated_sales = expr("-coalesce(total_sales, 0)")
    ranked_df = with_dense_rank(
        totals_df, "sales_rank", negated_sales, within=all_customers.by
    )
    customers_df = ranked_df.dropna(subset=CUSTOMER.key)
    return _join_selected_members(customers_df, selection, CUSTOMER, CUSTOMER.key)


def product_pareto(selection: Selection) -> DataFrame:
    """Rank each group's products by descending sales, adding cumulative sales and share."""
    partition_keys = selection.without([PRODUCT.key]).by
    totals_df = materialize(
        compute_line_metrics(selection.grouped_by(PRODUCT.key), "total_sales")
    )
    cumulative_df = with_running_totals(
        with_group_aggregates(
            totals_df, partial(whole_sales, by=partition_keys), partition_keys
        ),
        [desc("total_sales"), PRODUCT.key],
        {"sales_position": "1", "cumulative_sales": "total_sales"},
        partition_keys,
    )
    return cumulative_df.withColumn(
        "cumulative_share", safe_divide("cumulative_sales", "whole")
    ).drop("whole")


def _join_selected_members(
    df: DataFrame, selection: Selection, axis: Axis, join_key: str
) -> DataFrame:
    """Reapply an axis's grouping keys and filters to a result computed without them."""
    if selection.filters.keys().isdisjoint(axis.columns) and set(selection.by) <= set(
        df.columns
    ):
        return df
    grouped_selection = selection.grouped_by(join_key)
    axis_columns = [name for name in grouped_selection.by if name in axis.columns]
    return df.join(
        grouped_selection.members(axis).select(*axis_columns).distinct(), join_key
    )
