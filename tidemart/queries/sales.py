"""Sales reports over order lines whose order date, product and customer are in the star schema."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemart.measures import (
    MEASURES,
    Filter,
    Selection,
    at_least,
    between,
    customers,
    evaluate,
    one_of,
    periods,
    rankings,
    totals,
)
from tidemart.measures.periods import compute_period_metrics
from tidemart.queries.common import NOW, format_output, read_silver_star

DASHBOARD_FILTERS = {
    "month_start": between(date(2024, 4, 1), date(2024, 9, 1)),
    "customer_type": one_of("Individual"),
    "list_price": at_least(20),
}
DASHBOARD_MEASURES = (
    "total_sales",
    "total_quantity",
    "unique_customers",
    "average_order_value",
    "sales_ytd",
    "yoy_growth",
    "product_contribution",
    "report_title",
)

AD_HOC_GROUPS = ("calendar_year", "quarter_name", "country_region_name")
AD_HOC_FILTERS = {"calendar_year": one_of(NOW.year)}

_ORDER_YEAR_EXPR = "calendar_year AS order_year"


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures by month and category with a shared set of filters."""
    selection = _group_sales_by(
        spark, data_dir, "month_start", "category_name"
    ).filtered(**DASHBOARD_FILTERS)
    return format_output(evaluate(selection, DASHBOARD_MEASURES, sold_only=True))


def ad_hoc_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = AD_HOC_GROUPS,
    filters: Mapping[str, Filter] = AD_HOC_FILTERS,
) -> DataFrame:
    """Compute the requested sales measures for groups with order lines matching `filters`.

    By default, return all 22 measures for the current year by quarter and country. Measures at
    category, state, product name or customer grain add their own grouping columns.
    """
    selection = Selection(read_silver_star(spark, data_dir), by, filters)
    return format_output(evaluate(selection, measures, sold_only=True))


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and quantity by year, category and subcategory, with subtotals and grand total."""
    category_cols = ("category_name", "subcategory_name")
    df = totals.with_subtotals(
        _group_sales_by(spark, data_dir, "calendar_year", *category_cols)
    )
    return format_output(
        df,
        "group_level",
        _ORDER_YEAR_EXPR,
        *category_cols,
        "total_sales",
        "total_quantity",
    )


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and average order value by year and category."""
    metrics = ("order_count", "average_order_value")
    df = totals.compute_line_metrics(
        _group_sales_by(spark, data_dir, "calendar_year", "category_name"), *metrics
    )
    return format_output(df, _ORDER_YEAR_EXPR, "category_name", *metrics)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales by product category, including categories with no sales."""
    return totals.sales_by_category(_group_sales_by(spark, data_dir))


def product_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of annual sales."""
    product_cols = ("product_id", "product_name")
    df = totals.product_contribution(
        _group_sales_by(spark, data_dir, "calendar_year", *product_cols)
    )
    return format_output(
        df, _ORDER_YEAR_EXPR, *product_cols, "total_sales", "contribution"
    )


def sales_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, exact distinct customers and sales per customer by month and territory."""
    selection = _group_sales_by(spark, data_dir, "month_start", "territory_name")
    return totals.compute_line_metrics(
        selection, "total_sales", "unique_customers", "sales_per_customer"
    )


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales and value segment of each current customer."""
    return totals.customer_segment(_group_sales_by(spark, data_dir, "customer_id"))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales by customer state or province, including those with no sales."""
    return totals.sales_by_region(_group_sales_by(spark, data_dir))


def regional_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's share of its country's sales."""
    selection = _group_sales_by(
        spark, data_dir, "country_region_name", "state_province_name"
    )
    return totals.regional_contribution(selection)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 product names by sales, including ties."""
    return rankings.top_products(_group_sales_by(spark, data_dir))


def running_total_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of sales, ordered by product name."""
    return format_output(
        rankings.running_total_product(_group_sales_by(spark, data_dir))
    )


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current customer's dense rank by sales."""
    return rankings.customer_rank(_group_sales_by(spark, data_dir))


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by descending sales and compute their cumulative share of total sales."""
    return format_output(rankings.product_pareto(_group_sales_by(spark, data_dir)))


def sales_mtd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date sales for every day and category."""
    group_cols = ("calendar_date", "category_name")
    df = compute_period_metrics(
        _group_sales_by(spark, data_dir, *group_cols), "total_sales", "sales_mtd"
    )
    return format_output(df, *group_cols, "total_sales AS day_sales", "sales_mtd")


def sales_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly and year-to-date sales from its first sale of each year."""
    group_cols = ("product_id", "month_start")
    df = compute_period_metrics(
        _group_sales_by(spark, data_dir, *group_cols), "total_sales", "sales_ytd"
    )
    ytd_df = df.filter("sales_ytd IS NOT NULL")
    return format_output(ytd_df, *group_cols, "total_sales AS month_sales", "sales_ytd")


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month sales growth by territory."""
    selection = _group_sales_by(spark, data_dir, "month_start", "territory_name")
    df = compute_period_metrics(
        selection, "total_sales", "sales_previous_month", "mom_growth"
    )
    return format_output(
        df.withColumnRenamed("sales_previous_month", "previous_month_sales")
    )


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year sales growth by category, with a display colour."""
    selection = _group_sales_by(spark, data_dir, "calendar_year", "category_name")
    df = compute_period_metrics(
        selection, "total_sales", "sales_previous_year", "yoy_growth", "growth_color"
    )
    aliases = {
        "calendar_year": "order_year",
        "sales_previous_year": "previous_year_sales",
    }
    return format_output(df.withColumnsRenamed(aliases))


def daily_prior_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's sales with the full previous month and the same date a year earlier."""
    aliases = {
        "total_sales": "day_sales",
        "sales_previous_month": "previous_month_sales",
        "sales_previous_year": "previous_year_sales",
    }
    df = compute_period_metrics(
        _group_sales_by(spark, data_dir, "calendar_date"), *aliases, "yoy_growth"
    )
    return format_output(df.withColumnsRenamed(aliases))


def sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day moving average of daily sales for every day and customer state."""
    selection = _group_sales_by(spark, data_dir, "calendar_date", "state_province_name")
    df = compute_period_metrics(selection, "days_with_sales", "sales_moving_average")
    return df.withColumnRenamed("sales_moving_average", "moving_average")


def sales_by_order_and_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ordered, shipped and open sales for every day."""
    return format_output(periods.compute_order_book(_group_sales_by(spark, data_dir)))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers with purchases from 1 to 5 on recency, frequency and monetary value."""
    return customers.with_rfm_scores(
        customers.customer_activity(_group_sales_by(spark, data_dir), NOW.date())
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers moving between value segments in consecutive years."""
    return format_output(customers.segment_migration(_group_sales_by(spark, data_dir)))


def _group_sales_by(spark: SparkSession, data_dir: str, *groups: str) -> Selection:
    return Selection(read_silver_star(spark, data_dir), groups)
