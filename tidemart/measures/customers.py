"""Customer RFM (recency, frequency, monetary) scoring and migration between value segments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.functions.labels import value_segment
from tidemart.measures.selection import Selection
from tidemart.measures.star import CUSTOMER
from tidemart.operators.joins import union_all
from tidemart.operators.ordering import with_running_totals
from tidemart.sources.scratch import materialize_with_metrics

SCORE_LEVELS = 5

# The SQL expression behind each score; higher values are better.
RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "money_score": "total_sales",
}


def customer_activity(selection: Selection, as_of_date: date) -> DataFrame:
    """Compute `recency_days`, `order_count` and `total_sales` for each customer with orders."""
    return selection.grouped_by(CUSTOMER.key).aggregate(
        recency_days=f"datediff(DATE '{as_of_date}', max(order_date))",
        order_count="count(DISTINCT sales_order_id)",
        total_sales="sum(line_total)",
    )


def with_rfm_scores(activity_df: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5, adding a point per full 20% of customers ranked lower.

    The score is one plus the number of quintile boundaries that the value exceeds. The boundaries
    are computed exactly, then applied as literals to avoid a join.
    """
    activity_df, stats = materialize_with_metrics(activity_df)
    stack_args = ", ".join(
        f"'{name}', cast({sql} AS decimal(29,4))" for name, sql in RFM_METRICS.items()
    )
    histogram_df = (
        activity_df.selectExpr(
            f"stack({len(RFM_METRICS)}, {stack_args}) AS (score, merit)"
        )
        .groupBy("score", "merit")
        .count()
    )

    def build_quintile_sql(count_sql: str) -> str:
        return f"least(({count_sql}) * {SCORE_LEVELS} DIV {stats['rows']}, {SCORE_LEVELS - 1})"

    boundaries = (
        with_running_totals(
            histogram_df, ["merit"], {"up_to": "count"}, within=["score"]
        )
        .selectExpr(
            "score",
            "merit",
            f"{build_quintile_sql('up_to')} - {build_quintile_sql('up_to - count')} AS steps",
        )
        .filter("steps > 0")
        .collect()
    )
    terms = {name: ["1"] for name in RFM_METRICS}
    for name, boundary, increment in boundaries:
        terms[name].append(f"if({RFM_METRICS[name]} > {boundary}BD, {increment}, 0)")
    return activity_df.withColumns(
        {name: expr(" + ".join(terms[name])) for name in RFM_METRICS}
    )


def segment_migration(selection: Selection) -> DataFrame:
    """Count the customers who moved from `previous_segment` to `segment` in each `order_year`.

    Every customer gets a segment in every selected year, based only on that year's sales.
    `sales_change` is the change in those customers' spend from the previous year.
    """
    first_year, last_year = (day.year for day in selection.date_span)
    lines_df = selection.lines().select(CUSTOMER.key, "order_date", "line_total")
    yearly_sales_sql = ", ".join(
        f"coalesce(sum(line_total) FILTER (WHERE year(order_date) = {year}), 0)"
        for year in range(first_year, last_year + 1)
    )
    return (
        union_all([lines_df, selection.members(CUSTOMER).select(CUSTOMER.key)])
        .groupBy(CUSTOMER.key)
        .agg(expr(f"array({yearly_sales_sql}) AS yearly"))
        .selectExpr("yearly", "posexplode(yearly) AS (elapsed, sales)")
        .filter("elapsed > 0")
        .groupBy(
            expr(f"{first_year} + elapsed AS order_year"),
            value_segment("yearly[elapsed - 1]").alias("previous_segment"),
            value_segment("sales").alias("segment"),
        )
        .agg(
            expr("count(*) AS customer_count"),
            expr("sum(sales - yearly[elapsed - 1]) AS sales_change"),
        )
    )
