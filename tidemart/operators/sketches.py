"""Approximate aggregations using bounded-size sketches, to avoid shuffling every value."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tidemart.operators.joins import join_groups

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def build_monthly_customer_sketches(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `line_count` and a mergeable `customers` HLL sketch per group and order month."""
    return lines.groupBy(*by, expr("trunc(order_date, 'month') AS month_start")).agg(
        expr("count(*) AS line_count"),
        expr(f"hll_sketch_agg(customer_id, {SKETCH_BITS}) AS customers"),
    )


def estimate_unique_customers_by_period(
    sketches: DataFrame, by: Sequence[str], since: date
) -> DataFrame:
    """Merge sketches into distinct customer estimates at the `month`, `year` and `all` grains.

    `since` is used as the `period_start` of the `all` grain.
    """
    periods_sql = f"""stack(3, 'month', month_start,
                           'year', trunc(month_start, 'year'),
                           'all', DATE '{since}') AS (grain, period_start)"""
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("grain", "period_start", *by)
        .agg(
            expr("sum(line_count) AS line_count"),
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS unique_customers"),
        )
    )


def estimate_order_value_quantiles(
    lines: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact `order_count` and the named approximate order value quantiles per group.

    Each quantile is the value of an actual order in the group.
    """
    orders = lines.groupBy(*by, "sales_order_id").agg(
        expr("sum(line_total) AS order_value")
    )
    fractions = ", ".join(map(str, quantiles.values()))
    aggregated_df = orders.groupBy(*by).agg(
        expr("count(*) AS order_count"),
        expr(
            f"percentile_approx(order_value, array({fractions}), {QUANTILE_ACCURACY}) AS found"
        ),
    )
    quantile_exprs = (
        f"found[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    estimates = aggregated_df.selectExpr(*by, "order_count", *quantile_exprs)

    # The sketch stores doubles, which lose precision beyond 15 digits, so look up the exact values.
    rounded_value = (
        col("order_value").cast("double").cast(orders.schema["order_value"].dataType)
    )
    exact_lookup = (
        orders.filter(rounded_value != col("order_value"))
        .groupBy(*by, rounded_value.alias("rounded"))
        .agg(expr("min(order_value) AS exact"))
    )
    for name in quantiles:
        joined_df = join_groups(
            estimates, exact_lookup.withColumnRenamed("rounded", name), [*by, name]
        )
        estimates = joined_df.withColumn(name, coalesce("exact", name)).drop("exact")
    return estimates


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find and count the ID values that occur in at least a `min_support` fraction of rows.

    The first pass keeps `2 / min_support` counters per column, which guarantees no false
    negatives. The second counts only those candidates, so neither pass shuffles the other values.
    """
    candidates = df.freqItems(list(columns), min_support / 2).first()
    candidate_columns = [
        when(col(column).isin(values), col(column)).alias(column)
        for column, values in zip(columns, candidates, strict=True)
    ]
    return (
        df.select(*candidate_columns)
        .unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(expr("count(*) AS estimated_rows"))
        .selectExpr(
            "*", "sum(estimated_rows) OVER (PARTITION BY column_name) AS total_rows"
        )
        .filter(
            f"key_value IS NOT NULL AND estimated_rows >= {min_support} * total_rows"
        )
    )
