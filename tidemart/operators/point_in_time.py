"""Point-in-time queries on SCD Type 2 dimensions.

The points in time to query, such as midnights or month starts, are indexed by integer *ticks*.
Versions are reduced to the ticks they cover before grouping by key, so the group size is bounded
by the calendar regardless of how many versions or order lines a key has.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least, struct

from tidemart.functions.labels import customer_type_name
from tidemart.functions.times import epoch_month, epoch_month_to_date
from tidemart.operators.joins import join_lookup, union_all
from tidemart.operators.scd2 import VERSION_ORDER


def build_effective_spans(
    versions: DataFrame,
    key: str,
    value_cols: Sequence[str],
    ceil_to_tick: Callable[[str], Column],
) -> DataFrame:
    """Build disjoint `[start_tick, end_tick)` spans per key, with `value_cols` in `version`.

    Where versions overlap, the latest by `valid_from` and `load_lsn` takes precedence. An earlier
    version becomes effective again if it is still valid when the later one ends.

    Args:
        ceil_to_tick: Returns the first tick at or after the timestamp in the named column.
    """
    spans = versions.select(
        key,
        ceil_to_tick("valid_from").alias("start_tick"),
        ceil_to_tick("valid_to").alias("end_tick"),
        struct(*VERSION_ORDER, *value_cols).alias("version"),
    )
    nonempty_spans = _get_latest_per_span(spans.filter("start_tick < end_tick"), key)
    return _get_latest_per_span(
        _split_at_boundaries(_truncate_superseded_spans(nonempty_spans, key), key), key
    )


def _get_latest_per_span(spans: DataFrame, key: str) -> DataFrame:
    return spans.groupBy(key, "start_tick", "end_tick").agg(
        expr("max(version) AS version")
    )


def _truncate_superseded_spans(spans: DataFrame, key: str) -> DataFrame:
    """Truncate each span at the start of a later version that ends no earlier than it does.

    This prevents versions that were never closed from being split into ever more segments.
    """
    superseding_span_sql = f"""
        max(struct(end_tick, -start_tick AS earliness)) OVER (
            PARTITION BY {key} ORDER BY version DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    end_tick_sql = (
        "if(later.end_tick >= end_tick, least(end_tick, -later.earliness), end_tick)"
    )
    return (
        spans.withColumn("later", expr(superseding_span_sql))
        .withColumn("end_tick", expr(end_tick_sql))
        .filter("start_tick < end_tick")
    )


def _split_at_boundaries(spans: DataFrame, key: str) -> DataFrame:
    """Split each key's spans at every start and end, so segments are identical or disjoint."""
    boundaries_sql = f"""sort_array(array_union(collect_set(start_tick) OVER (PARTITION BY {key}),
                                      collect_set(end_tick) OVER (PARTITION BY {key})))"""
    segments_sql = (
        "sequence(array_position(cuts, start_tick), array_position(cuts, end_tick) - 1)"
    )
    return (
        spans.withColumn("cuts", expr(boundaries_sql))
        .selectExpr(key, "version", "cuts", f"explode({segments_sql}) AS piece")
        .selectExpr(
            key, "version", "cuts[piece - 1] AS start_tick", "cuts[piece] AS end_tick"
        )
    )


def with_version_at_tick(points: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Add the `version` in effect at each point's `tick`, or null if there is none.

    Points should be aggregated to one row per key and tick. This as-of join sorts points and spans
    together and forward-fills the latest span, so each point is compared with at most one span.
    """
    span_starts = spans.selectExpr(
        key, "start_tick AS tick", "struct(end_tick, version) AS span"
    )
    latest_span_sql = f"""last(span, true) OVER (
        PARTITION BY {key} ORDER BY tick, span IS NULL
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    return (
        union_all([points, span_starts])
        .withColumn("latest", expr(latest_span_sql))
        .filter("span IS NULL")
        .selectExpr(
            *points.columns,
            "if(tick < latest.end_tick, latest.version, NULL) AS version",
        )
    )


def count_monthly_customers(
    customers: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers by territory and type as of the start of each month."""
    start_tick = epoch_month(f"DATE '{first_month}'")
    end_tick = epoch_month(f"DATE '{last_month}'") + 1

    def ceil_to_month_tick(ts_col: str) -> Column:
        month = epoch_month(f"{ts_col} - INTERVAL 1 MICROSECOND") + 1
        return least(greatest(month, start_tick), end_tick)

    group_cols = ["territory_id", "customer_type"]
    labeled = customers.withColumn("customer_type", customer_type_name("customer_type"))
    spans = build_effective_spans(
        labeled, "customer_id", group_cols, ceil_to_month_tick
    )
    return (
        spans.groupBy(
            "start_tick", "end_tick", *(f"version.{name}" for name in group_cols)
        )
        .count()
        .selectExpr(
            "explode(sequence(start_tick, end_tick - 1)) AS month", *group_cols, "count"
        )
        .groupBy(epoch_month_to_date("month").alias("month_start"), *group_cols)
        .agg(expr("sum(count) AS customer_count"))
    )


def compute_margin_at_historic_cost(
    fact: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Compute sales, cost and margin by year and by product category as of the order date.

    Each line uses the product version in effect at midnight at the end of its order date. Lines
    with no such version are reported with `has_version` false and null cost and margin.
    """
    daily_sales = fact.groupBy("product_id", expr("unix_date(order_date) AS tick")).agg(
        expr("count(*) AS line_count"),
        expr("sum(order_qty) AS quantity"),
        expr("sum(line_total) AS sales"),
    )
    categories = subcategories.select("product_subcategory_id", "category_name")
    spans = build_effective_spans(
        join_lookup(products, categories, "product_subcategory_id", "left"),
        "product_id",
        ["standard_cost", "category_name"],
        lambda ts_col: expr(f"unix_date(date({ts_col} - INTERVAL 1 MICROSECOND))"),
    )
    return (
        with_version_at_tick(daily_sales, spans, "product_id")
        .groupBy(
            expr("year(date_from_unix_date(tick)) AS order_year"),
            expr("version IS NOT NULL AS has_version"),
            "version.category_name",
        )
        .agg(
            expr("sum(line_count) AS line_count"),
            expr("sum(sales) AS total_sales"),
            expr("sum(quantity * version.standard_cost) AS total_cost"),
        )
        .selectExpr("*", "total_sales - total_cost AS margin")
    )
