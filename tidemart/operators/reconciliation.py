"""Reconciliation of CDC feeds against each other and against silver tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.model.feeds import DELETE, DETAIL_FEED, HEADER_FEED, LOG_ORDER, Feed
from tidemart.operators.changes import get_latest_changes
from tidemart.operators.membership import prefilter_by_keys


def reconcile_order_totals(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Compare each new order's header subtotal with the sum of its non-deleted lines.

    Only orders whose insert is in the feed are checked, as older orders have lines outside it.
    """
    order_key = HEADER_FEED.key
    new_orders = (
        get_latest_changes(
            headers.select(order_key, "sub_total", *LOG_ORDER), HEADER_FEED
        )
        .filter(f"has_insert AND cdc_op != {DELETE}")
        .select(order_key, "sub_total")
    )
    line_sums = (
        get_latest_changes(
            details.select(DETAIL_FEED.key, order_key, "line_total", *LOG_ORDER),
            DETAIL_FEED,
        )
        .filter(f"cdc_op != {DELETE}")
        .groupBy(order_key)
        .agg(expr("count(*) AS lines"), expr("sum(line_total) AS total"))
    )
    return new_orders.join(line_sums, order_key, "left").selectExpr(
        order_key,
        "sub_total",
        "coalesce(lines, 0) AS line_count",
        "coalesce(total, 0) AS lines_total",
        "sub_total - coalesce(total, 0) AS difference",
        "sub_total <=> coalesce(total, 0) AS balanced",
    )


def detect_drift(snapshot: DataFrame, changes: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's keys for which `snapshot` (one row per active key) differs from the source.

    The source state is each key's latest change, valid or not. `drift` is `not_deleted` if a
    deleted key is still present, `missing` if an active key is absent, and `differs` if any value
    doesn't match.
    """
    values_sql = f"struct({', '.join(feed.values)})"
    source = get_latest_changes(changes.select(*feed.schema.names), feed)
    loaded = prefilter_by_keys(snapshot, changes, feed.key).selectExpr(
        feed.key, f"{values_sql} AS loaded"
    )
    drift_sql = f"""
        CASE WHEN cdc_op = {DELETE} THEN if(loaded IS NULL, NULL, 'not_deleted')
             WHEN loaded IS NULL THEN 'missing'
             WHEN loaded IS DISTINCT FROM {values_sql} THEN 'differs' END"""
    compared = source.join(loaded, feed.key, "left").selectExpr(
        feed.key, f"{drift_sql} AS drift"
    )
    return compared.filter("drift IS NOT NULL")


def sales_misstatement(fact: DataFrame, details: DataFrame, cutoff: date) -> DataFrame:
    """Compute how much the loaded fact overstates source sales, by order month and `reason`.

    The reason is `deleted` for lines deleted at the source, `too_late` for changed totals of
    lines ordered before `cutoff`, and `not_applied` for other changed totals, such as those
    from rejected updates.
    """
    line_key = DETAIL_FEED.key
    source = get_latest_changes(
        details.select(line_key, "line_total", *LOG_ORDER), DETAIL_FEED
    ).selectExpr(
        line_key, "cdc_op", f"if(cdc_op = {DELETE}, 0, line_total) AS source_total"
    )
    stored = prefilter_by_keys(
        fact.select(line_key, "order_date", "line_total"), details, line_key
    )
    reason_sql = f"""CASE WHEN cdc_op = {DELETE} THEN 'deleted'
                      WHEN order_date < DATE '{cutoff}' THEN 'too_late'
                      ELSE 'not_applied' END AS reason"""
    return (
        source.join(stored, line_key)
        .filter(f"cdc_op = {DELETE} OR line_total != source_total")
        .groupBy(expr("trunc(order_date, 'month') AS month_start"), expr(reason_sql))
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(line_total - source_total) AS overstated_sales"),
        )
    )
