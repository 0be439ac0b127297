"""Delivery checks for duplicate, late and missing changes in the CDC feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tidemart.functions.changes import has_operation
from tidemart.model.feeds import (
    DELETE,
    EFFECTIVE_OPERATIONS,
    INSERT,
    LOG_ORDER,
    OPERATION_LABELS,
    UPDATE,
    UPDATE_BEFORE,
    UPSERT_OPERATIONS,
    Feed,
)
from tidemart.operators.changes import CHANGE_KEY_COLUMNS, union_feeds
from tidemart.operators.joins import union_all
from tidemart.operators.ordering import get_last_per_key, with_next_value

_ROW_KEY_COLUMNS = ["feed", "row_key"]


def build_delivery_report(changes: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count new changes, duplicate rows and late changes per feed and ingest date.

    A delete, insert or update is late if any feed had reached its LSN on an earlier day.
    All feeds share one watermark, so a daily incremental load would miss it.
    """
    all_changes = union_feeds(changes, *LOG_ORDER)
    prior_days_window = Window.orderBy("ingest_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_late = f"is_new AND cdc_op IN {EFFECTIVE_OPERATIONS} AND start_lsn <= reached"
    # One row per day.
    watermarks = (
        all_changes.groupBy("ingest_date")
        .agg(expr("max(start_lsn) AS reached"))
        .withColumn("reached", F.max("reached").over(prior_days_window))
    )
    first_seen_date = f"min(ingest_date) OVER (PARTITION BY {', '.join([*_ROW_KEY_COLUMNS, *CHANGE_KEY_COLUMNS])})"
    return (
        all_changes.groupBy(*_ROW_KEY_COLUMNS, *LOG_ORDER)
        .count()
        .selectExpr("*", f"ingest_date = {first_seen_date} AS is_new")
        .join(broadcast(watermarks), "ingest_date")
        .groupBy("feed", "ingest_date")
        .agg(
            expr("sum(count) AS delivered_rows"),
            expr("count_if(is_new) AS new_changes"),
            expr("sum(count) - count_if(is_new) AS repeated_rows"),
            expr(f"count_if({is_late}) AS late_changes"),
        )
    )


def detect_missing_changes(changes: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the changes that reveal a gap in their key's history, one row per `missing` change.

    - `insert`: a deleted row is updated or deleted again.
    - `delete`: an existing row is inserted again.
    - `before_image`, `after_image`: an update lacks this image, anywhere in the history.
    - `update`: an update's before image doesn't match the previous change's after image.
    """
    hashed_changes = {
        feed: df.filter(has_operation(OPERATION_LABELS)).withColumn(
            "image",
            expr(f"unhex(sha2(to_json(struct({', '.join(feed.values)})), 256))"),
        )
        for feed, df in changes.items()
    }
    all_changes = union_feeds(hashed_changes, *LOG_ORDER, "image")
    deduplicated = get_last_per_key(
        all_changes, [*_ROW_KEY_COLUMNS, *CHANGE_KEY_COLUMNS], ["ingest_date"]
    )
    change_struct = f"struct({', '.join(CHANGE_KEY_COLUMNS)}, image)"
    # Prepend a sentinel row per key so that its first change also appears as some row's `next`.
    with_sentinels = union_all(
        [deduplicated, all_changes.select(*_ROW_KEY_COLUMNS).distinct()]
    )
    is_update_pair = f"cdc_op = {UPDATE_BEFORE} AND next.cdc_op = {UPDATE} AND next.start_lsn = start_lsn"
    checks = {
        "insert": ("next", f"cdc_op = {DELETE} AND next.cdc_op != {INSERT}"),
        "delete": ("next", f"cdc_op != {DELETE} AND next.cdc_op = {INSERT}"),
        "before_image": (
            "next",
            f"next.cdc_op = {UPDATE} AND ({is_update_pair}) IS NOT TRUE",
        ),
        "after_image": (
            change_struct,
            f"cdc_op = {UPDATE_BEFORE} AND ({is_update_pair}) IS NOT TRUE",
        ),
        "update": (
            "next",
            f"cdc_op IN {UPSERT_OPERATIONS} AND next.cdc_op = {UPDATE_BEFORE} AND next.image != image",
        ),
    }
    checks_sql = ", ".join(
        f"if({condition}, struct({evidence} AS shown_by, '{missing}' AS missing), NULL)"
        for missing, (evidence, condition) in checks.items()
    )
    return (
        with_next_value(
            with_sentinels, "next", change_struct, _ROW_KEY_COLUMNS, CHANGE_KEY_COLUMNS
        )
        .selectExpr(*_ROW_KEY_COLUMNS, f"inline(array_compact(array({checks_sql})))")
        .selectExpr(
            *_ROW_KEY_COLUMNS,
            *(f"shown_by.{name}" for name in CHANGE_KEY_COLUMNS),
            "missing",
        )
    )
