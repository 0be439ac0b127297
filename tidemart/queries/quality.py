"""Data quality and freshness queries."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemart.model.batch import Batch
from tidemart.model.feeds import (
    CUSTOMERS,
    DETAIL_FEED,
    DIMENSIONS,
    FACT_TABLE,
    FEEDS,
    HEADER_FEED,
    PRODUCTS,
    SILVER_TABLES,
    TARGET_TABLES,
    Dimension,
    Feed,
)
from tidemart.operators import delivery, facts, quality, reconciliation, scd2
from tidemart.operators.changes import union_feeds
from tidemart.operators.joins import combine_single_rows, union_all
from tidemart.operators.membership import prefilter_by_keys
from tidemart.operators.validation import filter_valid_changes
from tidemart.queries.common import CALENDAR, NOW, format_output
from tidemart.session import run_concurrently
from tidemart.sources.inputs import InputTables
from tidemart.sources.scratch import materialize

# Batch used to simulate a load for source reconciliation. Its output is never published.
_BATCH = Batch(1, NOW)


def etl_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staleness and pending change count of each silver table."""
    inputs = InputTables(spark, data_dir)

    def compute_latency(feed: Feed) -> DataFrame:
        target_df = inputs[TARGET_TABLES[feed]]
        pending_count_df = quality.count_pending_changes(
            target_df, inputs[feed.name], feed
        )
        metrics_df = combine_single_rows(
            quality.compute_staleness([target_df], NOW), pending_count_df
        )
        return metrics_df.selectExpr(f"'{TARGET_TABLES[feed]}' AS table_name", "*")

    return union_all(map(compute_latency, (PRODUCTS.feed, CUSTOMERS.feed, DETAIL_FEED)))


def dq_row_counts(
    spark: SparkSession, data_dir: str, *, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """Reconcile silver and gold row counts against `expected` or the silver key counts."""
    return quality.reconcile_row_counts(
        *_read_silver_tables(InputTables(spark, data_dir)), CALENDAR, expected
    )


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the silver tables and the feeds."""
    inputs = InputTables(spark, data_dir)
    table_names = [*SILVER_TABLES, *(feed.name for feed in FEEDS)]
    return quality.count_nulls({name: inputs[name] for name in table_names})


def dq_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table completeness, accuracy and consistency scores (0-100) and their mean."""
    inputs = InputTables(spark, data_dir)
    return quality.compute_fact_quality(
        *_read_silver_tables(inputs), inputs["sales_territory"], CALENDAR
    )


def gold_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver order lines dropped from the star schema, with the reasons."""
    dropped_df = quality.find_dropped_lines(
        *_read_silver_tables(InputTables(spark, data_dir)), CALENDAR
    )
    reason_cols = ("product_state", "customer_state", "in_calendar")
    return dropped_df.select(facts.LINE, *reason_cols, "line_total")


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each new order's header subtotal with the sum of its lines."""
    headers_df, details_df = (
        InputTables(spark, data_dir).changes([HEADER_FEED, DETAIL_FEED]).values()
    )
    return format_output(reconciliation.reconcile_order_totals(headers_df, details_df))


def source_silver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys where silver differs from the source after the feeds are loaded."""
    inputs = InputTables(spark, data_dir)
    load_tasks = {
        dimension.feed: partial(_get_current_after_merge, inputs, dimension)
        for dimension in DIMENSIONS
    }
    load_tasks[DETAIL_FEED] = partial(_get_fact_after_load, inputs)
    drift_dfs = {
        feed: reconciliation.detect_drift(silver_df, inputs[feed.name], feed)
        for feed, silver_df in zip(
            load_tasks, run_concurrently(spark, load_tasks.values()), strict=True
        )
    }
    return union_feeds(drift_dfs, "drift")


def sales_misstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post-load monthly sales error from ignored deletes and rejected corrections."""
    inputs = InputTables(spark, data_dir)
    cutoff = facts.get_correction_cutoff(NOW)
    fact_df = _get_fact_after_load(inputs)
    return format_output(
        reconciliation.sales_misstatement(fact_df, inputs[DETAIL_FEED.name], cutoff)
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and late-arriving (behind the watermark) rows per feed and day."""
    return delivery.build_delivery_report(InputTables(spark, data_dir).changes())


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in the CDC feeds that indicate a missing change."""
    return format_output(
        delivery.detect_missing_changes(InputTables(spark, data_dir).changes())
    )


def _get_current_after_merge(inputs: InputTables, dimension: Dimension) -> DataFrame:
    changes_df = filter_valid_changes(inputs[dimension.feed.name], dimension.feed)
    target_df = prefilter_by_keys(
        inputs[dimension.table], inputs[dimension.feed.name], dimension.key
    )
    merged_df = scd2.merge(target_df, changes_df, dimension, _BATCH)
    return scd2.get_current_versions(merged_df, dimension.key, dimension.feed.values)


def _get_fact_after_load(inputs: InputTables) -> DataFrame:
    fact_df = inputs[FACT_TABLE]
    cutoff = facts.get_correction_cutoff(NOW)
    details_df, headers_df = (
        filter_valid_changes(inputs[feed.name], feed)
        for feed in (DETAIL_FEED, HEADER_FEED)
    )
    plan_df = materialize(facts.plan_load(fact_df, details_df, headers_df, cutoff))
    return facts.apply_plan(fact_df, plan_df, _BATCH, cutoff)


def _read_silver_tables(inputs: InputTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs[FACT_TABLE], inputs[PRODUCTS.table], inputs[CUSTOMERS.table]
