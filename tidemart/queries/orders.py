"""Queries that load and maintain the silver fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemart.model.batch import utc_now
from tidemart.model.feeds import DETAIL_FEED, FACT_TABLE, HEADER_FEED
from tidemart.operators import facts
from tidemart.operators.validation import filter_valid_changes
from tidemart.plans import summary
from tidemart.plans.catch_up import catch_up
from tidemart.plans.maintenance import recluster_fact
from tidemart.plans.silver import load_table
from tidemart.queries.common import (
    FACT_COLUMNS,
    NOW,
    create_resumed_warehouse,
    create_warehouse,
    create_next_batch,
    format_output,
)
from tidemart.sources.inputs import InputTables

ORDER_FEEDS = (DETAIL_FEED, HEADER_FEED)


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new lines and in-window corrections from both order feeds and return the fact table."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_resumed_warehouse(inputs, FACT_TABLE)
    load_table(
        warehouse, FACT_TABLE, inputs.changes(ORDER_FEEDS), create_next_batch(warehouse)
    )
    return format_output(warehouse[FACT_TABLE], *FACT_COLUMNS)


def fact_daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feeds one ingest date at a time and return the fact table."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_resumed_warehouse(inputs, FACT_TABLE)
    catch_up(warehouse, FACT_TABLE, inputs.changes(ORDER_FEEDS), utc_now())
    return format_output(warehouse[FACT_TABLE], *FACT_COLUMNS)


def fact_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome and sales impact of deletes, inserts and updates per order line."""
    inputs = InputTables(spark, data_dir)
    details_df, headers_df = inputs.changes(ORDER_FEEDS).values()
    cutoff = facts.get_correction_cutoff(NOW)
    return format_output(
        facts.compute_change_outcomes(
            inputs[FACT_TABLE], details_df, headers_df, cutoff
        )
    )


def fact_range_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition the fact table by order date, cluster by product and summarise each range."""
    warehouse = create_warehouse(InputTables(spark, data_dir), FACT_TABLE)
    recluster_fact(warehouse, by="product_id")
    grouped_by_range = warehouse[FACT_TABLE].groupBy(
        facts.bucket_order_date().alias("range_id")
    )
    return format_output(
        grouped_by_range.agg(
            expr("count(*) AS line_count"),
            expr("min(order_date) AS first_order_date"),
            expr("max(order_date) AS last_order_date"),
            expr("count(DISTINCT product_id) AS product_count"),
            expr("sum(line_total) AS total_sales"),
        )
    )


def sales_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales summary by month and product, then update it incrementally with one batch."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs, FACT_TABLE)
    summary.build_summary(warehouse)

    details_df, headers_df = (
        filter_valid_changes(inputs[feed.name], feed) for feed in ORDER_FEEDS
    )
    plan_df = facts.plan_load(
        warehouse[FACT_TABLE], details_df, headers_df, facts.get_correction_cutoff(NOW)
    )
    batch = create_next_batch(warehouse)
    summary.update_summary(warehouse, plan_df, batch)
    summary_df = summary.get_monthly_summary_table(warehouse).table.read()
    return format_output(
        summary_df.selectExpr(
            "* EXCEPT (batch_id)", f"batch_id <=> {batch.id} AS touched"
        )
    )
