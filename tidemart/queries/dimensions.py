"""Queries that maintain the SCD Type 2 dimensions and read their history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidemart.model import schemas
from tidemart.model.batch import Batch, utc_now
from tidemart.model.feeds import CUSTOMERS, DIMENSIONS, FACT_TABLE, PRODUCTS, Dimension
from tidemart.operators import point_in_time, scd2
from tidemart.operators.history import find_history_errors
from tidemart.operators.joins import union_all
from tidemart.operators.scd2_steps import merge_stepwise
from tidemart.plans.catch_up import catch_up
from tidemart.plans.maintenance import repair_dimension
from tidemart.plans.silver import load_table
from tidemart.queries.common import (
    CALENDAR,
    NOW,
    create_resumed_warehouse,
    create_next_batch,
    format_output,
    format_versions,
)
from tidemart.sources.inputs import InputTables


def scd2_merge_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full product feed as one batch and return the resulting dimension."""
    return format_versions(
        _merge_dimension(InputTables(spark, data_dir), PRODUCTS), PRODUCTS
    )


def scd2_merge_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full customer feed as one batch and return the resulting dimension."""
    return format_versions(
        _merge_dimension(InputTables(spark, data_dir), CUSTOMERS), CUSTOMERS
    )


def scd2_merge_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions affected by a merge that reopens deleted keys and ignores case and padding."""
    options = scd2.MergeOptions(reopen_deleted=True, ignore_case_and_padding=True)
    versions_df = _merge_dimension(InputTables(spark, data_dir), PRODUCTS, options)
    output_columns = (
        "product_id",
        "product_name",
        "color",
        "list_price",
        *schemas.VALIDITY.names,
    )
    return format_output(
        versions_df.filter("merge_action IS NOT NULL"),
        *output_columns,
        "load_lsn",
        "merge_action",
    )


def _merge_dimension(
    inputs: InputTables,
    dimension: Dimension,
    options: scd2.MergeOptions = scd2.DEFAULT_OPTIONS,
) -> DataFrame:
    warehouse = replace(
        create_resumed_warehouse(inputs, dimension.table), merge_options=options
    )
    load_table(
        warehouse,
        dimension.table,
        inputs.changes([dimension.feed]),
        create_next_batch(warehouse),
    )
    return warehouse[dimension.table]


def scd2_merge_stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after the four-step merge, which does not compute net changes."""
    inputs = InputTables(spark, data_dir)
    existing_df = inputs[CUSTOMERS.table]
    changes_df = inputs[CUSTOMERS.feed.name]
    return format_versions(
        merge_stepwise(existing_df, changes_df, CUSTOMERS, Batch(1, NOW)), CUSTOMERS
    )


def scd2_daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the product feed one delivery day at a time and return the resulting dimension."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_resumed_warehouse(inputs, PRODUCTS.table)
    catch_up(warehouse, PRODUCTS.table, inputs.changes([PRODUCTS.feed]), utc_now())
    return format_versions(warehouse[PRODUCTS.table], PRODUCTS)


def scd2_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and customer keys whose updates change tracked columns, with the column names."""
    inputs = InputTables(spark, data_dir)

    def get_changed_keys(dimension: Dimension) -> DataFrame:
        key = dimension.key
        tracked_columns = list(dimension.tracked)
        current_df = scd2.get_current_versions(
            inputs[dimension.table], key, tracked_columns
        )
        return scd2.find_changed_keys(
            current_df, inputs[dimension.feed.name], dimension
        ).selectExpr(
            f"'{dimension.name}' AS dimension", f"{key} AS row_key", "changed_columns"
        )

    return union_all(map(get_changed_keys, DIMENSIONS))


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, empty intervals and incorrect current flags in both dimensions."""
    inputs = InputTables(spark, data_dir)
    return format_output(
        find_history_errors(
            {dimension: inputs[dimension.table] for dimension in DIMENSIONS}
        )
    )


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair overlaps in the customer dimension and return it with the repaired versions flagged."""
    warehouse = create_resumed_warehouse(InputTables(spark, data_dir), CUSTOMERS.table)
    repair_dimension(warehouse, CUSTOMERS)
    flagged_df = warehouse[CUSTOMERS.table].selectExpr(
        "*", "merge_action <=> 'repaired' AS repaired"
    )
    return format_versions(flagged_df, CUSTOMERS, "repaired")


def customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by territory and type as of the start of each month."""
    customers_df = InputTables(spark, data_dir)[CUSTOMERS.table]
    return point_in_time.count_monthly_customers(
        customers_df, CALENDAR.first_day, CALENDAR.last_day
    )


def sales_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, cost and margin using each product's category and cost as of the order date."""
    inputs = InputTables(spark, data_dir)
    tables = (
        inputs[name] for name in (FACT_TABLE, PRODUCTS.table, "product_subcategory")
    )
    return format_output(point_in_time.compute_margin_at_historic_cost(*tables))
