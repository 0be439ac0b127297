"""Materialized aggregate of the fact table by month and product, updated incrementally once built."""

from pyspark.sql import DataFrame

from tidemart.model import schemas
from tidemart.model.batch import Batch
from tidemart.model.feeds import FACT_TABLE
from tidemart.operators import facts
from tidemart.plans.upsert import KeyedTable, make_sum_combiner
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.published import Snapshot


def get_monthly_summary_table(warehouse: Warehouse) -> KeyedTable:
    """Return the monthly product sales summary table.

    `batch_id` is the last batch that updated a group, or null if none has since the full build.
    """
    keys = ["month_start", "product_id"]
    measures = ("line_count", "total_quantity", "total_sales")
    return KeyedTable(
        warehouse.table("summary_monthly_product_sales", schemas.MONTHLY_PRODUCT_SALES),
        keys,
        bucket="trunc(month_start, 'quarter')",
        combine=make_sum_combiner(keys, *measures, batch_id="max(batch_id)"),
    )


def build_summary(warehouse: Warehouse) -> None:
    """Rebuild the summary from the full fact table."""
    fact_table = warehouse.table(FACT_TABLE)
    summary = get_monthly_summary_table(warehouse)
    summary.upsert(
        Snapshot(),
        facts.aggregate_monthly_product_sales(fact_table.read()),
        fact_table.latest().batch_id,
    )
    fact_table.take_companion(summary.table)


def update_summary(warehouse: Warehouse, plan_df: DataFrame, batch: Batch) -> None:
    """Apply the deltas of a load planned against the current fact table, without scanning that table.

    Starts from the summary snapshot linked to the current fact snapshot, so retries don't double count.
    """
    summary = get_monthly_summary_table(warehouse)
    base_snapshot = summary.table.companion_of(warehouse.table(FACT_TABLE).latest())
    if not base_snapshot.number:
        raise ValueError(f"{summary.table.name} must be built before it can be updated")
    deltas_df = facts.compute_monthly_product_deltas(plan_df).selectExpr(
        "*", f"{batch.id}L AS batch_id"
    )
    summary.upsert(base_snapshot, deltas_df, batch.id)
