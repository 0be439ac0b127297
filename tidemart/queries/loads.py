"""Queries that run loads across multiple warehouse layers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidemart.measures import Selection
from tidemart.measures.totals import compute_line_metrics
from tidemart.model.batch import Batch
from tidemart.model.feeds import DIMENSIONS, FACT_TABLE, FEEDS, SILVER_TABLES
from tidemart.operators.joins import union_all
from tidemart.operators.runs import get_max_batch_id, get_latest_silver_batch
from tidemart.plans.gold import STAR_DIMENSIONS, STAR_FACT, open_star, rebuild_star
from tidemart.plans.late_changes import replay_quarantine
from tidemart.plans.maintenance import expire_editions
from tidemart.plans.refresh import refresh
from tidemart.plans.setup import import_quarantine, seed_watermarks, set_up
from tidemart.plans.silver import load_silver
from tidemart.plans.warehouse import Warehouse
from tidemart.queries.common import (
    NOW,
    create_resumed_warehouse,
    create_warehouse,
    format_output,
)
from tidemart.sources.frames import read_parquet
from tidemart.sources.inputs import InputTables
from tidemart.sources.location import Location

_REPLAYED_COLUMNS = """
    table_name row_key valid_from valid_to is_current load_lsn
    product_id product_name product_number standard_cost list_price sell_start_date
    customer_id account_number customer_type territory_id
    sales_order_id order_date due_date order_qty unit_price unit_price_discount line_total
""".split()


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds through bronze, silver and gold, and summarise the resulting star schema."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs, *SILVER_TABLES)
    seed_watermarks(warehouse, NOW)
    refresh(warehouse, inputs, NOW, run_log=inputs["etl_run_log"])
    return summarize_star(warehouse)


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of an empty warehouse and return silver and gold table metrics."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs)
    set_up(warehouse, NOW)
    batch = refresh(warehouse, inputs, NOW)
    metrics_df = get_table_metrics(
        warehouse, *SILVER_TABLES, *STAR_DIMENSIONS, STAR_FACT
    )
    return metrics_df.selectExpr(
        "table_name", f"{batch.id}L AS batch_id", "row_count", "total_sales"
    )


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into silver as one batch and return each table's audit row."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs, *SILVER_TABLES)
    batch = Batch(
        warehouse.next_batch_id(after=get_max_batch_id(inputs["etl_run_log"])), NOW
    )
    load_silver(warehouse, inputs.changes(), batch)
    audit_df = warehouse.audit.entries.read_batch(batch.id).filter(
        "process_name = 'silver.load'"
    )
    count_names = ("inserted", "updated", "closed", "deleted", "rejected", "total")
    return audit_df.select(
        "table_name", "batch_id", *(f"rows_{c}" for c in count_names), "audit_status"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, replay corrected quarantined changes a day later and return silver rows."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_resumed_warehouse(inputs, *SILVER_TABLES)
    seed_watermarks(warehouse, NOW)
    for dimension in DIMENSIONS:
        import_quarantine(
            warehouse, dimension.feed, inputs[f"{dimension.name}_quarantine"]
        )
    refresh(warehouse, inputs, NOW, ["bronze", "silver"])
    replay_quarantine(warehouse, inputs["quarantine_fix"], NOW + timedelta(days=1))

    silver_dfs = {name: warehouse[name] for name in SILVER_TABLES}
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS table_name", f"{df.columns[0]} AS row_key", "*")
        for name, df in silver_dfs.items()
    )
    return format_output(union_all(tagged_dfs), *_REPLAYED_COLUMNS)


def warehouse_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and refresh gold, expire old snapshots, and count visible and stored rows."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs, *SILVER_TABLES)
    run_log_df = inputs["etl_run_log"]
    seed_watermarks(warehouse, NOW)
    rebuild_star(warehouse, inputs, NOW, get_latest_silver_batch(run_log_df))
    refresh(warehouse, inputs, NOW, run_log=run_log_df)
    expire_editions(warehouse, keep_editions=1)

    table_names = (*SILVER_TABLES, *STAR_DIMENSIONS, STAR_FACT)
    tables = [(name, warehouse.table(name)) for name in table_names]
    tables += [("staging", warehouse.staging(feed)) for feed in FEEDS]
    count_dfs = [
        _count_visible_and_stored_rows(name, table.read(), table.data_folders())
        for name, table in tables
    ]
    for bronze_feed in map(warehouse.bronze, FEEDS):
        count_dfs.append(
            _count_visible_and_stored_rows(
                "bronze", bronze_feed.read_all(), [bronze_feed.folder]
            )
        )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("row_count", "stored_rows", "total_sales")
    )
    return format_output(union_all(count_dfs).groupBy("table_name").agg(*sum_exprs))


def _count_visible_and_stored_rows(
    name: str, seen: DataFrame, folders: list[Location]
) -> DataFrame:
    """Return partial aggregates of the rows visible to readers and all rows stored in `folders`."""
    paths = [folder.path for folder in folders if folder.exists()]
    stored_df = read_parquet(
        seen.sparkSession, seen.schema[:1], paths, recursiveFileLookup="true"
    )
    sales_exprs = (
        ["sum(line_total) AS total_sales"] if name in (FACT_TABLE, STAR_FACT) else []
    )
    metric_dfs = [
        seen.selectExpr("count(*) AS row_count", *sales_exprs),
        stored_df.selectExpr("count(*) AS stored_rows"),
    ]
    return union_all(metric_dfs).withColumn("table_name", lit(name))


def summarize_star(warehouse: Warehouse) -> DataFrame:
    """Aggregate the published star schema by order year, category, customer country, territory."""
    group_cols = [
        "calendar_year",
        "category_name",
        "country_region_name",
        "territory_name",
    ]
    metrics = ("line_count", "total_quantity", "total_sales", "unique_customers")
    summary_df = compute_line_metrics(
        Selection(open_star(warehouse), group_cols), *metrics
    )
    return summary_df.withColumnRenamed("calendar_year", "order_year")


def get_table_metrics(warehouse: Warehouse, *tables: str) -> DataFrame:
    """Return each table's `row_count`, plus `current_rows` and `total_sales` where applicable.

    The metrics reflect the snapshots published at call time, even if evaluated later.
    """
    optional_metrics = {
        "is_current": "count_if(is_current) AS current_rows",
        "line_total": "sum(line_total) AS total_sales",
    }

    def compute_metrics(name: str) -> DataFrame:
        df = warehouse[name]
        metric_exprs = (
            sql for column, sql in optional_metrics.items() if column in df.columns
        )
        return df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", *metric_exprs
        )

    return union_all(map(compute_metrics, tables))
