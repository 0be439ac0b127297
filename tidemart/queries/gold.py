"""Gold star schema queries: full and per-table rebuilds, incremental refresh and drill-through."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, struct

from tidemart.measures import Selection
from tidemart.measures.details import drill_through
from tidemart.measures.totals import compute_line_metrics
from tidemart.model import schemas
from tidemart.model.feeds import (
    CUSTOMERS,
    DIMENSIONS,
    FACT_TABLE,
    PRODUCTS,
    SILVER_TABLES,
)
from tidemart.operators import star
from tidemart.operators.facts import CORRECTED_COLUMNS
from tidemart.operators.joins import union_all
from tidemart.plans import gold
from tidemart.plans.gold_update import update_star
from tidemart.plans.silver import load_table
from tidemart.queries.common import (
    NOW,
    create_resumed_warehouse,
    create_warehouse,
    create_next_batch,
    format_output,
)
from tidemart.session import run_concurrently
from tidemart.sources.inputs import InputTables
from tidemart.sources.scratch import materialize

_VERSION_METADATA_COLUMNS = ("is_current", "load_lsn")

DRILL_THROUGH_DATE_RANGES = {
    "month": (date(2024, 2, 1), date(2024, 2, 29)),
    "days": (date(2023, 12, 28), date(2024, 1, 3)),
}

# Natural key, surrogate key and output columns of each table changed by an incremental refresh.
_UPDATED_TABLES = {
    "gold_dim_product": ("product_id", "product_key", "list_price", "category_name"),
    "gold_dim_customer": ("customer_id", "customer_key", "territory_name"),
    gold.STAR_FACT: (
        "sales_order_detail_id",
        "fact_key",
        *("product_key", "customer_key", "order_date_key", "order_qty", "line_total"),
    ),
}


def gold_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from silver, register its tables as views, and return their audit rows."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs, *SILVER_TABLES)
    batch_id = gold.resolve_silver_batch_id(warehouse, inputs["etl_run_log"])
    gold.rebuild_star(warehouse, inputs, NOW, batch_id)
    gold.register_views(warehouse)
    audit_df = warehouse.audit.entries.read_batch(batch_id).filter(
        "process_name = 'gold.reload'"
    )
    return audit_df.select(
        "table_name", "batch_id", "rows_inserted", "total_sales", "audit_status"
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, load the feeds into silver, refresh gold incrementally, and return a row-level diff."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_resumed_warehouse(inputs, *SILVER_TABLES)
    gold.rebuild_star(warehouse, inputs, NOW, gold.resolve_silver_batch_id(warehouse))
    tables_before = gold.open_star(warehouse).tables
    batch = create_next_batch(warehouse)
    load = partial(load_table, warehouse, changes=inputs.changes(), batch=batch)
    run_concurrently(spark, (partial(load, name) for name in SILVER_TABLES))
    update_star(warehouse, inputs, NOW, batch.id)
    tables_after = gold.open_star(warehouse).tables

    def diff_table(
        name: str, natural_key: str, surrogate_key: str, *output_columns: str
    ) -> DataFrame:
        # Fact rows change only through corrections, so avoid shuffling their other columns.
        mutable_columns = (
            CORRECTED_COLUMNS if name == gold.STAR_FACT else tables_after[name].columns
        )
        diff_columns = [
            surrogate_key,
            *(
                c
                for c in mutable_columns
                if c not in (natural_key, surrogate_key, "load_ts")
            ),
        ]
        passthrough_columns = [
            column for column in output_columns if column not in diff_columns
        ]
        old_df = tables_before[name].select(
            natural_key, struct(*diff_columns).alias("old")
        )
        new_df = tables_after[name].select(
            natural_key, struct(*diff_columns).alias("new"), *passthrough_columns
        )
        return old_df.join(new_df, natural_key, "full").selectExpr(
            f"'{name}' AS table_name",
            f"{natural_key} AS natural_id",
            star.MERGE_ACTION_SQL,
            f"old.{surrogate_key} AS old_key",
            f"new.{surrogate_key} AS new_key",
            *(
                column if column in passthrough_columns else f"new.{column}"
                for column in output_columns
            ),
        )

    return union_all(
        diff_table(name, *columns) for name, columns in _UPDATED_TABLES.items()
    )


def gold_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold order lines for `DRILL_THROUGH_DATE_RANGES` and for the best-selling product."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs, *SILVER_TABLES)
    gold.rebuild_star(warehouse, inputs, NOW, warehouse.next_batch_id())
    gold_star = gold.open_star(warehouse)
    sales_df = compute_line_metrics(Selection(gold_star, ["product_id"]), "total_sales")
    top_products = sales_df.orderBy(desc("total_sales"), "product_id").take(1)
    results = {
        name: drill_through(gold_star, date_range)
        for name, date_range in DRILL_THROUGH_DATE_RANGES.items()
    }
    results["product"] = drill_through(
        gold_star, product_ids=[row.product_id for row in top_products]
    )
    return union_all(
        df.selectExpr(f"'{name}' AS request", "*") for name, df in results.items()
    )


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products with category names and surrogate keys."""
    products_df = _rebuild_gold_table(
        InputTables(spark, data_dir), "gold_dim_product", PRODUCTS.table
    )
    return format_output(products_df.drop(*_VERSION_METADATA_COLUMNS))


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current customers with names, main address, territory and surrogate keys."""
    customers_df = _rebuild_gold_table(
        InputTables(spark, data_dir), "gold_dim_customer", CUSTOMERS.table
    )
    return format_output(customers_df.drop(*_VERSION_METADATA_COLUMNS))


def gold_dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions, each with category names and its own surrogate key."""
    inputs = InputTables(spark, data_dir)
    return format_output(
        _rebuild_gold_table(inputs, "gold_dim_product_history", PRODUCTS.table)
    )


def gold_dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of customers that have a main address, each with its own surrogate key."""
    inputs = InputTables(spark, data_dir)
    return format_output(
        _rebuild_gold_table(inputs, "gold_dim_customer_history", CUSTOMERS.table)
    )


def gold_dim_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales territories with surrogate keys."""
    return _rebuild_gold_table(InputTables(spark, data_dir), "gold_dim_territory")


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the number of stored order lines per order date."""
    inputs = InputTables(spark, data_dir)
    line_counts_df = (
        inputs[FACT_TABLE].groupBy(expr("order_date AS calendar_date")).count()
    )
    dates_df = _rebuild_gold_table(inputs, "gold_dim_date").join(
        line_counts_df, "calendar_date", "left"
    )
    return dates_df.selectExpr(
        *schemas.GOLD_DATE.names, "coalesce(count, 0) AS order_lines"
    )


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold fact table with surrogate keys from the current dimensions."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(inputs, FACT_TABLE)
    key_lookups = [
        star.build_keyed_current(inputs[dim.table], dim, columns=[])
        for dim in DIMENSIONS
    ]
    key_lookups.append(star.territory_dimension(inputs["sales_territory"]))
    dimensions = run_concurrently(
        spark, (partial(materialize, lookup_df) for lookup_df in key_lookups)
    )
    gold.reload_fact(warehouse, NOW, warehouse.next_batch_id(), dimensions)
    return warehouse[gold.STAR_FACT].drop("order_date", "load_ts")


def _rebuild_gold_table(
    inputs: InputTables, name: str, *silver_tables: str
) -> DataFrame:
    warehouse = create_warehouse(inputs, *silver_tables)
    gold.reload_dimension(warehouse, inputs, name, NOW, warehouse.next_batch_id())
    return gold.get_gold_table(warehouse, name).read().drop("load_ts")
