"""Gold layer jobs that rebuild the star schema from silver.

Each rebuild reassigns the surrogate keys, whereas `gold_update` preserves them. The fact table's
snapshot references the dimension snapshots that it was built against, and `open_star` reads those,
so readers see consistent tables while a rebuild is running or after one has failed.
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.functions.times import timestamp_ntz_literal
from tidemart.measures import GoldStar
from tidemart.model import schemas
from tidemart.model.calendar import Calendar
from tidemart.model.feeds import CUSTOMERS, FACT_TABLE, PRODUCTS, SILVER_TABLES
from tidemart.operators import star
from tidemart.operators.ordering import HASH_BLOCKS_PER_PARTITION, number_rows_by_block
from tidemart.operators.runs import get_latest_silver_batch
from tidemart.plans import gold_layout
from tidemart.plans.warehouse import Warehouse
from tidemart.session import shuffle_partitions, run_concurrently
from tidemart.sources.inputs import InputTables
from tidemart.sources.published import PublishedTable

logger = logging.getLogger(__name__)

STAR_FACT = "gold_fact_sales"
STAR_DIMENSIONS = (
    "gold_dim_product",
    "gold_dim_customer",
    "gold_dim_territory",
    "gold_dim_date",
)

# The builder function and the source silver and lookup tables of each dimension except date.
_PRODUCT_SOURCES = (PRODUCTS.table, "product_subcategory")
_CUSTOMER_SOURCES = (CUSTOMERS.table, "person", "customer_address", "sales_territory")
_DIMENSION_BUILDERS = {
    "gold_dim_product": (star.product_dimension, _PRODUCT_SOURCES),
    "gold_dim_product_history": (star.product_history_dimension, _PRODUCT_SOURCES),
    "gold_dim_customer": (star.customer_dimension, _CUSTOMER_SOURCES),
    "gold_dim_customer_history": (star.customer_history_dimension, _CUSTOMER_SOURCES),
    "gold_dim_territory": (star.territory_dimension, ("sales_territory",)),
}
_HISTORY_SCHEMAS = {
    "gold_dim_product_history": schemas.GOLD_PRODUCT,
    "gold_dim_customer_history": schemas.GOLD_CUSTOMER,
}


def get_gold_table(warehouse: Warehouse, name: str) -> PublishedTable:
    """Return a star schema table or one of the two history dimensions by name."""
    return warehouse.table(name, _HISTORY_SCHEMAS.get(name))


def rebuild_star(
    warehouse: Warehouse,
    lookups: InputTables,
    load_time: datetime,
    batch_id: int | None,
) -> None:
    """Reload the four dimensions concurrently, then reload the fact table."""
    with warehouse.audit.step(batch_id, "gold"):
        reload_tasks = (
            partial(reload_dimension, warehouse, lookups, name, load_time, batch_id)
            for name in STAR_DIMENSIONS
        )
        run_concurrently(warehouse.spark, reload_tasks)
        reload_fact(warehouse, load_time, batch_id)


def reload_fact(
    warehouse: Warehouse,
    load_time: datetime,
    batch_id: int | None,
    dimensions: Sequence[DataFrame] = (),
) -> None:
    """Fully reload the gold fact table, resolving keys against the published dimensions.

    Dropped lines are audited as rejected.

    Args:
        dimensions: Product, customer and territory dimensions with surrogate keys, to use
            instead of the published ones.
    """
    table = warehouse.table(STAR_FACT)
    silver_table = warehouse.table(FACT_TABLE)
    calendar = warehouse.calendar
    silver_snapshot = silver_table.latest()
    with warehouse.audit.step(batch_id, "gold.reload", STAR_FACT) as step:
        dimension_tables = (
            [] if dimensions else [warehouse.table(name) for name in STAR_DIMENSIONS]
        )
        dimensions = dimensions or [
            dimension.read() for dimension in dimension_tables[:-1]
        ]
        lines = silver_table.read(silver_snapshot)
        month_sql = f"if({star.build_calendar_predicate('order_date', calendar)}, trunc(order_date, 'month'), NULL)"
        counts_by_month = dict(lines.groupBy(expr(month_sql)).count().collect())
        step.rows_read = sum(counts_by_month.values())
        warn_outside_calendar(counts_by_month.pop(None, 0), calendar)

        fact = build_partitioned_fact(
            lines, dimensions, calendar, counts_by_month, warehouse.cutoff(load_time)
        )
        partition_columns = gold_layout.PARTITIONS.names
        pending_write = table.write(
            _with_load_timestamp(fact, load_time),
            partition_columns,
            sales="sum(line_total)",
        )
        table.publish(
            pending_write.folders,
            batch_id,
            dimension_tables,
            calendar=[calendar.first_day.isoformat(), calendar.last_day.isoformat()],
            silver_edition=silver_snapshot.number,
            last_key=pending_write.rows,
            row_count=pending_write.rows,
        )
        step.rows_inserted = step.rows_total = pending_write.rows
        step.rows_rejected, step.total_sales = (
            step.rows_read - pending_write.rows,
            pending_write.metrics["sales"],
        )


def build_partitioned_fact(
    lines: DataFrame,
    dimensions: Sequence[DataFrame],
    calendar: Calendar,
    counts_by_month: Mapping[date, int],
    cutoff: date,
) -> DataFrame:
    """Build the fact rows for writing, using one shuffle to partition and assign `fact_key`."""
    products, customers, territories = dimensions
    num_buckets = HASH_BLOCKS_PER_PARTITION * shuffle_partitions(lines.sparkSession)
    bucket = star.bucket_within_month(counts_by_month, num_buckets)
    keyed_df, matched_df = (
        gold_layout.with_partitions(df, cutoff).withColumn("share", bucket)
        for df in (
            star.resolve_dimension_keys(
                lines, products, customers, territories, calendar
            ),
            star.filter_matched_lines(lines, products, customers, calendar),
        )
    )
    # Each month rounds its bucket count up, and the cutoff splits each bucket of its month in two.
    block_columns = [*gold_layout.PARTITIONS.names, "share"]
    max_blocks = 2 * num_buckets + len(counts_by_month)
    return number_rows_by_block(
        keyed_df,
        "fact_key",
        block_columns,
        max_blocks,
        gold_layout.FILE_SORT_COLUMNS,
        matched_df,
    )


def warn_outside_calendar(line_count: int, calendar: Calendar) -> None:
    if line_count:
        message = (
            "Gold leaves out %d lines that were ordered outside its calendar, %s to %s"
        )
        logger.warning(message, line_count, calendar.first_day, calendar.last_day)


def reload_dimension(
    warehouse: Warehouse,
    lookups: InputTables,
    name: str,
    load_time: datetime,
    batch_id: int | None,
) -> None:
    """Fully reload a star schema dimension, or a `_history` dimension that holds all versions."""
    table = get_gold_table(warehouse, name)
    with warehouse.audit.step(batch_id, "gold.reload", name) as step:
        inputs_digest = compute_inputs_digest(warehouse, lookups, name)
        pending_write = table.write(
            _with_load_timestamp(
                build_dimension_rows(warehouse, lookups, name), load_time
            )
        )
        table.publish(
            pending_write.folders,
            batch_id,
            inputs=inputs_digest,
            last_key=pending_write.rows,
        )
        step.rows_inserted = step.rows_total = pending_write.rows


def build_dimension_rows(
    warehouse: Warehouse, lookups: InputTables, name: str, **options: bool
) -> DataFrame:
    """Build a dimension from current inputs, passing `options` to its `operators.star` builder."""
    if name == "gold_dim_date":
        return star.date_dimension(warehouse.spark, warehouse.calendar)
    builder, sources = _DIMENSION_BUILDERS[name]
    return builder(
        *(warehouse[s] if s in SILVER_TABLES else lookups[s] for s in sources),
        **options,
    )


def compute_inputs_digest(warehouse: Warehouse, lookups: InputTables, name: str) -> str:
    """Hash a dimension's source file listings, or its calendar, for change detection."""

    def list_source(source: str) -> Sequence[str]:
        if source in SILVER_TABLES:
            return warehouse.table(source).latest().folders
        return lookups.location(source).listing()

    input_state = (
        [*map(list_source, _DIMENSION_BUILDERS[name][1])]
        if name in _DIMENSION_BUILDERS
        else warehouse.calendar
    )
    return hashlib.sha256(repr(input_state).encode()).hexdigest()


def _with_load_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    return df.withColumn("load_ts", timestamp_ntz_literal(load_time))


def resolve_silver_batch_id(
    warehouse: Warehouse, run_log: DataFrame | None = None
) -> int | None:
    """Return the latest silver batch ID, which standalone gold runs are audited under.

    For silver tables that were loaded externally, `run_log` provides the batch ID.
    """
    batch_ids = [warehouse.table(name).latest().batch_id for name in SILVER_TABLES]
    if run_log is not None:
        batch_ids.append(get_latest_silver_batch(run_log))
    return max(
        (batch_id for batch_id in batch_ids if batch_id is not None), default=None
    )


def open_star(warehouse: Warehouse) -> GoldStar:
    """Read the latest fully published snapshot of the star schema."""
    fact_table = warehouse.table(STAR_FACT)
    snapshot = fact_table.latest()
    tables = {STAR_FACT: gold_layout.read_lines(fact_table, snapshot)}
    for dimension in map(warehouse.table, STAR_DIMENSIONS):
        tables[dimension.name] = dimension.read(dimension.companion_of(snapshot))
    if "calendar" not in snapshot.notes:
        return GoldStar(tables, warehouse.calendar)
    return GoldStar(
        tables, Calendar(*map(date.fromisoformat, snapshot.notes["calendar"]))
    )


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshots of the five star schema tables as Spark SQL temp views."""
    for name, df in open_star(warehouse).tables.items():
        df.createOrReplaceTempView(name)
