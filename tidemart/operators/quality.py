"""Data quality and freshness metrics for warehouse tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tidemart.functions.changes import has_operation
from tidemart.functions.ratios import safe_divide
from tidemart.functions.times import timestamp_ntz_literal, whole_minutes_between
from tidemart.model import schemas
from tidemart.model.calendar import Calendar
from tidemart.model.feeds import (
    CUSTOMERS,
    EFFECTIVE_OPERATIONS,
    FACT_TABLE,
    PRODUCTS,
    Feed,
)
from tidemart.operators.changes import CHANGE_KEY_COLUMNS, filter_after_loaded_lsn
from tidemart.operators.joins import join_lookup, union_all
from tidemart.operators.membership import with_id_flags
from tidemart.operators.star import build_calendar_predicate

# Accuracy rules for order lines. Casting the discount factor to a narrower decimal keeps the
# multiplication exact; a discount that overflows the cast already violates the second rule.
LINE_RULES = (
    "order_qty > 0",
    "unit_price_discount BETWEEN 0 AND 1",
    "abs(line_total - order_qty * unit_price * try_cast(1 - unit_price_discount AS decimal(5,4)))"
    " <= 0.01",
    "ship_date IS NULL OR ship_date >= order_date",
)

_IS_STAR_ELIGIBLE = (
    "product_state = 'current' AND customer_state = 'current' AND in_calendar"
)


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count and null ratio of every column, in one pass per table."""

    def count_table_nulls(name: str, df: DataFrame) -> DataFrame:
        counts_sql = ", ".join(
            f"'{column}', count(*) - count({column})" for column in df.columns
        )
        return df.selectExpr(
            "count(*) AS row_count", f"map({counts_sql}) AS nulls"
        ).selectExpr(
            f"'{name}' AS table_name",
            "row_count",
            "explode(nulls) AS (column_name, null_count)",
        )

    null_counts = union_all(count_table_nulls(name, df) for name, df in tables.items())
    null_share = safe_divide("null_count", "row_count").alias("null_share")
    return null_counts.select(
        "table_name", "column_name", "row_count", "null_count", null_share
    )


def compute_quality_score(
    df: DataFrame,
    columns: Sequence[str],
    rules: Sequence[str],
    fk_checks: Mapping[str, str],
) -> DataFrame:
    """Return one row of quality percentages, with their mean as `quality_score`.

    A metric with a zero denominator scores 100.

    Args:
        columns: Columns whose percentage of non-null values is the `completeness`.
        rules: SQL predicates; the percentage of rows that pass all of them is the `accuracy`.
        fk_checks: Maps each foreign key column to a SQL predicate for whether it resolves. The
            percentage of non-null keys that resolve is the `consistency`.
    """
    metrics = {
        "completeness": (
            [f"count({column})" for column in columns],
            [f"{len(columns)} * count(*)"],
        ),
        "accuracy": (
            [f"count_if({' AND '.join(f'({rule})' for rule in rules)})"],
            ["count(*)"],
        ),
        "consistency": (
            [
                f"count_if({column} IS NOT NULL AND ({check}))"
                for column, check in fk_checks.items()
            ],
            [f"count({column})" for column in fk_checks],
        ),
    }
    percentages = [
        f"coalesce(100 * try_divide({' + '.join(passed)}, {' + '.join(total)}), 100) AS {name}"
        for name, (passed, total) in metrics.items()
    ]
    mean_sql = f"({' + '.join(metrics)}) / {len(metrics)} AS quality_score"
    return df.selectExpr(*percentages).selectExpr("*", mean_sql)


def compute_fact_quality(
    fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    territories: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Score the silver fact's quality against the dimensions the star schema would contain."""
    known_territories = territories.selectExpr("territory_id", "true AS has_territory")
    lines = with_link_states(fact, products, customers, calendar)
    fk_checks = {
        "product_id": "product_state = 'current'",
        "customer_id": "customer_state = 'current'",
        "order_date": "in_calendar",
        "territory_id": "has_territory",
    }
    joined = join_lookup(
        lines, known_territories, "territory_id", "left", keys_from=fact
    )
    return compute_quality_score(
        joined, schemas.ORDER_LINE.names, LINE_RULES, fk_checks
    )


def with_link_states(
    fact: DataFrame, products: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add `in_calendar` and the state of each line's product and customer foreign keys.

    `product_state` and `customer_state` are `current`, `closed` or `unknown` (no dimension row).
    """
    lines = fact.selectExpr(
        "*", f"{build_calendar_predicate('order_date', calendar)} AS in_calendar"
    )
    state = expr("if(is_live, 'current', if(is_known, 'closed', 'unknown'))")
    for dimension, versions in ((PRODUCTS, products), (CUSTOMERS, customers)):
        flagged = with_id_flags(
            lines,
            versions,
            dimension.key,
            keys_from=fact,
            is_live="is_current",
            is_known="true",
        )
        lines = flagged.withColumn(f"{dimension.name}_state", state).drop(
            "is_live", "is_known"
        )
    return lines


def find_dropped_lines(
    fact: DataFrame, products: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return lines excluded from the star schema, with the foreign key states that explain why."""
    return with_link_states(fact, products, customers, calendar).filter(
        f"NOT ({_IS_STAR_ELIGIBLE})"
    )


def reconcile_row_counts(
    fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: Calendar,
    expected: Mapping[str, int] | None = None,
) -> DataFrame:
    """Compare silver and derived gold row counts with each silver table's distinct key count.

    Historical versions produce a positive `difference`, and rows excluded from the star schema
    produce a negative one.

    Args:
        expected: Overrides for the expected row counts, by table name.
    """

    def summarize_counts(
        key_states: DataFrame, silver_table: str, gold_table: str
    ) -> DataFrame:
        totals = key_states.selectExpr(
            "count(*) AS expected_rows",
            "coalesce(sum(version_count), 0) AS silver_rows",
            "count_if(is_live) AS gold_rows",
        )
        unpivot_sql = (
            f"stack(2, '{silver_table}', silver_rows, '{gold_table}', gold_rows)"
        )
        return totals.selectExpr(
            "expected_rows", f"{unpivot_sql} AS (table_name, actual_rows)"
        )

    lines = with_link_states(fact, products, customers, calendar)
    line_states = _aggregate_key_states(
        lines, "sales_order_detail_id", _IS_STAR_ELIGIBLE
    )
    counts = union_all(
        [
            summarize_counts(
                _aggregate_key_states(products, PRODUCTS.key),
                PRODUCTS.table,
                "gold_dim_product",
            ),
            summarize_counts(
                _aggregate_key_states(customers, CUSTOMERS.key),
                CUSTOMERS.table,
                "gold_dim_customer",
            ),
            summarize_counts(line_states, FACT_TABLE, "gold_fact_sales"),
        ]
    )
    overrides = (
        when(col("table_name") == name, count)
        for name, count in (expected or {}).items()
    )
    counts = counts.withColumn("expected_rows", coalesce(*overrides, "expected_rows"))
    difference_sql = "actual_rows - expected_rows AS difference"
    return counts.selectExpr(
        "table_name", "expected_rows", "actual_rows", difference_sql
    )


def _aggregate_key_states(
    df: DataFrame, key: str, live_predicate: str = "is_current"
) -> DataFrame:
    return df.groupBy(key).agg(
        expr(f"bool_or({live_predicate}) AS is_live"), expr("count(*) AS version_count")
    )


def compute_staleness(tables: Sequence[DataFrame], now: datetime) -> DataFrame:
    """Return one row with the `last_load` time across all tables and its age in whole minutes."""
    load_times = union_all(table.select("load_ts") for table in tables)
    minutes = whole_minutes_between(col("last_load"), timestamp_ntz_literal(now))
    return load_times.selectExpr("max(load_ts) AS last_load").withColumn(
        "latency_minutes", minutes
    )


def count_pending_changes(
    stored: DataFrame, changes: DataFrame, feed: Feed
) -> DataFrame:
    """Return one row counting the distinct `pending_changes` after the table's last loaded LSN."""
    pending = filter_after_loaded_lsn(
        changes.filter(has_operation(EFFECTIVE_OPERATIONS)), stored
    )
    change_key = ", ".join([feed.key, *CHANGE_KEY_COLUMNS])
    return pending.selectExpr(f"count(DISTINCT {change_key}) AS pending_changes")
