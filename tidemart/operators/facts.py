"""Incremental load of order lines into the silver fact table.

A line is inserted once, from its latest insert and its order's latest header. After that only a
correction can change it, and only within the correction window. Deletes and header changes never
alter an existing line.

`plan_load` computes a batch's effect on each line it references; the plan is no larger than the
batch. `apply_plan`, `waiting_inserts` and `compute_monthly_product_deltas` consume that plan.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tidemart.functions.changes import has_operation
from tidemart.functions.times import timestamp_ntz_sql
from tidemart.model import schemas
from tidemart.model.batch import Batch
from tidemart.model.feeds import (
    DELETE,
    DETAIL_FEED,
    EFFECTIVE_OPERATIONS,
    HEADER_FEED,
    INSERT,
    LOG_ORDER,
    UPDATE,
    UPSERT_OPERATIONS,
)
from tidemart.operators.joins import join_lookup, union_all
from tidemart.operators.membership import prefilter_by_keys
from tidemart.operators.ordering import get_last_per_key
from tidemart.operators.sizes import is_small
from tidemart.operators.validation import filter_valid_changes

LINE, ORDER = DETAIL_FEED.key, HEADER_FEED.key

CORRECTION_DAYS = 7

# Order date boundaries for range partitioning the fact table; each is an inclusive lower bound.
RANGE_BOUNDS = (date(2022, 1, 1), date(2023, 1, 1), date(2024, 1, 1))

# Columns inherited from the header, compared to detect a correction, and overwritten by one.
HEADER_COLUMNS = ("customer_id", "territory_id", "order_date", "ship_date", "due_date")
COMPARED_COLUMNS = ("order_qty", "unit_price", "unit_price_discount")
CORRECTED_COLUMNS = (*COMPARED_COLUMNS, "line_total")


class CarryoverState(NamedTuple):
    """State from earlier batches: their `waiting_inserts` and each one's `get_latest_headers`."""

    waiting_inserts: DataFrame
    headers: DataFrame


def get_correction_cutoff(process_time: datetime, days: int = CORRECTION_DAYS) -> date:
    """Return the earliest order date whose midnight is at most `days` before `process_time`."""
    cutoff_ts = process_time - timedelta(days=days)
    return (
        cutoff_ts.date()
        if cutoff_ts.time() == time.min
        else cutoff_ts.date() + timedelta(days=1)
    )


def bucket_order_date(bounds: Sequence[date] = RANGE_BOUNDS) -> Column:
    """Return a line's bucket index: the number of bounds on or before its order date."""
    return expr(
        " + ".join(["0", *(f"int(order_date >= DATE '{bound}')" for bound in bounds)])
    )


def get_latest_headers(headers: DataFrame) -> DataFrame:
    """Return each order's latest insert or update, with the columns that its lines inherit."""
    upserts = headers.filter(has_operation(UPSERT_OPERATIONS)).select(
        ORDER, *LOG_ORDER, *HEADER_COLUMNS
    )
    return get_last_per_key(upserts, [ORDER], LOG_ORDER)


def plan_load(
    fact: DataFrame,
    details: DataFrame,
    headers: DataFrame,
    cutoff: date,
    carryover: CarryoverState | None = None,
) -> DataFrame:
    """Build the load plan for a batch of valid changes: `classify_changes` without the no-ops.

    Lines ordered before `cutoff` can't be corrected, so they and the carryover headers are searched
    only for the ids of the batch's inserts. Those ids are recent, so the scans can skip nearly all
    data. Waiting inserts, which may be years old, are known to have no match in either.
    """
    inserts = details.filter(f"cdc_op = {INSERT}")
    existing = _read_referenced_lines(fact, cutoff, details, inserts)
    if carryover:
        details = union_all([details, carryover.waiting_inserts])
        headers = union_all(
            [headers, prefilter_by_keys(carryover.headers, inserts, ORDER)]
        )
    classified = classify_changes(existing, details, headers, cutoff)
    return classified.selectExpr(
        "* EXCEPT (last_insert, last_update, loaded_line)",
        "if(insert_outcome = 'waiting', last_insert, NULL) AS waiting",
    ).filter("new_line IS NOT NULL OR waiting IS NOT NULL")


def classify_changes(
    existing: DataFrame, details: DataFrame, headers: DataFrame, cutoff: date
) -> DataFrame:
    """Classify the changes, returning one row per line that has a valid insert or update.

    `last_insert` and `last_update` hold those changes, and `insert_outcome` and `update_outcome`
    their results. `old_line` is the existing line, `loaded_line` its state after inserts are
    applied, and `new_line` its final state, if the batch inserts or corrects it.
    """
    change_struct = f"struct({', '.join([*LOG_ORDER, *DETAIL_FEED.values])})"
    line_changes = (
        details.filter(has_operation(UPSERT_OPERATIONS))
        .groupBy(LINE)
        .agg(
            expr(
                f"max({change_struct}) FILTER (WHERE cdc_op = {INSERT}) AS last_insert"
            ),
            expr(
                f"max({change_struct}) FILTER (WHERE cdc_op = {UPDATE}) AS last_update"
            ),
        )
        .join(
            existing.selectExpr(LINE, f"{_build_line_struct_sql('')} AS old_line"),
            LINE,
            "left",
        )
        .selectExpr("*", f"last_insert.{ORDER}")
    )
    order_headers = get_latest_headers(headers).selectExpr(
        ORDER, f"struct({', '.join(HEADER_COLUMNS)}) AS header"
    )
    with_header = join_lookup(
        line_changes, order_headers, ORDER, "left", keys_from=details
    )
    return _classify_updates(_classify_inserts(with_header), cutoff).drop(
        ORDER, "header"
    )


def _classify_inserts(lines: DataFrame) -> DataFrame:
    outcome = """
        CASE WHEN last_insert IS NULL THEN NULL
             WHEN old_line IS NOT NULL THEN 'already_loaded'
             WHEN header IS NULL THEN 'waiting'
             ELSE 'inserted' END AS insert_outcome"""
    header_fields = {name: f"header.{name}" for name in HEADER_COLUMNS}
    inserted_line = _build_line_struct_sql(
        "last_insert.", load_lsn="last_insert.start_lsn", **header_fields
    )
    loaded_line = (
        f"if(insert_outcome = 'inserted', {inserted_line}, old_line) AS loaded_line"
    )
    return lines.selectExpr("*", outcome).selectExpr("*", loaded_line)


def _classify_updates(lines: DataFrame, cutoff: date) -> DataFrame:
    is_unchanged = " AND ".join(
        f"last_update.{name} = loaded_line.{name}" for name in COMPARED_COLUMNS
    )
    outcome = f"""
        CASE WHEN last_update IS NULL THEN NULL
             WHEN loaded_line IS NULL THEN 'unknown_line'
             WHEN loaded_line.order_date < DATE '{cutoff}' THEN 'too_late'
             WHEN {is_unchanged} THEN 'unchanged'
             ELSE 'corrected' END AS update_outcome"""
    corrected_fields = {name: f"last_update.{name}" for name in CORRECTED_COLUMNS}
    corrected_line = _build_line_struct_sql(
        "loaded_line.", load_lsn="last_update.start_lsn", **corrected_fields
    )
    new_line = f"""
        CASE WHEN update_outcome = 'corrected' THEN {corrected_line}
             WHEN insert_outcome = 'inserted' THEN loaded_line END AS new_line"""
    return lines.selectExpr("*", outcome).selectExpr("*", new_line)


def build_upsert_rows(plan: DataFrame, batch: Batch) -> DataFrame:
    """Return the lines that the plan inserts or corrects, as fact rows with batch audit columns."""
    return plan.filter("new_line IS NOT NULL").selectExpr(
        LINE,
        "new_line.*",
        f"{timestamp_ntz_sql(batch.process_time)} AS load_ts",
        f"{batch.id}L AS batch_id",
    )


def waiting_inserts(plan: DataFrame) -> DataFrame:
    """Return the inserts whose order has no header yet, as feed rows to retry in the next batch."""
    return plan.filter("waiting IS NOT NULL").selectExpr(LINE, "waiting.*")


def apply_plan(
    fact: DataFrame, plan: DataFrame, batch: Batch, cutoff: date
) -> DataFrame:
    """Return `fact` with the plan applied. Lines ordered before `cutoff` are never shuffled."""
    corrected_ids = plan.filter("update_outcome = 'corrected'").select(LINE)
    if is_small(corrected_ids):
        unchanged = [fact.join(broadcast(corrected_ids), LINE, "left_anti")]
    else:
        historical, recent = _split_at_cutoff(fact, cutoff)
        unchanged = [historical, recent.join(corrected_ids, LINE, "left_anti")]
    return union_all([*unchanged, build_upsert_rows(plan, batch)])


def compute_change_outcomes(
    fact: DataFrame, details: DataFrame, headers: DataFrame, cutoff: date
) -> DataFrame:
    """Return the `outcome` of each line's raw deletes, inserts and updates, for reconciliation.

    `sales_delta` is their effect on the fact table's total sales.
    """
    valid_details = filter_valid_changes(details, DETAIL_FEED)
    existing = _read_referenced_lines(fact, cutoff, valid_details, valid_details)
    classified = classify_changes(
        existing, valid_details, filter_valid_changes(headers, HEADER_FEED), cutoff
    )
    delivered = (
        details.filter(has_operation(EFFECTIVE_OPERATIONS))
        .select(LINE, "cdc_op")
        .distinct()
    )
    outcome = f"""
        CASE cdc_op WHEN {DELETE} THEN 'ignored'
                    WHEN {INSERT} THEN coalesce(insert_outcome, 'rejected')
                    ELSE coalesce(update_outcome, 'rejected') END"""
    sales_delta = """
        CASE outcome WHEN 'inserted' THEN loaded_line.line_total
                     WHEN 'corrected' THEN new_line.line_total - loaded_line.line_total
                     ELSE 0 END"""
    return (
        delivered.join(classified, LINE, "left")
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr(LINE, "cdc_op", "outcome", f"{sales_delta} AS sales_delta")
    )


def aggregate_monthly_product_sales(fact: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and sales by order month and product."""
    return _sum_by_month_and_product(fact.withColumn("sign", lit(1)))


def compute_monthly_product_deltas(plan: DataFrame) -> DataFrame:
    """Compute a plan's deltas to `aggregate_monthly_product_sales`, for affected groups only."""
    changed = plan.filter("new_line IS NOT NULL")
    signed_lines = changed.selectExpr(
        "stack(2, 1, new_line, -1, old_line) AS (sign, line)"
    )
    return _sum_by_month_and_product(
        signed_lines.filter("line IS NOT NULL").selectExpr("sign", "line.*")
    )


def _sum_by_month_and_product(signed_lines: DataFrame) -> DataFrame:
    month = expr("trunc(order_date, 'month') AS month_start")
    return signed_lines.groupBy(month, "product_id").agg(
        expr("sum(sign) AS line_count"),
        expr("sum(sign * order_qty) AS total_quantity"),
        expr("sum(if(sign > 0, line_total, -line_total)) AS total_sales"),
    )


def _read_referenced_lines(
    fact: DataFrame, cutoff: date, recent_ids: DataFrame, historical_ids: DataFrame
) -> DataFrame:
    """Read all columns of recent lines, but only the id and order date of historical ones."""
    historical, recent = _split_at_cutoff(fact, cutoff)
    historical_dates = prefilter_by_keys(
        historical.select(LINE, "order_date"), historical_ids, LINE
    )
    return union_all([prefilter_by_keys(recent, recent_ids, LINE), historical_dates])


def _split_at_cutoff(fact: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return fact.filter(f"order_date < DATE '{cutoff}'"), fact.filter(
        f"order_date >= DATE '{cutoff}'"
    )


def _build_line_struct_sql(prefix: str, **overrides: str) -> str:
    """Build the SQL for a line struct; fields not in `overrides` are qualified with `prefix`."""
    names = [*schemas.ORDER_LINE.names[1:], "load_lsn"]
    fields = (f"{overrides.get(name, prefix + name)} AS {name}" for name in names)
    return f"struct({', '.join(fields)})"
