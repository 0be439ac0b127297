"""Catalog of the 22 sales measures, and the entry point for evaluating them together."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.measures import cells, periods, rankings, totals
from tidemart.measures.selection import (
    SUMMED_COLUMNS,
    Selection,
    PreaggregatedSelection,
)
from tidemart.measures.star import CUSTOMER
from tidemart.operators.joins import join_groups, union_all


class TableMeasure(NamedTuple):
    """A measure computed as a separate table, with its value column and required grouping keys."""

    compute: Callable[..., DataFrame]
    column: str
    groups: tuple[str, ...] = ()


# Line measures are computed together, as are period measures.
LINE_MEASURES = (
    "total_sales",
    "total_quantity",
    "average_order_value",
    "unique_customers",
    "sales_per_customer",
)
PERIOD_MEASURES = (
    "sales_mtd",
    "sales_ytd",
    "sales_previous_month",
    "mom_growth",
    "sales_previous_year",
    "yoy_growth",
    "growth_color",
    "sales_moving_average",
)
TABLE_MEASURES = {
    "sales_by_category": TableMeasure(
        totals.sales_by_category, "total_sales", ("category_name",)
    ),
    "sales_by_region": TableMeasure(
        totals.sales_by_region, "total_sales", ("state_province_name",)
    ),
    "product_contribution": TableMeasure(totals.product_contribution, "contribution"),
    "regional_contribution": TableMeasure(totals.regional_contribution, "contribution"),
    "customer_segment": TableMeasure(totals.customer_segment, "segment"),
    "top_products": TableMeasure(
        rankings.top_products, "sales_rank", ("product_name",)
    ),
    "running_total_product": TableMeasure(
        rankings.running_total_product, "running_total", ("product_name",)
    ),
    "customer_rank": TableMeasure(
        rankings.customer_rank, "sales_rank", ("customer_id",)
    ),
}
MEASURES = (*LINE_MEASURES, *PERIOD_MEASURES, *TABLE_MEASURES, "report_title")
PARAMETERIZED_MEASURES = {"top_products", "customer_segment", "sales_moving_average"}
# These need distinct order or customer counts, which can't be derived from daily aggregates.
DISTINCT_COUNT_MEASURES = {
    "average_order_value",
    "unique_customers",
    "sales_per_customer",
}


def evaluate(
    selection: Selection,
    measures: Sequence[str],
    sold_only: bool = False,
    **measure_args: Mapping[str, Any],
) -> DataFrame:
    """Return one column per measure and one row per group produced by any of the measures.

    Each measure applies or ignores the selection's filters according to its definition. Measures
    by category, state, product name or customer add that column to the grouping keys. Measures
    that only sum sales share a single scan of the order lines.

    Args:
        sold_only: Keep only the groups that have order lines matching all filters.
        measure_args: Overrides keyed by measure name: `count` for `top_products`,
            `limits` for `customer_segment`, `average_days` and `anchor` for `sales_moving_average`.
    """
    if unknown := measure_args.keys() - PARAMETERIZED_MEASURES:
        raise ValueError(
            f"Only {sorted(PARAMETERIZED_MEASURES)} take arguments, not {sorted(unknown)}"
        )
    if not measures or not set(measures) <= set(MEASURES):
        raise ValueError(f"Expected some of {list(MEASURES)}, got {list(measures)}")
    for name in measures:
        if name in TABLE_MEASURES:
            selection = selection.grouped_by(*TABLE_MEASURES[name].groups)

    measure_dfs = list(
        _compute_measure_tables(selection, measures, sold_only, measure_args)
    )
    if not measure_dfs:
        return periods.report_title(selection)
    df = union_all(measure_dfs)
    if len(measure_dfs) > 1:
        # Each DataFrame populates its own columns, so one aggregation replaces several outer joins.
        value_columns = [name for name in df.columns if name not in selection.by]
        df = df.groupBy(*selection.by).agg(
            *(expr(f"max({c}) AS {c}") for c in value_columns)
        )
    if sold_only:
        df = df.filter("line_count > 0")
    if "report_title" in measures:
        df = join_groups(df, periods.report_title(selection), keys=[])
    return df.select(*selection.by, *measures)


def _compute_measure_tables(
    selection: Selection,
    measures: Sequence[str],
    sold_only: bool,
    measure_args: Mapping[str, Mapping],
) -> Iterator[DataFrame]:
    line_measures = [name for name in LINE_MEASURES if name in measures]
    if sold_only:
        line_measures.append("line_count")
    period_measures = [name for name in PERIOD_MEASURES if name in measures]
    table_measures = [name for name in TABLE_MEASURES if name in measures]
    moving_average_args = measure_args.get("sales_moving_average", {})
    can_preaggregate = set(selection.by).isdisjoint(SUMMED_COLUMNS)
    at_line_grain = CUSTOMER.key in selection.by
    shared_selection = selection
    if bool(period_measures) + len(table_measures) > 1 and can_preaggregate:
        date_range = periods.get_required_date_range(
            selection, period_measures, **moving_average_args
        )
        shared_selection = PreaggregatedSelection.of(
            selection, date_range, at_line_grain
        )

    line_selection = (
        shared_selection
        if at_line_grain or DISTINCT_COUNT_MEASURES.isdisjoint(line_measures)
        else selection
    )
    pending = dict.fromkeys(table_measures, shared_selection)
    if sold_only and table_measures and can_preaggregate:
        cells_df = totals.compute_line_metrics(
            line_selection, *dict.fromkeys(["total_sales", *line_measures])
        )
        result_df, pending = cells.with_measures(
            cells_df, shared_selection, table_measures, measure_args
        )
        yield result_df
    elif line_measures:
        yield totals.compute_line_metrics(line_selection, *line_measures)
    if period_measures:
        yield periods.compute_period_metrics(
            shared_selection,
            *period_measures,
            sold_only=sold_only,
            **moving_average_args,
        )
    for name, pending_selection in pending.items():
        compute, column, _ = TABLE_MEASURES[name]
        measure_df = compute(pending_selection, **measure_args.get(name, {}))
        yield measure_df.selectExpr(*selection.by, f"{column} AS {name}")
