"""Test measures with ad hoc groupings and filters against the reference implementation."""

import operator
from datetime import date
from functools import partial

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.measure_model import FilterContext, make_calendar_row, date_range
from tidemart.measures import MEASURES, between
from tidemart.queries.sales import AD_HOC_GROUPS, ad_hoc_measures
from tidemart.queries.sql import load_statement

CALENDAR = [
    make_calendar_row(day) for day in date_range(date(2021, 1, 1), date(2024, 12, 31))
]
LIST_MEASURES = ("top_products", "running_total_product", "customer_rank")
NON_LIST_MEASURES = [name for name in MEASURES if name not in LIST_MEASURES]
SCALAR_MEASURES = [
    name for name in NON_LIST_MEASURES if not name.startswith("sales_by")
]

# Each case is (measures, group-by columns, inclusive filter range per column).
SELECTIONS = {
    "the defaults": (MEASURES, AD_HOC_GROUPS, {"calendar_year": (2024, 2024)}),
    "no lists": (NON_LIST_MEASURES, AD_HOC_GROUPS, {"calendar_year": (2024, 2024)}),
    "no groups": (
        SCALAR_MEASURES,
        [],
        {"calendar_date": (date(2024, 2, 28), date(2024, 4, 9))},
    ),
    "months across years": (
        SCALAR_MEASURES,
        ["calendar_month", "territory_name"],
        {"is_weekend": (False, False), "state_province_name": ("Hill", "Lake")},
    ),
    "all 22": (
        MEASURES,
        ["calendar_year"],
        {"list_price": (20, 20), "customer_id": (0, 100)},
    ),
}


def make_range_predicate(lower_bound, upper_bound):
    return lambda value: value is not None and lower_bound <= value <= upper_bound


@pytest.mark.parametrize(
    ("measures", "by", "ranges"), SELECTIONS.values(), ids=list(SELECTIONS)
)
def test_every_cell_matches_reference(spark, awkward_dir, measures, by, ranges):
    columns, rows = run_sql(awkward_dir, load_statement("star_lines"))
    lines = [dict(zip(columns, row, strict=True)) for row in rows]
    lines = [line | make_calendar_row(line["order_date"]) for line in lines]
    customer_ids = [
        row[0] for row in run_sql(awkward_dir, load_statement("current_customers"))[1]
    ]
    base_context = FilterContext(
        lines,
        CALENDAR,
        {column: make_range_predicate(*bounds) for column, bounds in ranges.items()},
    )

    filters = {column: between(*bounds) for column, bounds in ranges.items()}
    result = ad_hoc_measures(
        spark, awkward_dir, measures=measures, by=by, filters=filters
    )
    group_columns = result.columns[: -len(measures)]
    rows_by_group = {
        row[: len(group_columns)]: row.asDict() for row in result.collect()
    }
    assert rows_by_group.keys() == {
        tuple(line[name] for name in group_columns)
        for line in base_context.passing(lines)
    }
    assert rows_by_group

    for row in rows_by_group.values():
        cell_context = base_context.lifting(
            [], **{name: partial(operator.eq, row[name]) for name in group_columns}
        )
        expected = cell_context.measures()
        if "customer_rank" in measures:
            expected |= cell_context.list_measures(row["product_name"], customer_ids)
        checked_measures = set(measures) - {"report_title"}
        assert_same_rows(
            [(n, row[n]) for n in checked_measures],
            [(n, expected[n]) for n in checked_measures],
        )
