from datetime import date
from itertools import count

import pytest

from tests.support.compare import assert_same_rows, values
from tests.support.rows import (
    NOW,
    make_address,
    customer,
    line,
    product,
    make_subcategory,
    make_version,
)
from tidemart.measures import (
    Selection,
    SilverStar,
    at_least,
    at_most,
    between,
    evaluate,
    one_of,
    periods,
    rankings,
    totals,
)
from tidemart.measures.periods import compute_period_metrics
from tidemart.measures.selection import COLUMNS
from tidemart.model.calendar import Calendar
from tidemart.plans.gold import open_star, rebuild_star
from tidemart.plans.setup import adopt_silver
from tidemart.sources.inputs import InputTables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
AXLE, BOLT, COG, DISC = 1, 2, 3, 4


@pytest.fixture
def star_of(given):
    """Return a factory that builds a star schema with four products and four customers.

    Each sale is a (date, amount, product ID, customer ID) tuple; the IDs are optional.
    """

    def build_star(*sales):
        line_ids = count()

        def make_sale(day, amount, product_id=AXLE, customer_id=1):
            keys = {"product_id": product_id, "customer_id": customer_id}
            return line(
                next(line_ids), day, amount, sales_order_id=day.toordinal(), **keys
            )

        inputs = given(
            silver_fact=[make_sale(*sale) for sale in sales],
            silver_product=[
                make_version(
                    product(key, product_name=name, product_subcategory_id=key % 2)
                )
                for key, name in enumerate(["axle", "bolt", "cog", "disc"], start=1)
            ],
            product_subcategory=[make_subcategory(1, "Odd")],
            silver_customer=[make_version(customer(key)) for key in (1, 2, 3, 4)],
            customer_address=[
                make_address(1, 1, "Hill", "East"),
                make_address(2, 1, "Lake", "East"),
                make_address(3, 1, "Moor", "West"),
            ],
        )
        return SilverStar(inputs, Calendar.of_years(2023, 2025))

    return build_star


def test_line_measures(star_of):
    star = star_of((JANUARY, 10), (JANUARY, 20), (MARCH, 60), (MARCH, 500, 99))
    measures = [
        "total_sales",
        "total_quantity",
        "average_order_value",
        "sales_per_customer",
    ]
    assert values(evaluate(Selection(star), measures)) == [(90, 3, 45, 90)]


def test_total_at_threshold_is_assigned_to_higher_segment(star_of):
    star = star_of(
        (MARCH, 10000, AXLE, 1), (MARCH, 5000, AXLE, 2), (MARCH, "999.99", AXLE, 3)
    )
    segments_df = totals.customer_segment(Selection(star, ["customer_id"]))
    assert [
        segment for _, segment in values(segments_df, "customer_id", "segment")
    ] == [
        "High Value",
        "Medium Value",
        "At Risk",
        "At Risk",
    ]


def test_regional_contribution_denominator_ignores_only_state(star_of):
    star = star_of((MARCH, 30, AXLE, 1), (MARCH, 10, AXLE, 2), (MARCH, 60, AXLE, 3))
    selection = Selection(
        star, ["state_province_name"], {"state_province_name": at_least("Lake")}
    )
    assert values(totals.regional_contribution(selection), "contribution") == [0.1, 0.6]
    by_country_df = totals.regional_contribution(
        selection.grouped_by("country_region_name")
    )
    assert values(by_country_df, "contribution") == [0.25, 1]


def test_product_contribution_denominator_ignores_only_product_filters(star_of):
    star = star_of((MARCH, 30, AXLE, 1), (MARCH, 10, BOLT, 1), (MARCH, 60, BOLT, 3))
    filters = {"category_name": one_of(None), "country_region_name": one_of("East")}
    assert values(totals.product_contribution(Selection(star, filters=filters))) == [
        (10, 0.25)
    ]


def test_period_measures_include_sales_outside_selected_months(star_of):
    star = star_of((JANUARY, 100), (MARCH, 50), (date(2023, 3, 31), 40))
    selection = Selection(
        star, ["month_start"], {"month_start": between(FEBRUARY, MARCH)}
    )
    measures = ["sales_ytd", "mom_growth", "yoy_growth", "growth_color", "report_title"]
    title = "Sales Report: 2024-02-01 to 2024-03-31"
    assert values(evaluate(selection, measures)) == [
        (FEBRUARY, 100, -1, None, "Red", title),
        (MARCH, 150, None, 0.25, "Green", title),
    ]
    assert values(evaluate(selection, ["sales_ytd"], sold_only=True)) == [(MARCH, 150)]


def test_partial_month_is_compared_with_full_previous_month(star_of):
    star = star_of(
        (FEBRUARY, 1), (date(2024, 2, 29), 2), (MARCH, 4), (date(2024, 3, 21), 8)
    )
    selection = Selection(
        star, filters={"calendar_date": between(date(2024, 3, 10), date(2024, 3, 20))}
    )
    metrics_df = compute_period_metrics(
        selection, "total_sales", "sales_mtd", "sales_previous_month"
    )
    assert values(metrics_df) == [(None, 4, 3)]


@pytest.mark.parametrize(
    ("first_day", "last_day", "previous_year"),
    [
        (date(2024, 2, 29), date(2024, 2, 29), 1),
        (date(2024, 2, 20), date(2024, 3, 5), 1),
        (date(2025, 2, 28), date(2025, 2, 28), 10),
        (date(2025, 2, 1), date(2025, 2, 28), 110),
    ],
)
def test_previous_year_sales_count_leap_days_once(
    star_of, first_day, last_day, previous_year
):
    star = star_of(
        (date(2023, 2, 28), 1), (date(2024, 2, 28), 10), (date(2024, 2, 29), 100)
    )
    selection = Selection(star, filters={"calendar_date": between(first_day, last_day)})
    assert values(compute_period_metrics(selection, "sales_previous_year")) == [
        (previous_year,)
    ]


def test_moving_average_skips_days_without_sales(star_of):
    last_days = date(2024, 1, 30), date(2024, 1, 31)
    star = star_of((JANUARY, 10), (last_days[0], 20), (last_days[1], 60))
    selection = Selection(
        star, ["calendar_date"], {"calendar_date": one_of(*last_days)}
    )
    assert values(
        evaluate(selection, ["sales_moving_average"]), "sales_moving_average"
    ) == [15, 40]


def test_top_products_keeps_ties_at_cutoff_and_ranks_per_group(star_of):
    amounts = {AXLE: 9, BOLT: 7, COG: 7, DISC: 1}
    star = star_of(*((MARCH, amount, key) for key, amount in amounts.items()))
    overall = rankings.top_products(Selection(star), count=2)
    assert values(overall, "product_name", "sales_rank") == [
        ("axle", 1),
        ("bolt", 2),
        ("cog", 2),
    ]
    by_category = rankings.top_products(Selection(star, ["category_name"]), count=1)
    assert values(by_category, "category_name", "product_name") == [
        (None, "bolt"),
        ("Odd", "axle"),
    ]


def test_running_total_includes_filtered_out_products(star_of):
    star = star_of((MARCH, 5, AXLE), (MARCH, 100, BOLT), (MARCH, 1, COG))
    selection = Selection(star, filters={"category_name": one_of("Odd")})
    assert values(evaluate(selection, ["running_total_product"])) == [
        ("axle", 5),
        ("cog", 106),
    ]


def test_customer_rank_is_computed_over_all_customers(star_of):
    star = star_of((MARCH, 9, AXLE, 1), (MARCH, 9, AXLE, 2), (MARCH, -4, AXLE, 3))
    assert values(evaluate(Selection(star), ["customer_rank"])) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 2),
    ]
    west_selection = Selection(
        star, ["calendar_year"], {"country_region_name": one_of("West")}
    )
    assert values(evaluate(west_selection, ["customer_rank"])) == [(2024, 3, 3)]


def test_combined_evaluation_matches_individual_measures(spark, sample_dir):
    star = SilverStar(InputTables(spark, sample_dir), Calendar.of_years(2021, 2024))
    filters = {
        "calendar_date": between(date(2024, 2, 10), date(2024, 5, 20)),
        "list_price": at_least(20),
        "state_province_name": at_most("M"),
    }
    selection = Selection(
        star, ["month_start", "category_name", "state_province_name"], filters
    )
    measures = [
        "sales_ytd",
        "sales_previous_year",
        "product_contribution",
        "regional_contribution",
    ]
    measures += ["total_sales", "total_quantity"]
    combined_df = evaluate(selection, measures)
    for measure in measures:
        single_df = evaluate(selection, [measure]).dropna(subset=measure)
        assert (
            values(combined_df.dropna(subset=measure), *single_df.columns)
            == values(single_df)
            != []
        )


@pytest.mark.parametrize("column", ["order_qty", "line_total"])
def test_aggregated_column_can_be_a_grouping_key(star_of, column):
    star = star_of((JANUARY, 1), (JANUARY, 1), (MARCH, 1))
    measures = [
        "total_sales",
        "total_quantity",
        "product_contribution",
        "regional_contribution",
    ]
    assert values(evaluate(Selection(star, [column]), measures)) == [
        (1, 3, 3, 1.0, 1.0)
    ]


def test_rejects_unknown_columns_and_measures(star_of):
    with pytest.raises(ValueError, match="colour"):
        Selection(star_of(), ["colour"])
    with pytest.raises(ValueError, match="profit"):
        evaluate(Selection(star_of()), ["profit"])


def test_gold_star_matches_silver_star(spark, awkward_dir, warehouse):
    inputs = InputTables(spark, awkward_dir)
    adopt_silver(warehouse, inputs)
    rebuild_star(warehouse, inputs, NOW, 1)
    columns = sorted(COLUMNS - {"territory_key"})
    stars = (open_star(warehouse), SilverStar(inputs, warehouse.calendar))
    gold_rows, silver_rows = (
        values(Selection(star, columns).lines(), *columns) for star in stars
    )
    assert gold_rows
    assert_same_rows(gold_rows, silver_rows)


def test_evaluate_forwards_arguments_to_measures(star_of):
    sales = (
        (JANUARY, 10, AXLE),
        (date(2024, 1, 31), 30, AXLE),
        (date(2025, 12, 30), 7, AXLE),
    )
    star = star_of(*sales, (JANUARY, 5, BOLT))
    selection = Selection(star, filters={"month_start": one_of(JANUARY)})
    measures = ["top_products", "customer_segment", "sales_moving_average"]
    measure_kwargs = {
        "top_products": {"count": 1},
        "customer_segment": {"limits": {"Some": 6}},
    }
    for anchor, average in (("row", 30), ("calendar_end", 7)):
        measure_kwargs["sales_moving_average"] = {"average_days": 2, "anchor": anchor}
        result_df = evaluate(selection, measures, sold_only=True, **measure_kwargs)
        assert values(result_df) == [
            ("axle", 1, "Some", average),
            ("bolt", None, "At Risk", None),
        ]


@pytest.mark.parametrize("dates", [[], ["calendar_date"]])
def test_timeline_size_scales_with_sales_not_calendar(star_of, monkeypatch, dates):
    timelines = []
    with_windows = periods._with_windows
    monkeypatch.setattr(
        periods,
        "_with_windows",
        lambda *args: timelines.append(args[0]) or with_windows(*args),
    )
    star = star_of((date(2025, 1, 1), 1), (date(2025, 3, 1), 2, AXLE, 2))
    selection = Selection(star, ["customer_id", *dates])
    metrics_df = compute_period_metrics(
        selection, "sales_moving_average", "sales_ytd", sold_only=bool(dates)
    )
    assert values(metrics_df, "customer_id", "sales_ytd") == [(1, 1), (2, 2)]
    assert timelines[0].count() <= 6
