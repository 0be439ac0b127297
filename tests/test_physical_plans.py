"""Tests for the physical plan properties that determine whether reports scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import trunc

from tidemart.measures import Selection, between, evaluate, one_of
from tidemart.measures.details import drill_through
from tidemart.measures.totals import compute_line_metrics
from tidemart.model.feeds import DIMENSIONS, FACT_TABLE
from tidemart.operators import star
from tidemart.operators.membership import prefilter_by_keys
from tidemart.plans import gold
from tidemart.plans.setup import adopt_silver
from tidemart.queries import quality, sales
from tidemart.queries.common import CALENDAR, NOW, read_silver_star
from tidemart.queries.index import discover_queries
from tidemart.sources.inputs import InputTables
from tidemart.sources.scratch import materialize


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_fact_scans(plan):
    return re.findall(r"FileScan .*silver_fact.*", plan)


@pytest.mark.parametrize(
    "name",
    ["product_contribution", "top_products", "yoy_growth", "sales_at_historic_cost"],
)
def test_scans_fact_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, sample_dir))
    assert len(find_fact_scans(plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_combining_sums_with_other_measures_does_not_rescan_fact(
    spark, sample_dir, plan_of
):
    selection = Selection(
        read_silver_star(spark, sample_dir), ["month_start", "category_name"]
    )
    measures = ["total_sales", "total_quantity", "sales_ytd", "product_contribution"]
    assert not find_fact_scans(plan_of(evaluate(selection, measures, sold_only=True)))


def test_month_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir, plan_of):
    filters = {"month_start": between(date(2024, 4, 1), date(2024, 6, 1))}
    selection = Selection(read_silver_star(spark, sample_dir), filters=filters)
    (scan,) = find_fact_scans(plan_of(compute_line_metrics(selection, "total_sales")))
    assert "GreaterThanOrEqual(order_date,2024-04-01)" in scan
    assert "LessThanOrEqual(order_date,2024-06-30)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == ["customer_id", "product_id", "order_date", "line_total"]


@pytest.mark.parametrize("query", [sales.sales_by_region, quality.gold_dropped_lines])
def test_large_dimensions_are_not_broadcast(
    spark, sample_dir, plan_of, query, as_if_large
):
    plan = plan_of(query(spark, sample_dir))
    broadcast_scans = re.findall(
        r"- BroadcastExchange.*?FileScan parquet \[(.*?)\]", plan, re.DOTALL
    )
    assert all("_salts" in columns for columns in broadcast_scans)


def test_fact_partitioning_and_row_numbering_share_one_shuffle(
    spark, sample_dir, plan_of
):
    inputs = InputTables(spark, sample_dir)
    keyed_dims = [
        star.build_keyed_current(inputs[dim.table], dim, columns=[])
        for dim in DIMENSIONS
    ]
    dimensions = [
        *map(
            materialize,
            [*keyed_dims, star.territory_dimension(inputs["sales_territory"])],
        )
    ]
    month_counts = dict(
        inputs[FACT_TABLE].groupBy(trunc("order_date", "month")).count().collect()
    )
    plan = plan_of(
        gold.build_partitioned_fact(
            inputs[FACT_TABLE], dimensions, CALENDAR, month_counts, date.max
        )
    )
    shuffle_inputs = re.findall(r"- Exchange hashpartitioning.*\n(.*)", plan)
    assert (
        len([node for node in shuffle_inputs if "functions=[partial_" not in node]) == 1
    )


def test_gold_reports_and_drill_through_prune_months_and_products(
    spark, sample_dir, warehouse, plan_of
):
    inputs = InputTables(spark, sample_dir)
    adopt_silver(warehouse, inputs)
    gold.rebuild_star(warehouse, inputs, NOW, None)
    gold_star = gold.open_star(warehouse)
    selection = Selection(gold_star).filtered(
        calendar_year=one_of(2024), calendar_month=one_of(2)
    )
    lines_df = drill_through(
        gold_star, (date(2024, 2, 3), date(2024, 2, 20)), range(1, 10)
    )
    for df in (compute_line_metrics(selection, "total_sales"), lines_df):
        (scan,) = re.findall(r"FileScan .*fact_sales.*", plan_of(df))
        assert re.search(
            r"PartitionFilters: \[.*>= 2024-02-01.*<= 2024-02-2.\)\]", scan
        )
    assert "In(product_id" in scan


def test_scattered_ids_are_merged_into_one_range_filter(spark, plan_of, as_if_large):
    df = materialize(spark.range(0, 3_000_000, 1_000))
    keys_df = spark.range(0, 1_000_001, 5_000).union(spark.range(2_500_000, 2_500_001))
    filtered_df = prefilter_by_keys(df, keys_df, "id")
    lower_bounds = set(
        re.findall(r"GreaterThanOrEqual\(id,(\d+)\)", plan_of(filtered_df))
    )
    assert lower_bounds == {"0", "2500000"}
    assert keys_df.subtract(filtered_df).isEmpty()
