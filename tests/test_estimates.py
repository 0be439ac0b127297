"""Validate approximations against exact results, and models against brute force and holdout data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support.compare import assert_matches_sql, run_sql, values
from tests.support.rows import TODAY, customer, line, product, read_table, make_version
from tidemart.measures import SilverStar
from tidemart.operators.forecasting import fit_trend, forecast
from tidemart.plans import models
from tidemart.queries import estimates
from tidemart.queries.sql import expand_subqueries, load_statement


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_rows(data_dir, sql):
    return run_sql(data_dir, expand_subqueries(sql))[1]


def test_approx_unique_customers_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT unnest(['month', 'year', 'all']),
               unnest([month_start, make_date(order_year, 1, 1), DATE '2021-01-01']),
               category_name, customer_id
        FROM {{star_lines}}"""
    customers_by_group = defaultdict(list)
    for *group, customer_id in compute_exact_rows(data_dir, sql):
        customers_by_group[tuple(group)].append(customer_id)
    rows = estimates.approx_unique_customers(spark, data_dir).collect()
    assert len(rows) == len(customers_by_group)
    for row in rows:
        assert row.line_count == len(customers_by_group[row[:3]])
        assert row.unique_customers == pytest.approx(
            len(set(customers_by_group[row[:3]])), rel=0.03
        )


def test_approx_quantiles_are_order_values_within_rank_tolerance(spark, data_dir):
    sql = """SELECT order_year, territory_name, sales_order_id, sum(line_total) AS total
             FROM {{star_lines}} GROUP BY ALL ORDER BY total"""
    totals_by_group = defaultdict(list)
    for year, territory, _, total in compute_exact_rows(data_dir, sql):
        totals_by_group[year, territory].append(total)
    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(totals_by_group)
    for row in rows:
        sorted_totals, n = totals_by_group[row[:2]], row.order_count
        assert n == len(sorted_totals)
        for name, quantile in estimates.ORDER_VALUE_QUANTILES.items():
            candidates = [
                v
                for i, v in enumerate(sorted_totals, 1)
                if abs(i - quantile * n) <= 0.002 * n + 1
            ]
            assert row[name] in candidates


def test_quantiles_preserve_decimal_precision(spark, given):
    amount = Decimal("987654321098765.4321")
    inputs = given(
        silver_product=[make_version(product(1))],
        silver_customer=[make_version(customer(1))],
        silver_fact=[line(1, TODAY, amount)],
    )
    quantiles_df = estimates.approx_order_value_quantiles(spark, inputs.folder)
    assert values(quantiles_df, "p50", "p90", "p99") == [(amount,) * 3]


def test_finds_all_heavy_hitters_with_exact_counts(spark, data_dir):
    lines = read_table(data_dir, "silver_fact")
    columns = ("product_id", "customer_id", "sales_order_id")
    counts = Counter((column, row[column]) for row in lines for column in columns)
    heavy_hitters = sorted(
        (*key, n, len(lines)) for key, n in counts.items() if 100 * n >= len(lines)
    )
    assert values(estimates.approx_heavy_keys(spark, data_dir)) == heavy_hitters


def test_clusters_converge_are_ordered_by_sales_and_outperform_quartiles(
    spark, data_dir
):
    clusters_df = estimates.customer_clusters(spark, data_dir)
    assert_matches_sql(
        clusters_df.drop("cluster_id"), data_dir, load_statement("customer_activity")
    )
    rows = sorted(
        clusters_df.collect(), key=lambda row: (row.total_sales, row.customer_id)
    )
    if not rows:
        return
    raw_features = np.array([row[1:4] for row in rows], dtype=float)
    log_features = np.log1p(np.maximum(raw_features, 0))
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = np.array([row.cluster_id for row in rows])
    cluster_points = [scaled_features[labels == cluster] for cluster in range(4)]

    def compute_inertia(groups):
        return sum(((group - group.mean(0)) ** 2).sum() for group in groups)

    assert set(labels) == {0, 1, 2, 3}
    squared_distances = [
        ((scaled_features - group.mean(0)) ** 2).sum(1) for group in cluster_points
    ]
    assert (np.argmin(squared_distances, 0) == labels).mean() >= 0.99
    assert (
        compute_inertia(cluster_points)
        <= compute_inertia(np.array_split(scaled_features, 4)) + 1e-9
    )
    assert np.all(
        np.diff([raw_features[labels == cluster, 2].mean() for cluster in range(4)])
        >= 0
    )


@pytest.mark.parametrize(
    "amounts", [[5] * 3, [5] * 9 + [50], [5] * 20 + [50, 500, 5000]]
)
def test_assigns_one_cluster_per_distinct_point_and_saves_model(
    given, warehouse, amounts
):
    inputs = given(
        silver_product=[make_version(product(1))],
        silver_customer=[make_version(customer(key)) for key in range(len(amounts))],
        silver_fact=[
            line(key, TODAY, total, customer_id=key)
            for key, total in enumerate(amounts)
        ],
    )
    clusters_df = models.cluster_customers(
        warehouse, SilverStar(inputs, warehouse.calendar), TODAY
    )
    expected = list(enumerate(sorted(set(amounts))))
    assert sorted(set(values(clusters_df, "cluster_id", "total_sales"))) == expected

    new_customer_df = inputs.spark.sql(
        "SELECT 0 AS recency_days, 1 AS order_count, 9999 AS total_sales"
    )
    assigned_df = models.load_cluster_model(warehouse).assign(new_customer_df)
    assert values(assigned_df, "cluster_id") == [len(expected) - 1]


def test_forecast_matches_least_squares_per_group(spark, data_dir):
    def build_features(day):
        weekday_one_hot = np.eye(7)[day.weekday()]
        month_one_hot = np.eye(12)[day.month - 1]
        return [(day - start_date).days / 1000, *weekday_one_hot, *month_one_hot]

    start_date, end_date = estimates.TRAINING_DATE_RANGE
    days = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    design_matrix = np.array([build_features(day) for day in days])
    sales_by_group = defaultdict(Counter)
    sql = "SELECT product_subcategory_id, order_date, line_total FROM {{star_lines}}"
    for group, day, amount in compute_exact_rows(data_dir, sql):
        if start_date <= day <= end_date:
            sales_by_group[group][day] += amount

    rows = estimates.sales_forecast(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 30 * len(sales_by_group)
    for group, daily_sales in sales_by_group.items():
        observed = np.array([daily_sales[day] for day in days], dtype=float)
        coefficients = np.linalg.lstsq(design_matrix, observed)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - observed) ** 2))
        for row in (row for row in rows if row.product_subcategory_id == group):
            expected = build_features(row.forecast_date) @ coefficients
            assert row.forecast_sales == pytest.approx(
                expected, rel=1e-9, abs=1e-9 * rmse
            )
            assert row.train_rmse == pytest.approx(rmse, rel=1e-9)


def test_forecast_recovers_known_pattern_on_holdout_days(spark):
    daily_sales_df = spark.range(760).selectExpr(
        "date_add(DATE '2022-01-01', int(id)) AS calendar_date",
        "100 + id / 2 + 30 * int(weekday(calendar_date) = 5) - month(calendar_date) AS total_sales",
    )
    model = fit_trend(daily_sales_df, [], date(2022, 1, 1), date(2023, 12, 31))
    predicted = values(
        forecast(model, date(2024, 1, 1), 30), "forecast_date", "forecast_sales"
    )
    assert dict(predicted) == pytest.approx(
        dict(values(daily_sales_df.filter("year(calendar_date) = 2024")))
    )
