"""Tests for measures added to the aggregated totals of groups with sales."""

from datetime import date

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import customer, line, product, make_version
from tidemart.measures import Selection, cells, evaluate
from tidemart.measures.catalog import TABLE_MEASURES
from tidemart.measures.totals import compute_line_metrics
from tidemart.queries.common import read_silver_star
from tidemart.queries.sales import ad_hoc_measures

COMPARISON_MEASURES = [
    "product_contribution",
    "top_products",
    "running_total_product",
    "customer_rank",
]


def test_combined_query_uses_fewer_shuffles_than_measures(spark, awkward_dir, capsys):
    ad_hoc_measures(spark, awkward_dir).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") < 22


@pytest.fixture
def skewed(spark, given):
    """Return a selection with skewed keys and tied and negative totals.

    Customer 0 buys every product, and every customer buys product 0.
    """
    ids = range(1500)
    pairs = [*((0, n) for n in ids), *((n, 0) for n in ids)]
    pairs += [
        (customer_id, product_id)
        for customer_id in range(1, 5)
        for product_id in range(1, 14)
    ]
    inputs = given(
        silver_product=[make_version(product(n)) for n in ids],
        silver_customer=[make_version(customer(n)) for n in ids],
        silver_fact=[
            line(
                n,
                date(2024, 5, 1),
                n % 7 - 2,
                customer_id=customer_id,
                product_id=product_id,
            )
            for n, (customer_id, product_id) in enumerate(pairs)
        ],
    )
    return Selection(
        read_silver_star(spark, inputs.folder), ["product_name", "customer_id"]
    )


def test_skewed_groups_use_distributed_fallback_with_same_results(skewed):
    _, remaining = cells.with_measures(
        compute_line_metrics(skewed, "total_sales"), skewed, COMPARISON_MEASURES, {}
    )
    assert [remaining[name].lines().count() for name in COMPARISON_MEASURES] == [
        1500
    ] * 4

    rows = evaluate(skewed, COMPARISON_MEASURES, sold_only=True).collect()
    for name in COMPARISON_MEASURES:
        compute, column, _ = TABLE_MEASURES[name]
        line_counts_df = compute_line_metrics(skewed, "line_count")
        expected = line_counts_df.join(compute(skewed), skewed.by, "full")[
            [*skewed.by, column]
        ].collect()
        assert_same_rows([(*row[:2], row[name]) for row in rows], expected)
