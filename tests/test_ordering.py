"""Compare block-wise operators with window functions, using groups and ties that span blocks."""

import pytest
from pyspark.sql.functions import col

from tests.support.compare import values
from tidemart.operators import ordering

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPINGS = pytest.mark.parametrize(
    "within", [[], ["team"]], ids=["whole table", "groups"]
)


@pytest.fixture
def rows(spark):
    """Return rows where half have a null team, half tie at score 5 and leading amounts are null."""
    return spark.range(600, numPartitions=6).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, pmod(hash(id), 40)) AS team",
        "if(pmod(hash(id, 1), 2) = 0, 5, pmod(hash(id, 2), 12)) AS score",
        "if(id < 250 OR id % 7 = 0, NULL, id - 400) AS amount",
    )


def over(within, order_by):
    return f"OVER ({'PARTITION BY team' if within else ''} ORDER BY {order_by})"


@GROUPINGS
def test_running_totals_match_window_functions(rows, within):
    result = ordering.with_running_totals(
        rows, ["id"], {"place": "1", "total": "amount"}, within
    )
    window = over(within, "id")
    assert values(result) == values(
        rows, "*", f"row_number() {window}", f"sum(amount) {window}"
    )


@GROUPINGS
def test_dense_rank_matches_window_function(rows, within):
    result = ordering.with_dense_rank(rows, "place", col("score"), within)
    assert values(result) == values(rows, "*", f"dense_rank() {over(within, 'score')}")


def test_next_value_matches_lead(rows):
    result = ordering.with_next_value(
        rows, "following", "amount", ["team"], ["score", "id"]
    )
    assert values(result) == values(
        rows, "*", f"lead(amount) {over(['team'], 'score, id')}"
    )


def test_ties_are_spread_across_partitions(rows):
    ranked_df = ordering.with_dense_rank(rows.select("score"), "place", col("score"))
    ranked_rows = values(ranked_df, "score", "place", "spark_partition_id()")
    assert (
        len({partition_id for score, _, partition_id in ranked_rows if score == 5}) > 1
    )


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(rows):
    original_rows, repartitioned_rows = (
        values(ordering.with_surrogate_key(df, "key", ["id"]), "key", "id")
        for df in (rows, rows.repartition(5))
    )
    assert [key for key, _ in original_rows] == list(range(1, 601))
    assert repartitioned_rows == original_rows


def test_get_last_per_key_preserves_nulls(spark):
    df = spark.sql(
        "VALUES (1, 1, 'a'), (1, 2, NULL), (2, 1, 'b') AS t(key, step, note)"
    )
    latest_df = ordering.get_last_per_key(df, ["key"], ["step"], seen="count(*)")
    assert values(latest_df) == [(1, 2, None, 2), (2, 1, "b", 1)]
