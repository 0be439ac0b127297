import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, spark_partition_id

from tests.support.compare import values
from tidemart.operators.joins import (
    combine_single_rows,
    find_hot_keys,
    join_groups,
    join_lookup,
    with_group_aggregates,
)
from tidemart.operators.membership import prefilter_by_keys, with_id_flags
from tidemart.operators.sizes import is_small
from tidemart.session import get_broadcast_threshold

ROW_COUNT = 120_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: over a third of the rows have key 7 and a third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(ROW_COUNT, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(1, 2000, 2).groupBy(col("id").alias("key")).count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, how, as_if_large):
    salted_df = join_lookup(skewed, lookup, "key", how)
    plain_df = skewed.join(lookup, "key", how)
    assert salted_df.columns == plain_df.columns
    assert values(salted_df.groupBy("key").count()) == values(
        plain_df.groupBy("key").count()
    )


def test_hot_and_null_keys_are_spread_across_partitions(skewed, lookup, as_if_large):
    joined_df = join_lookup(skewed, lookup, "key", "left").withColumn(
        "task", spark_partition_id()
    )
    partitions = (
        joined_df.groupBy("task")
        .agg(count("*").alias("rows"), F.sum("count"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < ROW_COUNT / 4


def test_lookup_replication_is_bounded_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr("tidemart.operators.joins.shuffle_partitions", lambda _: 20_000)
    rows = spark.range(2_400_000).selectExpr("if(id % 10 = 0, 7, id % 9001) AS key")
    salt_counts = dict(find_hot_keys(rows, "key").collect())
    assert sum(salt_counts.values()) < 20_000
    assert salt_counts.pop(7) > 500 and max(salt_counts.values()) < 6


def test_id_flags_are_exact_at_bitmap_word_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    rows = spark.range(1).select(explode(lit(ids)).alias("id"))
    flagged_df = with_id_flags(
        rows, rows.filter("id % 2 != 0"), "id", known="true", high="id > 1"
    )
    assert values(flagged_df) == [(n, n % 2 == 1, n % 2 == 1 and n > 1) for n in ids]


def test_only_lookups_of_known_small_size_are_broadcast(spark, lookup):
    assert is_small(lookup)
    assert is_small(spark.range(10**6).join(spark.range(10**6), "id"))
    assert not is_small(spark.range(10**9))
    assert not is_small(spark.createDataFrame([(1,)], "key long"))


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_is_read_from_session_config(
    spark, setting, limit, as_if_large
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == limit


def test_prefilter_restricts_large_table_to_key_range(spark, as_if_large):
    filtered_df = prefilter_by_keys(spark.range(100), spark.range(4, 9, 4), "id")
    assert values(filtered_df, "id") == [4, 5, 6, 7, 8]
    assert prefilter_by_keys(spark.range(100), spark.range(0), "id").isEmpty()


def test_outlier_keys_do_not_prevent_data_skipping(spark, tmp_path, as_if_large):
    spark.range(200_000, numPartitions=20).write.parquet(str(tmp_path / "lines"))
    outliers_df = spark.range(1).select(
        explode(lit([-(2**63), 5, 2**63 - 1])).alias("id")
    )
    keys_df = spark.range(199_000, 201_000).union(outliers_df)
    filtered_df = prefilter_by_keys(
        spark.read.parquet(str(tmp_path / "lines")), keys_df, "id"
    )
    assert sorted(row.id for row in filtered_df.collect()) == [
        5,
        *range(199_000, 200_000),
    ]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


def test_prefilter_is_exact_for_small_key_set(spark):
    large_df = spark.range(10**7)
    assert values(
        prefilter_by_keys(large_df, large_df.filter("id IN (4, 8)"), "id"), "id"
    ) == [4, 8]


def test_prefilter_uses_bitmap_when_keys_exceed_broadcast_threshold(spark, as_if_large):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    keys_df = spark.range(0, 100_000, 2)
    assert (
        prefilter_by_keys(spark.range(10**6), keys_df, "id").count() == keys_df.count()
    )


def test_group_joins_handle_null_keys_and_global_aggregates(spark):
    rows = spark.sql("VALUES ('a', 1), (NULL, 2), ('b', 3) AS t(name, part)")
    groups_df = spark.sql("VALUES ('a', 10), (NULL, 20) AS t(name, whole)")
    joined_df = join_groups(rows, groups_df, ["name"])
    assert values(joined_df) == [(None, 2, 20), ("a", 1, 10), ("b", 3, None)]
    total_df = groups_df.selectExpr("sum(whole) AS whole")
    assert values(join_groups(rows, total_df, []), "whole") == [30, 30, 30]
    assert values(
        combine_single_rows(total_df, rows.selectExpr("count(*) AS parts"))
    ) == [(30, 3)]


def group_sizes(rows):
    return rows.groupBy("key").count()


def test_group_aggregates_spread_skewed_groups_across_partitions(skewed, as_if_large):
    result_df = with_group_aggregates(skewed, group_sizes, ["key"])
    by_partition = result_df.groupBy(spark_partition_id().alias("task"), "key", "count")
    partition_sizes = Counter()
    for partition_id, key, group_size, row_count in by_partition.agg(
        count("*")
    ).collect():
        assert group_size == {None: ROW_COUNT // 3, 7: ROW_COUNT // 3 + 40}.get(key, 40)
        partition_sizes[partition_id] += row_count
    assert (
        partition_sizes.total() == ROW_COUNT
        and max(partition_sizes.values()) < ROW_COUNT / 3
    )


def test_small_aggregates_of_large_table_are_broadcast(spark, capsys, as_if_large):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    rows = spark.range(ROW_COUNT).selectExpr(
        "xxhash64(id) AS value", "nullif(id % 3, 0) AS key"
    )
    result_df = with_group_aggregates(rows, group_sizes, ["key"])
    result_df.explain()
    assert re.findall(r"\w*Exchange", capsys.readouterr().out) == ["BroadcastExchange"]
    assert result_df.filter(col("count") == ROW_COUNT // 3).count() == ROW_COUNT
