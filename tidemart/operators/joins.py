"""Join helpers that handle skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tidemart.operators.sizes import is_small
from tidemart.session import shuffle_partitions
from tidemart.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. It affects partitioning, not the result.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Minimum sampled rows per salt, so that a key isn't split further than its sample supports.
SAMPLED_ROWS_PER_SALT = 3


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has at most one row per key.

    A small lookup is broadcast. Otherwise both sides are shuffled, with hot and null keys salted
    across tasks and the lookup's hot rows replicated for each salt. Adaptive query execution
    can't be relied on here, as it skips skew handling if one side of a join is an aggregate.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        keys_from: A DataFrame with the same key distribution as `df` that is cheaper to scan.
    """
    if is_small(lookup):
        return df.join(broadcast(lookup), key, how)
    if is_small(df):
        return df.join(lookup, key, how)

    hot_keys = broadcast(find_hot_keys(df if keys_from is None else keys_from, key))
    num_salts = coalesce("_salts", lit(1))
    # Salt by input partition id: unlike a random number it is stable across task retries, and
    # unlike a row hash it also spreads exact duplicates.
    partition_id = spark_partition_id()
    salt = when(isnull(key), partition_id).otherwise(partition_id % num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")
    replicated_lookup = (
        lookup.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that would fill over half a shuffle partition, with their `_salts` counts.

    For any input, there are at most twice as many hot keys as partitions, and their salt counts
    sum to at most four times the number of partitions.
    """
    half_partitions = 2 * shuffle_partitions(df.sparkSession)
    counts = df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    target_salts = ceil(
        col("count") * half_partitions / counts.agg(F.sum("count")).scalar()
    )
    num_salts = least(target_salts, floor(col("count") / SAMPLED_ROWS_PER_SALT)).cast(
        "int"
    )
    return materialize(
        counts.select(key, num_salts.alias("_salts")).filter("_salts > 1")
    )


def join_unique(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join like `join_lookup` but without salting, for a `df` whose join key is unique."""
    return df.join(broadcast(lookup) if is_small(lookup) else lookup, key, how)


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a DataFrame with one row per group, using null-safe key equality.

    Without keys there is a single group, whose values are added to every row.
    """
    if not keys:
        return df.withColumns(
            {name: groups.select(name).scalar() for name in groups.columns}
        )
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(" AND ".join(f"{key} <=> {key_aliases[key]}" for key in keys))
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to `aggregate(df)` like `join_groups`, supporting groups of any size.

    Potentially large inputs and aggregates are materialized, which gives accurate size statistics.
    The aggregates are then broadcast or, if too large, joined with the largest groups salted.
    """
    if not keys:
        return join_groups(df, aggregate(df), keys)
    if not is_small(df):
        df = materialize(df)
    # Struct equality treats null fields as equal, so the join is null-safe.
    group_key = struct(*keys)
    aggregated = aggregate(df).withColumn("_group", group_key).drop(*keys)
    if not is_small(aggregated):
        aggregated = materialize(aggregated)
    return join_lookup(
        df.withColumn("_group", group_key), aggregated, "_group", how
    ).drop("_group")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned = union_all(dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
