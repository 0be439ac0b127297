"""Row numbering, ranking and running totals for tables and groups too large for one task.

A window function processes each window partition in a single task. These operators split the rows
into blocks, apply the window within each block, and then adjust the result using one summary row
per block. The block count depends on `spark.sql.shuffle.partitions` rather than on data volume, so
the summaries can be sorted in one task and broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    expr,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tidemart.operators.joins import join_groups
from tidemart.session import get_broadcast_threshold, shuffle_partitions
from tidemart.sources.scratch import materialize

# Blocks are hash partitioned; using several per partition reduces skew from collisions.
HASH_BLOCKS_PER_PARTITION = 4
OFFSET_BYTES = 40


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key by `order_by`, plus SQL aggregates over all of the key's rows.

    Partial aggregation reduces hot keys before the shuffle. Every column is carried through the
    aggregation, so drop unneeded columns first.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_row_sql = f"max(struct({', '.join([*order_by, *value_cols])}))"
    agg_exprs = {"_last": last_row_sql, **aggregates}
    grouped = df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    return grouped.selectExpr(*keys, "_last.*", *aggregates)


def with_surrogate_key(
    df: DataFrame, output_col: str, natural_key: Sequence[str]
) -> DataFrame:
    """Add a gapless surrogate key starting at 1, in no particular order.

    The values depend only on the `natural_key` columns, which must uniquely identify a row, so
    they are deterministic across task retries.
    """
    block_count = HASH_BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    blocks = df.withColumn("_block", pmod(xxhash64(*natural_key), lit(block_count)))
    return number_rows_by_block(
        blocks, output_col, ["_block"], block_count, natural_key
    ).drop("_block")


def number_rows_by_block(
    df: DataFrame,
    output_col: str,
    block_cols: Sequence[str],
    block_count: int,
    order_by: Sequence[str],
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Partition by block, sort each block by a unique `order_by`, and number all rows from 1.

    Args:
        block_cols: Non-null columns with at most `block_count` distinct combinations.
        count_source: A cheaper source of the same rows, with at least `block_cols`, for counting.
    """
    offset_sql = (
        f"sum(count) OVER (ORDER BY {', '.join(block_cols)}) - count AS _offset"
    )
    counts = (df if count_source is None else count_source).groupBy(*block_cols).count()
    offsets = counts.selectExpr(*block_cols, offset_sql)
    if block_count * OFFSET_BYTES <= get_broadcast_threshold(df.sparkSession):
        offsets = broadcast(offsets)
    # Without a broadcast the join reuses the window's shuffle.
    row_number = F.row_number().over(Window.partitionBy(*block_cols).orderBy(*order_by))
    numbered = df.withColumn(output_col, row_number).join(offsets, list(block_cols))
    return numbered.withColumn(output_col, expr(f"_offset + {output_col}")).drop(
        "_offset"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals for each `within` group. `order_by` must have no ties.

    `totals` maps each output column to the SQL expression to sum; `"1"` yields row numbers.
    A total is null until the first non-null value.
    """
    blocks = _assign_range_blocks(df, [*within, *order_by])
    block_cols = ["_block", *within]
    sums = {name: expr(f"sum({value})") for name, value in totals.items()}

    summary_window = Window.partitionBy(*within).orderBy("_block")
    preceding_blocks = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    block_totals = blocks.groupBy(*block_cols).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    carryover = {
        f"_carried_{name}": F.sum(name).over(preceding_blocks) for name in totals
    }

    block_window = (
        Window.partitionBy(*block_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = blocks.withColumns(
        {name: total.over(block_window) for name, total in sums.items()}
    )
    combined = {
        n: expr(f"coalesce({n} + _carried_{n}, {n}, _carried_{n})") for n in totals
    }
    joined = join_groups(
        local_totals,
        _compute_block_carryover(block_totals, within, carryover),
        block_cols,
    )
    return joined.withColumns(combined).drop("_block", *carryover)


def with_dense_rank(
    df: DataFrame, output_col: str, value: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add the ascending dense rank of `value` within each group. Values must not be null."""
    blocks = _assign_range_blocks(df.withColumn("_value", value), [*within, "_value"])
    block_cols = ["_block", *within]

    summary_window = Window.partitionBy(*within).orderBy("_block")
    # A value that spans a block boundary was already counted in the previous block.
    boundary_overlap = (
        col("_lowest").eqNullSafe(lag("_highest").over(summary_window)).cast("long")
    )
    block_stats = (
        blocks.groupBy(*block_cols)
        .agg(
            expr("count(DISTINCT _value) AS _values"),
            expr("min(_value) AS _lowest"),
            expr("max(_value) AS _highest"),
        )
        .withColumn("_new_values", col("_values") - boundary_overlap)
    )
    offset = {"_offset": F.sum("_new_values").over(summary_window) - col("_values")}

    block_window = Window.partitionBy(*block_cols).orderBy("_value")
    local_ranks = blocks.withColumn(output_col, dense_rank().over(block_window))
    joined = join_groups(
        local_ranks, _compute_block_carryover(block_stats, within, offset), block_cols
    )
    ranked = joined.withColumn(output_col, expr(f"coalesce(_offset, 0) + {output_col}"))
    return ranked.drop("_block", "_value", "_offset")


def with_next_value(
    df: DataFrame,
    output_col: str,
    value_sql: str,
    within: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `value_sql` evaluated on the group's next row, or null for the last row, like `lead`."""
    blocks = _assign_range_blocks(df, [*within, *order_by])
    group_key = f"struct({', '.join(within)})"
    first_row_sql = f"min(struct({group_key} AS member_of, {', '.join(order_by)}, {value_sql} AS _value)) AS head"
    next_block_heads = (
        blocks.groupBy("_block")
        .agg(expr(first_row_sql))
        .selectExpr("_block", "lead(head) OVER (ORDER BY _block) AS _following")
    )
    block_window = Window.partitionBy("_block", *within).orderBy(*order_by)
    # Wrap the value in a struct to distinguish a null value from a missing next row.
    local_leads = blocks.withColumn(
        output_col, lead(expr(f"struct({value_sql} AS _value)")).over(block_window)
    )
    next_value_sql = f"""CASE WHEN {output_col} IS NOT NULL THEN {output_col}._value
                     WHEN _following.member_of = {group_key} THEN _following._value END"""
    filled = local_leads.join(broadcast(next_block_heads), "_block").withColumn(
        output_col, expr(next_value_sql)
    )
    return filled.drop("_block", "_following")


def _assign_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range partition the rows into blocks of roughly equal size, identified by `_block`.

    Ties are broken by input partition ID. Range boundaries are sampled, so the result is
    materialized to give every consumer the same blocks.
    """
    tagged = df.withColumn("_block", spark_partition_id())
    partitioned = tagged.repartitionByRange(*order_by, "_block")
    return materialize(partitioned.withColumn("_block", spark_partition_id()))


def _compute_block_carryover(
    block_stats: DataFrame, within: Sequence[str], carryover: Mapping[str, Column]
) -> DataFrame:
    """Compute `carryover` for groups that start in an earlier block (at most one row per block)."""
    is_continuation = (
        F.row_number().over(Window.partitionBy(*within).orderBy("_block")) > 1
    )
    summaries = block_stats.withColumns(
        {**carryover, "_continues": is_continuation}
    ).filter("_continues")
    return broadcast(summaries.select("_block", *within, *carryover))
