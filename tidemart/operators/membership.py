"""Key membership filters for large tables that avoid a shuffle where possible."""

from collections.abc import Mapping
from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, log1p, shiftright, signum
from pyspark.sql.types import IntegralType

from tidemart.operators.joins import join_lookup
from tidemart.operators.sizes import is_small
from tidemart.session import get_broadcast_threshold
from tidemart.sources.scratch import materialize, materialize_with_metrics

# Sizes in bytes of the widest key (an LSN) and of a bitmap word with its index.
KEY_BYTES = 10
WORD_BYTES = 16

# Maximum id ranges pushed down to a scan, and the gap below which skipping would save no I/O.
MAX_RANGES = 32
MIN_RANGE_GAP = 1_000
BUCKETS_PER_LOG_UNIT = 32


def with_id_flags(
    df: DataFrame,
    members: DataFrame,
    key: str,
    keys_from: DataFrame | None = None,
    **flags: str,
) -> DataFrame:
    """Add a column per SQL condition in `flags`, true if any member with the row's id meets it.

    The flags are packed into bitmaps, 64 consecutive ids per word. This is exact for any ids, and
    for typical dense ids it lets a far larger dimension fit under the broadcast threshold.
    """
    return _join_bitmap_flags(df, _build_bitmaps(members, key, **flags), key, keys_from)


def _build_bitmaps(members: DataFrame, key: str, **flags: str) -> DataFrame:
    bitmasks = (
        _aggregate_bitmask(key, condition).alias(name)
        for name, condition in flags.items()
    )
    bitmaps = members.groupBy(_get_word_index(key)).agg(*bitmasks)
    # The actual size of the bitmaps is only known once they are materialized.
    return bitmaps if is_small(bitmaps) else materialize(bitmaps)


def _join_bitmap_flags(
    df: DataFrame, bitmaps: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    word_index = _get_word_index(key)
    flag_columns = bitmaps.drop("_word").columns
    sample_source = None if keys_from is None else keys_from.select(word_index)
    joined = join_lookup(
        df.select("*", word_index), bitmaps, "_word", "left", sample_source
    )
    return joined.withColumns(
        {name: _has_bit(name, key) for name in flag_columns}
    ).drop("_word")


def try_drop_without_shuffle(
    df: DataFrame, excluded_ids: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Drop rows that match any column's `excluded_ids`; return None if that needs a shuffle."""
    bitmaps = {
        key: _build_bitmaps(ids, key, _is_member="true")
        for key, ids in excluded_ids.items()
    }
    if not all(map(is_small, bitmaps.values())):
        return None
    for key, bitmap in bitmaps.items():
        df = (
            _join_bitmap_flags(df, bitmap, key)
            .filter("NOT _is_member")
            .drop("_is_member")
        )
    return df


def bitmap_semi_join(
    df: DataFrame, members: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose id is in `members`, as a semi join built on `with_id_flags`."""
    flagged = with_id_flags(df, members, key, keys_from, _is_member="true")
    return flagged.filter("_is_member").drop("_is_member")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose id is in `keys_df`, skipping files that can't have a match."""
    return bitmap_semi_join(prefilter_by_keys(df, keys_df, key), keys_df, key)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key isn't in `keys_df`, as far as possible without a shuffle.

    False positives may remain, so use this before a join, not instead of one. For a large table,
    the key ranges are pushed down to the scan, which skips the files outside them; the exact
    keys are also applied if they can be broadcast, either directly or as a bitmap.
    """
    keys_df = keys_df.select(key).dropna()
    distinct_keys = broadcast(keys_df.distinct())
    if is_small(df):
        return df.join(distinct_keys, key, "left_semi") if is_small(keys_df) else df

    threshold = get_broadcast_threshold(df.sparkSession)
    if not isinstance(keys_df.schema[key].dataType, IntegralType):
        min_key, max_key, num_keys = keys_df.agg(
            F.min(key), F.max(key), count(key)
        ).first()
        in_range = df.filter(col(key).between(min_key, max_key))
        return (
            in_range.join(distinct_keys, key, "left_semi")
            if num_keys * KEY_BYTES <= threshold
            else in_range
        )

    # A single pass over the ids yields their count, ranges and bitmap.
    aggregates = [
        _aggregate_bitmask(key).alias("_bits"),
        F.min(key).alias("low"),
        F.max(key).alias("high"),
    ]
    bitmap_words, metrics = materialize_with_metrics(
        keys_df.groupBy(_get_word_index(key)).agg(*aggregates),
        keys="sum(bit_count(_bits))",
        middle="percentile_approx(low, 0.5, 100)",
    )
    if not metrics["rows"]:
        return df.filter("false")
    ranges = _compute_id_ranges(bitmap_words, metrics["middle"])
    in_range = df.filter(reduce(or_, (col(key).between(*bounds) for bounds in ranges)))
    if metrics["rows"] * WORD_BYTES <= threshold:
        bitmap = broadcast(bitmap_words.select("_word", "_bits"))
        candidates = in_range.select("*", _get_word_index(key)).join(bitmap, "_word")
        return candidates.filter(_has_bit("_bits", key)).drop("_word", "_bits")
    if metrics["keys"] * KEY_BYTES <= threshold:
        return in_range.join(distinct_keys, key, "left_semi")
    return in_range


def _compute_id_ranges(
    bitmap_words: DataFrame, median_id: int
) -> list[tuple[int, int]]:
    """Return at most `MAX_RANGES` ranges that cover all the ids and exclude the widest gaps.

    Ids are bucketed on a log scale by their distance from `median_id`. There are under 3,000
    buckets, and an outlier never shares one with the bulk of the ids. Every scanned row is checked
    against every range, so a gap is excluded only if it is large relative to the remaining span.
    """
    distance = col("low").cast("double") - median_id
    bucket = F.round(signum(distance) * log1p(F.abs(distance)) * BUCKETS_PER_LOG_UNIT)
    bucket_bounds = bitmap_words.groupBy(bucket).agg(F.min("low"), F.max("high"))
    buckets = sorted(row[1:] for row in bucket_bounds.collect())
    gaps = [(left[1], right[0]) for left, right in pairwise(buckets)]
    covered_span = buckets[-1][1] - buckets[0][0]
    excluded_gaps = []
    for start, end in sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]:
        if end - start > max(MIN_RANGE_GAP, covered_span / MAX_RANGES):
            excluded_gaps.append((start, end))
            covered_span -= end - start
    bounds = [
        buckets[0][0],
        *chain.from_iterable(sorted(excluded_gaps)),
        buckets[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def _get_word_index(key: str) -> Column:
    return shiftright(key, 6).alias("_word")


def _aggregate_bitmask(key: str, condition: str = "true") -> Column:
    return expr(f"bit_or(if({condition}, shiftleft(1L, int({key} & 63)), 0))")


def _has_bit(bitmask_column: str, key: str) -> Column:
    return expr(f"bit_get({bitmask_column}, int({key} & 63)) <=> 1")
