"""Generate candidate pairs from MinHash buckets without enumerating all pairs in any bucket.

Each member is first compared with its bucket's hub (the smallest id), which resolves most duplicate
groups in linear time. If the other members still span several components, the bucket may contain
more edges. Prefix filtering (Xiao et al., 2008) finds these exactly, regardless of bucket size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr

from tidemart.llm.dedup.components import with_root
from tidemart.operators.joins import join_lookup
from tidemart.operators.membership import bitmap_semi_join
from tidemart.sources.scratch import materialize


def find_bucket_members(fingerprints: DataFrame) -> DataFrame:
    """Return each `id` in a non-singleton `bucket`, with the bucket's smallest id as `hub`."""
    members = fingerprints.select("id", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("hub"), count("*").alias("members")
    )
    hubs = materialize(bucket_stats.filter("members > 1").drop("members"))
    return materialize(join_lookup(members, hubs, "bucket"))


def build_hub_pairs(members: DataFrame) -> DataFrame:
    return members.filter("id != hub").selectExpr("id", "hub AS other")


def find_remaining_pairs(
    members: DataFrame, shingle_sets: DataFrame, roots: DataFrame, min_percent: int
) -> DataFrame:
    """Find candidate pairs from unresolved buckets that could merge two components in `roots`.

    Shingles are ordered by ascending frequency. The overlap of two sets is at most the number of
    shingles either has from their first shared one onward, so similar sets must share a shingle in
    their prefixes. Common passages sort last and generate no candidates. Duplicates within a
    component are filtered as a group, by set size and remaining shingle count.
    """
    unresolved = bitmap_semi_join(
        shingle_sets, _find_unresolved_ids(members, roots), "id"
    )
    prefixes = _select_prefix_shingles(
        materialize(with_root(unresolved, roots, "id", "root")), min_percent
    )

    def meets_threshold(overlap: str, total_size: str) -> str:
        return f"(100 + {min_percent}) * {overlap} >= {min_percent} * ({total_size})"

    # The smaller set of a pair can use a tighter bound, since the other is at least as large.
    smaller_side = prefixes.filter(meets_threshold("remaining", "2 * size")).selectExpr(
        "shingle",
        "id AS other",
        "root AS other_root",
        "size AS other_size",
        "remaining AS other_remaining",
    )
    prefix_groups = smaller_side.drop("other").distinct()
    candidates = (
        prefixes.join(prefix_groups, "shingle")
        .filter(
            "root != other_root AND struct(other_size, other_root) < struct(size, root)"
        )
        .filter(
            meets_threshold("least(remaining, other_remaining)", "size + other_size")
        )
    )
    return candidates.join(smaller_side, prefix_groups.columns).select("id", "other")


def _find_unresolved_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-hub members of each bucket where they span more than one component."""
    non_hub_members = members.filter("id != hub")
    unresolved_buckets = _find_cross_component_keys(
        with_root(non_hub_members, roots, "id", "root"), "bucket"
    )
    return join_lookup(non_hub_members, unresolved_buckets, "bucket", "left_semi")


def _select_prefix_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Select each set's prefix: the shingles with enough `remaining` to match another component.

    Shingles that occur in only one component sort before all others and are omitted.
    """
    shingles = shingle_sets.selectExpr("id", "root", "explode(shingles) AS shingle")
    frequencies = _find_cross_component_keys(shingles, "shingle")
    shared = join_lookup(shingles.drop("root"), frequencies, "shingle")
    frequency_window = Window.partitionBy("id").orderBy(desc("frequency"), "shingle")
    ranked = shared.select(
        "id", "shingle", count("*").over(frequency_window).alias("remaining")
    )
    with_sizes = ranked.join(
        shingle_sets.selectExpr("id", "root", "bigint(size(shingles)) AS size"), "id"
    )
    return materialize(with_sizes.filter(f"100 * remaining >= {min_percent} * size"))


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur under more than one `root`, with their `frequency`."""
    key_stats = df.groupBy(key).agg(
        expr("count(*) AS frequency"), expr("min(root) < max(root) AS spans")
    )
    return materialize(key_stats.filter("spans").drop("spans"))
