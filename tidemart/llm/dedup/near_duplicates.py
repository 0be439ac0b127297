"""Group near-duplicate documents by the Jaccard similarity of their shingle sets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, expr, size

from tidemart.llm.common.ids import exclude_ids
from tidemart.llm.common.tasks import sanitize_utf8, with_computed_columns
from tidemart.llm.dedup.candidates import (
    find_bucket_members,
    build_hub_pairs,
    find_remaining_pairs,
)
from tidemart.llm.dedup.components import find_connected_components, with_root
from tidemart.llm.dedup.minhash import CirculantMinHash
from tidemart.operators.joins import join_lookup
from tidemart.operators.membership import bitmap_semi_join
from tidemart.sources.scratch import materialize, materialize_with_cleanup

FINGERPRINT_SCHEMA = "size long, digest binary, buckets array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 75,
    minhash: CirculantMinHash = CirculantMinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, `component_id` and `kept` flag.

    A text's shingle set holds its distinct word 5-grams after ASCII lowercasing; a shorter text is
    a single shingle. Two documents are connected if the Jaccard similarity of their full sets is at
    least `min_percent`. The smallest key in each connected component is its id and is marked `kept`.

    A null or blank text has an empty set and matches nothing. The integer key must uniquely
    identify a text; duplicate rows get the same result. A row with a null key matches nothing and
    is kept, with a null component. Other columns are ignored. Texts are never truncated, and an
    empty input gives an empty result.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitize_utf8(text).alias("text")
    )
    assignments = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_components(texts, min_percent, minhash)
    )
    return assignments.select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        "component_id",
        expr("id <=> component_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    minhash: CirculantMinHash = CirculantMinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, unchanged."""
    groups = near_duplicate_groups(docs, min_percent, minhash, key, text)
    return exclude_ids(docs, groups.filter("NOT kept"), key)


def _assign_components(
    texts: DataFrame, min_percent: int, minhash: CirculantMinHash
) -> DataFrame:
    """Return the `id`, shingle set `size` and `component_id` of every text."""
    # Broadcast a fresh copy so that the permutations are generated once per worker.
    minhash_bc = texts.sparkSession.sparkContext.broadcast(replace(minhash))
    computed = with_computed_columns(
        texts,
        [col("text")],
        FINGERPRINT_SCHEMA,
        lambda batch: minhash_bc.value.fingerprints(batch),
    )
    fingerprints = materialize(computed.drop("text"))

    valid_fingerprints = fingerprints.filter("size > 0 AND id IS NOT NULL")
    exact_duplicates = _find_identical_sets(valid_fingerprints)
    members = find_bucket_members(
        exclude_ids(valid_fingerprints, exact_duplicates, "id")
    )
    candidate_texts = bitmap_semi_join(texts, members, "id")
    computed = with_computed_columns(
        candidate_texts, [col("text")], "shingles array<long>", minhash.full_sets
    )
    shingle_sets = materialize(computed.drop("text"))

    hub_roots = find_connected_components(
        _verify_candidate_pairs(build_hub_pairs(members), shingle_sets, min_percent)
    )
    extra_edges = _verify_candidate_pairs(
        find_remaining_pairs(members, shingle_sets, hub_roots, min_percent),
        shingle_sets,
        min_percent,
    )
    root_edges = with_root(
        with_root(extra_edges, hub_roots, "id", "id"), hub_roots, "other", "other"
    )

    assignments = with_root(
        fingerprints.select("id", "size"), exact_duplicates, "id", "component_id"
    )
    for roots in (hub_roots, find_connected_components(root_edges)):
        assignments = with_root(
            materialize(assignments), roots, "component_id", "component_id"
        )
    return assignments


def _find_identical_sets(fingerprints: DataFrame) -> DataFrame:
    """Map each duplicate `id` to its `root`, the smallest id with the same set. Roots are omitted."""
    digests = fingerprints.select("id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("root"), F.max("id").alias("last")
    )
    duplicate_groups = materialize(groups.filter("root < last").drop("last"))
    duplicates = join_lookup(digests, duplicate_groups, "digest").filter("id != root")
    return materialize(duplicates.groupBy("id").agg(F.min("root").alias("root")))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the (`id`, `other`) pairs whose exact Jaccard similarity is at least `min_percent`."""
    joined = pairs = materialize(pairs.distinct())
    for join_key in ("id", "other"):
        lookup = shingle_sets.selectExpr(
            f"id AS {join_key}", f"shingles AS {join_key}_set"
        )
        joined = join_lookup(
            joined, bitmap_semi_join(lookup, pairs, join_key), join_key, keys_from=pairs
        )
    overlap = size(array_intersect("id_set", "other_set")).cast("long")
    total_size = size("id_set").cast("long") + size("other_set")
    # Rearranged Jaccard threshold, where the union size is total_size - overlap.
    is_similar = (100 + min_percent) * overlap >= min_percent * total_size
    return materialize(joined.filter(is_similar).select("id", "other"))
