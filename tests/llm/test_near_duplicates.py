import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    documents,
    generate_words,
)
from tests.support.compare import values
from tidemart.llm.dedup.candidates import find_remaining_pairs
from tidemart.llm.dedup.components import find_connected_components
from tidemart.llm.dedup.minhash import CirculantMinHash
from tidemart.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidemart.llm.queries import near_duplicates, table


def generate_variants(seed, count, max_edits):
    """Yield copies of a text with words replaced or deleted, spanning the similarity threshold."""
    rng = random.Random(seed)
    original = generate_words(seed, 100)
    for _ in range(count):
        words = list(original)
        for _ in range(rng.randint(1, max_edits)):
            words[rng.randrange(0, 100, 4)] = rng.choice(["", "the", "and"])
        yield " ".join(words)


def test_signature_is_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(ring_bits=10, seed=3)
    (shingles,) = minhash.shingle_sets(pa.array([" ".join(generate_words(0, 700))]))
    rng = np.random.RandomState(3)
    initial_perm = rng.permutation(1024)
    circulant_perm = rng.permutation(1024)
    positions = initial_perm[shingles >> np.uint64(54)]
    expected = [
        np.roll(circulant_perm, -shift)[positions].min() for shift in range(240)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash()
    words = [f"w{n}" for n in range(404)]
    shingle_sets = minhash.shingle_sets(
        pa.array([" ".join(words), " ".join(words[:304])])
    )
    signature_a, signature_b = map(minhash.signature, shingle_sets)
    assert np.mean(signature_a == signature_b) == pytest.approx(0.75, abs=0.08)


def test_similarity_threshold_case_folding_and_edge_case_texts(spark):
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(words[:n]) for n in (104, 79)] + [" ".join(words[-78:])]
    texts += ["A b\tC", "a B c", "É b c", "é b c", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    groups = near_duplicate_groups(docs)
    assert values(groups.filter("NOT kept"), "doc_id", "component_id") == [
        (1, 0),
        (4, 3),
        (17, 10),
    ]
    assert_matches_statement(groups, "near_duplicate_groups", documents=docs)


def test_finds_duplicates_when_bucket_hub_is_dissimilar(spark, as_if_large):
    # A ring this small hashes all texts to the same buckets, whose hub (representative document)
    # is dissimilar to every other member.
    colliding_minhash = CirculantMinHash(bands=2, ring_bits=1)
    docs = documents(
        spark,
        [
            *generate_variants(1, 1, 1),
            *generate_variants(2, 90, 7),
            *generate_variants(3, 40, 4),
        ],
    )
    groups = near_duplicate_groups(docs, minhash=colliding_minhash)
    assert_matches_statement(groups, "near_duplicate_groups", documents=docs)


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    shingles_df = spark.range(2_000).selectExpr(
        "id", "concat(sequence(-80L, -1L), sequence(id * 20, id * 20 + 19)) AS shingles"
    )
    members_df = shingles_df.selectExpr("id", "0L AS bucket", "0L AS hub")
    empty_roots_df = shingles_df.selectExpr("id", "id AS root").limit(0)
    assert find_remaining_pairs(members_df, shingles_df, empty_roots_df, 75).isEmpty()


def test_finds_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(-50, 350), 400)
    chains = nodes[:300], nodes[300:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "id long, other long")
    )
    assert values(roots_df) == sorted(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )


def test_deduplication_preserves_retained_rows_with_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    conflicting_df = docs.selectExpr(
        "*", "'x' AS id", "'y' AS row", "'z' AS kept", "'w' AS _word"
    )
    deduplicated_df = drop_near_duplicates(conflicting_df)
    assert deduplicated_df.columns == conflicting_df.columns
    assert values(deduplicated_df) == values(conflicting_df.filter("NOT doc_id <=> 2"))


def test_sample_groups_match_brute_force(spark, corpus_dir):
    docs = table(spark, corpus_dir, "documents")
    groups = near_duplicates(spark, corpus_dir)
    assert_matches_statement(groups, "near_duplicate_groups", documents=docs)
