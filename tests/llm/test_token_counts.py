import random

import numpy as np

from tests.llm.support import EDGE_CASE_TEXTS, TEXT_FRAGMENTS, collect_by_id, documents
from tidemart.llm.tokens.counts import apply_edits, with_token_index
from tidemart.llm.tokens.segment_tree import SegmentTree

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, stop: long, replacement: string>>"
)


def with_edits(indexed_df, edits):
    edits_df = indexed_df.sparkSession.createDataFrame(
        list(enumerate(edits)), EDITS_SCHEMA
    )
    return indexed_df.drop("edits").join(edits_df, "doc_id")


def test_segment_tree_locates_leaves_and_maintains_sums():
    tree = SegmentTree.of(np.array([[3, 1], [0, 0], [4, 2], [5, 3], [1, 1]]))
    locations = [tree.locate(position) for position in (-5, 2, 3, 99)]
    assert locations == [(0, 0, 3), (0, 0, 3), (2, 3, 7), (4, 12, 13)]
    assert tree.replaced([(2, 4, np.array([[7, 7]]))]) is tree
    resized_tree = tree.replaced([(0, 1, np.ones((9, 2), int))])
    assert resized_tree.nodes[1].tolist() == [17, 17] and resized_tree.capacity == 16


def test_counts_stay_exact_through_successive_random_edits(
    spark, tokenizer_file, ids_of
):
    rng = random.Random(0)

    def generate_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [generate_text(400) for _ in range(500)]
    indexed_df = with_token_index(documents(spark, texts), tokenizer_file)
    for fragment_limit in (3, 600, 3, 0):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(rng.choices(range(len(text) + 1), k=4))
            spans = [
                (a, min(b, a + rng.choice([0, 1, 200])))
                for a, b in zip(offsets, offsets[1:])
            ]
            edits.append(
                [(start, stop, generate_text(fragment_limit)) for start, stop in spans]
            )
            for start, stop, replacement in reversed(edits[-1]):
                text = text[:start] + replacement + text[stop:]
            texts[doc_id] = text
        edited_table = apply_edits(
            with_edits(indexed_df, edits), tokenizer_file
        ).toArrow()
        for row in edited_table.to_pylist():
            nodes = SegmentTree.from_bytes(row["token_tree"]).nodes
            assert row["text"] == texts[row["doc_id"]]
            assert row["n_tokens"] == len(ids_of(row["text"]))
            assert np.array_equal(nodes[1 : len(nodes) // 2], nodes[2::2] + nodes[3::2])
        indexed_df = spark.createDataFrame(edited_table)


def test_edit_reencodes_only_a_small_span_of_long_text(spark, tokenizer_file, ids_of):
    indexed_df = with_token_index(
        documents(spark, EDGE_CASE_TEXTS, n_tokens="'x'"), tokenizer_file
    )
    edits = [[(700_000, 700_003, " it's")]] * len(EDGE_CASE_TEXTS)
    rows = collect_by_id(apply_edits(with_edits(indexed_df, edits), tokenizer_file))
    assert all(row.n_tokens == len(ids_of(row.text)) for row in rows.values())
    assert rows[0].text == " it's"
    assert len(rows[9].text) > 1_000_000 and rows[9].reencoded_chars < 200
    assert apply_edits(with_edits(indexed_df, []), tokenizer_file).isEmpty()


def test_handles_edge_case_edits_and_missing_trees(spark, tokenizer_file, ids_of):
    cases = {
        "abcdef": None,
        "abcdef!": [None, (None, 2, "x"), (99, None, "!")],
        "a12bcdef": [(1, 1, "1"), (1, 1, "2")],
        "XYf": [(2, 5, "Y"), (-3, 4, "X")],
        "af": [(1, 5, None)],
    }
    indexed_df = with_token_index(
        documents(spark, ["abcdef"] * len(cases)), tokenizer_file
    )
    partly_indexed_df = indexed_df.selectExpr(
        "doc_id", "text", "if(doc_id % 2 = 1, token_tree, NULL) token_tree"
    )
    rows = collect_by_id(
        apply_edits(with_edits(partly_indexed_df, cases.values()), tokenizer_file)
    )
    for doc_id, text in enumerate(cases):
        assert (rows[doc_id].text, rows[doc_id].n_tokens) == (text, len(ids_of(text)))
