"""Incremental token counts that are updated after edits without re-encoding whole documents.

A document's index is a segment tree whose leaves are short runs of pre-tokens. An edit can only
move pre-token boundaries within a few characters of itself, so only the leaves that overlap that
context are re-encoded, and only their ancestors' sums change.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemart.llm.common.arrays import (
    to_binary_array,
    to_numpy,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)
from tidemart.llm.common.tasks import (
    ComputedColumns,
    sanitize_utf8,
    with_computed_columns,
)
from tidemart.llm.common.texts import TextBatch
from tidemart.llm.tokens.fragments import TOKEN_SLICE_BYTES, library_encoder
from tidemart.llm.tokens.pretokens import PATTERN_CONTEXT, WHITE_SPACE, Pretokens
from tidemart.llm.tokens.segment_tree import CHARACTERS, TOKENS, SegmentTree
from tidemart.llm.tokens.vocabulary import TokenizerDefinition, broadcast_tokenizer

PRETOKENS_PER_LEAF = 16
# Edited leaves may grow to this multiple of their initial size before more leaves are allocated.
MAX_LEAF_GROWTH = 4
INDEX_SCHEMA = "n_tokens long, token_tree binary"


def with_token_index(
    docs_df: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add `n_tokens` and the `token_tree` index, to be stored with the text for `apply_edits`.

    Null text is treated as empty, duplicate rows are preserved, and no shuffle is required.
    Existing columns with these two names are replaced.
    """
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)

    def index_batch(texts: pa.Array) -> ComputedColumns:
        return _to_index_columns(
            _load_or_build_trees(texts, [None] * len(texts), definition.value)
        )

    return with_computed_columns(
        docs_df, [sanitize_utf8(text)], INDEX_SCHEMA, index_batch, TOKEN_SLICE_BYTES
    )


def apply_edits(
    docs_df: DataFrame, tokenizer_file: str, text: str = "text", edits: str = "edits"
) -> DataFrame:
    """Apply edits to the texts and update `n_tokens` and `token_tree` without a shuffle.

    `edits` is an array of structs, each replacing the characters in `[start, stop)` with
    `replacement`. Offsets are zero-based and refer to the original text. Also adds
    `n_tokens_before`, the pre-edit count, and `reencoded_chars`, the characters re-encoded.

    Edits are applied in range order, with ties broken by array order. Ranges are clamped to the
    text and trimmed so they don't overlap earlier edits. A null edit or start is a no-op, a null
    stop inserts, and a null replacement deletes. Null text is treated as empty. A row is indexed
    first if its tree is missing or doesn't match the text length. Duplicate rows are each edited,
    existing columns with the output names are replaced, and empty input gives empty output.
    """
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)

    def edit_batch(
        texts: pa.Array, tree_bytes: pa.Array, edit_lists: pa.Array
    ) -> ComputedColumns:
        added_tokens = definition.value.vocabulary.added
        context_chars = PATTERN_CONTEXT + max(map(len, added_tokens), default=0)
        trees = _load_or_build_trees(texts, to_numpy(tree_bytes), definition.value)
        n_tokens_before = [tree.total(TOKENS) for tree in trees]
        rows = zip(to_numpy(texts), trees, edit_lists.to_pylist(), strict=True)
        documents = [_Document(*row, context_chars) for row in rows]

        regions = [region for document in documents for region in document.regions]
        region_texts = pa.array([region.text for region in regions], pa.large_string())
        leaf_slots = np.array(
            [region.stop_leaf - region.first_leaf for region in regions], np.int64
        )
        leaves = _build_leaves(region_texts, definition.value, leaf_slots)
        return _to_index_columns(
            [document.updated_tree(leaves) for document in documents]
        ) | {
            text: [document.updated_text() for document in documents],
            "n_tokens_before": n_tokens_before,
            "reencoded_chars": [sum(len(r.text) for r in d.regions) for d in documents],
        }

    has_trees = ("token_tree", "binary") in docs_df.dtypes
    inputs = [
        sanitize_utf8(text),
        expr("token_tree" if has_trees else "binary(NULL)"),
        col(edits),
    ]
    schema = (
        f"`{text}` string, {INDEX_SCHEMA}, n_tokens_before long, reencoded_chars long"
    )
    return with_computed_columns(docs_df, inputs, schema, edit_batch, TOKEN_SLICE_BYTES)


@dataclass
class _EditRegion:
    """Consecutive leaves affected by edits, with their character range and updated `text`."""

    first_leaf: int
    start: int
    stop_leaf: int = 0
    stop: int = 0
    edits: list[tuple[int, int, str]] = field(default_factory=list)
    text: str = ""


class _Document:
    """A text, its segment tree, and the regions to re-encode after its edits."""

    def __init__(
        self,
        text: str | None,
        tree: SegmentTree,
        edits: list | None,
        context_chars: int,
    ):
        self.text, self.tree = text or "", tree
        self.regions: list[_EditRegion] = []
        for edit in _normalize_edits(edits or [], len(self.text)):
            first_leaf, start, _ = self.tree.locate(edit[0] - context_chars - 1)
            last_leaf, _, stop = self.tree.locate(edit[1] + context_chars)
            if not self.regions or first_leaf >= self.regions[-1].stop_leaf:
                self.regions.append(_EditRegion(first_leaf, start))
            self.regions[-1].stop_leaf, self.regions[-1].stop = last_leaf + 1, stop
            self.regions[-1].edits.append(edit)
        for region in self.regions:
            region.text = _splice_edits(
                self.text, region.start, region.stop, region.edits
            )

    def updated_text(self) -> str:
        changes = [(region.start, region.stop, region.text) for region in self.regions]
        return _splice_edits(self.text, 0, len(self.text), changes)

    def updated_tree(self, leaves: Iterator[np.ndarray]) -> SegmentTree:
        """Return the updated tree, consuming one array from `leaves` per region."""
        return self.tree.replaced(
            [(r.first_leaf, r.stop_leaf, next(leaves)) for r in self.regions]
        )


def _normalize_edits(
    edits: list[dict | None], text_length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield the edits as sorted, non-overlapping ranges clamped to the text."""
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    cursor = 0
    for edit in sorted(
        valid_edits, key=lambda e: (e["start"], max(e["start"], e["stop"] or 0))
    ):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["stop"] or 0, start), text_length)
        yield start, cursor, edit["replacement"] or ""


def _splice_edits(
    text: str, start: int, stop: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_stop, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_stop
    return "".join([*parts, text[start:stop]])


def _load_or_build_trees(
    texts: pa.Array, tree_bytes: Iterable[bytes | None], definition: TokenizerDefinition
) -> list[SegmentTree]:
    """Deserialize the trees, rebuilding any that are missing or don't match their text's length."""
    trees = [SegmentTree.from_bytes(tree) if tree else None for tree in tree_bytes]
    indexed_lengths = np.array(
        [tree.total(CHARACTERS) if tree else -1 for tree in trees]
    )
    stale_rows = np.flatnonzero(
        indexed_lengths != to_numpy(pc.utf8_length(texts).fill_null(0))
    )
    for row, leaves in zip(
        stale_rows, _build_leaves(texts.take(stale_rows), definition), strict=True
    ):
        trees[row] = SegmentTree.of(leaves)
    return trees


def _build_leaves(
    strings: pa.Array, definition: TokenizerDefinition, leaf_slots: np.ndarray | int = 0
) -> Iterator[np.ndarray]:
    """Encode each text and split it evenly into leaves, reusing its `leaf_slots` if it fits.

    Leaves are never split after whitespace, whose boundaries depend on the text that follows. Any
    run of leaves therefore has the same tokens in isolation as within the full text.
    """
    texts = TextBatch(strings)
    pretokens = Pretokens(texts, definition.vocabulary.added)
    can_start_leaf = pretokens.cuts & np.append(True, pretokens.kinds != WHITE_SPACE)
    can_start_leaf[texts.bounds] = True
    candidate_starts = np.flatnonzero(can_start_leaf[:-1])
    candidate_offsets = np.searchsorted(candidate_starts, texts.bounds)
    n_candidates = np.diff(candidate_offsets)

    target_counts = -(-n_candidates // PRETOKENS_PER_LEAF)
    leaf_counts = np.where(
        target_counts <= MAX_LEAF_GROWTH * leaf_slots,
        np.minimum(leaf_slots, n_candidates),
        target_counts,
    )
    leaf_offsets = lengths_to_offsets(leaf_counts)
    text_ids = segment_ids(leaf_offsets)
    selected = (
        candidate_offsets[text_ids]
        + segment_positions(leaf_offsets)
        * n_candidates[text_ids]
        // leaf_counts[text_ids]
    )
    byte_offsets = np.append(candidate_starts[selected], len(texts.data))

    encoder = definition.built(library_encoder)
    _, token_offsets = encoder.encode(texts, pretokens.cuts, byte_offsets)
    char_counts = pc.utf8_length(
        to_binary_array(texts.data, byte_offsets).view(pa.large_string())
    )
    leaves = np.column_stack([to_numpy(char_counts), np.diff(token_offsets)])
    return (leaves[start:stop] for start, stop in pairwise(leaf_offsets))


def _to_index_columns(trees: list[SegmentTree]) -> ComputedColumns:
    return {
        "n_tokens": [tree.total(TOKENS) for tree in trees],
        "token_tree": [tree.to_bytes() for tree in trees],
    }
