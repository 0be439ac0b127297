"""BPE encoding by forced-boundary splitting, and decoding.

No merge can join two adjacent bytes unless that pair occurs in some token, so a text can be split
between any other pair without changing its ids. These boundaries are added to the pre-tokenizer's.
Each distinct fragment is encoded once, independently of the others, and the ids are concatenated.
"""

import heapq
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemart.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    segment_positions,
)
from tidemart.llm.common.tasks import (
    ComputedColumns,
    sanitize_utf8,
    with_computed_columns,
)
from tidemart.llm.common.texts import TextBatch
from tidemart.llm.tokens.fragments import FragmentEncoder
from tidemart.llm.tokens.pretokens import Pretokens
from tidemart.llm.tokens.vocabulary import (
    TOKEN_ID_DTYPE,
    TokenizerDefinition,
    broadcast_tokenizer,
)


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add `n_tokens`, and `token_ids` packed as little-endian unsigned 32-bit integers.

    The ids match the `tokenizers` library without truncation, padding or extra special tokens.
    Null text is treated as empty, duplicate rows are preserved, and no shuffle is required.
    With `round_trip`, the same pass also decodes the ids into `decoded`. Existing columns with
    these names are replaced. Texts of any length are fully encoded. Empty input gives empty output.
    """
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)

    def encode_batch(texts: pa.Array) -> ComputedColumns:
        encoder = definition.value.built(ForcedBoundaryEncoder)
        ids, offsets = encoder.encode(TextBatch(texts))
        decoded = (
            {"decoded": encoder.vocabulary.decode(ids, offsets)} if round_trip else {}
        )
        return {
            "n_tokens": np.diff(offsets),
            "token_ids": to_binary_array(ids, offsets),
            **decoded,
        }

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(docs_df, [sanitize_utf8(text)], schema, encode_batch)


def decode(
    df: DataFrame, tokenizer_file: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode packed ids into a `decoded` text column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_file)

    def decode_batch(packed_ids: pa.Array) -> ComputedColumns:
        return {
            "decoded": definition.value.vocabulary.decode(
                *from_binary_array(packed_ids, TOKEN_ID_DTYPE)
            )
        }

    return with_computed_columns(df, [col(token_ids)], "decoded string", decode_batch)


def unpack_ids(df: DataFrame, token_ids: str = "token_ids") -> DataFrame:
    """Unpack token ids into an `input_ids` array column. Null ids give an empty array."""

    def unpack_batch(packed_ids: pa.Array) -> ComputedColumns:
        return {
            "input_ids": to_list_array(*from_binary_array(packed_ids, TOKEN_ID_DTYPE))
        }

    return with_computed_columns(
        df, [col(token_ids)], "input_ids array<int>", unpack_batch
    )


class ForcedBoundaryEncoder:
    def __init__(self, definition: TokenizerDefinition):
        self.vocabulary = vocabulary = definition.vocabulary
        data, offsets = from_binary_array(
            vocabulary.spellings.take(vocabulary.merged_ids)
        )
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[_byte_pairs(data)[segment_positions(offsets)[1:] > 0]] = (
            False
        )
        self._fragments = FragmentEncoder(
            lambda uncached: [self._packed_ids(f) for f in uncached]
        )

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return a boolean mask of the byte positions that are fragment boundaries."""
        pretokens = Pretokens(texts, self.vocabulary.added)
        is_forced_boundary = np.zeros_like(pretokens.cuts)
        is_forced_boundary[1:-1] = self._never_joined.take(_byte_pairs(texts.data))
        return pretokens.cuts | (is_forced_boundary & ~pretokens.verbatim)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        return self._fragments.encode(texts, self.cuts(texts), texts.bounds)

    def _packed_ids(self, fragment: bytes) -> bytes:
        added_token_id = self.vocabulary.added.get(fragment)
        ids = self._merge(fragment) if added_token_id is None else [added_token_id]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply BPE merges in O(n log n), lowest rank first and left to right on ties."""
        get_rank = self.vocabulary.merge_ranks.get
        merged_ids = self.vocabulary.merged_ids
        # The trailing None sentinel also serves as the first token's predecessor, at index -1.
        ids = [*map(self.vocabulary.byte_ids.__getitem__, fragment), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        ranks = map(get_rank, pairwise(ids))
        merge_heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(merge_heap)
        while merge_heap:
            rank, pos = heapq.heappop(merge_heap)
            successor = next_pos[pos]
            if get_rank((ids[pos], ids[successor])) != rank:
                continue
            ids[pos], ids[successor] = merged_ids[rank], None
            next_pos[pos] = next_pos[successor]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((ids[left], ids[right]))) is not None:
                    heapq.heappush(merge_heap, (rank, left))
        return [token for token in ids if token is not None]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
