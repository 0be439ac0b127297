"""Fragment-level encoding, cached so that each distinct fragment is encoded only once."""

from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemart.llm.common.arrays import (
    to_binary_array,
    to_numpy,
    lengths_to_offsets,
    from_binary_array,
)
from tidemart.llm.common.texts import TextBatch
from tidemart.llm.tokens.vocabulary import TOKEN_ID_DTYPE, TokenizerDefinition

# Larger slices have more duplicate fragments, so this is sized to fit a whole Arrow batch.
TOKEN_SLICE_BYTES = 5 << 20
WORDS_PER_CALL = 256
MEMO_BYTES = 40 << 20
MAX_CACHE_CHUNKS = 64
CACHE_SCHEMA = pa.schema({"fragment": pa.large_binary(), "ids": pa.binary()})


class FragmentEncoder:
    """Encodes fragments through a size-bounded cache and concatenates their token ids."""

    def __init__(self, encode_uncached: Callable[[list[bytes]], list[bytes]]):
        self._encode_new = encode_uncached
        self._memo = CACHE_SCHEMA.empty_table()

    def encode(
        self, texts: TextBatch, is_boundary: np.ndarray, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all fragments, and the token offset for each of `byte_offsets`.

        `is_boundary` marks the fragment boundaries. Every byte offset must fall on one.
        """
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(texts.data, boundaries).dictionary_encode()
        packed_ids = self._packed_ids(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids, fragment_offsets = from_binary_array(packed_ids, TOKEN_ID_DTYPE)
        return ids, fragment_offsets[np.searchsorted(boundaries, byte_offsets)]

    def _packed_ids(self, unique_fragments: pa.Array) -> pa.Array:
        if (cache_bytes := self._memo.nbytes) > MEMO_BYTES:
            # Common fragments are cached early, so evict the newest entries.
            self._memo = self._memo[
                : int(0.75 * len(self._memo) * MEMO_BYTES / cache_bytes)
            ]
        if cache_bytes > MEMO_BYTES or self._memo["ids"].num_chunks > MAX_CACHE_CHUNKS:
            self._memo = self._memo.combine_chunks()

        # Build the hash table on the requested fragments, so that it stays in the CPU cache.
        match_indices = pc.index_in(self._memo["fragment"], value_set=unique_fragments)
        hit_indices = match_indices.drop_null().to_numpy()
        is_miss = np.ones(len(unique_fragments), bool)
        is_miss[hit_indices] = False
        cached_ids = self._memo["ids"].filter(match_indices.is_valid())
        uncached = unique_fragments.filter(is_miss)
        new_ids = pa.array(self._encode_new(to_numpy(uncached).tolist()), pa.binary())
        self._memo = pa.concat_tables(
            [self._memo, pa.table([uncached, new_ids], schema=CACHE_SCHEMA)]
        )
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)


def library_encoder(definition: TokenizerDefinition) -> FragmentEncoder:
    """Build an encoder for whole pre-tokens, backed by the `tokenizers` library."""
    tokenizer = Tokenizer.from_str(definition.text)
    token_lengths = definition.vocabulary.lengths
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )

    def encode_uncached(pretokens: list[bytes]) -> list[bytes]:
        words = [pretoken.decode() for pretoken in pretokens]
        batches = (
            words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches),
            TOKEN_ID_DTYPE,
        )
        byte_offsets = lengths_to_offsets([len(pretoken) for pretoken in pretokens])
        token_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), byte_offsets
        )
        return to_numpy(to_binary_array(ids, token_offsets)).tolist()

    return FragmentEncoder(encode_uncached)
