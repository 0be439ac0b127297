"""Batches of texts and their words, laid out for vectorized processing with NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tidemart.llm.common.arrays import to_binary_array, to_numpy, from_binary_array


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


NOT_WHITE_SPACE = ~make_byte_mask(b" \t\n\v\f\r")


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words: word i is `distinct[ids[i]]`; `bounds` holds per-text offsets."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """Texts stored as a UTF-8 `data` buffer with offsets in `bounds`. Nulls count as empty."""

    def __init__(self, strings: pa.Array):
        self.data, self.bounds = from_binary_array(strings)

    def words(self, byte_mask: np.ndarray = NOT_WHITE_SPACE) -> WordBatch:
        """Split the texts into maximal runs of the bytes in `byte_mask` (see `make_byte_mask`)."""
        in_word = byte_mask.take(self.data)
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[self.bounds] = True
        is_word_start = in_word & after_boundary[:-1]
        word_bytes = self.data[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        encoded = (
            to_binary_array(word_bytes, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        text_offsets = np.searchsorted(np.flatnonzero(is_word_start), self.bounds)
        return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)


def hashed(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    raw = to_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))
