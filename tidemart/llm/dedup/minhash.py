"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. The circulant variant needs only
two. The first maps shingles to positions on a ring, and coordinate k is the minimum of the second
over those positions after a circular shift by k.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tidemart.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    mix64,
)
from tidemart.llm.common.tasks import ComputedColumns
from tidemart.llm.common.texts import TextBatch, hashed

SHINGLES_PER_PASS = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Circulant MinHash with LSH banding.

    Texts with Jaccard similarity s share no band with probability (1 - s ** band_width) ** bands.
    With the defaults that is 2 in a million at 0.75, and 5 in a billion at 0.8.
    """

    shingle_words: int = 5
    bands: int = 48
    band_width: int = 5
    ring_bits: int = 22
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = TextBatch(pc.ascii_lower(texts)).words()
        # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
        padding = self.shingle_words - 1
        lengths = np.diff(words.bounds)
        offsets = lengths_to_offsets(lengths + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        positions = np.arange(len(words.ids)) + padding * segment_ids(words.bounds)
        padded[positions] = hashed(words.distinct)[words.ids]

        shingles = np.zeros(offsets[-1], np.uint64)
        for step in range(self.shingle_words):
            shingles = mix64(shingles + padded[step : step + len(shingles)])
        counts = np.maximum(lengths - padding, lengths > 0)
        return [
            _deduplicate_sorted(shingles[start : start + n])
            for start, n in zip(offsets[:-1], counts, strict=True)
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial_perm, shifted_perms = self._permutations
        positions = initial_perm[shingles >> np.uint64(64 - self.ring_bits)]
        min_hashes = np.full(shifted_perms.shape[1], len(initial_perm), np.uint32)
        for start in range(0, len(positions), SHINGLES_PER_PASS):
            hashes = shifted_perms[positions[start : start + SHINGLES_PER_PASS]]
            min_hashes = np.minimum(min_hashes, hashes.min(axis=0))
        return min_hashes

    def fingerprints(self, texts: pa.Array) -> ComputedColumns:
        """Compute each shingle set's `size`, 128-bit `digest` and LSH `buckets` (one per band)."""
        sets = self.shingle_sets(texts)
        signatures = np.array([self.signature(shingles) for shingles in sets])
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), len(sets))
        for coordinate in signatures.reshape(-1, self.band_width).T:
            buckets = mix64(buckets) + coordinate
        return {
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": to_list_array(
                buckets.view(np.int64), np.arange(len(sets) + 1) * self.bands
            ),
        }

    def full_sets(self, texts: pa.Array) -> ComputedColumns:
        sets = self.shingle_sets(texts)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        return {"shingles": to_list_array(np.concatenate(sets).view(np.int64), offsets)}

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and a circular view of the second with element i + k at [i, k]."""
        rng = np.random.RandomState(self.seed)
        positions = np.arange(1 << self.ring_bits, dtype=np.uint32)
        first = rng.permutation(positions)
        second = rng.permutation(positions)
        n_hashes = self.bands * self.band_width
        return first, sliding_window_view(
            np.pad(second, (0, n_hashes - 1), "wrap"), n_hashes
        )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
