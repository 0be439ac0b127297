"""Re-Pair grammar compression (Larsson and Moffat, 1999) with random access."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidemart.llm.common.arrays import lengths_to_offsets

# Storing a rule takes two symbols and a length, so fewer uses than this would not save space.
MIN_USES = 4
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """Symbols below `alphabet` are token ids; symbol `alphabet + r` expands to the pair `rules[r]`.

    `lengths[r]` is the number of tokens that rule r expands to.
    """

    alphabet: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in `[start, stop)`, expanding only the symbols that overlap it."""
        start_index, stop_index = np.searchsorted(self._offsets, [start + 1, stop]) - [
            1,
            0,
        ]
        base_offset = self._offsets[start_index]
        symbols = self.sequence[start_index:stop_index]
        positions = self._offsets[start_index:stop_index] - base_offset
        expanded = np.empty(self._offsets[stop_index] - base_offset, np.uint32)
        left_by_rule, right_by_rule = np.ascontiguousarray(self.rules.T)
        while len(symbols):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.alphabet)
            rule_ids = symbols[nonterminals] - np.int64(self.alphabet)
            positions = positions[nonterminals]
            left_symbols = left_by_rule[rule_ids]
            symbols = np.concatenate([left_symbols, right_by_rule[rule_ids]])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths.take(left_symbols)]
            )
        return expanded[start - base_offset :][: stop - start]

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.alphabet, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths.take(self.sequence))


def compress(ids: np.ndarray, alphabet_size: int) -> Grammar:
    """Build a grammar by repeatedly replacing frequent adjacent pairs with new symbols.

    Each pass replaces many pairs. Where two overlap, the more frequent takes precedence, as it
    would if they were replaced one at a time.
    """
    sequence = ids.astype(np.uint32)
    lengths = np.ones(alphabet_size, np.uint32)
    rules, gain = [np.zeros((0, 2), np.uint32)], 1.0
    while len(sequence) > MIN_USES and gain >= MIN_GAIN:
        compressed, new_rules = _replace_pairs(sequence, len(lengths))
        rules.append(new_rules)
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
        sequence, gain = compressed, 1 - len(compressed) / len(sequence)
    return Grammar(
        alphabet_size, np.concatenate(rules), lengths[alphabet_size:], sequence
    )


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the new sequence and rules. New symbols start at `n_symbols`."""
    ranks = _rank_pairs_by_frequency(sequence, n_symbols)
    is_selected = ranks > 0
    is_selected[1:] &= ranks[1:] >= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] >= ranks[1:]
    # Selected pairs overlap only within a run of the same symbol, so drop every second one.
    overlapping = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_starts = np.maximum.accumulate(
        overlapping * (np.diff(overlapping, prepend=-1) > 1)
    )
    is_selected[overlapping[(overlapping - run_starts) % 2 == 0]] = False

    positions = np.flatnonzero(is_selected)
    selected_ranks = ranks[positions].astype(np.int64)
    is_frequent = np.bincount(selected_ranks) >= MIN_USES
    frequent = np.flatnonzero(is_frequent[selected_ranks])
    positions = positions[frequent]
    rule_ids = (np.cumsum(is_frequent) - 1)[selected_ranks[frequent]]
    rule_positions = np.empty(np.count_nonzero(is_frequent), np.int64)
    rule_positions[rule_ids] = positions

    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions], keep_mask[positions + 1] = n_symbols + rule_ids, False
    return replaced.compress(keep_mask), np.column_stack(
        [sequence[rule_positions], sequence[rule_positions + 1]]
    )


def _rank_pairs_by_frequency(sequence: np.ndarray, n_symbols: int) -> np.ndarray:
    """Return the pair rank at each position: unique per pair, rising with frequency, 0 if rare."""
    pair_keys = sequence[:-1] * np.uint64(n_symbols)
    pair_keys += sequence[1:]
    sorted_keys, positions = _sort_with_indices(pair_keys, n_symbols**2)
    run_ends = np.flatnonzero(np.append(sorted_keys[1:] != sorted_keys[:-1], True))
    counts = np.diff(run_ends, prepend=-1)
    frequent = np.flatnonzero(counts >= MIN_USES)
    pair_ranks = np.zeros(len(counts), np.int32)
    pair_ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = 1 + np.arange(
        len(frequent)
    )
    ranks = np.empty(len(positions), np.int32)
    ranks[positions] = np.repeat(pair_ranks, counts)
    return ranks


def _sort_with_indices(
    keys: np.ndarray, key_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and original indices, sorting in place (far faster) if both fit 64 bits."""
    index_bits = len(keys).bit_length()
    if key_limit << index_bits > 1 << 64:
        indices = np.argsort(keys)
        return keys[indices], indices
    keys <<= np.uint64(index_bits)
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    indices = keys.view(np.int64) & ((1 << index_bits) - 1)
    keys >>= np.uint64(index_bits)
    return keys, indices
