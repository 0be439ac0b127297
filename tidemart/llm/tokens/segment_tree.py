"""A segment tree of character and token counts over consecutive spans of a text."""

from typing import Self

import numpy as np

CHARACTERS, TOKENS = 0, 1


class SegmentTree:
    """`nodes[1]` is the root, and `nodes[i]` is the sum of `nodes[2 * i]` and `nodes[2 * i + 1]`.

    The second half of `nodes` holds the leaves, any of which may be empty.
    """

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.capacity = nodes, len(nodes) // 2

    @classmethod
    def of(cls, leaves: np.ndarray) -> Self:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), "<u4"))
        tree.assign(0, len(leaves), leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(np.frombuffer(data, "<u4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self.nodes.tobytes()

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[self.capacity :]

    def total(self, measure: int) -> int:
        return self.nodes.item(1, measure)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return `(index, start, stop)` of the leaf at or nearest to a character position."""
        position = max(0, min(position, self.total(CHARACTERS) - 1))
        node, start = 1, 0
        while node < self.capacity:
            node *= 2
            if position >= (middle := start + self.nodes.item(node, CHARACTERS)):
                node, start = node + 1, middle
        return node - self.capacity, start, start + self.nodes.item(node, CHARACTERS)

    def assign(self, start: int, stop: int, leaves: np.ndarray) -> None:
        """Overwrite a range of leaves, zeroing unused slots, and update their ancestors' sums."""
        low = start + self.capacity
        high = stop + self.capacity
        self.nodes[low:high] = 0
        self.nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.nodes[2 * low : 2 * high]
            self.nodes[low:high] = children[::2] + children[1::2]

    def replaced(self, changes: list[tuple[int, int, np.ndarray]]) -> Self:
        """Replace sorted, disjoint leaf ranges, updating this tree in place if the new leaves fit.

        Otherwise, return a new tree built from the updated leaves, which doesn't require the text.
        """
        if all(len(leaves) <= stop - start for start, stop, leaves in changes):
            for change in changes:
                self.assign(*change)
            return self
        parts, cursor = [], 0
        for start, stop, leaves in changes:
            parts += [self.leaves[cursor:start], leaves]
            cursor = stop
        all_leaves = np.concatenate([*parts, self.leaves[cursor:]])
        return self.of(all_leaves[all_leaves[:, CHARACTERS] > 0])
