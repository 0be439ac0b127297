r"""Vectorized computation of byte-level pre-token boundaries for a batch of texts.

The boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

applied to the spans between added tokens. Each depends only on a few surrounding characters.
"""

import sys
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tidemart.llm.common.texts import TextBatch

UNSEEN, LETTER, NUMBER, OTHER, WHITE_SPACE = range(5)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Number of characters on either side that can affect a boundary, ignoring added tokens.
PATTERN_CONTEXT = 4

_CHAR_CLASS_CACHE = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)


class Pretokens:
    """`cuts[i]` marks a pre-token boundary before byte i; `kinds[i]` is its character class.

    `verbatim[i]` is true if position i is strictly inside an added token.
    """

    def __init__(self, texts: TextBatch, added_tokens: Iterable[bytes]):
        data = texts.data
        self.kinds = _classify_bytes(data)
        self.verbatim, is_span_boundary = np.zeros((2, len(data) + 1), bool)
        is_span_boundary[texts.bounds] = True
        for token in added_tokens:
            starts = _find_occurrences(
                token, data, np.flatnonzero(data == token[0]), is_span_boundary
            )
            is_span_boundary[starts] = is_span_boundary[starts + len(token)] = True
            self.verbatim[starts[:, None] + np.arange(1, len(token))] = True

        self.cuts = is_span_boundary.copy()
        self.cuts[1:-1] |= self.kinds[1:] != self.kinds[:-1]
        self._split_white_space(data, is_span_boundary)
        apostrophes = np.flatnonzero((data == ord("'")) & self.cuts[:-1])
        for contraction in CONTRACTIONS:
            starts = _find_occurrences(contraction, data, apostrophes, is_span_boundary)
            self.cuts[starts + 1] = False
            self.cuts[starts + len(contraction)] = True
        self.cuts &= ~self.verbatim

    def _split_white_space(
        self, data: np.ndarray, is_span_boundary: np.ndarray
    ) -> None:
        """Split off the last whitespace character before text; attach it to the text if a space."""
        is_run_end = (self.kinds == WHITE_SPACE) & self.cuts[1:] & ~is_span_boundary[1:]
        last_char_pos = np.flatnonzero(is_run_end)
        self.cuts[last_char_pos + 1] = data[last_char_pos] != ord(" ")
        while (is_continuation_byte := data[last_char_pos] & 0xC0 == 0x80).any():
            last_char_pos -= is_continuation_byte
        self.cuts[last_char_pos] = True


def _find_occurrences(
    pattern: bytes, data: np.ndarray, starts: np.ndarray, is_span_boundary: np.ndarray
) -> np.ndarray:
    """Filter the first-byte matches in `starts` to full matches that cross no span boundary."""
    for offset, byte in enumerate(pattern[1:], 1):
        starts = starts[~is_span_boundary[starts + offset]]
        starts = starts[data[starts + offset] == byte]
    return starts


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    char_classes = _classify_code_points(np.arange(256)).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii] = _classify_code_points(code_points)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points, probing `tokenizers` once for each to match its Unicode version."""
    for code_point in np.unique(code_points[_CHAR_CLASS_CACHE[code_points] == UNSEEN]):
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
        matches = (
            char_class
            for char_class, example in examples
            if len(split(example + chr(code_point))) == 1
        )
        _CHAR_CLASS_CACHE[code_point] = next(matches, WHITE_SPACE)
    return _CHAR_CLASS_CACHE[code_points]
