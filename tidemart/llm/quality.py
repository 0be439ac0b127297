"""Quality filtering: remove non-prose lines, then apply document-level checks."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemart.llm.common.arrays import (
    to_list_array,
    to_numpy,
    lengths_to_offsets,
    factorize,
    segment_ids,
    segment_counts,
    segment_sums,
)
from tidemart.llm.common.tasks import (
    ComputedColumns,
    sanitize_utf8,
    with_computed_columns,
)
from tidemart.llm.common.texts import TextBatch, WordBatch, make_byte_mask

# Characters counted as symbols, and the wider set of punctuation marks that are rare in prose.
SYMBOLS = make_byte_mask(b"#*$%&|<>")
RARE_MARKS = SYMBOLS | make_byte_mask(b"!?=_~^@\\{}")
# Patterns for a sentence terminator with any closing quotes, and for menu entry separators.
SENTENCE_END = r"""(?:[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？][」』”]?)"""
MENU_SEPARATOR = r"\||\s[>»›•·/]\s"

# Lines consisting only of one of these labels are treated as site navigation links.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Short lines containing one of these phrases are treated as legal or technical notices.
NOTICE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

REPEAT_WINDOW = 3
MEASURES = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long,
    removed_chars long, clean_text string
"""


@dataclass(frozen=True)
class CleaningRules:
    """Criteria for removing lines and rejecting documents."""

    # Punctuation: a line must be mostly complete sentences, with a low ratio of rare marks.
    max_unfinished_share: float = 0.5
    max_mark_share: float = 0.15
    marks_always_allowed: int = 2
    # Navigation: a line of several short entries between separators, or a standalone label.
    max_words_per_menu_entry: int = 3
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # Boilerplate: a notice, or a sufficiently long duplicate of an earlier line in the document.
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES
    max_notice_words: int = 30
    min_repeated_line_words: int = 3
    # Document-level thresholds.
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 40


def clean_lines(
    docs: DataFrame, rules: CleaningRules = CleaningRules(), text: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and a `kept` flag to each row, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines violate no rule. A null
    text is treated as empty: all metrics are 0 and it is not kept. Duplicate rows get the same
    result, texts are never truncated, and an empty input gives an empty result. Existing columns
    with the following names are overwritten.

    - `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines` (non-blank lines
      that duplicate an earlier one) and `n_repeat_words` (words covered by a repeated word
      trigram) describe the original text. `base_failed` is true if it is too short or
      repetitive.
    - `n_punctuation_lines`, `n_navigation_lines` and `n_boilerplate_lines` count the lines that
      violate each rule, `removed_chars` counts their word characters, and `clean_text` holds the
      remaining lines.
    - `kept` is true unless `base_failed` is set or cleaning removed too much of the text.
    """
    with_metrics = with_computed_columns(
        docs, [sanitize_utf8(text)], MEASURES, partial(_clean_batch, rules=rules)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    exceeds_max_loss = 100 * col("removed_chars") > rules.max_loss_percent * col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_max_loss}
    )


class _LineBatch:
    """The lines of a batch of documents, with per-line statistics shared by the rules."""

    def __init__(self, texts: pa.Array):
        doc_lines = pc.split_pattern(texts.fill_null(""), "\n")
        self.strings = doc_lines.values
        self.bounds = to_numpy(doc_lines.offsets)
        self.texts = TextBatch(self.strings)
        self.words = self.texts.words()
        self.word_counts = np.diff(self.words.bounds)
        word_lengths = to_numpy(pc.utf8_length(self.words.distinct))[self.words.ids]
        self.word_chars = segment_sums(word_lengths, self.words.bounds)

        doc_line_keys = factorize(
            segment_ids(self.bounds) * len(self.strings) + factorize(self.strings)
        )
        self.repeated = self.word_counts > 0
        self.repeated[np.unique(doc_line_keys, return_index=True)[1]] = False

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        return segment_counts(byte_mask.take(self.texts.data), self.texts.bounds)

    def holding(
        self, phrases: tuple[str, ...], regex_template: str = "{}"
    ) -> np.ndarray:
        """Flag lines that match `regex_template` filled with any of the phrases, ignoring case."""
        if not phrases:
            return np.zeros(len(self.strings), bool)
        pattern = regex_template.format(
            "|".join(rf"\Q{phrase}\E" for phrase in phrases)
        )
        return to_numpy(
            pc.match_substring_regex(self.strings, pattern, ignore_case=True)
        )


def _clean_batch(texts: pa.Array, rules: CleaningRules) -> ComputedColumns:
    lines = _LineBatch(texts)
    violations = {
        "n_punctuation_lines": _is_badly_punctuated(lines, rules),
        "n_navigation_lines": _is_navigation(lines, rules),
        "n_boilerplate_lines": _is_boilerplate(lines, rules),
    }
    is_removed = np.logical_or.reduce(list(violations.values()))
    line_metrics = violations | {
        "n_words": lines.word_counts,
        "word_chars": lines.word_chars,
        "n_symbols": lines.count(SYMBOLS),
        "n_dup_lines": lines.repeated,
        "removed_chars": lines.word_chars * is_removed,
    }
    retained_lines = to_list_array(
        lines.strings.filter(~is_removed), lengths_to_offsets(~is_removed)[lines.bounds]
    )
    return {
        name: segment_sums(values, lines.bounds)
        for name, values in line_metrics.items()
    } | {
        "n_repeat_words": _count_repeated_words(
            lines.words, lines.words.bounds[lines.bounds]
        ),
        "clean_text": pc.binary_join(retained_lines, pa.scalar("\n", texts.type)),
    }


def _is_badly_punctuated(lines: _LineBatch, rules: CleaningRules) -> np.ndarray:
    is_terminated = to_numpy(
        pc.match_substring_regex(lines.strings, rf"{SENTENCE_END}\s*$")
    )
    is_incomplete = ~is_terminated & (lines.word_counts > 0)
    incomplete_lines = lines.strings.filter(is_incomplete)
    fragments = pc.replace_substring_regex(incomplete_lines, f"^.*{SENTENCE_END}", "")
    fragment_ratio = to_numpy(pc.utf8_length(fragments)) / to_numpy(
        pc.utf8_length(incomplete_lines)
    )
    is_incomplete[is_incomplete] = fragment_ratio > rules.max_unfinished_share

    max_marks = np.maximum(
        rules.marks_always_allowed, rules.max_mark_share * lines.word_chars
    )
    return is_incomplete | (lines.count(RARE_MARKS) > max_marks)


def _is_navigation(lines: _LineBatch, rules: CleaningRules) -> np.ndarray:
    separator_counts = to_numpy(pc.count_substring_regex(lines.strings, MENU_SEPARATOR))
    words_per_entry = (lines.word_counts - separator_counts) / (separator_counts + 1)
    is_menu = (separator_counts >= 2) & (
        words_per_entry <= rules.max_words_per_menu_entry
    )
    return is_menu | lines.holding(rules.navigation_labels, r"^\PL*(?:{})\PL*$")


def _is_boilerplate(lines: _LineBatch, rules: CleaningRules) -> np.ndarray:
    is_notice = lines.holding(rules.notice_phrases) & (
        lines.word_counts <= rules.max_notice_words
    )
    return is_notice | (
        lines.repeated & (lines.word_counts >= rules.min_repeated_line_words)
    )


def _count_repeated_words(words: WordBatch, doc_offsets: np.ndarray) -> np.ndarray:
    """Count words covered by a repeated n-gram in each document; `doc_offsets` are word indices."""
    doc_ids = segment_ids(doc_offsets)
    end_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(doc_ids[end_offset:] == doc_ids[:-end_offset])
    ngram_ids = doc_ids[starts]
    for step in range(REPEAT_WINDOW):
        ngram_ids = factorize(
            ngram_ids * len(words.distinct) + words.ids[starts + step]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(doc_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_counts(is_covered, doc_offsets)
