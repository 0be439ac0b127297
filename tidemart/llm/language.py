"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams shared by two texts, for
every n up to a limit. It is normalised so that each text has similarity 1 with itself. The
Nyström method (Williams and Seeger, 2001) approximates each one-versus-rest regression using a
text's similarities to a small set of landmark texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tidemart.llm.common.arrays import to_numpy, lengths_to_offsets, segment_ids
from tidemart.llm.common.memory import release_memory
from tidemart.llm.common.sampling import SampleLimits, bounded_sample
from tidemart.llm.common.tasks import (
    ComputedColumns,
    sanitize_utf8,
    with_computed_columns,
)
from tidemart.llm.common.texts import TextBatch

UNDETERMINED = "und"
TEXTS_PER_MATMUL = 32
# Multiplier for 32-bit Fibonacci hashing.
GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Score of an implicit "unknown" class, so a text unlike every landmark gets near-zero confidence.
SCORE_SMOOTHING = 0.05


@dataclass(frozen=True)
class SpectrumKernel:
    """Spectrum kernel over lowercased n-grams, hashed into `2 ** hash_bits` binary features."""

    longest_ngram: int = 4
    hash_bits: int = 16

    def features(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield blocks of unit feature vectors, one per text, whose dot products give the kernel."""
        for start in range(0, len(texts), TEXTS_PER_MATMUL):
            present = self._presence(texts[start : start + TEXTS_PER_MATMUL])
            ngram_counts = np.array(
                [max(np.count_nonzero(row), 1) for row in present], np.float32
            )
            yield present * (1 / np.sqrt(ngram_counts))[:, None]

    def _presence(self, texts: pa.Array) -> np.ndarray:
        lowercased = pc.utf8_lower(texts.fill_null(""))
        code_points = np.frombuffer(
            TextBatch(lowercased).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(to_numpy(pc.utf8_length(lowercased)))
        row_starts = segment_ids(offsets) << self.hash_bits
        present = np.zeros(len(texts) << self.hash_bits, bool)
        hashes = np.zeros(len(code_points), np.uint32)
        tail_indices = np.zeros(0, np.int64)
        for step in range(min(self.longest_ngram, len(code_points))):
            # An n-gram that would extend past the end of its text keeps the shorter n-gram's hash.
            tail_hashes = hashes[tail_indices]
            hashes[: len(code_points) - step] += code_points[step:]
            hashes *= GOLDEN_RATIO
            hashes[tail_indices] = tail_hashes
            present[row_starts + (hashes >> np.uint32(32 - self.hash_bits))] = True
            tail_indices = np.append(
                tail_indices, offsets[1:][np.diff(offsets) > step] - step - 1
            )
        return present.reshape(len(texts), -1)


@dataclass(frozen=True)
class LanguageSettings:
    kernel: SpectrumKernel = SpectrumKernel()
    landmarks: int = 256
    ridge: float = 0.01
    sample: SampleLimits = SampleLimits(rows=4_000, text_bytes=32 << 20)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with a one-versus-rest regression per language.

    `weights` is the product of the landmark features and their coefficients. Multiplying a text's
    features by it is equivalent to, but cheaper than, evaluating the kernel against every landmark.
    """

    kernel: SpectrumKernel
    languages: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language score matrix: near 1 for a text's language, else near 0."""
        return np.vstack(
            [block @ self.weights for block in self.kernel.features(texts)]
        )

    def predict(self, texts: pa.Array) -> ComputedColumns:
        if not len(self.languages):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        scores = self.outputs(texts).astype(np.float64)
        clipped_scores = scores.clip(min=0)
        confidence = clipped_scores.max(axis=1) / (
            clipped_scores.sum(axis=1) + SCORE_SMOOTHING
        )
        has_letter = to_numpy(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        return {
            "lang_pred": np.where(
                has_letter, self.languages[scores.argmax(axis=1)], UNDETERMINED
            ),
            "lang_score": np.where(has_letter, confidence, 0.0),
        }


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of the rows with a non-null key and language.

    The sample is bounded by `settings.sample`, and the key is used only for sampling. If no rows
    qualify, the model has no languages.
    """
    examples = docs.select(
        col(key).alias("id"),
        sanitize_utf8(text).alias("text"),
        col(language).cast("string").alias("label"),
    )
    labels = examples.select("id", "label").dropna()
    model = fit_regressions(
        *bounded_sample(examples.drop("label"), labels, settings.sample), settings
    )
    release_memory()
    return model


def fit_regressions(
    texts: pa.Array, labels: np.ndarray, settings: LanguageSettings
) -> LanguageModel:
    """Fit the regressions on randomly ordered texts, picking landmarks round-robin by language."""
    kernel = settings.kernel
    languages, label_ids = np.unique(labels, return_inverse=True)
    weights = np.zeros((1 << kernel.hash_bits, len(languages)), np.float32)
    if not len(languages):
        return LanguageModel(kernel, languages, weights)
    if len(languages) > settings.landmarks:
        raise ValueError(f"{len(languages)} languages need at least as many landmarks")
    targets = np.eye(len(languages))[label_ids]
    rank_in_language = (targets.cumsum(axis=0) * targets).sum(axis=1)
    landmark_indices = np.argsort(rank_in_language, kind="stable")[: settings.landmarks]
    # Only n-grams present in at least one landmark can contribute to a similarity.
    feature_mask = np.any(
        [block.any(axis=0) for block in kernel.features(texts.take(landmark_indices))],
        axis=0,
    )
    landmarks = np.vstack(
        [
            block[:, feature_mask]
            for block in kernel.features(texts.take(landmark_indices))
        ]
    )

    kernel_blocks = [
        block.compress(feature_mask, axis=1) @ landmarks.T
        for block in kernel.features(texts)
    ]
    similarities = np.vstack(kernel_blocks, dtype=float)
    normal_matrix = (
        similarities.T @ similarities + settings.ridge * similarities[landmark_indices]
    )
    coefficients = np.linalg.lstsq(
        normal_matrix, similarities.T @ targets, rcond=1e-10
    )[0]
    weights[feature_mask] = landmarks.T @ coefficients.astype(np.float32)
    return LanguageModel(kernel, languages, weights)


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its confidence `lang_score` (0 to 1), using only each row's full text.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows are all scored, and existing
    columns with these two names are overwritten. An empty input gives an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, lang_score double"
    return with_computed_columns(
        docs, [sanitize_utf8(text)], schema, lambda texts: model_bc.value.predict(texts)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least `min_score` for one of the model's languages, unchanged.

    The default threshold accepts a text that is an even mix of two known languages.
    """
    packed = docs.select(col(text).alias("text"), struct("*").alias("row"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= min_score
    )
    return with_language(packed, model).filter(is_identified).select("row.*")
