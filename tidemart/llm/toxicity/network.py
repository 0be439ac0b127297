"""A convolutional text classifier (Kim, 2014) on hashed word embeddings.

Filters of several widths are convolved with a text's word vectors, followed by global max pooling
and a logistic output layer. Max pooling gives a few abusive words the same weight in a long text
as in a short one.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemart.llm.common.arrays import lengths_to_offsets, segment_ids, mix64
from tidemart.llm.common.tasks import SLICE_BYTES, slice_by_bytes
from tidemart.llm.common.texts import TextBatch, make_byte_mask, hashed

# Words are runs of ASCII letters, digits and non-ASCII characters, with the punctuation below
# trimmed from both ends.
WORD_BYTES = make_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–— "

WINDOWS_PER_MATMUL = 1 << 13
# Additive smoothing: each word gets this many pseudo-counts, split by class frequency.
PRIOR_TEXTS = 10


@dataclass(frozen=True)
class NetworkSettings:
    # A word's vector is the mean of several embedding table rows: one for the word and one per
    # stem. This limits the impact of hash collisions and generalises to unseen inflections.
    table_rows: int = 1 << 19
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    steps: int = 600
    texts_per_step: int = 32
    learning_rate: float = 0.1
    filter_learning_rate: float = 0.01
    embedding_learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class Sequences:
    """Texts as word ids delimited by `bounds`, with the embedding `rows` of each distinct word.

    Each text is padded at both ends with word id -1, which maps to the zero vector, so no window
    spans two texts and even an empty text has windows.
    """

    rows: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: NetworkSettings) -> Self:
        words = TextBatch(texts).words(WORD_BYTES)
        normalised = pc.utf8_lower(pc.utf8_trim(words.distinct, UNICODE_PUNCTUATION))
        stems = (
            pc.utf8_slice_codeunits(normalised, 0, length)
            for length in settings.stem_lengths
        )
        hashes = np.column_stack([hashed(feature) for feature in (normalised, *stems)])
        salted = mix64(hashes + np.arange(hashes.shape[1], dtype=np.uint64))

        padding = max(settings.widths)
        offsets = lengths_to_offsets(np.diff(words.bounds) + 2 * padding)
        padded = np.full(offsets[-1], -1, np.int32)
        padded[
            np.arange(len(words.ids)) + padding * (2 * segment_ids(words.bounds) + 1)
        ] = words.ids
        return cls((salted % settings.table_rows).astype(np.int32), padded, offsets)

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        """Concatenate independently encoded sequences."""
        id_offsets = lengths_to_offsets([len(part.rows) for part in parts]).tolist()
        words = [
            np.where(part.words < 0, -1, part.words + n)
            for part, n in zip(parts, id_offsets)
        ]
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        rows = np.concatenate([part.rows for part in parts])
        return cls(rows, np.concatenate(words), lengths_to_offsets(lengths))

    def take(self, indices: np.ndarray) -> Self:
        """Select texts by index, keeping only the words they use."""
        parts = [self.words[self.bounds[i] : self.bounds[i + 1]] for i in indices]
        used_ids, words = np.unique(np.concatenate(parts), return_inverse=True)
        return Sequences(
            self.rows[used_ids[1:]],
            words - 1,
            lengths_to_offsets([len(part) for part in parts]),
        )


class TextCNN:
    """Model weights with forward and backward passes. Filters are zero-padded to the same width.

    Max pooling discards match counts. To compensate, the first component of a word's embedding is
    assigned to one of several channels by the word's hash, and each filter is initialised to read
    one channel. Several discriminative words then activate more filters than a single one does.
    """

    def __init__(self, settings: NetworkSettings):
        self.settings = settings
        rng = np.random.RandomState(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.in_width = (np.arange(max(widths))[:, None] < widths)[..., None]

        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.table = init_normal(0.01, settings.table_rows, settings.dimensions)
        self.channels = settings.filters_per_width
        filter_ids = np.arange(len(widths))
        input_dim = self.channels + settings.dimensions - 1
        self.filters = init_normal(0.03, max(widths), len(widths), input_dim)
        self.filters[0, filter_ids, filter_ids % self.channels] = 1
        self.filters *= self.in_width
        self.biases = np.full(len(widths), -0.5)
        self.weights = np.full(len(widths), 0.1)
        self.offset = np.array([-2.0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        batch = Sequences.of(texts, self.settings)
        vectors = self._vectors(batch)
        num_windows = len(batch.words) - len(self.filters) + 1
        pooled = np.full((len(texts), len(self.biases)), -np.inf, np.float32)
        for start in range(0, num_windows, WINDOWS_PER_MATMUL):
            stop = min(start + WINDOWS_PER_MATMUL, num_windows)
            chunk = vectors.take(
                batch.words[start : stop + len(self.filters) - 1], axis=0
            )
            first, last = np.searchsorted(batch.bounds, [start + 1, stop]) - [1, 0]
            text_offsets = np.maximum(batch.bounds[first:last] - start, 0)
            chunk_max = np.maximum.reduceat(
                self._responses(chunk), text_offsets, axis=1
            )
            pooled[first:last] = np.maximum(pooled[first:last], chunk_max.T)
        return self._head(pooled)[1]

    def gradients(self, batch: Sequences, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss for the dense weights and the batch's `words`."""
        vectors = self._vectors(batch)
        sequence = vectors.take(batch.words, axis=0)
        feature_maps = self._responses(sequence)
        spans = zip(batch.bounds[:-1], batch.bounds[1:], strict=True)
        argmax = np.array(
            [start + feature_maps[:, start:stop].argmax(1) for start, stop in spans]
        )
        hidden, scores = self._head(feature_maps[np.arange(len(feature_maps)), argmax])

        d_logits = (scores - labels) / len(labels)
        d_pooled = d_logits[:, None] * self.weights * (hidden > 0)
        # Max pooling propagates gradients only through each filter's argmax window.
        positions = argmax + np.arange(len(self.filters))[:, None, None]
        d_vectors = np.zeros(vectors.shape)
        np.add.at(
            d_vectors,
            batch.words[positions],
            d_pooled[..., None] * self.filters[:, None],
        )
        d_embeddings = (
            d_vectors[self._channel_cells(batch)],
            d_vectors[:-1, self.channels :],
        )
        return {
            "offset": d_logits.sum(keepdims=True),
            "weights": d_logits @ hidden,
            "biases": d_pooled.sum(axis=0),
            "filters": np.einsum("tf,otfd->ofd", d_pooled, sequence[positions])
            * self.in_width,
            "words": np.column_stack(d_embeddings),
        }

    def _vectors(self, batch: Sequences) -> np.ndarray:
        """Return one vector per distinct word, followed by the padding vector."""
        mean = (
            sum(self.table.take(rows, axis=0) for rows in batch.rows.T)
            / batch.rows.shape[1]
        )
        vectors = np.zeros((len(mean) + 1, self.filters.shape[-1]), mean.dtype)
        vectors[self._channel_cells(batch)], vectors[:-1, self.channels :] = (
            mean[:, 0],
            mean[:, 1:],
        )
        return vectors

    def _channel_cells(self, batch: Sequences) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(batch.rows)), batch.rows[:, 0] % self.channels

    def _responses(self, sequence: np.ndarray) -> np.ndarray:
        """Return the convolution output, with one row per filter and one column per window."""
        num_windows = len(sequence) - len(self.filters) + 1
        return sum(
            taps @ sequence[i : i + num_windows].T
            for i, taps in enumerate(self.filters)
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.biases, 0)
        return hidden, np.exp(-np.logaddexp(0, -(hidden @ self.weights + self.offset)))


def train(texts: pa.Array, labels: np.ndarray, settings: NetworkSettings) -> TextCNN:
    """Train by backpropagation, with AdaGrad for the dense weights and SGD for the embeddings.

    Max pooling only passes gradients to the argmax windows, so random initialisation would cause
    overfitting. The first embedding dimension is therefore initialised with each row's smoothed
    log-count ratio of label 1 to label 0. Each batch is held out of these counts during its own
    step, so it is scored as unseen texts will be.
    """
    network = TextCNN(settings)
    if not len(texts):
        return network
    parts = slice_by_bytes(texts, SLICE_BYTES)
    examples = Sequences.joined([Sequences.of(texts[part], settings) for part in parts])
    rows_by_text = [np.unique(examples.take([i]).rows) for i in range(len(texts))]
    doc_counts = np.zeros((2, settings.table_rows))
    prior = PRIOR_TEXTS * (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)

    def update_counts(indices: Iterable[int], delta: int) -> None:
        for i in indices:
            doc_counts[labels[i], rows_by_text[i]] += delta

    def log_count_ratio(rows: np.ndarray | slice) -> np.ndarray:
        clean, toxic = (
            np.log1p(doc_counts[label, rows] / prior[label]) for label in (0, 1)
        )
        return toxic - clean

    update_counts(range(len(texts)), 1)
    sum_squared_grads = {}
    for batch_indices in _sample_batches(len(texts), settings):
        batch = examples.take(batch_indices)
        update_counts(batch_indices, -1)
        learned_weights = network.table[batch.rows, 0]
        network.table[batch.rows, 0] = learned_weights + log_count_ratio(batch.rows)
        grads = network.gradients(batch, labels[batch_indices])
        network.table[batch.rows, 0] = learned_weights
        update_counts(batch_indices, 1)
        word_updates = grads.pop("words") * settings.embedding_learning_rate
        has_update = word_updates.any(axis=1)
        np.subtract.at(
            network.table, batch.rows[has_update], word_updates[has_update, None]
        )
        for name, grad in grads.items():
            sum_squared_grads[name] = sum_squared_grads.get(name, 1e-3) + grad**2
            lr = (
                settings.filter_learning_rate
                if name == "filters"
                else settings.learning_rate
            )
            getattr(network, name)[...] -= lr * grad / np.sqrt(sum_squared_grads[name])
    network.table[:, 0] += log_count_ratio(slice(None))
    return network


def _sample_batches(num_texts: int, settings: NetworkSettings) -> Iterator[np.ndarray]:
    """Sample mini-batches small enough to leave most texts in the log-count ratio estimate."""
    rng = np.random.RandomState(settings.seed)
    batch_size = min(settings.texts_per_step, num_texts // 8 + 1)
    return (rng.permutation(num_texts)[:batch_size] for _ in range(settings.steps))
