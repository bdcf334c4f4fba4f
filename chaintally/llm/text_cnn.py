"""A small CNN text classifier (Kim, 2014) with hashed embeddings, implemented in NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm.arrays import mix64, sigmoid
from chaintally.llm.texts import DIGIT, RangeHasher, TextBatch

TABLE_BITS = 19
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# A word vector sums two whole-word embeddings, to limit the impact of a hash collision, and one per stem length.
STEM_LENGTHS = (4, 5, 7)
# Smoothing constant: a hash bucket with this document frequency gets half weight.
RARE_TEXTS = 8
# Small samples are trained for extra epochs to reach roughly this many steps.
MIN_TRAINING_STEPS = 8000
WORDS_PER_BATCH = 1 << 13

_MAX_FILTER_WIDTH = max(WIDTHS)
# All filters use the maximum window width; narrower filters are masked to zero beyond their own width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * DIMENSIONS)
    < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)


def hash_words(column: pa.Array) -> list[np.ndarray]:
    """Return a matrix of hash buckets (embedding indices) for each text, with one column per lowercased word."""
    texts = TextBatch.of_characters(pc.utf8_lower(column))
    words = texts.runs(texts.classes() >= DIGIT)
    hasher = RangeHasher(texts.codes)
    word_hashes = hasher(words.starts, words.ends)
    stem_hashes = [
        hasher(words.starts, np.minimum(words.starts + length, words.ends))
        for length in STEM_LENGTHS
    ]
    salted = [
        mix64(hashes + np.uint64(salt))
        for salt, hashes in enumerate([word_hashes, word_hashes, *stem_hashes])
    ]
    buckets = (np.stack(salted) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
    return np.split(buckets, words.bounds[1:-1], axis=1)


@dataclass
class TextCNN:
    """A binary text classifier: embeddings, convolutions, ReLU, global max pooling and a linear output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float

    @classmethod
    def trained(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        epochs: int = 4,
        rate: float = 0.01,
    ) -> TextCNN:
        """Train on :func:`hash_words` output and 0/1 labels using stochastic gradient descent with a fixed seed.

        If either class is missing, training is skipped and the model predicts the smoothed class prior for every text.
        """
        rng = np.random.default_rng(0)
        filters = (rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK).astype(
            np.float32
        )
        filter_bias, output = np.zeros((2, len(filters)), np.float32)
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        network = cls(
            np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32),
            filters,
            filter_bias,
            output,
            np.log(odds),
        )
        if labels.all() or not labels.any():
            return network

        counts = np.zeros((2, 1 << TABLE_BITS))
        for buckets, label in zip(texts, labels):
            counts[label, buckets] += 1
        # Down-weight rare buckets, which the network would otherwise use to memorise training examples.
        support = (counts.sum(axis=0) / (counts.sum(axis=0) + RARE_TEXTS)).astype(
            np.float32
        )
        network.embeddings[:] = (
            0.1
            * support[:, None]
            * rng.standard_normal(network.embeddings.shape, np.float32)
        )
        # Initialise with log-count ratios: max pooling only backpropagates to the strongest window, so rare
        # predictive words would seldom be learned from scratch.
        network.embeddings[:, 0] = ratios = _log_count_ratios(counts)
        network.filters[::2, 0] = 0.3
        network.filter_bias[::2] = -rng.uniform(0, 1.5, len(filters) // 2)
        network.output[::2], network.output[1::2] = 0.1, rng.normal(
            0, 0.3, len(filters) // 2
        )

        # Leave-one-out correction: remove each text's own contribution to the ratios to avoid target leakage.
        corrections = [
            ratios - _log_count_ratios(counts, without=label) for label in (0, 1)
        ]
        steps = max(epochs * len(texts), MIN_TRAINING_STEPS)
        order = np.concatenate(
            [rng.permutation(len(texts)) for _ in range(steps // len(texts))]
        )
        for index, step_rate in zip(order, np.linspace(rate, 0, len(order)).tolist()):
            buckets, label = texts[index], labels[index]
            network.learn(
                buckets,
                label,
                step_rate,
                support,
                corrections[label].take(buckets).sum(axis=0),
            )
        return network

    def logit(self, buckets: np.ndarray) -> float:
        """Return the log-odds of the positive class for one full text."""
        pooled = -np.inf
        for start in range(0, max(buckets.shape[1], 1), WORDS_PER_BATCH):
            windows = self._windows(
                buckets[:, start : start + WORDS_PER_BATCH + _MAX_FILTER_WIDTH]
            )[:WORDS_PER_BATCH]
            pooled = np.maximum(pooled, (self.filters @ windows.T).max(axis=1))
        return float(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def learn(
        self,
        buckets: np.ndarray,
        label: int,
        rate: float,
        support: np.ndarray,
        correction: np.ndarray | float = 0,
    ) -> None:
        """Take one gradient descent step on the cross-entropy loss of a single text.

        Each embedding's update is scaled by its ``support``. ``correction`` is subtracted from the first dimension
        of each word vector.
        """
        windows = self._windows(buckets, correction)
        feature_maps = self.filters @ windows.T
        max_positions = feature_maps.argmax(axis=1)
        features = np.maximum(feature_maps.max(axis=1) + self.filter_bias, 0)
        output_delta = rate * float(
            label - sigmoid(features @ self.output + self.output_bias)
        )

        filter_deltas = output_delta * self.output * (features > 0)
        word_deltas = (filter_deltas[:, None] * self.filters).reshape(-1, DIMENSIONS)
        word_positions = (max_positions[:, None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
        in_bounds = word_positions < buckets.shape[1]
        active_buckets = buckets[:, word_positions[in_bounds]]
        np.add.at(
            self.embeddings,
            active_buckets,
            support[active_buckets, None] * word_deltas[in_bounds],
        )
        self.filters += filter_deltas[:, None] * windows[max_positions] * _FILTER_MASK
        self.filter_bias += filter_deltas
        self.output += output_delta * features
        self.output_bias += output_delta

    def _windows(
        self, buckets: np.ndarray, correction: np.ndarray | float = 0
    ) -> np.ndarray:
        """Return a zero-padded sliding window of concatenated vectors per word. An empty text has one window."""
        num_windows = max(buckets.shape[1], 1)
        word_vectors = np.zeros(
            (num_windows + _MAX_FILTER_WIDTH - 1, DIMENSIONS), self.embeddings.dtype
        )
        word_vectors[: buckets.shape[1]] = self.embeddings.take(buckets, axis=0).sum(
            axis=0
        )
        word_vectors[: buckets.shape[1], 0] -= correction
        return np.hstack(
            [
                word_vectors[offset : offset + num_windows]
                for offset in range(_MAX_FILTER_WIDTH)
            ]
        )


def _log_count_ratios(counts: np.ndarray, without: int | None = None) -> np.ndarray:
    """Return each bucket's positive-to-negative log-count ratio, adjusted for class size (Wang and Manning, 2012).

    If ``without`` is a label, that class's count is reduced by one in every bucket for a leave-one-out estimate.
    """
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    adjusted_counts = np.maximum(counts - (np.arange(2) == without)[:, None], 0)
    negative, positive = np.log(adjusted_counts / class_priors + RARE_TEXTS)
    return (positive - negative).astype(np.float32)
