"""Character n-gram vectorization and spherical k-means clustering (Dhillon and Modha, 2001)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    run_start_mask,
)
from chaintally.llm.texts import LOWER, TextBatch, iter_chunks

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def weighted(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to L2-normalized TF-IDF vectors with log-scaled term frequencies."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf.take(self.buckets)
        norms = np.sqrt(reduce_segments(np.add, np.square(values), self.bounds))
        return replace(self, values=values / np.repeat(norms, np.diff(self.bounds)))

    def dot(self, centroids: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each centroid."""
        products = np.zeros((len(self), len(centroids)))
        for index, centroid in enumerate(centroids):
            products[:, index] = reduce_segments(
                np.add, centroid.take(self.buckets) * self.values, self.bounds
            )
        return products


def ngram_counts(column: pa.Array, max_n: int, hash_bits: int) -> SparseRows:
    """Count the hashed character n-grams of length 1 to ``max_n`` in each text.

    N-grams stay within a lowercased run of letters and its two boundaries. A text without letters yields an empty row.
    """
    chunk_counts = [
        _count_chunk_ngrams(chunk, max_n, hash_bits) for chunk in iter_chunks(column)
    ]
    row_lengths, buckets, counts = map(np.concatenate, zip(*chunk_counts))
    return SparseRows(lengths_to_offsets(row_lengths), buckets, counts, 1 << hash_bits)


def spherical_k_means(vectors: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means to convergence and return up to ``k`` unit-norm centroids with their cluster sizes."""
    row_ids = offsets_to_segment_ids(vectors.bounds)
    non_empty = np.diff(vectors.bounds) > 0
    seed_rows = np.random.default_rng(0).permutation(np.flatnonzero(non_empty))[:k]
    # Label k marks unassigned rows.
    labels, objective = np.full(len(vectors), k), 0.0
    labels[seed_rows] = np.arange(len(seed_rows))
    while True:
        flat_indices = labels[row_ids] * vectors.width + vectors.buckets
        sums = np.bincount(
            flat_indices, vectors.values, (k + 1) * vectors.width
        ).reshape(k + 1, -1)[:k]
        centroids = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        ).astype(np.float32)
        similarities = vectors.dot(centroids)
        previous_objective = objective
        objective = similarities.max(axis=1).sum()
        if objective <= previous_objective * (1 + 1e-4):
            sizes = np.bincount(labels, minlength=k + 1)[:k]
            return centroids[sizes > 0], sizes[sizes > 0]
        labels = np.where(non_empty, similarities.argmax(axis=1), k)


def _count_chunk_ngrams(
    column: pa.Array, max_n: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = TextBatch.of_characters(pc.utf8_lower(column))
    is_letter = texts.classes() >= LOWER
    codes = texts.codes * is_letter
    is_ngram_end = is_letter | np.roll(is_letter, 1)
    key_type = np.uint32 if len(column) << hash_bits < 1 << 32 else np.uint64
    row_start_keys = np.arange(len(column) + 1, dtype=key_type) << key_type(hash_bits)
    key_prefixes = np.repeat(row_start_keys[:-1], np.diff(texts.bounds))

    keys, hashes = [], np.zeros_like(codes)
    for length in range(1, max_n + 1):
        prefix_hashes = np.roll(hashes * is_letter, 1)
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> np.uint32(15)))
            + codes
            + np.uint32(length << 24)
        ) * _HASH_MULTIPLIER
        keys.append(
            (key_prefixes | (hashes >> np.uint32(32 - hash_bits)))[is_ngram_end]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts]
    buckets = (unique_keys & key_type((1 << hash_bits) - 1)).astype(np.intp)
    return (
        np.diff(np.searchsorted(unique_keys, row_start_keys)),
        buckets,
        np.diff(run_starts, append=len(keys)),
    )
