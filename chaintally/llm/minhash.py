"""Per-task near-duplicate detection: compute MinHash signatures, filter candidate pairs, and verify them exactly."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    list_array,
    offsets_to_segment_ids,
    slice_by_weight,
    reduce_segments,
    run_start_mask,
    mix64,
    expand_ranges,
)
from chaintally.llm.texts import RangeHasher, TextBatch

# Each LSH band holds four 16-bit MinHash values.
BAND_HASHES = 4
BAND_BYTES = 8
HASHES_PER_ROUND = 32
# Sentinel band index for groups that don't come from a single band.
ANY_BAND = -1

SHINGLES_PER_BATCH = 1 << 10
PAIRS_PER_BATCH = 1 << 17
TEXT_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. A pair at 80% shares none of 32 ``bands`` with probability 5e-8; lower thresholds need more bands. A
    candidate is pruned once the posterior probability that it meets the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    miss_probability: float = 1e-6

    def fewest_matches(self, n_hashes: int) -> int:
        """Return the minimum matches out of ``n_hashes`` needed to avoid pruning (Satuluri and Parthasarathy, 2012).

        With a uniform prior, m matches give the posterior Beta(m + 1, n_hashes - m + 1). Its mass above the threshold
        is the probability of at most m successes in n_hashes + 1 trials with the threshold as the success rate.
        """
        trials = n_hashes + 1
        threshold = self.percent / 100
        pmf = [
            comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(n_hashes)
        ]
        return int(np.searchsorted(np.cumsum(pmf), self.miss_probability))


def sketch(column: pa.Array, likeness: SimilarityConfig) -> list:
    """Return the distinct shingle count and MinHash signature of each text."""
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    multipliers = mix64(np.arange(1, likeness.bands * BAND_HASHES + 1)).astype(
        np.uint32
    )[:, None] | np.uint32(1)
    shingle_counts = np.zeros(len(column), np.int64)
    min_hashes = np.full(
        (len(column), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for row, hashes in enumerate(_hashed_shingle_sets(column, likeness.shingle_words)):
        shingles = hashes.astype(np.uint32) | np.uint32(1)
        shingle_counts[row] = len(shingles)
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[start : start + SHINGLES_PER_BATCH]
            np.minimum(min_hashes[row], permuted.min(axis=1), out=min_hashes[row])
    signatures = (min_hashes >> np.uint32(1)).astype("<u2").view(np.uint8)
    return [
        shingle_counts,
        binary_array(
            np.arange(len(column) + 1) * signatures.shape[1], signatures.ravel()
        ),
    ]


def shingle_hashes(column: pa.Array, likeness: SimilarityConfig) -> list:
    """Return the distinct shingles of each text as 64-bit hashes."""
    shingle_sets = _hashed_shingle_sets(column, likeness.shingle_words)
    return [
        list_array(
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
            np.concatenate(shingle_sets).view(np.int64),
        )
    ]


def screen(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Find candidate pairs by comparing the signatures of each tile's ``left`` and ``right`` rows.

    Input must be sorted by ``tile``. Yields the rows that belong to a candidate pair, with each left row's matches
    listed in ``partners``.
    """
    for batch in _rebatch_by_tile(batches):
        names = ("tile", "node", "component", "band", "leads", "left", "right")
        tile, node, component, band, leads, left, right = (
            batch[name].to_numpy(zero_copy_only=False) for name in names
        )
        signatures = (
            unpack_binary_array(batch["signature"])[1]
            .view("<u2")
            .reshape(len(batch), -1)
        )
        left_rows, right_rows = np.flatnonzero(left), np.flatnonzero(right)
        low, high = (
            np.searchsorted(tile[right_rows], tile[left_rows], side=side)
            for side in ("left", "right")
        )

        for tile_slice in _slice_tiles_by_weight(
            tile[left_rows], high - low, PAIRS_PER_BATCH
        ):
            left_indices, right_indices = expand_ranges(
                low[tile_slice], high[tile_slice]
            )
            first = left_rows[tile_slice][left_indices]
            second = right_rows[right_indices]
            should_compare = (component[first] != component[second]) & (
                ~leads[second] | (node[first] < node[second])
            )
            first = first[should_compare]
            second = second[should_compare]
            is_candidate = np.zeros(len(first), bool)
            for start in range(0, len(first), PAIRS_PER_BATCH):
                chunk = slice(start, start + PAIRS_PER_BATCH)
                is_candidate[
                    start
                    + _prune_candidate_pairs(
                        signatures, first[chunk], second[chunk], band, likeness
                    )
                ] = True
            first = first[is_candidate]
            second = second[is_candidate]

            paired_rows = np.union1d(first, second)
            partners = list_array(
                np.append(np.searchsorted(first, paired_rows), len(first)), node[second]
            )
            candidates = batch.select(["tile", "node", "doc_id", "fingerprint"]).take(
                paired_rows
            )
            yield candidates.append_column("partners", partners)


def confirm(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs from :func:`screen` using the exact Jaccard similarity of their ``text`` shingle sets.

    Yields only the ``src, dst`` edges needed to preserve the connected components. Pairs that are already connected
    are skipped.
    """
    for batch in _rebatch_by_tile(batches):
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        for tile_slice in _slice_tiles_by_weight(
            batch["tile"].to_numpy(), text_sizes, TEXT_BYTES_PER_BATCH
        ):
            yield _spanning_edges(batch[tile_slice], likeness)


def _prune_candidate_pairs(
    signatures: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    band: np.ndarray,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Return indices of pairs that pass every pruning round. A pair sharing several bands is kept only in the first."""
    candidates = np.arange(len(first))
    match_counts = np.zeros(len(first), np.int64)
    for start in range(0, signatures.shape[1], HASHES_PER_ROUND):
        hashes = signatures[:, start : start + HASHES_PER_ROUND]
        match_counts += np.count_nonzero(
            hashes[first[candidates]] == hashes[second[candidates]], axis=1
        )
        has_enough_matches = match_counts >= likeness.fewest_matches(
            start + hashes.shape[1]
        )
        candidates = candidates[has_enough_matches]
        match_counts = match_counts[has_enough_matches]
    bands = signatures.view("<u8")
    band_ids = band[first[candidates]]
    return candidates[
        (band_ids == ANY_BAND)
        | (
            band_ids
            == (bands[first[candidates]] == bands[second[candidates]]).argmax(axis=1)
        )
    ]


def _spanning_edges(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> pa.RecordBatch:
    nodes, first_rows, row_to_node = np.unique(
        batch["node"].to_numpy(), return_index=True, return_inverse=True
    )
    shingle_sets, vocab_size = _exact_shingle_sets(
        batch["text"].take(first_rows), likeness.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    partner_offsets = lengths_to_offsets(
        pc.list_value_length(batch["partners"]).to_numpy()
    )
    partner_lists = np.split(
        np.searchsorted(nodes, batch["partners"].flatten().to_numpy()),
        partner_offsets[1:-1],
    )

    component = np.arange(len(nodes))
    shingle_mask = np.zeros(vocab_size, bool)
    edges = []
    for node, partners in zip(row_to_node, partner_lists):
        if not len(partners := partners[component[partners] != component[node]]):
            continue
        shingle_mask[shingle_sets[node]] = True
        is_shared = shingle_mask[
            np.concatenate([shingle_sets[partner] for partner in partners])
        ]
        shingle_mask[shingle_sets[node]] = False
        n_shared = reduce_segments(
            np.add, is_shared, lengths_to_offsets(sizes[partners])
        )
        duplicates = partners[
            100 * n_shared
            >= likeness.percent * (sizes[node] + sizes[partners] - n_shared)
        ]
        components_to_merge = np.unique(component[duplicates])
        edges.extend((node, other) for other in components_to_merge)
        component[np.isin(component, components_to_merge)] = component[node]
    endpoints = (
        batch["doc_id"]
        .take(first_rows)
        .to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    )
    return pa.record_batch(list(endpoints), ["src", "dst"])


def _hashed_shingle_sets(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    texts = TextBatch.of_bytes(pc.ascii_lower(column))
    words = texts.runs(texts.not_blank())
    offsets, word_columns = _shingles(
        RangeHasher(texts.codes)(words.starts, words.ends), words.bounds, shingle_size
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for word_hashes in word_columns:
        hashes = mix64(hashes + word_hashes)
    return list(map(_distinct, np.split(hashes, offsets[1:-1])))


def _exact_shingle_sets(
    column: pa.Array, shingle_size: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's shingle set as collision-free integer IDs, and the total number of distinct IDs."""
    texts = TextBatch.of_bytes(pc.ascii_lower(column))
    spans, words = texts.words(texts.not_blank())
    offsets, word_columns = _shingles(
        words.dictionary_encode().indices.to_numpy() + 1, spans.bounds, shingle_size
    )
    packed = np.column_stack(word_columns).view(np.uint8)
    encoded = binary_array(
        np.arange(len(packed) + 1) * packed.shape[1], packed.ravel()
    ).dictionary_encode()
    return list(
        map(_distinct, np.split(encoded.indices.to_numpy(), offsets[1:-1]))
    ), len(encoded.dictionary)


def _shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return per-text shingle offsets and one array of words per shingle position. Short texts are zero-padded."""
    word_counts = np.diff(offsets)
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size - 1), 0)
    text_starts = offsets[:-1] + np.arange(len(word_counts)) * (shingle_size - 1)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    _, starts = expand_ranges(text_starts, text_starts + shingle_counts)
    return lengths_to_offsets(shingle_counts), [
        padded[position:][starts] for position in range(shingle_size)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _slice_tiles_by_weight(
    tiles: np.ndarray, weights: np.ndarray, target_weight: int
) -> Iterator[slice]:
    """Yield row slices of roughly ``target_weight`` without splitting any tile."""
    offsets = np.append(np.flatnonzero(run_start_mask(tiles)), len(tiles))
    for chunk in slice_by_weight(
        np.bincount(offsets_to_segment_ids(offsets), weights).astype(np.int64),
        target_weight,
    ):
        yield slice(offsets[chunk.start], offsets[chunk.stop])
