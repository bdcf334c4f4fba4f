"""A suffix array over one shard of word ids, with batched pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chaintally.llm.arrays import run_start_mask

# Terminates a suffix or a pattern and never matches.
SENTINEL = 0


class PatternMatches(NamedTuple):
    """The ``patterns`` whose first ``length`` tokens match, each with its suffix range ``order[low:high]``."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over sentinel-terminated ``tokens``. ``order`` sorts suffixes by their first ``depth`` tokens.

    It is built by prefix doubling (Larsson and Sadakane, 2007), which re-sorts only the suffixes that are still tied.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens = tokens
        self.order = np.flatnonzero(tokens != SENTINEL)
        sentinel_positions = np.flatnonzero(tokens == SENTINEL)
        suffix_lengths = np.repeat(
            sentinel_positions, np.diff(sentinel_positions, prepend=-1)
        ) - np.arange(len(tokens))

        rank = np.zeros(len(tokens), np.int64)
        tied = np.arange(len(self.order))
        keys = tokens[self.order]
        prefix_length = 1
        while len(tied):
            permutation = np.argsort(keys)
            self.order[tied] = positions = self.order[tied[permutation]]
            if prefix_length >= depth:
                break
            run_starts = run_start_mask(keys[permutation])
            rank[positions] = np.maximum.accumulate(tied * run_starts) + 1
            still_tied = ~(run_starts & np.append(run_starts[1:], True)) & (
                suffix_lengths[positions] >= prefix_length
            )
            tied = tied[still_tied]
            positions = positions[still_tied]
            keys = rank[positions] * (len(tokens) + 1) + rank[positions + prefix_length]
            prefix_length *= 2

    def search(self, text: np.ndarray, starts: np.ndarray) -> Iterator[PatternMatches]:
        """Yield the prefix matches of the patterns ``text[start:]`` at each length, until none match."""
        matches = PatternMatches(
            0,
            np.arange(len(starts)),
            np.zeros_like(starts),
            np.full_like(starts, len(self.order)),
        )
        while True:
            next_tokens = text[starts[matches.patterns] + matches.length]
            low = self._first_at_least(
                next_tokens, matches.length, matches.low, matches.high
            )
            high = self._first_at_least(
                next_tokens + 1, matches.length, low, matches.high
            )
            has_match = (next_tokens != SENTINEL) & (low < high)
            if not has_match.any():
                return
            matches = PatternMatches(
                matches.length + 1,
                matches.patterns[has_match],
                low[has_match],
                high[has_match],
            )
            yield matches

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for each target's lower bound among suffixes that share their first ``offset`` tokens."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.tokens[self.order[middle] + offset] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low
