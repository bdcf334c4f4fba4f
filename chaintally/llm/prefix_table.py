"""Single-pass, left-to-right byte-pair encoding (BPE) using a table of each prefix's last token.

Two tokens are compatible if their concatenation encodes to exactly those two tokens. A token sequence is the encoding
of its text if and only if all adjacent tokens are compatible (Berglund and van der Merwe, 2023). So of the tokens that
end at a given position, only one is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
lists the candidates, the table stores the compatible one, and the encoding is recovered by backtracking.
"""

from collections.abc import Mapping
from functools import lru_cache
from math import inf

import ahocorasick

CACHED_PAIRS = 1 << 18


class PrefixTableEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring adjacent pair, taking the leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._history = lru_cache(maxsize=None)(self._merges)
        self._follows = lru_cache(maxsize=CACHED_PAIRS)(self._compatible)
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            self._automaton.add_word(token, (token, len(token)))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[str]:
        """Split a text into tokens. An out-of-vocabulary character becomes its own token."""
        # Entry i is for the prefix that ends with character i. The sentinel at index -1 is for the empty prefix.
        last_tokens = [""] * (len(text) + 1)
        is_compatible = self._follows
        for end, (token, length) in self._automaton.iter(text):
            if not last_tokens[end] and is_compatible(last_tokens[end - length], token):
                last_tokens[end] = token

        tokens, end = [], len(text) - 1
        while end >= 0:
            tokens.append(token := last_tokens[end] or text[end])
            end -= len(token)
        return tokens[::-1]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both tokens' merges in order, and check that no merge across their boundary takes priority."""
        if (right_merges := self._history(right)) is None:
            return False
        if not left:
            return True
        left_merges = self._history(left)
        left_index = 0
        right_index = 0
        while True:
            _, left_symbol, left_score = left_merges[left_index]
            right_symbol, _, right_score = right_merges[right_index]
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1

    def _merges(self, token: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge score) per merge step, or None if the token is unreachable."""
        symbols, steps = list(token), []
        while True:
            scores = [
                self._scores.get(first + second, -inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return steps if len(symbols) == 1 else None
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
