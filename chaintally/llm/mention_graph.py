"""Build a skip-chain graph over the tokens in a batch of texts for PII detection.

Chain edges connect adjacent tokens. Skip edges connect each mention of a word to the mention with the strongest
evidence, regardless of case, order or distance. A token is a PII candidate if it overlaps a pattern match, contains a
digit or follows a cue word, or if it is linked or adjacent to such a token. All other tokens are fixed as ordinary
text. They would only send constant messages, so they are represented as features of their neighbours instead of nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm.arrays import run_start_mask, mix64
from chaintally.llm.patterns import PATTERN_KINDS, Span, pattern_spans
from chaintally.llm.skip_chain import FEATURE_BITS, UNLABELED, Graph
from chaintally.llm.texts import DIGIT, UPPER, RangeHasher, TextBatch

LABELS = ("ordinary", *PATTERN_KINDS, "person", "secret", "ssn")
ORDINARY = 0

# Chain edges are classified by the separator between the tokens, and skip edges by whether the token shapes match.
SPACED, JOINED, BROKEN, REPEATED, SIMILAR = EDGE_KINDS = range(5)

# Cue words that often precede PII, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms dr prof herr frau monsieur madame mme señor señora sra",
    "name": "name dear signed regards sincerely contact heiße grüße nom appelle cordialement nombre llamo saludos",
    "secret": (
        "password passwd token secret key apikey api_key secret_key access_token bearer passwort passe contraseña"
    ),
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "ssn": "ssn security",
}
CUE_WINDOW = 3
NODES_PER_BATCH = 1 << 14

_LOWER, _CAPITALISED, _CAPITALS, _MIXED_CASE, _NUMBER, _CODE = range(6)


class Mentions:
    """The ``graph`` and per-text ``patterns`` matches for a batch, with conversion between node labels and spans."""

    def __init__(self, column: pa.Array):
        self._texts = texts = TextBatch.of_characters(column)
        char_classes = texts.classes()
        self._tokens = texts.runs((char_classes >= DIGIT) | (texts.codes == ord("_")))
        self._owners = self._tokens.owners
        self._words = _lowercase_hashes(column, self._tokens.starts, self._tokens.ends)
        self._shapes = self._shapes_of(char_classes)
        self._forms = self._with_lengths(self._shapes)
        self._cues = _cue_classes(self._words)

        scan_mask = np.logical_or.reduceat(
            (char_classes == DIGIT) | (texts.codes == ord("@")), texts.bounds[:-1]
        )
        self.patterns = [
            pattern_spans(text.as_py()) if should_scan else []
            for text, should_scan in zip(column, scan_mask)
        ]
        pattern_labels = self._paint(self.patterns, UNLABELED)

        evidence = self._evidence(pattern_labels)
        hubs, spokes = self._skip_edges(evidence, pattern_labels)
        is_candidate = evidence > 0
        is_candidate[spokes] = True
        all_tokens = np.arange(len(is_candidate))
        is_candidate |= (self._shapes != _LOWER) & (
            self._at(is_candidate, all_tokens, -1)
            | self._at(is_candidate, all_tokens, 1)
        )
        self._nodes = nodes = np.flatnonzero(is_candidate)

        chain_heads = np.flatnonzero(self._at(is_candidate, nodes, 1))
        self._link_after = np.full(len(nodes), BROKEN)
        self._link_after[chain_heads] = self._link_kinds(nodes[chain_heads])
        skip_kinds = np.where(
            self._shapes[hubs] == self._shapes[spokes], REPEATED, SIMILAR
        )
        n_batches = 1 + len(nodes) // NODES_PER_BATCH
        self.graph = Graph(
            features=np.hstack(
                [
                    self._features(batch, is_candidate)
                    for batch in np.array_split(nodes, n_batches)
                ]
            ),
            given=pattern_labels[nodes],
            heads=np.concatenate([chain_heads, np.searchsorted(nodes, hubs)]),
            tails=np.concatenate([chain_heads + 1, np.searchsorted(nodes, spokes)]),
            edge_kinds=np.concatenate([self._link_after[chain_heads], skip_kinds]),
        )

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's ground-truth spans to node labels. Pattern matches take precedence."""
        return np.where(
            self.graph.given == UNLABELED,
            self._paint(spans, ORDINARY)[self._nodes],
            self.graph.given,
        )

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert runs of the same PII label to spans for each text, excluding pattern matches."""
        labels = np.where(self.graph.given == UNLABELED, labels, ORDINARY)
        is_start = run_start_mask(labels) | np.roll(self._link_after == BROKEN, 1)
        first_nodes, last_nodes = (
            np.flatnonzero(mask & (labels != ORDINARY))
            for mask in (is_start, np.roll(is_start, -1))
        )
        spans = [[] for _ in self.patterns]
        for label, first, last in zip(
            labels[first_nodes], self._nodes[first_nodes], self._nodes[last_nodes]
        ):
            text_start = self._texts.bounds[self._owners[first]]
            span = Span(
                LABELS[label],
                int(self._tokens.starts[first] - text_start),
                int(self._tokens.ends[last] - text_start),
            )
            spans[self._owners[first]].append(span)
        return spans

    def _at(self, values: np.ndarray, tokens: np.ndarray, offset: int) -> np.ndarray:
        """Return the value at ``offset`` from each token, or zero if that position is outside the token's text."""
        shifted = tokens + offset
        same_text = self._owners.take(shifted, mode="clip") == self._owners[tokens]
        return values.take(shifted, mode="clip") * (
            same_text & (shifted >= 0) & (shifted < len(values))
        )

    def _paint(self, spans: Sequence[Sequence[Span]], default_label: int) -> np.ndarray:
        labels = np.full(len(self._words), default_label, np.int8)
        for text_start, text_spans in zip(self._texts.bounds, spans):
            for kind, start, end in reversed(text_spans):
                first = np.searchsorted(
                    self._tokens.ends, text_start + start, side="right"
                )
                labels[
                    first : np.searchsorted(self._tokens.starts, text_start + end)
                ] = LABELS.index(kind)
        return labels

    def _shapes_of(self, char_classes: np.ndarray) -> np.ndarray:
        starts = self._tokens.starts
        lengths = self._tokens.lengths
        n_digits, n_upper = (
            np.bincount(
                np.searchsorted(
                    self._tokens.ends, np.flatnonzero(char_classes == kind)
                ),
                minlength=len(starts),
            )
            for kind in (DIGIT, UPPER)
        )
        is_capitalised = (n_upper == 1) & (char_classes[starts] == UPPER)
        conditions = [
            n_digits == lengths,
            n_digits > 0,
            is_capitalised,
            n_upper == lengths,
            n_upper > 0,
        ]
        return np.select(
            conditions, [_NUMBER, _CODE, _CAPITALISED, _CAPITALS, _MIXED_CASE], _LOWER
        ).astype(np.uint8)

    def _with_lengths(self, shapes: np.ndarray) -> np.ndarray:
        """Encode shape and length as a nonzero code. Lengths are exact for short numbers and bucketed otherwise."""
        lengths = self._tokens.lengths
        length_buckets = np.digitize(lengths, [2, 4, 7, 15, 20, 32])
        return (
            1
            + shapes
            + 8 * np.where(shapes == _NUMBER, np.minimum(lengths, 12), length_buckets)
        ).astype(np.uint8)

    def _evidence(self, pattern_labels: np.ndarray) -> np.ndarray:
        """Score the local evidence that each token is PII. Most tokens score zero."""
        evidence = (self._shapes >= _NUMBER).astype(np.int8)
        cues = np.flatnonzero(self._cues)
        for distance in range(CUE_WINDOW, 0, -1):
            in_bounds = cues + distance < self._tokens.bounds[self._owners[cues] + 1]
            evidence[cues[in_bounds] + distance] = 2 + CUE_WINDOW - distance
        evidence[pattern_labels != UNLABELED] = 2 + CUE_WINDOW
        return evidence

    def _skip_edges(
        self, evidence: np.ndarray, pattern_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Connect the mentions of each word with evidence as a star graph, avoiding a quadratic number of edges."""
        email_tokens = np.flatnonzero(pattern_labels == LABELS.index("email"))
        # The local part of an email address may contain a name, unless it is a handle ending in a number.
        before_at = (self._texts.codes[self._tokens.ends] == ord("@")) & (
            self._shapes != _NUMBER
        )
        is_eligible = self._shapes != _LOWER
        is_eligible[email_tokens] = before_at[email_tokens] | self._at(
            before_at, email_tokens, 1
        )
        mentions = np.flatnonzero(is_eligible & (self._tokens.lengths >= 3))

        keys = self._words[mentions] + self._owners[mentions].astype(np.uint64)
        has_evidence = np.isin(keys, keys[evidence[mentions] > 0])
        mentions = mentions[has_evidence]
        keys = keys[has_evidence]
        order = np.lexsort((-evidence[mentions], keys))
        mentions = mentions[order]
        is_hub = run_start_mask(keys[order])
        return mentions[is_hub][np.cumsum(is_hub) - 1][~is_hub], mentions[~is_hub]

    def _gap_after(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first character, last character and capped length of the gap to the next token or end of text."""
        start = self._tokens.ends[tokens]
        end = self._at(self._tokens.starts, tokens, 1)
        end = np.where(end > 0, end, self._texts.bounds[self._owners[tokens] + 1])
        return (
            self._texts.codes[start],
            self._texts.codes[end - 1],
            np.minimum(end - start, 4),
        )

    def _link_kinds(self, tokens: np.ndarray) -> np.ndarray:
        first, last, length = self._gap_after(tokens)
        is_spaced = (last == ord(" ")) & (
            (length == 1) | ((length == 2) & (first == ord(")")))
        )
        is_joined = (length == 1) & np.isin(first, [ord(char) for char in "-./@+"])
        return np.select([is_spaced, is_joined], [SPACED, JOINED], BROKEN)

    def _features(self, nodes: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
        form = self._forms[nodes]
        shape = self._shapes[nodes]
        starts = self._tokens.starts[nodes]
        context_forms = {
            offset: self._at(self._forms, nodes, offset) for offset in (-2, -1, 1, 2)
        }
        gap_after = self._gap_after(nodes)
        gap_before = [
            part * (context_forms[-1] > 0)
            for part in self._gap_after(np.maximum(nodes - 1, 0))
        ]
        cue = {
            distance: self._at(self._cues, nodes, -distance)
            for distance in range(1, CUE_WINDOW + 1)
        }
        previous_word = self._at(self._words, nodes, -1)
        prefix_chars = [
            self._texts.codes[starts + offset]
            * (self._tokens.ends[nodes] - starts >= 16)
            for offset in (0, 1)
        ]
        templates = [
            [],
            [shape],
            [form],
            [form, *prefix_chars],
            [shape, self._cues[nodes]],
            [shape, *gap_before],
            [shape, *gap_after],
            [form, *gap_before, context_forms[-1]],
            [form, *gap_after, context_forms[1]],
            [
                form,
                gap_before[0],
                context_forms[-1],
                context_forms[-2] * (shape == _NUMBER),
            ],
            [
                form,
                gap_after[0],
                context_forms[1],
                context_forms[2] * (shape == _NUMBER),
            ],
            [
                form,
                gap_before[0],
                gap_after[0],
                context_forms[-1] * (shape == _NUMBER),
                context_forms[1] * (shape == _NUMBER),
            ],
            [
                shape,
                self._at(is_candidate, nodes, -1),
                self._at(is_candidate, nodes, 1),
            ],
            [form, cue[1]],
            [shape, cue[1], *gap_before],
            [shape, previous_word * (cue[1] > 0), *gap_before],
            [shape, cue[2]],
            [shape, cue[2], previous_word * (cue[2] > 0)],
            [shape, cue[3]],
        ]
        features = []
        for template_id, parts in enumerate(templates, start=1):
            digest = np.full(len(nodes), template_id << 32, np.uint64)
            for part in parts:
                digest = mix64(digest + part.astype(np.uint64))
            features.append(digest >> np.uint64(64 - FEATURE_BITS))
        return np.stack(features).astype(np.int32)


def _lowercase_hashes(
    column: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return RangeHasher(TextBatch.of_characters(pc.utf8_lower(column)).codes)(
        starts, ends
    )


def _cue_classes(words: np.ndarray) -> np.ndarray:
    """Map each word hash to its 1-based category index in ``CUES``, or zero if it is not a cue word."""
    cue_lists = pa.array(CUES.values())
    texts = TextBatch.of_characters(cue_lists)
    cues = texts.runs(texts.not_blank())
    cue_indices = pc.index_in(
        words, value_set=pa.array(_lowercase_hashes(cue_lists, cues.starts, cues.ends))
    )
    return np.append(cues.owners + 1, 0).astype(np.uint8)[
        cue_indices.fill_null(-1).to_numpy()
    ]
