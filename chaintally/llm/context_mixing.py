"""Logistic mixing of bit predictors (Mahoney, 2005) for byte strings, conditioned on a given prefix.

Each predictor counts the zeros and ones that follow each hashed context. Low-order contexts use fixed-size hash tables,
while the longest context, the full prefix, has one bucket per distinct prefix. Predictions are converted to log-odds
and combined in a weighted sum. The weights are gated by the position in the string and by the confidence levels of the
predictor itself and of the prefix predictor. An adaptive probability map (APM), indexed by the preceding bits of the
current byte, refines the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa

from chaintally.llm.arrays import unpack_binary_array, mix64, sigmoid, expand_ranges
from chaintally.llm.texts import RangeHasher

# (order in bytes, log2 of the bucket count) for each low-order context.
CONTEXTS = ((1, 13), (2, 14), (3, 15), (4, 15), (6, 16))
BUCKETS = sum(1 << bits for _, bits in CONTEXTS)
# Each bucket models one nibble: 16 value counts, which define a tree of 15 binary decisions.
SLOTS = 16 * BUCKETS
# Maximum prefix length in bytes. Later bytes are predicted from the low-order contexts only.
LONGEST_PREFIX = 32
PREDICTORS = len(CONTEXTS) + 1

BIT_POSITIONS = 8
CONFIDENCE_LEVELS = 12
MAP_RADIUS = 12
BYTES_PER_BATCH = 4096

GATES = 2 * BIT_POSITIONS * CONFIDENCE_LEVELS
GATE_WEIGHTS = PREDICTORS * CONFIDENCE_LEVELS
KNOTS = 17 * 16 * (2 * MAP_RADIUS + 2)

_PRIOR_COUNT = 0.2
# Added to the Hessian diagonal to limit updates to parameters with few examples.
_DAMPING = 10.0
_PAIRS = list(combinations_with_replacement(range(PREDICTORS), 2))
# Accumulator layout: byte count, weight gradients, weight Hessians, APM gradients, APM Hessians.
_ERROR_SIZES = (
    1,
    GATES * GATE_WEIGHTS,
    len(_PAIRS) * GATES * CONFIDENCE_LEVELS**2,
    KNOTS,
    KNOTS,
)
ERROR_SLOTS = sum(_ERROR_SIZES)


@dataclass(frozen=True)
class PackedStrings:
    """Byte strings in a contiguous buffer. The first ``given`` bytes of each are context and are not predicted."""

    data: np.ndarray
    bounds: np.ndarray
    given: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> PackedStrings:
        """Build from a table with ``string`` and ``given`` columns."""
        offsets, data = unpack_binary_array(table["string"].combine_chunks())
        return cls(data, offsets, table["given"].to_numpy())

    def tallies(self, frequencies: np.ndarray) -> pa.Table:
        """Return the hashed ``prefix``, ``value`` and ``count`` of each nibble within :data:`LONGEST_PREFIX`."""
        starts, ends = self.bounds[:-1], self.bounds[1:]
        string_idx, positions = expand_ranges(
            starts + self.given, np.minimum(ends, starts + LONGEST_PREFIX + 1)
        )
        next_bytes = self.data[positions]
        counts = np.tile(frequencies[string_idx], 2)
        prefixes = _nibble_contexts(
            RangeHasher(self.data)(starts[string_idx], positions), next_bytes
        ).view(np.int64)
        return pa.table(
            {"prefix": prefixes, "value": _nibble_values(next_bytes), "count": counts}
        )

    def halves(self) -> Iterator[Nibbles]:
        """Yield the nibbles to predict in batches of bounded size."""
        hasher = RangeHasher(self.data)
        all_string_idx, all_positions = expand_ranges(
            self.bounds[:-1] + self.given, self.bounds[1:]
        )
        for i in range(0, len(all_string_idx), BYTES_PER_BATCH):
            string_idx = all_string_idx[i : i + BYTES_PER_BATCH]
            positions = all_positions[i : i + BYTES_PER_BATCH]
            prefix_lengths = positions - self.bounds[string_idx]
            next_bytes = self.data[positions]
            buckets, offset = [], 0
            for order, bits in CONTEXTS:
                hashes = _nibble_contexts(
                    hasher(positions - np.minimum(prefix_lengths, order), positions),
                    next_bytes,
                )
                buckets.append(
                    (hashes >> np.uint64(64 - bits)).astype(np.int32) + offset
                )
                offset += 1 << bits
            position_gates = 2 * (
                np.minimum(prefix_lengths, BIT_POSITIONS).astype(np.int32) - 1
            )
            yield Nibbles(
                owners=np.tile(string_idx, 2),
                values=_nibble_values(next_bytes),
                buckets=np.stack(buckets),
                prefixes=_nibble_contexts(
                    hasher(positions - prefix_lengths, positions), next_bytes
                ).view(np.int64),
                gates=np.concatenate([position_gates, position_gates + 1]),
                preceding=np.concatenate(
                    [np.full_like(next_bytes, 16), next_bytes >> 4]
                ).astype(np.int32),
            )


@dataclass(frozen=True)
class Nibbles:
    """A batch of nibbles, each with its string index, hashed contexts and preceding high nibble (16 if none)."""

    owners: np.ndarray
    values: np.ndarray
    buckets: np.ndarray
    prefixes: np.ndarray
    gates: np.ndarray
    preceding: np.ndarray


def add_counts(
    counts: np.ndarray, strings: PackedStrings, frequencies: np.ndarray
) -> None:
    """Accumulate the strings' frequency-weighted nibble counts into ``counts``, an array of length :data:`SLOTS`."""
    for nibbles in strings.halves():
        weights = frequencies[nibbles.owners]
        for buckets in nibbles.buckets:
            np.add.at(counts, 16 * buckets + nibbles.values, weights)


class PrefixPredictor:
    """Next-bit counts per prefix, built from :meth:`PackedStrings.tallies`. Unseen prefixes have zero counts."""

    def __init__(self, prefix_counts: pa.Table):
        buckets, prefixes = pd.factorize(prefix_counts["prefix"].to_numpy())
        slots = 16 * buckets + prefix_counts["value"].to_numpy()
        self._prefixes = pd.Index(prefixes)
        # Unseen prefixes get index -1, which selects the extra empty bucket at the end.
        self._outcomes = _build_bit_count_trees(
            np.bincount(
                slots, prefix_counts["count"].to_numpy(), 16 * (len(prefixes) + 1)
            )
        )

    def outcomes(self, prefixes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self._outcomes.take(
            16 * self._prefixes.get_indexer(prefixes) + nodes, axis=0
        )


def _nibble_contexts(contexts: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Return the context hashes for all high nibbles, followed by those for all low nibbles."""
    return np.concatenate([contexts, mix64(contexts + (next_bytes >> 4))])


def _nibble_values(next_bytes: np.ndarray) -> np.ndarray:
    return np.concatenate([next_bytes >> 4, next_bytes & 15]).astype(np.int32)


def _build_bit_count_trees(counts: np.ndarray) -> np.ndarray:
    """Build a binary tree per bucket in heap layout. Row ``16 * bucket + node`` has the node's zero and one counts."""
    trees = np.zeros((len(counts) // 16, 32), np.float32)
    trees[:, 16:] = counts.reshape(-1, 16)
    for level in (8, 4, 2):
        trees[:, level : 2 * level] = (
            trees[:, 2 * level : 4 * level : 2]
            + trees[:, 2 * level + 1 : 4 * level : 2]
        )
    return trees.reshape(-1, 2)


def _mixer_inputs(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert bit counts to mixer inputs: the log-odds of a one and a quantized confidence level."""
    confidence = np.minimum(
        np.ceil(np.log(zeros + ones + 1)), CONFIDENCE_LEVELS - 1
    ).astype(np.int8)
    return np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)), confidence


def _leave_one_out_counts(
    bit_counts: np.ndarray, bit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero and one counts with one occurrence of ``bit`` removed."""
    return np.maximum(bit_counts[..., 0] - (1 - bit), 0), np.maximum(
        bit_counts[..., 1] - bit, 0
    )


@dataclass(frozen=True)
class _Prediction:
    """Forward pass results. Array axes are predictor or knot (where applicable), bit within the nibble, and nibble."""

    bit: np.ndarray
    stretched: np.ndarray
    confidence: np.ndarray
    gates: np.ndarray
    gated: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    shares: np.ndarray
    refined: np.ndarray

    def nats(self) -> np.ndarray:
        neg_margin = self.refined * (1 - 2 * self.bit)
        return np.maximum(neg_margin, 0) + np.log1p(np.exp(-np.abs(neg_margin)))

    def errors(
        self, logits: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the frequency-weighted gradient and negative Hessian of the log-likelihood.

        The Hessian term has a lower bound so that confident mispredictions don't make Newton steps overshoot.
        """
        prob = sigmoid(logits)
        error = self.bit - prob
        return (
            error * frequencies,
            np.maximum(prob * (1 - prob), np.square(error) / 4) * frequencies,
        )


class _AdaGradParameters:
    """Parameters trained online with AdaGrad, which decays the learning rate per parameter."""

    def __init__(self, size: int, start: float, rate: float):
        self.values = np.full(size, start, np.float32)
        self._squares = np.ones(size)
        self._rate = rate

    def update(self, indices: np.ndarray, gradients: np.ndarray) -> None:
        grad_sums = np.bincount(indices.ravel(), gradients.ravel(), len(self.values))
        self._squares += np.square(grad_sums)
        self.values += self._rate * grad_sums / np.sqrt(self._squares)


class ContextMixer:
    def __init__(self, counts: np.ndarray):
        self._outcomes = _build_bit_count_trees(counts)
        self._weights = _AdaGradParameters(GATES * GATE_WEIGHTS, 1 / PREDICTORS, 0.05)
        self._map = _AdaGradParameters(KNOTS, 0.0, 0.1)
        self._damping, self._gain = _DAMPING, np.inf
        self._tables = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_tables": {}}

    def learn(self, strings: PackedStrings, prefix_predictor: PrefixPredictor) -> None:
        """Train the mixer weights and the APM online on strings that are already included in the counts.

        Uses leave-one-out counts; otherwise the longest contexts would appear to predict every string perfectly.
        """
        for nibbles in strings.halves():
            pred = self._predict(nibbles, prefix_predictor, learning=True)
            self._weights.update(
                pred.gated, (pred.bit - sigmoid(pred.mixed)) * pred.stretched
            )
            self._map.update(
                pred.knots, (pred.bit - sigmoid(pred.refined)) * pred.shares
            )

    def add_errors(
        self,
        stats: np.ndarray,
        strings: PackedStrings,
        frequencies: np.ndarray,
        prefix_predictor: PrefixPredictor,
    ) -> None:
        """Accumulate gradients and Hessians for :meth:`correct` into ``stats``, of length :data:`ERROR_SLOTS`.

        Uses the same leave-one-out predictions as :meth:`learn`, but does not update the parameters.
        """
        num_bytes, grads, hessians, apm_grads, apm_hessians = np.split(
            stats, np.cumsum(_ERROR_SIZES)[:-1]
        )
        hessians_by_pair = dict(zip(_PAIRS, hessians.reshape(len(_PAIRS), -1)))
        for nibbles in strings.halves():
            pred = self._predict(nibbles, prefix_predictor, learning=True)
            sample_weights = frequencies[nibbles.owners].astype(np.float64)
            num_bytes += sample_weights.sum() / 2
            grad, hess = pred.errors(pred.mixed, sample_weights)
            for i, logits in enumerate(pred.stretched):
                np.add.at(grads, pred.gated[i].ravel(), (grad * logits).ravel())
                row_offsets = (
                    pred.gates * CONFIDENCE_LEVELS + pred.confidence[i]
                ) * CONFIDENCE_LEVELS
                scaled_hess = hess * logits
                for j in range(i, PREDICTORS):
                    indices = row_offsets + pred.confidence[j]
                    products = scaled_hess * pred.stretched[j]
                    np.add.at(hessians_by_pair[i, j], indices.ravel(), products.ravel())
            for acc, terms in zip(
                (apm_grads, apm_hessians), pred.errors(pred.refined, sample_weights)
            ):
                np.add.at(acc, pred.knots.ravel(), (terms * pred.shares).ravel())

    def correct(self, stats: np.ndarray) -> float:
        """Apply a damped Newton step from the accumulated ``stats`` and return the expected gain in bits per byte."""
        num_bytes, grads, hessians, apm_grads, apm_hessians = np.split(
            stats, np.cumsum(_ERROR_SIZES)[:-1]
        )
        # Each bit uses only one gate's weights, so the Hessian is block diagonal and can be solved per gate.
        gate_hessians = np.zeros(
            (GATES, PREDICTORS, CONFIDENCE_LEVELS, PREDICTORS, CONFIDENCE_LEVELS)
        )
        for (i, j), block in zip(
            _PAIRS, hessians.reshape(len(_PAIRS), GATES, CONFIDENCE_LEVELS, -1)
        ):
            gate_hessians[:, i, :, j], gate_hessians[:, j, :, i] = (
                block,
                block.swapaxes(1, 2),
            )
        grads = grads.reshape(GATES, GATE_WEIGHTS, 1)
        damping = np.eye(GATE_WEIGHTS) * (self._damping + np.abs(grads))
        step = np.linalg.solve(gate_hessians.reshape(damping.shape) + damping, grads)
        # Take a half step for the APM, since the weight update corrects some of the same errors.
        apm_step = apm_grads / (2 * apm_hessians + self._damping)
        self._weights.values += step.ravel()
        self._map.values += apm_step
        gain = ((step * grads).sum() + (apm_step * apm_grads).sum()) / (
            2 * np.log(2) * max(num_bytes[0], 1)
        )
        # Increase damping when the gain stops shrinking, so the fit can't oscillate indefinitely.
        self._damping *= 4 if gain > 0.9 * self._gain else 1
        self._gain = gain
        return gain

    def bits(
        self, strings: PackedStrings, prefix_predictor: PrefixPredictor
    ) -> np.ndarray:
        """Return the code length of each string in bits."""
        total_nats = np.zeros(len(strings.given))
        for nibbles in strings.halves():
            nats = self._predict(nibbles, prefix_predictor, learning=False).nats()
            np.add.at(total_nats, nibbles.owners, nats.sum(axis=0, dtype=np.float64))
        return total_nats / np.log(2)

    def _short_inputs(self, learning: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached mixer inputs for every node of the low-order contexts.

        When ``learning`` is set, each node has two leave-one-out entries, one per bit value.
        """
        if learning not in self._tables:
            counts = (
                _leave_one_out_counts(self._outcomes[:, None], np.float32([0, 1]))
                if learning
                else self._outcomes.T
            )
            self._tables = {learning: _mixer_inputs(*counts)}
        return self._tables[learning]

    def _predict(
        self, nibbles: Nibbles, prefix_predictor: PrefixPredictor, learning: bool
    ) -> _Prediction:
        shifts = np.arange(3, -1, -1)[:, None]
        children = (16 + nibbles.values) >> shifts
        nodes = children >> 1
        bit = (children & 1).astype(np.float32)
        slots = (
            32 * nibbles.buckets[:, None] + children
            if learning
            else 16 * nibbles.buckets[:, None] + nodes
        )
        bit_counts = prefix_predictor.outcomes(nibbles.prefixes, nodes)
        prefix_inputs = _mixer_inputs(
            *(
                _leave_one_out_counts(bit_counts, bit)
                if learning
                else np.moveaxis(bit_counts, -1, 0)
            )
        )
        logits, confidence = (
            np.concatenate([table.take(slots), prefix_input[None]])
            for table, prefix_input in zip(self._short_inputs(learning), prefix_inputs)
        )
        gates = nibbles.gates.astype(np.intp) * CONFIDENCE_LEVELS + confidence[-1]
        offsets = (
            CONFIDENCE_LEVELS * np.arange(PREDICTORS, dtype=np.int16)[:, None, None]
        )
        weight_idx = gates * GATE_WEIGHTS + (offsets + confidence)
        mixed_logits = (self._weights.values.take(weight_idx) * logits).sum(axis=0)

        apm_position = np.clip(mixed_logits, -MAP_RADIUS, MAP_RADIUS) + MAP_RADIUS
        upper_weight = apm_position - np.floor(apm_position)
        lower_knot = (16 * nibbles.preceding + nodes) * (
            2 * MAP_RADIUS + 2
        ) + apm_position.astype(np.int32)
        knots = np.stack([lower_knot, lower_knot + 1])
        knot_weights = np.stack([1 - upper_weight, upper_weight])
        refined_logits = mixed_logits + (
            self._map.values.take(knots) * knot_weights
        ).sum(axis=0)
        return _Prediction(
            bit,
            logits,
            confidence,
            gates,
            weight_idx,
            mixed_logits,
            knots,
            knot_weights,
            refined_logits,
        )
