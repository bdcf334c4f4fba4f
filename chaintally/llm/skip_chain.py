"""A pairwise conditional random field (CRF) on a graph with cycles (Sutton and McCallum, 2004).

Loopy belief propagation approximates the marginals, both for inference and for the log-likelihood gradient.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 16
SWEEPS = 10
DAMPING = 0.25
EDGES_PER_BATCH = 1 << 14
# Sentinel for a node with no observed label.
UNLABELED = -1


@dataclass(frozen=True)
class Graph:
    """A CRF input graph.

    Each node has a column of hashed ``features`` and an optional observed label in ``given``. Edge ``i`` connects
    ``heads[i]`` and ``tails[i]``.
    """

    features: np.ndarray
    given: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class RandomField:
    """CRF log-potentials per feature and label, and per label pair. Edges of the same kind share weights."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def trained(
        cls,
        examples: Sequence[tuple[Graph, np.ndarray]],
        num_labels: int,
        num_edge_kinds: int,
        epochs: int = 4,
        rate: float = 0.6,
    ) -> RandomField:
        """Fit a CRF to labelled graphs by maximum likelihood, taking one RMSProp step per graph."""
        crf = cls(
            np.zeros((1 << FEATURE_BITS, num_labels)),
            np.zeros((num_edge_kinds, num_labels, num_labels)),
        )
        node_sq_grad = np.zeros_like(crf.node_weights)
        edge_sq_grad = np.zeros_like(crf.edge_weights)
        for (graph, labels), step_rate in zip(
            list(examples) * epochs, np.linspace(rate, 0, len(examples) * epochs)
        ):
            feature_ids, node_grad, edge_grad = crf._gradient(graph, labels)
            node_sq_grad[feature_ids] = 0.9 * node_sq_grad[feature_ids] + np.square(
                node_grad
            )
            edge_sq_grad = 0.9 * edge_sq_grad + np.square(edge_grad)
            crf.node_weights[feature_ids] += (
                step_rate * node_grad / np.sqrt(node_sq_grad[feature_ids] + 1)
            )
            crf.edge_weights[:] += step_rate * edge_grad / np.sqrt(edge_sq_grad + 1)
        return crf

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probabilities, with one row per label and one column per node."""
        return _softmax(self._propagate(graph)[0])

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run belief propagation and return the node log-beliefs and each edge's log-messages to its tail and head.

        The iteration count is fixed, so a document's labels don't depend on other documents in the same graph.
        """
        labels = np.arange(self.node_weights.shape[1])[:, None]
        unary = sum(self.node_weights[feature] for feature in graph.features).T
        unary = np.ascontiguousarray(
            np.where(
                (graph.given == UNLABELED) | (graph.given == labels), unary, -np.inf
            )
        )
        batches = [
            (edges, potential)
            for kind, potential in enumerate(np.exp(self.edge_weights))
            for edges in np.array_split(
                np.flatnonzero(graph.edge_kinds == kind),
                1 + len(graph.heads) // EDGES_PER_BATCH,
            )
        ]

        beliefs, num_nodes = unary, len(graph.given)
        to_tail, to_head = np.zeros((2, len(labels), len(graph.heads)), np.float32)
        for _ in range(SWEEPS):
            for edges, potential in batches:
                forward = to_tail.take(edges, axis=1)
                backward = to_head.take(edges, axis=1)
                from_head = _softmax(
                    beliefs.take(graph.heads[edges], axis=1) - backward
                )
                from_tail = _softmax(beliefs.take(graph.tails[edges], axis=1) - forward)
                to_tail[:, edges] = DAMPING * forward + (1 - DAMPING) * np.log(
                    potential.T @ from_head
                )
                to_head[:, edges] = DAMPING * backward + (1 - DAMPING) * np.log(
                    potential @ from_tail
                )
            beliefs = unary + _scatter_add(graph.tails, to_tail, num_nodes)
            beliefs += _scatter_add(graph.heads, to_head, num_nodes)
        return beliefs, to_tail, to_head

    def _gradient(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature ids, their gradient and the edge gradient (observed minus expected counts)."""
        beliefs, to_tail, to_head = self._propagate(graph)
        residuals = (np.arange(len(beliefs))[:, None] == labels) - _softmax(beliefs)
        feature_ids, inverse = np.unique(graph.features.ravel(), return_inverse=True)
        node_grad = _scatter_add(
            inverse, np.tile(residuals, len(graph.features)), len(feature_ids)
        ).T

        from_head = _softmax(beliefs[:, graph.heads] - to_head)
        from_tail = _softmax(beliefs[:, graph.tails] - to_tail)
        edge_grad = np.zeros_like(self.edge_weights)
        np.add.at(
            edge_grad, (graph.edge_kinds, labels[graph.heads], labels[graph.tails]), 1
        )
        for kind, potential in enumerate(np.exp(self.edge_weights)):
            head = from_head[:, graph.edge_kinds == kind]
            tail = from_tail[:, graph.edge_kinds == kind]
            edge_grad[kind] -= potential * (
                (head / (head * (potential @ tail)).sum(axis=0)) @ tail.T
            )
        return feature_ids, node_grad, edge_grad


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


def _scatter_add(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(indices, row, size) for row in rows])
