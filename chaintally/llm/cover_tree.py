"""Exact dual-tree maximum inner product search using cover trees (Curtin and Ram, 2014)."""

import numpy as np

from chaintally.llm.arrays import lengths_to_offsets, expand_ranges

# Factor by which the covering radius shrinks from a parent to its children.
BASE = 1.3
LEAF_POINTS = 128
MAX_CHILDREN = 32
# Approximate number of scores computed between checks of the pruning bounds.
SCORES_PER_BATCH = 1 << 17

NO_SCORE = np.iinfo(np.int64).min + 1


class CoverTree:
    """A tree of nested balls centred on data points, stored in arrays indexed by node. Node 0 is the root.

    Children are selected by farthest-first traversal from the parent's centre, which maintains the nesting, covering
    and separation invariants. In high dimensions nearly every point would become a child before the radius shrinks by
    :data:`BASE`, so the number of children is capped and the radius reached at the cap becomes that level's scale.
    Leaves hold many points so they can be scored with a single matrix multiplication.
    """

    def __init__(
        self, vectors: np.ndarray, ids: np.ndarray, leaf_points: int = LEAF_POINTS
    ):
        self._points = vectors.astype(np.float64)
        self._order = np.arange(len(vectors))
        self._distances = _distances(self._points, self._points[0])
        nodes = [(0, 0, len(vectors))]
        radii = []
        child_counts = []
        for centre, start, end in nodes:
            radii.append(self._distances[start:end].max())
            children = (
                self._split(centre, start, end, leaf_points)
                if end - start > leaf_points
                else []
            )
            child_counts.append(len(children))
            nodes.extend(children)

        centres, self.starts, self.ends = np.transpose(nodes)
        self.centres = self._points[centres]
        self.radii = np.array(radii)
        self.child_bounds = lengths_to_offsets(child_counts) + 1
        self.is_leaf = np.array(child_counts) == 0
        self.vectors, self.ids = vectors[self._order], ids[self._order]
        norms = np.linalg.norm(self._points, axis=1)
        self.centre_norms = norms[centres]
        self.largest_norms = np.array(
            [norms[self._order[start:end]].max() for _, start, end in nodes]
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return expand_ranges(self.child_bounds[nodes], self.child_bounds[nodes + 1])[1]

    def _split(
        self, centre: int, start: int, end: int, leaf_points: int
    ) -> list[tuple[int, int, int]]:
        """Partition a node's points by nearest child centre and return ``(centre, start, end)`` for each child."""
        members = self._order[start:end].copy()
        distances = self._distances[start:end].copy()
        points = self._points[members]
        target_radius = distances.max() / BASE
        centres = [centre]
        assignments = np.zeros(len(members), np.int64)
        while distances.max() > target_radius and len(centres) < min(
            MAX_CHILDREN, 2 * len(members) / leaf_points
        ):
            farthest = distances.argmax()
            new_distances = _distances(points, points[farthest])
            assignments[new_distances < distances] = len(centres)
            distances = np.minimum(distances, new_distances)
            centres.append(members[farthest])

        sizes = np.bincount(assignments)
        # Keep the node as a leaf if its points are identical or the split is too skewed to make useful progress.
        if len(centres) == 1 or (
            distances.max() > target_radius and sizes.max() > 0.9 * len(members)
        ):
            return []
        sort_order = np.argsort(assignments, kind="stable")
        self._order[start:end], self._distances[start:end] = (
            members[sort_order],
            distances[sort_order],
        )
        offsets = start + lengths_to_offsets(sizes)
        return list(zip(centres, offsets[:-1], offsets[1:]))


class DualTreeSearch:
    """Find each query's top ``k`` data points by inner product, excluding those with its id. Smaller ids win ties.

    Row ``i`` of ``scores`` and ``ids`` corresponds to ``queries.ids[i]``. Scores are padded with :data:`NO_SCORE`.
    ``computed`` is the number of inner products evaluated after pruning.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.computed = 0
        # Matrix multiplication is much faster in float64, and is exact as long as all sums stay below 2^53.
        dtype = (
            np.float64
            if queries.largest_norms[0] * data.largest_norms[0] < 2.0**52
            else np.int64
        )
        self._query_vectors = queries.vectors.astype(dtype)
        self._data_vectors = data.vectors.astype(dtype)

        stack = [(0, np.array([0]))]
        while stack:
            query_node, candidates = stack.pop()
            candidates = self._descend(query_node, candidates)
            if queries.is_leaf[query_node]:
                self._scan(query_node, candidates)
            else:
                stack.extend(
                    (child, candidates)
                    for child in queries.children(np.array([query_node]))
                )

    def _descend(self, query_node: int, candidates: np.ndarray) -> np.ndarray:
        """Expand candidate data nodes down to the query node's scale, pruning those that can't hold a top-k result."""
        scale = (
            -1 if self._queries.is_leaf[query_node] else self._queries.radii[query_node]
        )
        while True:
            lower_bounds, upper_bounds = self._score_range(query_node, candidates)
            # A node with more than k distinct ids gives a lower bound on the kth score without scoring any points.
            best = lower_bounds.argmax()
            ids = self._data.ids[
                self._data.starts[candidates[best]] : self._data.ends[candidates[best]]
            ]
            if len(np.unique(ids[: 2 * self._k])) > self._k:
                candidates = candidates[upper_bounds >= lower_bounds[best]]
            expand_mask = ~self._data.is_leaf[candidates] & (
                self._data.radii[candidates] > scale
            )
            if not expand_mask.any():
                return candidates
            candidates = np.concatenate(
                [candidates[~expand_mask], self._data.children(candidates[expand_mask])]
            )

    def _scan(self, query_node: int, leaves: np.ndarray) -> None:
        """Score leaves by descending upper bound until none can reach the query node's lowest kth score."""
        rows = slice(self._queries.starts[query_node], self._queries.ends[query_node])
        _, upper_bounds = self._score_range(query_node, leaves)
        scan_order = np.argsort(-upper_bounds)
        leaf_idx, point_idx = expand_ranges(
            self._data.starts[leaves[scan_order]], self._data.ends[leaves[scan_order]]
        )
        neg_upper_bounds = -upper_bounds[scan_order][leaf_idx]
        offset = 0
        max_batch_size = max(SCORES_PER_BATCH // (rows.stop - rows.start), self._k + 1)
        while offset < (
            cutoff := np.searchsorted(
                neg_upper_bounds, -float(self.scores[rows, -1].min()), side="right"
            )
        ):
            batch = point_idx[
                offset : min(
                    cutoff, offset + min(max_batch_size, max(offset, LEAF_POINTS))
                )
            ]
            self._score(rows, batch)
            offset += len(batch)

    def _score_range(
        self, query_node: int, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds between the query node and each data node, widened for rounding error."""
        queries, data = self._queries, self._data
        radius = queries.radii[query_node]
        radii = data.radii[data_nodes]
        centre_scores = data.centres[data_nodes] @ queries.centres[query_node]
        margin = (
            radius * data.centre_norms[data_nodes]
            + radii * queries.centre_norms[query_node]
            + radius * radii
        )
        # 2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2 gives a tighter bound when the vectors have similar norms.
        sq_norm_sums = (
            queries.largest_norms[query_node] ** 2 + data.largest_norms[data_nodes] ** 2
        )
        min_dist = np.maximum(
            _distances(data.centres[data_nodes], queries.centres[query_node])
            - radius
            - radii,
            0,
        )
        eps = 1e-9 * sq_norm_sums
        return (
            centre_scores - margin - eps,
            np.minimum(centre_scores + margin, (sq_norm_sums - min_dist**2) / 2) + eps,
        )

    def _score(self, rows: slice, point_idx: np.ndarray) -> None:
        k, ids = self._k, self._data.ids[point_idx]
        scores = (self._query_vectors[rows] @ self._data_vectors[point_idx].T).astype(
            np.int64
        )
        scores[self._queries.ids[rows, None] == ids] = NO_SCORE
        self.computed += scores.size

        query_idx, col_idx = np.nonzero(scores >= self.scores[rows, -1:])
        all_query_idx = np.concatenate(
            [np.repeat(np.arange(len(scores)), k), query_idx]
        )
        all_scores = np.concatenate(
            [self.scores[rows].ravel(), scores[query_idx, col_idx]]
        )
        all_ids = np.concatenate([self.ids[rows].ravel(), ids[col_idx]])
        sort_order = np.lexsort((all_ids, -all_scores, all_query_idx))
        top_k = sort_order[
            lengths_to_offsets(np.bincount(all_query_idx))[:-1, None] + np.arange(k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
