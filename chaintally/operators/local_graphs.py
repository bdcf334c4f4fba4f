"""In-memory graph algorithms that run within a single task on a bounded subset of edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stars(
    batches: Iterator[pd.DataFrame], edges_at_once: int
) -> Iterator[pd.DataFrame]:
    """Map each ``node`` to the lowest-priority ``root`` of its connected component within each chunk of edges."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= edges_at_once:
            yield _stars(pd.concat(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _stars(pd.concat(buffer))


def cycles(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each ``node`` on a cycle to a representative ``root`` of its strongly connected component."""
    codes, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]))
    src, dst = np.split(codes, 2)
    # Prune edges without a predecessor or successor, as they can't be on a cycle. A few passes remove nearly all edges.
    while (is_candidate := np.isin(src, dst) & np.isin(dst, src)).sum() < 0.9 * len(
        src
    ):
        src, dst = src[is_candidate], dst[is_candidate]

    # Kosaraju's algorithm: each DFS of the transposed graph, started in reverse postorder, visits one component.
    postorder = [node for node, _ in _dfs_postorder(src, dst, src.tolist())]
    root = np.arange(len(nodes))
    for node, start in _dfs_postorder(dst, src, postorder[::-1]):
        root[node] = start
    on_cycle = np.bincount(root)[root] > 1
    return pd.DataFrame({"node": nodes[on_cycle], "root": nodes[root[on_cycle]]})


def compress_forest(
    parents: np.ndarray, is_pinned: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress a forest to its junctions: the pinned nodes and their lowest common ancestors.

    Nodes are array indices, children precede their ``parents``, and -1 means none. Returns three arrays giving, for
    each node, the smallest node in its subtree, the topmost junction in its subtree, and its nearest ancestor junction.
    """
    edges = [
        (child, parent) for child, parent in enumerate(parents.tolist()) if parent >= 0
    ]
    subtree_min = list(range(len(parents)))
    ancestor_junction = [-1] * len(parents)
    top_junction = np.where(is_pinned, subtree_min, -1).tolist()
    for child, parent in edges:
        subtree_min[parent] = min(subtree_min[parent], subtree_min[child])
        if top_junction[child] >= 0:
            top_junction[parent] = (
                top_junction[child] if top_junction[parent] < 0 else parent
            )
    for child, parent in reversed(edges):
        ancestor_junction[child] = (
            parent if top_junction[parent] == parent else ancestor_junction[parent]
        )
    return np.array(subtree_min), np.array(top_junction), np.array(ancestor_junction)


def _stars(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints = np.concatenate([edges["src"], edges["dst"]])
    priority_order = np.argsort(
        np.concatenate([edges["src_priority"], edges["dst_priority"]])
    )
    codes = np.empty(len(endpoints), dtype=np.int64)
    codes[priority_order], nodes = pd.factorize(endpoints[priority_order])
    src, dst = np.split(codes, 2)

    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})


def _dfs_postorder(
    src: np.ndarray, dst: np.ndarray, start_nodes: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield each reachable node in DFS postorder, along with the start node it was reached from."""
    adjacency: dict[int, list[int]] = {}
    for node, successor in zip(src.tolist(), dst.tolist()):
        adjacency.setdefault(node, []).append(successor)
    visited = set()
    for start in start_nodes:
        stack = [] if start in visited else [start]
        visited.add(start)
        while stack:
            if not adjacency.get(stack[-1]):
                yield stack.pop(), start
            elif (successor := adjacency[stack[-1]].pop()) not in visited:
                visited.add(successor)
                stack.append(successor)
