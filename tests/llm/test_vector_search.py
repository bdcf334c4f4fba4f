"""Test dual-tree search against brute-force search, using random vectors."""

import numpy as np
import pytest

from chaintally.llm.cover_tree import CoverTree, DualTreeSearch
from chaintally.llm.vector_search import quantize, top_inner_products
from tests.comparison import assert_rows
from tests.ledgers import make_df
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def clustered(random, count):
    centres = random.normal(size=(30, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[random.integers(30, size=count)]
        + random.normal(scale=20, size=(count, 8))
    ).astype(np.int64)


VECTOR_GENERATORS = {
    "clustered": clustered,
    "scattered": lambda random, count: random.integers(-40, 40, (count, 64)),
    "tied": lambda random, count: random.integers(-1, 2, (count, 2)),
    "beyond doubles": lambda random, count: random.integers(
        2**29, 2**29 + 3, (count, 4)
    ),
}


def best(query_id, query_vector, ids, vectors, k):
    scores = vectors @ query_vector
    return [
        (int(ids[n]), int(scores[n]))
        for n in np.lexsort((ids, -scores))
        if ids[n] != query_id
    ][:k]


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_dual_tree_search_returns_exact_top_k(shape):
    random = np.random.default_rng(0)
    vectors = VECTOR_GENERATORS[shape](random, 3000)
    ids = random.permutation(3000)
    query_tree = CoverTree(vectors[:300], ids[:300], leaf_points=8)
    search = DualTreeSearch(query_tree, CoverTree(vectors, ids, leaf_points=32), k=5)

    for row, query_id in enumerate(query_tree.ids):
        assert list(zip(search.ids[row], search.scores[row])) == best(
            query_id, query_tree.vectors[row], ids, vectors, 5
        )
    assert shape != "clustered" or search.computed < 0.2 * 300 * 3000


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        clustered(np.random.default_rng(1), 2000), np.arange(2000), leaf_points=16
    )
    for node in range(len(tree.radii)):
        node_vectors = tree.vectors[tree.starts[node] : tree.ends[node]]
        assert (
            np.linalg.norm(node_vectors - tree.centres[node], axis=1).max()
            <= tree.radii[node] + 1e-9
        )
        if len(children := tree.children(np.array([node]))):
            distances = np.linalg.norm(
                tree.centres[children, None] - tree.centres[children], axis=2
            )
            assert np.array_equal(tree.centres[children[0]], tree.centres[node])
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                >= tree.radii[children].max() - 1e-9
            )


def test_top_k_is_exact_across_tiles_with_many_duplicate_vectors(wide_spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (600, 4))
    ids = np.arange(600)
    vectors[::3] = 8
    vectors_df = make_df(wide_spark, SCHEMA, zip(ids.tolist(), vectors.tolist()))
    assert_rows(
        top_inner_products(
            vectors_df.filter("vec_id < 200"), vectors_df, k=4, tile_components=500
        ),
        [
            (n, rank, *hit)
            for n in range(200)
            for rank, hit in enumerate(best(n, vectors[n], ids, vectors, 4), start=1)
        ],
    )


def test_handles_edge_case_vectors_duplicate_rows_and_extra_columns(spark):
    invalid = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e30, 1.0],
        [1e12, 1.0],
    ]
    rows = [
        (1, [1.0, -0.3]),
        (1, [1.0, -0.3]),
        (2, [0.5]),
        (3, []),
        (None, [1.0, 1.0]),
        *enumerate(invalid, start=4),
    ]
    vectors_df = make_df(spark, "vec_id long, x array<double>", rows).withColumn(
        "vector", quantize("x", 4)
    )
    vectors_df = with_conflicting_columns(vectors_df, "score", "rank", "block", "shard")
    hits = {
        1: [(2, 8), (3, 0)],
        2: [(1, 8), (1, 8), (3, 0)],
        3: [(1, 0), (1, 0), (2, 0)],
    }
    expected = [
        (query_id, rank, *hit)
        for query_id in hits
        for rank, hit in enumerate(hits[query_id], start=1)
    ]
    assert_rows(top_inner_products(vectors_df, vectors_df, k=20), expected)
    assert top_inner_products(vectors_df, vectors_df.limit(0), k=20).isEmpty()
