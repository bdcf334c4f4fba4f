"""Tests for near-duplicate detection against a brute-force reference, using synthetic texts."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chaintally.llm import near_duplicates
from chaintally.llm.minhash import SimilarityConfig, sketch
from chaintally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from chaintally.llm.prefix_filter import prefix_buckets
from tests.comparison import assert_rows
from tests.ledgers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def mutate_text(rng, text, edit_count):
    words = text.split()
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def make_numbered_words(count, prefix):
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each tile passed to ``_EdgeSearch._verify``."""
    pair_counts = []

    def spy_verify(
        search, tilings, texts, original=near_duplicates._EdgeSearch._verify
    ):
        for tiles in tilings:
            side_counts = tiles.toPandas().groupby("tile")[["left", "right"]].sum()
            pair_counts.extend(side_counts["left"] * side_counts["right"])
        return original(search, tilings, texts)

    monkeypatch.setattr(near_duplicates._EdgeSearch, "_verify", spy_verify)
    return pair_counts


def test_pruning_bounds_match_posterior():
    config = SimilarityConfig(miss_probability=1e-4)
    similarity = (np.arange(100_000) + 0.5) / 100_000

    def posterior_above_threshold(match_count, hash_count):
        density = similarity**match_count * (1 - similarity) ** (
            hash_count - match_count
        )
        return density[similarity >= 0.8].sum() / density.sum()

    for hash_count in (32, 64, 128):
        min_matches = config.fewest_matches(hash_count)
        assert (
            posterior_above_threshold(min_matches - 1, hash_count)
            < 1e-4
            <= posterior_above_threshold(min_matches, hash_count)
        )


def test_minhash_match_counts_are_binomial_in_jaccard_similarity():
    texts = [
        make_numbered_words(count, f"p{pair}-")
        for pair in range(400)
        for count in (104, 84)
    ]
    shingle_counts, signatures = sketch(pa.array(texts), SimilarityConfig())
    hashes = np.array(
        [np.frombuffer(signature, np.uint16) for signature in signatures.to_pylist()]
    )
    match_counts = (hashes[0::2] == hashes[1::2]).sum(axis=1)
    assert shingle_counts[:2].tolist() == [100, 80]
    assert match_counts.mean() == pytest.approx(
        128 * 0.8, abs=1
    ) and match_counts.var() == pytest.approx(128 * 0.16, rel=0.25)


def test_similar_sets_share_a_prefix_bucket(spark):
    rng = Random(3)
    sets = [set(rng.sample(range(14), rng.randrange(15))) for _ in range(400)]
    sets_df = make_df(
        spark,
        "node long, items array<long>",
        [*enumerate(map(sorted, sets)), (len(sets), None)],
    )
    buckets = prefix_buckets(sets_df, 80).toPandas().groupby("node")["bucket"].agg(set)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            assert buckets[i] & buckets[j]
    assert all(sets[node] for node in buckets.index)


@pytest.mark.parametrize("most_outsiders", [near_duplicates.MAX_OUTLIERS, 3])
def test_connected_components_match_brute_force(wide_spark, most_outsiders):
    rng = Random(0)
    dense_cluster_base, sparse_cluster_base, shared_passage = (
        generate_prose(rng, word_count) for word_count in (200, 100, 60)
    )
    chain = [generate_prose(rng, 100)]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[dense_cluster_base] * 20,
        *(mutate_text(rng, dense_cluster_base, 1) for _ in range(80)),
        *(mutate_text(rng, sparse_cluster_base, rng.randint(1, 3)) for _ in range(60)),
        *(
            f"{shared_passage} {generate_prose(rng, rng.randint(3, 30))}"
            for _ in range(60)
        ),
        *chain,
        *[
            make_numbered_words(104, "a"),
            make_numbered_words(84, "a"),
            make_numbered_words(104, "b"),
            make_numbered_words(83, "b"),
        ],
        *["Two  words", "two\nWORDS", "Éa", "éa", "la " * 9, "la " * 900],
    ]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    component_ids = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            component_ids[np.isin(component_ids, component_ids[[i, j]])] = (
                component_ids[[i, j]].min()
            )

    assert_rows(
        find_near_duplicates(
            documents(wide_spark, texts),
            block_bytes=6000,
            most_outsiders=most_outsiders,
        ),
        [
            (
                doc_id,
                len(shingle_sets[doc_id]),
                int(component_id),
                bool(component_id == doc_id),
            )
            for doc_id, component_id in enumerate(component_ids)
        ],
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, compared):
    rng = Random(1)
    base_text = generate_prose(rng, 200)
    result = find_near_duplicates(
        documents(spark, [mutate_text(rng, base_text, 1) for _ in range(3000)])
    )
    assert result.where("component_id != 0").isEmpty()
    assert sum(compared) < 20 * 3000


def test_shared_passage_needs_few_comparisons_per_document(spark, compared):
    # The passage has 60 shingles, so two documents are near-duplicates if their suffixes total at most 15 words.
    suffix_lengths = [2, *(5 + i % 30 for i in range(3000))]
    texts = [
        f"{make_numbered_words(64, 'shared')} {make_numbered_words(word_count, f'own{doc_id}-')}"
        for doc_id, word_count in enumerate(suffix_lengths)
    ]
    assert_rows(
        find_near_duplicates(documents(spark, texts), most_outsiders=20).select(
            "doc_id", "component_id"
        ),
        [
            (doc_id, 0 if word_count <= 13 else doc_id)
            for doc_id, word_count in enumerate(suffix_lengths)
        ],
    )
    assert sum(compared) < 20 * len(texts)


def test_keeps_one_row_per_cluster_regardless_of_id_length_or_extra_columns(spark):
    long_text = generate_prose(Random(2), 150_000)
    rows = [
        (5, long_text),
        (4, f"{long_text} end"),
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (2, "C D"),
        (3, None),
        (6, None),
    ]
    ids, texts = zip(*rows, (None, "a b"), (None, "a b"))
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "count", "word", "fingerprint", "node"
    )
    expected = [
        (4, f"{long_text} end"),
        (1, "a b"),
        (3, None),
        (6, None),
        (None, "a b"),
        (None, "a b"),
    ]
    assert_rows(
        drop_near_duplicates(docs), [(*row, *["extra"] * 5) for row in expected]
    )
