"""Test the quality classifier against a reference computation, using synthetic prose and low-quality text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chaintally.llm.quality import (
    STATISTICS,
    fit_discriminant,
    filter_by_quality,
    score_quality,
    compute_text_statistics,
)
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_prose,
    with_conflicting_columns,
)


def make_examples(count, seed):
    """Return (text, label) pairs, with every fourth text corrupted in one of three ways."""
    rng = Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text.split()[0]} " * 80,
    ]
    texts = [generate_prose(rng, rng.randint(40, 400)) for _ in range(count)]
    return [
        (corruptions[n % 3](text), 0) if n % 4 == 0 else (text, 1)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def training(spark):
    texts, y_true = zip(*make_examples(400, seed=0))
    return texts, np.array(y_true), labels(spark, enumerate(y_true))


def test_scores_match_posterior_of_two_gaussians_with_shrinkage(spark, training):
    texts, y_true, labels_df = training
    model = fit_discriminant(
        documents(spark, texts), labels_df, pooling=0.2, shrinkage=0.3
    )

    statistics = compute_text_statistics(pa.array(texts))
    classes = [statistics[y_true == label] for label in (0, 1)]
    pooled_cov = sum(len(rows) * np.cov(rows.T, bias=True) for rows in classes) / len(
        texts
    )
    for rows, gaussian in zip(classes, (model.bad, model.good)):
        blended_cov = 0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.7 * blended_cov + 0.3 * np.diag(statistics.var(axis=0) + 1e-3)
        deviations = statistics - rows.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        expected = (
            np.log((len(rows) + 1) / (len(texts) + 2))
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert gaussian.log_density(statistics) == pytest.approx(expected)


def test_filter_drops_unseen_low_quality_text_and_preserves_prose_of_any_length(
    spark, training
):
    texts, _, labels_df = training
    held_out = [
        *make_examples(100, seed=1),
        (generate_prose(Random(2), 8), 1),
        (generate_prose(Random(3), 2000), 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for text, _ in held_out]), "score", "statistics"
    )
    filtered_df = filter_by_quality(
        docs_df, fit_discriminant(documents(spark, texts), labels_df)
    )
    assert_rows(
        filtered_df,
        [
            (n, text, "extra", "extra")
            for n, (text, label) in enumerate(held_out)
            if label
        ],
    )


def test_statistics_cover_full_text_and_are_independent_of_batching():
    long_text = generate_prose(Random(4), 100_000)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        long_text,
        long_text + " ###" * 50_000,
    ]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats,
        np.vstack([compute_text_statistics(pa.array([text])) for text in texts]),
    )
    assert (
        batch_stats[-2, STATISTICS.index("symbols")]
        == 0
        < batch_stats[-1, STATISTICS.index("symbols")]
    )


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, training):
    texts, y_true, labels_df = training
    edge_cases = [
        *EDGE_CASE_TEXTS,
        generate_prose(Random(5), 100_000),
        texts[1],
        texts[1],
        texts[1],
    ]
    ids = [*range(len(texts)), *range(1000, 1007), 2000, 2000, None]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *edge_cases], ids), "label", "score", "statistics"
    )
    noisy_labels_df = labels_df.union(labels_df).union(
        labels(spark, [(None, 0), (1000, None), (1001, 7), (1002, 0), (1002, 1)])
    )

    scores = collect_rows(score_quality(docs_df, noisy_labels_df))

    assert_rows(score_quality(docs_df, labels_df), scores)
    by_id = dict(scores)
    assert len(scores) == len(ids) and all(0 <= score <= 1 for _, score in scores)
    assert (
        by_id[1000] == by_id[1001]
        and by_id[1] == pytest.approx(by_id[2000]) == by_id[None]
    )


def test_score_falls_back_to_prior_when_a_class_is_missing(spark):
    docs_df = documents(spark, ["a", "b"])
    assert_rows(score_quality(docs_df, labels(spark, [])), [(0, 0.5), (1, 0.5)])
    assert_rows(
        score_quality(docs_df, labels(spark, [(0, 1), (1, 1)])), [(0, 0.75), (1, 0.75)]
    )
