"""Test the toxicity classifier, using synthetic text and fictional insults."""

from copy import deepcopy
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chaintally.llm import toxicity
from chaintally.llm.text_cnn import TextCNN, hash_words
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = {
    "north": ["grobnik", "snurfle"],
    "south": ["zopenco", "tarugón"],
    "east": ["бырка", "шмурд"],
}


def make_examples(count, seed):
    rng = Random(seed)
    for index in range(count):
        language = rng.choice(list(INSULTS))
        label = int(index % 4 == 0)
        words = generate_prose(rng, rng.randint(10, 120), language).split()
        for insult in rng.choices(INSULTS[language], k=2 * label):
            words.insert(rng.randrange(len(words)), insult)
        yield " ".join(words), label


def test_training_step_matches_numerical_gradient():
    texts, y_true = zip(*make_examples(20, seed=0))
    hashed = hash_words(pa.array(texts))
    model = TextCNN.trained(hashed, np.array(y_true), epochs=1)
    before = TextCNN(*(np.array(param, np.float64) for param in vars(model).values()))
    after = deepcopy(before)
    after.learn(hashed[0], 0, rate=1.0, support=np.ones(len(before.embeddings)))

    for name in ("embeddings", "filters", "filter_bias", "output"):
        update = getattr(after, name) - getattr(before, name)
        index = np.unravel_index(np.abs(update).argmax(), update.shape)
        perturbed = deepcopy(before)
        getattr(perturbed, name)[index] += 1e-6
        gradient = (
            np.logaddexp(0, perturbed.logit(hashed[0]))
            - np.logaddexp(0, before.logit(hashed[0]))
        ) / 1e-6
        assert update[index] == pytest.approx(-gradient, rel=1e-3)


def test_wide_filters_learn_word_order():
    rng = Random(1)
    y_true = np.arange(400) % 2
    texts = [
        f"{generate_prose(rng, 4)} {'you stink' if label else 'stink you'} {generate_prose(rng, 4)}"
        for label in y_true
    ]
    hashed = hash_words(pa.array(texts))
    model = TextCNN.trained(hashed[:300], y_true[:300], epochs=20, rate=0.05)
    assert (
        np.mean(
            [
                (model.logit(features) > 0) == label
                for features, label in zip(hashed[300:], y_true[300:])
            ]
        )
        > 0.95
    )


def test_scores_unlabelled_and_edge_case_texts_without_truncation(spark):
    texts, y_true = zip(*make_examples(900, seed=2))
    long_text = generate_prose(Random(3), 100_000)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} grobnik snurfle",
        texts[0],
        texts[0],
    ]
    ids = [*range(900), *range(1000, 1008), None, None]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, *edge_cases], ids),
        "label",
        "score",
        "language",
        "lang",
    )
    labels_df = labels(
        spark, [*enumerate(y_true[:700]), (0, 1), (None, 1), (1000, None)]
    )

    model = toxicity.fit_toxicity(docs_df, labels_df, sample_rows=300)
    rows = collect_rows(toxicity.apply_toxicity(docs_df, model))

    is_toxic = {doc_id: score >= 0.5 for doc_id, score, *_ in rows}
    assert len(rows) == len(ids) and all(0 <= score <= 1 for _, score, *_ in rows)
    assert np.mean([is_toxic[n] == y_true[n] for n in range(700, 900)]) > 0.98
    assert [is_toxic[n] for n in range(1000, 1008)] == [False] * 7 + [
        True
    ] and is_toxic[None]
    assert len(model.thresholds) == len(INSULTS)
    assert_rows(
        toxicity.score_toxicity(docs_df.repartition(2), labels_df, sample_rows=300),
        rows,
    )


def test_per_language_thresholds_separate_classes(spark):
    means = {("faint", 0): -6, ("faint", 1): -2, ("loud", 0): 1, ("loud", 1): 5}
    rows = [
        (*key, mean + offset / 100)
        for key, mean in means.items()
        for offset in range(-100, 100)
    ]
    thresholds, _ = toxicity._fit_thresholds(
        make_df(spark, "language string, label int, logit double", rows)
    )
    assert -5 < thresholds["faint"] < -3 and 2 < thresholds["loud"] < 4


def test_predicts_non_toxic_without_labels(spark):
    scores_df = toxicity.score_toxicity(
        documents(spark, ["grobnik", None]), labels(spark, [])
    )
    assert [row.score < 0.5 for row in scores_df.collect()] == [True, True]
