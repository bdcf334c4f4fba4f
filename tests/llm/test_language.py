"""Tests for language identification on synthetic languages."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chaintally.llm.centroids import ngram_counts
from chaintally.llm.language import (
    discover_languages,
    fit_languages,
    identify_languages,
)
from tests.comparison import assert_rows
from tests.ledgers import make_df
from tests.llm.corpora import SYLLABLES, generate_prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string"


def make_labelled_texts(texts_per_language=60):
    rng = Random(0)
    return [
        (generate_prose(rng, rng.randint(10, 200), lang), lang)
        for lang in SYLLABLES
        for _ in range(texts_per_language)
    ]


def test_ngram_counts_ignore_case_non_letters_and_other_texts_in_batch():
    texts = ["Ab, AB ab", "", "123 ?", "ab\nab.ab", "é"]
    batch_counts = ngram_counts(pa.array(texts), 3, 15)
    rows = [
        dict(zip(batch_counts.buckets[start:end], batch_counts.values[start:end]))
        for start, end in pairwise(batch_counts.bounds)
    ]
    single_counts = ngram_counts(pa.array(["é"]), 3, 15)
    assert rows[0] == rows[3] and Counter(rows[0].values()) == {3: 9}
    assert rows[1] == rows[2] == {} and rows[4] == dict(
        zip(single_counts.buckets, single_counts.values)
    )


def test_classifies_unlabelled_texts_and_rejects_unknown_languages(spark):
    rng = Random(1)
    unseen = [
        (generate_prose(rng, word_count, lang), lang)
        for lang in SYLLABLES
        for word_count in (20, 100, 50_000)
    ]
    mixed_language = (
        generate_prose(rng, 50, "north") + " " + generate_prose(rng, 3000, "east"),
        "east",
    )
    unknown_languages = [
        ("qwyx jqx yyq wxq qqy " * 20, "und"),
        ("αβγ δεζ ηθι " * 30, "und"),
    ]
    no_letters = [(None, "und"), ("", "und"), ("12 + 3 😀", "und")]
    cases = [*unseen, unseen[0], mixed_language, *unknown_languages, *no_letters]
    rows = [(None, *example) for example in make_labelled_texts()] + [
        (doc_id, text, None) for doc_id, (text, _) in enumerate(cases)
    ]

    result = identify_languages(
        with_conflicting_columns(
            make_df(spark, SCHEMA, rows), "score", "label", "match"
        )
    ).collect()

    predictions = sorted(row for row in result if row.doc_id is not None)
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert [row.language for row in predictions] == [lang for _, lang in cases]
    assert all(row.nearest in SYLLABLES for row in predictions[:-3])
    assert [(row.nearest, row.score) for row in predictions[-3:]] == [("und", 0)] * 3


def test_fits_centroids_for_both_scripts_of_a_language(spark):
    rows = [
        (0, text, "south" if lang == "south" else "both")
        for text, lang in make_labelled_texts()
    ]
    model = fit_languages(make_df(spark, SCHEMA, rows), sample_rows=50)
    languages, similarities, _ = model.nearest(
        pa.array([generate_prose(Random(2), 200, lang) for lang in ("north", "east")])
    )
    assert languages.to_pylist() == ["both", "both"] and min(similarities) > 0.9
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-5)


def test_breaks_ties_alphabetically_and_returns_undetermined_without_labels(spark):
    tied_docs = make_df(spark, SCHEMA, [(1, "same words", "b"), (2, "same words", "a")])
    assert_rows(
        identify_languages(tied_docs).select("doc_id", "language"), [(1, "a"), (2, "a")]
    )
    assert_rows(
        identify_languages(make_df(spark, SCHEMA, [(1, "words", None)])),
        [(1, "und", 0.0, "und")],
    )


def test_discovers_languages_without_labels():
    texts, true_languages = zip(*make_labelled_texts())
    predictions = (
        discover_languages(pa.array(texts)).nearest(pa.array(texts))[0].to_pylist()
    )
    assert (
        len(set(zip(predictions, true_languages)))
        == len(set(predictions))
        == len(SYLLABLES)
    )
