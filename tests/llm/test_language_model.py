"""Tests for context-mixing language model scoring on synthetic text."""

from collections import Counter
from math import log10
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chaintally.llm.context_mixing import (
    SLOTS,
    ContextMixer,
    PrefixPredictor,
    PackedStrings,
    add_counts,
)
from chaintally.llm.language_model import score_texts
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TRAINING_TEXTS = [generate_prose(Random(n), 150) for n in range(100)]
UNSEEN_TEXT = generate_prose(Random(1000), 300)
TEXTS = [
    *TRAINING_TEXTS,
    *EDGE_CASE_TEXTS,
    UNSEEN_TEXT,
    UNSEEN_TEXT[::-1],
    generate_prose(Random(1), 300, "south"),
    "q" * 50_000,
    UNSEEN_TEXT,
    UNSEEN_TEXT,
]
IDS = [*range(len(TEXTS) - 2), 106, None]


def make_byte_strings(*texts):
    """Pack byte strings, treating the first byte of each as unscored context."""
    offsets = np.cumsum([0, *map(len, texts)])
    return PackedStrings(
        np.frombuffer(b"".join(texts), np.uint8), offsets, np.ones(len(texts), int)
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, TEXTS, IDS), "row", "bits", "training", "priced"
    )


@pytest.fixture(scope="module")
def scores(docs):
    return score_texts(docs, col("doc_id") < 103).cache()


def test_mixer_probabilities_are_normalized_and_training_reduces_loss():
    train_words, unseen_words = (
        [word + b" " for word in " ".join(texts).encode().split()]
        for texts in (TRAINING_TEXTS, [UNSEEN_TEXT])
    )
    counts = np.zeros(SLOTS, np.int64)
    add_counts(
        counts, make_byte_strings(*train_words), np.ones(len(train_words), np.int64)
    )
    mixer = ContextMixer(counts)
    predictor = PrefixPredictor(
        make_byte_strings(*train_words).tallies(np.ones(len(train_words), np.int64))
    )
    initial_bits = mixer.bits(make_byte_strings(*unseen_words), predictor).sum()
    for start in range(0, len(train_words), 50):
        mixer.learn(make_byte_strings(*train_words[start : start + 50]), predictor)

    assert (
        mixer.bits(make_byte_strings(*unseen_words), predictor).sum()
        < 0.97 * initial_bits
    )
    continuation_bits = mixer.bits(
        make_byte_strings(*(b"sko" + bytes([byte]) for byte in range(256))), predictor
    )
    assert (2.0**-continuation_bits).sum() == pytest.approx(
        2.0 ** -mixer.bits(make_byte_strings(b"sko"), predictor)[0], rel=1e-4
    )


def test_unigram_columns_match_reference(scores):
    counts = Counter(token for text in TEXTS[:103] for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def make_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            sum(log10((n + 0.1) / smoothed_total) for n in token_counts),
        )

    assert_rows(
        scores.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        map(make_expected_row, IDS, TEXTS),
    )


def test_held_out_text_has_lower_bits_per_byte_than_reversed_or_foreign_text(scores):
    rows_by_id = {row.doc_id: row for row in scores.collect()}
    assert (
        rows_by_id[106].bits_per_byte < 2
        and min(rows_by_id[107].bits_per_byte, rows_by_id[108].bits_per_byte) > 5
    )
    for doc_id, text in zip(IDS, TEXTS):
        row, byte_count = rows_by_id[doc_id], sum(
            len(token or b"") + 1 for token in tokens(text)
        )
        assert (
            row.bits
            == pytest.approx(row.bits_per_byte * byte_count)
            == -row.score / log10(2)
        )


def test_scores_are_independent_of_partitioning_block_size_and_broadcast_size(
    docs, scores
):
    result = score_texts(
        docs.repartition(2), col("doc_id") < 103, common_pieces=20, block_bytes=300
    )
    assert_rows(result, collect_rows(scores))


def test_mixer_fits_all_training_bytes_regardless_of_warm_start(
    docs, scores, monkeypatch
):
    byte_counts = []

    def spy_correct(mixer, sums, original=ContextMixer.correct):
        byte_counts.append(sums[0])
        return original(mixer, sums)

    monkeypatch.setattr(ContextMixer, "correct", spy_correct)
    cold_start_row = (
        score_texts(docs, col("doc_id") < 103, stream_pieces=1)
        .filter("doc_id = 106")
        .first()
    )
    assert set(byte_counts) == {
        sum(len(token or b"") + 1 for text in TEXTS[:103] for token in tokens(text))
    }
    assert cold_start_row.bits == pytest.approx(
        scores.filter("doc_id = 106").first().bits, rel=0.03
    )


def test_mixer_learns_from_very_long_words(spark):
    rng = Random(0)
    texts = ["".join(rng.choices(ascii_lowercase, k=1000)) for _ in range(20)]
    held_out = (
        score_texts(documents(spark, texts * 4), col("doc_id") > 0)
        .filter("doc_id = 0")
        .first()
    )
    assert held_out.bits_per_byte < 1


def test_learns_vocabulary_exceeding_fixed_table_capacity(spark):
    rng = Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=15)) for _ in range(1 << 16)]
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(4)]
    held_out = (
        score_texts(documents(spark, texts), col("doc_id") > 0)
        .filter("doc_id = 0")
        .first()
    )
    # Encoding a word takes 16 bits as a vocabulary index, versus 70 bits character by character.
    assert 16 < held_out.bits / len(words) < 20


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    result = score_texts(
        documents(spark, ["two words", None]), lit(None).cast("boolean")
    )
    rounded = result.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", F.round("bits_per_byte", 4)
    )
    assert_rows(rounded, [(0, 3, 0, 0, 8.0), (1, 1, 0, 0, 8.0)])
