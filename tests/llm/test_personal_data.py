"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm.patterns import luhn_sum, pattern_spans
from chaintally.llm.personal_data import find_personal_data, fit_tagger, redact
from chaintally.llm.planted_mentions import generate_synthetic_examples
from chaintally.llm.skip_chain import UNLABELED, Graph, RandomField
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

FILLER = generate_prose(Random(0), 300)

REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda matched_text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda matched_text, digits: max(map(int, matched_text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda matched_text, digits: 12 <= len(digits) <= 19
        and luhn_sum(digits) % 10 == 0,
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda matched_text, digits: 9 <= len(digits) <= 15,
    ),
}


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        documents(spark, [generate_prose(Random(n), 40) for n in range(200)])
    )


def collect_tagged_spans(spark, tagger, *texts):
    rows = find_personal_data(documents(spark, texts), tagger).collect()
    return [
        [(pii_type, row.text[start:end]) for pii_type, start, end in row.spans]
        for row in rows
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é",
                "a@b.c",
                "1",
                "0000",
                "255.",
                "256",
                "1.2",
                "4111111111111111",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    text = "".join(parts)
    expected = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    assert pattern_spans(text) == sorted(expected, key=lambda span: span[1])


def test_rejects_invalid_matches_and_very_long_digit_runs():
    text = "4111 1111 1111 1111, 4111 1111 1111 1112, 10.0.0.256, +1 555"
    assert pattern_spans(text) == [("card", 0, 19)]
    assert pattern_spans("7" * 1_000_000 + ". @ +") == []


def test_belief_propagation_approximates_exact_marginals_on_cyclic_graph():
    rng = np.random.default_rng(0)
    crf = RandomField(rng.normal(size=(5, 3)), rng.normal(scale=0.6, size=(2, 3, 3)))
    heads = np.array([0, 1, 2, 3, 0])
    tails = np.array([1, 2, 3, 4, 4])
    edge_types = np.array([0, 0, 0, 0, 1])
    exact = np.zeros((3, 5))
    for states in map(np.array, product(range(3), repeat=5)):
        log_potentials = (
            crf.node_weights[range(5), states]
            + crf.edge_weights[edge_types, states[heads], states[tails]]
        )
        exact[states, range(5)] += np.exp(log_potentials.sum())
    graph = Graph(
        np.arange(5)[None, :], np.full(5, UNLABELED), heads, tails, edge_types
    )
    assert crf.marginals(graph) == pytest.approx(exact / exact.sum(axis=0), abs=0.01)


def test_label_propagates_from_unambiguous_mention_within_document(spark, tagger):
    ambiguous = f"Okafor was late. {FILLER} Nobody had told Okafor about it."
    with_title = f"{ambiguous} {FILLER} We thank Dr. Okafor for this."
    with_email = f"ada.okafor@example.org {ambiguous}"
    assert collect_tagged_spans(spark, tagger, ambiguous, with_title, with_email) == [
        [],
        [("person", "Okafor")] * 3,
        [
            ("email", "ada.okafor@example.org"),
            ("person", "Okafor"),
            ("person", "Okafor"),
        ],
    ]


def test_crf_detects_pii_missed_by_patterns_without_false_positives(spark, tagger):
    pii_text = "Hello, my name is Émile Zamora. Call 415-555-0132 soon. password: hunter22\nSSN: 078-05-1120"
    non_pii_text = (
        "Licensed under the Apache License, Version 2.0. Released on 2021-03-04 in New York, commit 9fceb02."
        " The key to the name is a secret. It sold 1500 units in 2020. Call it a day."
    )
    assert collect_tagged_spans(spark, tagger, pii_text, non_pii_text, FILLER) == [
        [
            ("person", "Émile Zamora"),
            ("phone", "415-555-0132"),
            ("secret", "hunter22"),
            ("ssn", "078-05-1120"),
        ],
        [],
        [],
    ]


def test_held_out_examples_are_tagged_accurately(spark, tagger):
    texts, ground_truth = zip(
        *generate_synthetic_examples(
            [generate_prose(Random(n), 30, "south") for n in range(50)], 200, seed=1
        )
    )
    expected = {
        (doc_id, *span) for doc_id, spans in enumerate(ground_truth) for span in spans
    }
    rows = find_personal_data(documents(spark, texts), tagger).collect()
    predicted = {(row.doc_id, *span) for row in rows for span in row.spans}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_redaction_changes_only_pii(spark, tagger):
    long_text = f"{FILLER}\n" * 400
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 {long_text}a@example.com",
        "from 10.0.0.1@example.com or 10.0.0.1!",
        "+49 30 5550 1234",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * 2 + [1] * 7), "spans", "label"
    )
    expected = [
        *EDGE_CASE_TEXTS,
        f"😀 {long_text}[EMAIL]",
        "from [EMAIL] or [IP]!",
        "[PHONE]",
    ]
    assert collect_rows(redact(docs, tagger).drop("doc_id")) == [
        (text, "extra", "extra") for text in expected
    ]
    assert [row.spans for row in find_personal_data(docs, tagger).collect()] == [
        *[[]] * len(EDGE_CASE_TEXTS),
        [("email", len(long_text) + 2, len(long_text) + 15)],
        [("email", 5, 25), ("ip", 5, 13), ("ip", 29, 37)],
        [("phone", 0, 16)],
    ]
