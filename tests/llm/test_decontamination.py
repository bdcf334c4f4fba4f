"""Tests for decontamination against a brute-force reference. A tiny synthetic vocabulary makes matches frequent."""

import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm.decontamination import (
    find_contamination,
    longest_item_matches,
    remove_contaminated,
)
from chaintally.llm.suffix_array import SuffixArray
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    with_conflicting_columns,
)

WINDOW = 5


def random_text(rng, words):
    return "".join(
        rng.choice(["a", "A", "b", "é", "É7"]) + rng.choice(" ,\n_")
        for _ in range(words)
    )


TEXTS = [*EDGE_CASE_TEXTS, *(random_text(Random(n), n) for n in range(60))]
BENCHMARK_ITEMS = [
    *((n, random_text(Random(100 + n), 3 + n)) for n in range(12)),
    (20, None),
    (21, "..."),
    (3, "x"),
    (3, "x"),
]


def matches(text, items):
    """Yield (length, text offset, item id, item offset, item length) for every match, measured in words."""

    def split_words(raw_text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())

    doc_words = split_words(text)
    for item_id, item_words in (
        (str(item_id), split_words(item_text)) for item_id, item_text in items
    ):
        for start, offset in np.ndindex(len(doc_words), len(item_words)):
            if length := len(commonprefix([doc_words[start:], item_words[offset:]])):
                yield length, start, item_id, offset, len(item_words)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_suffixes_up_to_sentinel(values):
    tokens = [*values, 0]
    suffixes = [tokens[start : tokens.index(0, start)] for start in range(len(tokens))]
    order = SuffixArray(np.array(tokens), depth=len(tokens)).order
    assert [suffixes[start] for start in order] == sorted(filter(None, suffixes))


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 150], ids=["one block", "several blocks"]
)
def test_contamination_results_match_brute_force(spark, block_bytes):
    docs = documents(spark, TEXTS)
    benchmark = make_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    clean_rows = []
    for row in find_contamination(docs, benchmark, WINDOW, block_bytes).collect():
        expected_matches = [
            match[:4]
            for match in matches(row.text, BENCHMARK_ITEMS)
            if match[0] >= min(WINDOW, match[4])
        ]
        hit_positions = sorted(
            {
                start + step
                for length, start, *_ in expected_matches
                for step in range(length)
            }
        )
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == hit_positions
        assert (row.n_hit, row.item_ids) == (
            len(hit_positions),
            sorted({match[2] for match in expected_matches}),
        )
        assert row.longest_match == min(
            expected_matches, key=lambda match: (-match[0], match), default=None
        )
        clean_rows += [] if expected_matches else [(row.doc_id, row.text)]
    assert 5 < len(clean_rows) < 40
    assert_rows(remove_contaminated(docs, benchmark, WINDOW, block_bytes), clean_rows)


def test_finds_longest_match_per_item_across_shards(spark):
    best_by_item = {}
    for doc_id, text in enumerate(TEXTS):
        for length, start, item_id, offset, _ in matches(text, BENCHMARK_ITEMS):
            best_by_item[item_id] = min(
                best_by_item.get(item_id, (0,)), (-length, offset, doc_id, start)
            )
    result = longest_item_matches(
        documents(spark, TEXTS),
        make_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS),
        block_bytes=200,
    )
    assert_rows(
        result,
        [
            (item_id, -length, *location)
            for item_id, (length, *location) in best_by_item.items()
        ],
    )


def test_handles_long_texts_duplicate_rows_null_ids_and_extra_columns(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [
        "one " * 700_000 + item,
        item,
        item,
        item.replace("ten", "eleven"),
        "short item",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 2, 2, 3, None]), "n_hit", "item_id"
    )
    benchmark = with_conflicting_columns(
        make_df(spark, SCHEMAS["benchmark"], [(7, item), (None, "Short item!")]),
        "doc_id",
    )
    assert collect_rows(
        find_contamination(docs, benchmark).select(
            "doc_id", "item_id", "n_words", "n_hit", "item_ids"
        )
    ) == [
        (1, "extra", 700_010, 10, ["7"]),
        (2, "extra", 10, 10, ["7"]),
        (2, "extra", 10, 10, ["7"]),
        (3, "extra", 10, 0, []),
        (None, "extra", 2, 2, []),
    ]
    assert collect_rows(remove_contaminated(docs, benchmark)) == [
        (3, texts[3], "extra", "extra")
    ]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 5
