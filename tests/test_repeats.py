"""Test deduplication that avoids shuffling unique rows. All hashes and addresses are synthetic."""

from functools import partial

import pytest

from chaintally.analyses.transactions import once
from chaintally.operators import repeats
from chaintally.operators.key_filter import NUM_WORDS, KeyFilter
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import make_df, make_txn

UNIQUE_TXNS = [make_txn("a", "b", value) for value in range(200)] + [
    make_txn(None, None, None),
    make_txn("", ""),
    make_txn("A", " b"),
]
DUPLICATED_TXNS = [make_txn("a", "b", value) for value in range(100)] + [
    make_txn(None, "", None),
    make_txn("a", "b", hash=""),
]
NULL_HASH_TXNS = [
    make_txn("a", "b", hash=None),
    make_txn("a", "b", hash=None),
    make_txn("a", "c", hash=None),
]


def test_duplicates_are_detected_across_partitions(wide_spark):
    duplicate_rows = [(None,), ("",), ("twice",), ("often",), ("often",)]
    unique_rows = [(f"key {i}",) for i in range(50)] + [("Twice",), (" ",)]
    df = make_df(wide_spark, "id string", duplicate_rows + unique_rows).union(
        make_df(wide_spark, "id string", duplicate_rows)
    )
    unique_df, candidates_df = repeats.split_duplicate_candidates(df, "id")
    assert_rows(unique_df, unique_rows)
    assert_rows(candidates_df, duplicate_rows * 2)


@pytest.mark.parametrize("words", [NUM_WORDS, 1], ids=["roomy filter", "full filter"])
@pytest.mark.parametrize(
    "rows",
    [
        [],
        UNIQUE_TXNS,
        DUPLICATED_TXNS * 2,
        DUPLICATED_TXNS + UNIQUE_TXNS + NULL_HASH_TXNS + DUPLICATED_TXNS * 2,
    ],
    ids=["empty", "no copies", "only copies", "mixed"],
)
def test_prefiltering_does_not_change_deduplication_result(
    wide_spark, monkeypatch, rows, words
):
    monkeypatch.setattr(repeats, "KeyFilter", partial(KeyFilter, words=words))
    txns_df = make_df(wide_spark, "ledger_txns", rows)
    columns = ("from_address", "to_address", "value")
    assert_rows(
        once(txns_df, *columns, sift=True), collect_rows(once(txns_df, *columns))
    )
