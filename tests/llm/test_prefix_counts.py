"""Test block-partitioned prefix counts against a naive implementation, using random strings."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from chaintally.llm.context_mixing import LONGEST_PREFIX
from chaintally.llm.prefix_counts import (
    assign_blocks,
    count_selected_prefixes,
    count_prefixes,
)
from tests.comparison import assert_rows
from tests.ledgers import make_arrow_table, make_df

SCHEMA = "string binary, given int, count long"


@pytest.fixture(scope="module")
def rows():
    """Generate strings where a third share a short prefix and another third share one longer than LONGEST_PREFIX."""
    rng = Random(0)
    prefixes = [b"", b"http://", b"x" * 40] * 500
    strings = {
        prefix + bytes(rng.choices(b"\x00 ab\xff", k=rng.randint(1, 7)))
        for prefix in prefixes
    }
    return [
        (string, min(rng.choice((1, 3)), len(string)), rng.randrange(4))
        for string in sorted(strings)
    ]


def count_next_bytes(rows):
    counts = defaultdict(Counter)
    for string, given, count in rows:
        for prefix_length in range(given, min(len(string), LONGEST_PREFIX + 1)):
            counts[string[:prefix_length]][string[prefix_length]] += count
    return counts


def test_blocks_are_small_and_have_complete_prefix_counts(wide_spark, rows):
    local_rows = defaultdict(list)
    external_rows = defaultdict(list)
    for string, given, count, block, is_external in assign_blocks(
        make_df(wide_spark, SCHEMA, rows), 1000
    ).collect():
        (external_rows if is_external else local_rows)[block].append(
            (bytes(string), given, count)
        )

    assert (
        sorted(row for block_rows in local_rows.values() for row in block_rows) == rows
    )
    assert max(map(len, local_rows.values())) < 64
    expected = count_next_bytes(rows)
    for block, block_rows in local_rows.items():
        actual = count_next_bytes(block_rows + external_rows[block])
        assert all(
            actual[prefix] == expected[prefix]
            for prefix in count_next_bytes(block_rows)
        )


def test_aggregates_total_counts_only_for_prefixes_of_selected_strings(
    wide_spark, rows
):
    selected_rows = rows[::100]
    prefixes = set(
        count_prefixes(make_arrow_table(SCHEMA, selected_rows))["prefix"].to_pylist()
    )
    expected = Counter()
    for row in count_prefixes(make_arrow_table(SCHEMA, rows)).to_pylist():
        expected[row["prefix"], row["value"]] += row["count"] * (
            row["prefix"] in prefixes
        )

    blocks_df = assign_blocks(make_df(wide_spark, SCHEMA, rows), 1000)
    counts_df = count_selected_prefixes(
        blocks_df, col("string").isin([string for string, _, _ in selected_rows])
    )
    assert_rows(counts_df, [(*key, count) for key, count in expected.items() if count])


def test_empty_input_produces_no_blocks(spark):
    assert assign_blocks(make_df(spark, SCHEMA, [])).isEmpty()
