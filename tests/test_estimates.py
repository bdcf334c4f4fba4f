"""Test that approximate queries stay within their documented error bounds of the exact results."""

from collections import Counter, defaultdict
from math import ceil, sqrt
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from chaintally.estimates import queries
from chaintally.estimates.distinct_counts import monthly_active_addresses
from chaintally.estimates.sampling import sample_by_month
from tests.comparison import assert_rows, collect_rows
from tests.ledgers import (
    DAY,
    SEPTEMBER_2015,
    at,
    deduplicate_by_hash,
    make_df,
    read_table,
    make_txn,
)


@pytest.fixture(params=["odd", "sample"])
def ledger(request, spark, wide_spark, odd_folder, data_dir):
    return (
        (wide_spark, odd_folder)
        if request.param == "odd"
        else (spark, str(data_dir / "sf0.1"))
    )


def group_by_month(txns):
    txns_by_month = defaultdict(list)
    for row in txns:
        if row["block_timestamp"] is not None:
            txns_by_month[at(row["block_timestamp"]).strftime("%Y-%m")].append(row)
    return txns_by_month


def read_contract_calls(ledger_dir):
    contracts = {row["address"] for row in read_table(ledger_dir, "ledger_contracts")}
    return [
        row
        for row in read_table(ledger_dir, "ledger_txns")
        if row["to_address"] in contracts
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_addresses(ledger):
    expected = {}
    for month, txns in group_by_month(read_table(ledger[1], "ledger_txns")).items():
        senders, recipients = (
            {row[column] for row in txns} - {None, ""}
            for column in ("from_address", "to_address")
        )
        expected[month] = [
            approx_count(len(addresses))
            for addresses in (senders, recipients, senders | recipients)
        ]
    assert {
        month: counts
        for month, *counts in queries.approx_monthly_active_addresses(*ledger).collect()
    } == expected


def test_active_addresses_when_cardinality_far_exceeds_sketch_size(spark):
    txns_df = spark.range(600_000).select(
        (col("id") % 200_000).cast("string").alias("from_address"),
        (col("id") % 300_000 + 100_000).cast("string").alias("to_address"),
        lit(SEPTEMBER_2015).alias("block_timestamp"),
    )
    assert collect_rows(monthly_active_addresses(txns_df)) == [
        ("2015-09", approx_count(200_000), approx_count(300_000), approx_count(400_000))
    ]


def test_contract_callers(ledger):
    months = defaultdict(set)
    callers = defaultdict(set)
    for month, calls in group_by_month(
        row for row in read_contract_calls(ledger[1]) if row["from_address"]
    ).items():
        for call in calls:
            for period in (month[:4], "all"):
                months[call["to_address"], period].add(month)
                callers[call["to_address"], period].add(call["from_address"])
    actual = {
        row[:2]: row[2:] for row in queries.approx_contract_callers(*ledger).collect()
    }
    assert actual == {
        key: (len(months[key]), approx_count(len(callers[key]))) for key in months
    }


def test_gas_price_quantiles_are_observed_values_within_rank_error(ledger):
    calls_by_month = group_by_month(
        row for row in read_contract_calls(ledger[1]) if row["gas_price"] is not None
    )
    actual = queries.approx_gas_price_quantiles(*ledger).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (month, len(calls)) for month, calls in calls_by_month.items()
    )
    for month, count, *estimates in actual:
        prices = [row["gas_price"] for row in calls_by_month[month]]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.005) * count - 1
            )


def test_heavy_hitter_recipients(ledger):
    counts = Counter(
        row["to_address"]
        for row in read_table(ledger[1], "ledger_txns")
        if row["to_address"]
    )
    total = counts.total()
    expected = [
        (address, count, total)
        for address, count in counts.items()
        if count * 500 >= total
    ]
    assert_rows(queries.approx_heavy_recipients(*ledger), expected)


def test_monthly_sample_contains_expected_number_of_source_rows(ledger):
    txns_by_month = group_by_month(
        deduplicate_by_hash(read_table(ledger[1], "ledger_txns"))
    )
    sample_sizes = {
        month: min(len(txns), max(30, ceil(len(txns) / 100)))
        for month, txns in txns_by_month.items()
    }
    candidates = {
        (
            row["hash"],
            month,
            row["to_address"],
            row["value"],
            row["gas"],
            row["gas_price"],
            len(txns) / sample_sizes[month],
        )
        for month, txns in txns_by_month.items()
        for row in txns
    }
    sampled_rows = collect_rows(queries.monthly_transaction_sample(*ledger))
    assert Counter(row[1] for row in sampled_rows) == sample_sizes
    assert len(set(sampled_rows) & candidates) == len(sampled_rows)


def test_sample_is_unbiased_and_ignores_row_order_and_duplicates(spark):
    txns = [
        make_txn("a", "b", index % 2, SEPTEMBER_2015 + index * 30 * DAY // 4000)
        for index in range(4000)
    ]
    shuffled = Random(0).sample(txns + txns[:1000], 5000)
    sampled_rows = collect_rows(
        sample_by_month(make_df(spark, "ledger_txns", txns), one_in=5)
    )

    assert_rows(
        sample_by_month(make_df(spark, "ledger_txns", shuffled), one_in=5), sampled_rows
    )
    first_half = {row["hash"] for row in txns[:2000]}
    for match_count in (
        sum(row[3] == 0 for row in sampled_rows),
        sum(row[0] in first_half for row in sampled_rows),
    ):
        assert match_count / len(sampled_rows) == pytest.approx(
            0.5, abs=2.5 / sqrt(len(sampled_rows))
        )
