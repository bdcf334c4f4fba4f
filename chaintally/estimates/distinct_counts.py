"""Approximate distinct address counts using HyperLogLog sketches, which are mergeable and ignore duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    substring,
    when,
)

from chaintally.analyses.transactions import TIME, distinct_addresses
from chaintally.functions.text import is_address
from chaintally.operators.joins import prefilter
from chaintally.operators.periods import aggregate_by_month

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_active_addresses(txns: DataFrame) -> DataFrame:
    """Estimate the number of distinct senders, recipients and active addresses (either role) per month."""
    timestamped_txns = txns.filter(col(TIME).isNotNull())
    sketches = aggregate_by_month(
        timestamped_txns,
        _sketch("from_address").alias("sending"),
        _sketch("to_address").alias("paid"),
    )
    return sketches.select(
        "month",
        hll_sketch_estimate("sending").alias("senders"),
        hll_sketch_estimate("paid").alias("recipients"),
        hll_sketch_estimate(hll_union("sending", "paid")).alias("active"),
    )


def build_caller_sketches(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of the senders per contract ``address`` and ``month``, to be stored for later rollups."""
    addresses = distinct_addresses(contracts, "to_address")
    calls = prefilter(
        txns.filter(col(TIME).isNotNull() & is_address("from_address")),
        addresses,
        "to_address",
    )
    sketches = aggregate_by_month(
        calls, _sketch("from_address").alias("sketch"), by=["to_address"]
    )
    return sketches.join(addresses, "to_address").withColumnRenamed(
        "to_address", "address"
    )


def estimate_callers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate each contract's distinct callers per year and over ``all`` time from :func:`build_caller_sketches`."""
    periods = sketches.withColumn(
        "period", explode(array(substring("month", 1, 4), lit("all")))
    )
    return periods.groupBy("address", "period").agg(
        count("*").alias("active_months"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("callers"),
    )


def _sketch(address_col: str) -> Column:
    return hll_sketch_agg(when(is_address(address_col), col(address_col)), SKETCH_BITS)
