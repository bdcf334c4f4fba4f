"""Data quality checks on the typed ledger, covering missing data and issues that distort the standard reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from chaintally.analyses.transactions import (
    TIME,
    VALUE_TIME_COLUMNS,
    distinct_addresses,
    once,
)
from chaintally.functions.amounts import zero_if_null, sum_or_zero
from chaintally.functions.calendar import month_label, month_start
from chaintally.functions.columns import all_not_null
from chaintally.functions.text import is_address, normal_address
from chaintally.operators.joins import prefilter
from chaintally.operators.running import preceding_max, with_running_aggregates


def reconcile_blocks(blocks: DataFrame, txns: DataFrame) -> DataFrame:
    """Return block numbers whose transaction counts differ between the block and transaction exports."""
    declared_count = col("declared_count")
    found_count = col("found_count")
    finding = (
        when(~col("exported"), "no_block")
        .when(declared_count.isNull(), "no_count")
        .when(found_count < declared_count, "too_few")
        .when(found_count > declared_count, "too_many")
    )
    findings = _count_by_block_number(blocks, txns).select(
        "block_number", declared_count, found_count, finding.alias("finding")
    )
    return findings.dropna(subset="finding")


def missing_block_ranges(blocks: DataFrame, txns: DataFrame) -> DataFrame:
    """Return block number ranges missing from the export, with the count of transactions referencing each range."""
    exported_number = when(col("exported"), col("block_number"))
    block_counts = with_running_aggregates(
        _count_by_block_number(blocks, txns),
        order=["block_number"],
        below=preceding_max(exported_number),
    )
    # Group by the preceding exported block: each group has one gap's referenced numbers and the next exported block.
    gaps = block_counts.groupBy((col("below") + 1).alias("first_missing")).agg(
        (F.max(exported_number) - 1).alias("last_missing"),
        sum_or_zero(when(~col("exported"), col("found_count"))).alias("txn_count"),
    )
    missing_count = (col("last_missing") - col("first_missing") + 1).alias(
        "missing_count"
    )
    return gaps.select(
        "first_missing", "last_missing", missing_count, "txn_count"
    ).filter("missing_count > 0")


def find_nonce_gaps(txns: DataFrame) -> DataFrame:
    """Find the ranges of missing nonces for each sender.

    A sender's nonces are consecutive from 0, so gaps reveal transactions missing from the export, even when
    their blocks are also missing.
    """
    nonces = txns.filter(is_address("from_address") & col("nonce").isNotNull()).select(
        "from_address", "nonce"
    )
    nonces_with_previous = with_running_aggregates(
        nonces.distinct(),
        by=["from_address"],
        order=["nonce"],
        before=preceding_max("nonce"),
    )
    nonce = col("nonce")
    previous_nonce = coalesce("before", lit(-1))
    return nonces_with_previous.filter(nonce - 1 > previous_nonce).select(
        "from_address",
        (previous_nonce + 1).alias("first_missing"),
        (nonce - 1).alias("last_missing"),
        (nonce - 1 - previous_nonce).alias("missing_count"),
    )


def measure_duplicate_impact(
    txns: DataFrame, contracts: DataFrame, scams: DataFrame
) -> DataFrame:
    """Compare the standard reports' monthly contract and scam totals with the deduplicated totals."""
    entries = contracts.select("address", lit("contracts").alias("list_name")).union(
        scams.select("address", lit("scams"))
    )
    entry_counts = entries.groupBy(col("address").alias("to_address"), "list_name").agg(
        count("*").alias("entries")
    )
    recipient_totals = (
        prefilter(
            txns.filter(all_not_null(*VALUE_TIME_COLUMNS)), entry_counts, "to_address"
        )
        .groupBy("hash", "to_address", month_start(TIME).alias("month"), "value")
        .agg(count("*").alias("copies"))
        .groupBy("to_address", "month")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("value") * col("copies")).alias("row_value"),
            count("*").alias("true_count"),
            F.sum("value").alias("true_value"),
        )
    )
    totals = (
        recipient_totals.join(entry_counts, "to_address")
        .groupBy("list_name", "month")
        .agg(
            F.sum(col("row_count") * col("entries")).alias("reported_count"),
            F.sum(col("row_value") * col("entries")).alias("reported_value"),
            F.sum("true_count").alias("true_count"),
            F.sum("true_value").alias("true_value"),
        )
    )
    return totals.withColumn("month", month_label("month"))


def find_missed_scam_payments(txns: DataFrame, scams: DataFrame) -> DataFrame:
    """Find scam addresses with payments that exact matching misses because of case or whitespace differences."""
    normalized_address = normal_address("to_address").alias("normal_address")
    scam_addresses = distinct_addresses(scams, "to_address").withColumn(
        "exact", lit(True)
    )
    valid_txns = txns.filter(col("value").isNotNull()).select(
        "hash", "to_address", "value", normalized_address
    )
    variant_totals = (
        once(
            prefilter(
                valid_txns, scam_addresses.select(normalized_address), "normal_address"
            ),
            "to_address",
            "value",
        )
        .groupBy("to_address")
        .agg(count("*").alias("txns"), F.sum("value").alias("value"))
    )
    # The full outer join keeps listed address variants with no payments, so their groups are still flagged as listed.
    is_exact_match = col("exact").isNotNull()
    audit = (
        variant_totals.join(scam_addresses, "to_address", "full")
        .groupBy(normalized_address)
        .agg(
            sum_or_zero(when(is_exact_match, col("txns"))).alias("matched_count"),
            sum_or_zero(when(is_exact_match, col("value"))).alias("matched_value"),
            sum_or_zero(when(~is_exact_match, col("txns"))).alias("missed_count"),
            sum_or_zero(when(~is_exact_match, col("value"))).alias("missed_value"),
            bool_or(is_exact_match).alias("listed"),
        )
    )
    return audit.filter("listed AND missed_count > 0").drop("listed")


def _count_by_block_number(blocks: DataFrame, txns: DataFrame) -> DataFrame:
    """Return the declared and actual transaction counts for each block number in either export."""
    declared_counts = blocks.groupBy(col("number").alias("block_number")).agg(
        F.max("transaction_count").alias("declared_count"), lit(True).alias("exported")
    )
    deduped_txns = once(txns.filter(col("block_number").isNotNull()), "block_number")
    found_counts = deduped_txns.groupBy("block_number").agg(
        count("*").alias("found_count")
    )
    return declared_counts.join(found_counts, "block_number", "full").withColumns(
        {
            "exported": col("exported").isNotNull(),
            "found_count": zero_if_null("found_count"),
        }
    )
