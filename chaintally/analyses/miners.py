"""Miner rankings, mining concentration and offered fees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from chaintally.analyses.transactions import once
from chaintally.functions.amounts import ratio, sum_or_zero
from chaintally.functions.columns import all_not_null
from chaintally.operators.periods import aggregate_by_month
from chaintally.operators.ranking import top_k
from chaintally.operators.running import group_sum, running_sum, with_running_aggregates


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` miners by total block size. Blocks are not deduplicated."""
    miner_totals = (
        blocks.filter(all_not_null("miner", "size"))
        .groupBy("miner")
        .agg(F.sum("size").alias("total_size"))
    )
    return top_k(miner_totals, "total_size", "miner", k)


def monthly_concentration(blocks: DataFrame) -> DataFrame:
    """Compute monthly mining concentration, weighted by block size.

    ``hhi`` is the Herfindahl-Hirschman index; ``majority_count`` is the fewest miners with a combined share over 50%.
    """
    valid_blocks = blocks.filter(all_not_null("timestamp", "miner") & (col("size") > 0))
    deduped_blocks = valid_blocks.select(
        "number", "miner", "size", "timestamp"
    ).distinct()
    ranked = with_running_aggregates(
        aggregate_by_month(
            deduped_blocks, F.sum("size").alias("size"), by=["miner"], time="timestamp"
        ),
        by=["month"],
        order=[desc("size"), "miner"],
        size_so_far=running_sum("size"),
        month_size=group_sum("size"),
    )
    preceding_size = col("size_so_far") - col("size")
    share = ratio("size", "month_size")
    return ranked.groupBy("month").agg(
        count("*").alias("miner_count"),
        F.sum("size").alias("total_size"),
        F.max(when(preceding_size == 0, col("miner"))).alias("top_miner"),
        F.max(share).alias("top_share"),
        F.sum(share * share).alias("hhi"),
        count_if(preceding_size <= col("month_size") - preceding_size).alias(
            "majority_count"
        ),
    )


def monthly_fees(blocks: DataFrame, txns: DataFrame) -> DataFrame:
    """Return block counts and offered fees (gas times gas price) per miner and month."""
    block_fees = (
        once(
            txns.filter(col("block_number").isNotNull()),
            "block_number",
            "gas",
            "gas_price",
        )
        .groupBy(col("block_number").alias("number"))
        .agg(
            count("*").alias("txns"), F.sum(col("gas") * col("gas_price")).alias("fees")
        )
    )
    deduped_blocks = (
        blocks.filter(all_not_null("timestamp", "miner"))
        .select("number", "miner", "timestamp")
        .distinct()
    )
    return aggregate_by_month(
        deduped_blocks.join(block_fees, "number", "left"),
        count("*").alias("block_count"),
        count_if(col("txns").isNull()).alias("empty_blocks"),
        sum_or_zero("txns").alias("txn_count"),
        sum_or_zero("fees").alias("offered_fees"),
        by=["miner"],
        time="timestamp",
    )
