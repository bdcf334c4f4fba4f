"""Deterministic sampling stratified by month, for quick estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from chaintally.analyses.transactions import MEASURES, TIME, once
from chaintally.functions.amounts import ratio
from chaintally.functions.calendar import month_label, month_start
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import materialize

# Sample keys are grouped by their leading bits into 4096 equal-width bins.
_BIN_BITS = 12


def sample_by_month(
    txns: DataFrame, one_in: int = 100, min_sample_size: int = 30, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` of each month's transactions, with at least ``min_sample_size`` where available.

    The sample key is a seeded hash of the transaction hash. The lowest keys are selected, so row order and duplicates
    have no effect. ``weight`` is the number of transactions a sampled row represents. To avoid sorting a whole month,
    per-bin counts determine which bins are needed, and only those are ranked, each in its own window partition.
    """
    sample_key = xxhash64("hash", lit(seed))
    partition_cols = [
        month_start(TIME).alias("month"),
        shiftright(sample_key, 64 - _BIN_BITS).alias("bin"),
    ]
    binned_txns = txns.filter(col(TIME).isNotNull()).select(
        "hash", *partition_cols, "to_address", *MEASURES
    )
    month_window = Window.partitionBy("month")
    needed_bins = materialize(
        once(binned_txns, "month", "bin")
        .groupBy("month", "bin")
        .count()
        .withColumn("size", F.sum("count").over(month_window))
        .withColumn(
            "lower_lots",
            F.sum("count").over(month_window.orderBy("bin")) - col("count"),
        )
        .withColumn(
            "draws",
            least("size", greatest(lit(min_sample_size), ceil(col("size") / one_in))),
        )
        .filter("lower_lots < draws")
    )
    rank = col("lower_lots") + row_number().over(
        Window.partitionBy("month", "bin").orderBy(sample_key, "hash")
    )
    sampled = (
        lookup_join(binned_txns, needed_bins, ["month", "bin"])
        .distinct()
        .withColumn("rank", rank)
        .filter("rank <= draws")
    )
    return sampled.select(
        "hash",
        month_label("month").alias("month"),
        "to_address",
        *MEASURES,
        ratio("size", "draws").alias("weight")
    )
