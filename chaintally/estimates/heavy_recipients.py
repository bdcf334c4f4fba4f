"""Heavy-hitter detection for recipients that avoids shuffling a count for every address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from chaintally.functions.text import is_address

# At most one in this many buckets can reach the min_share threshold.
BUCKETS_PER_HEAVY_ADDRESS = 32


def find_heavy_recipients(txns: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the recipients that account for at least ``min_share`` of all rows, with their count and the total.

    The first pass counts rows per address hash bucket. A heavy hitter's bucket always meets the threshold, so the second
    pass counts only addresses in such buckets. The window and the broadcast hold at most one row per bucket.
    """
    bucket = pmod(
        xxhash64("to_address"), lit(round(BUCKETS_PER_HEAVY_ADDRESS / min_share))
    ).alias("bucket")
    recipients = txns.filter(is_address("to_address")).select(
        col("to_address").alias("address"), bucket
    )
    row_count = count("*").alias("est_count")
    is_heavy = col("est_count") / col("total_count") >= min_share
    bucket_counts = recipients.groupBy("bucket").agg(row_count)
    heavy_buckets = bucket_counts.withColumn(
        "total_count", F.sum("est_count").over(Window.partitionBy())
    ).filter(is_heavy)
    candidates = recipients.join(
        broadcast(heavy_buckets.drop("est_count")), "bucket"
    ).groupBy("address", "total_count")
    return (
        candidates.agg(row_count)
        .filter(is_heavy)
        .select("address", "est_count", "total_count")
    )
