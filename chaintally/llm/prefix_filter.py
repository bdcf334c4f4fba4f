"""Exact prefix filtering for Jaccard similarity joins (Xiao, Wang, Lin and Yu, 2008).

Sort all items globally by ascending frequency, and consider the first item that two sets share. Any item before it in
either set is in their union but not their intersection, so for similar sets it must fall in a short prefix of both.
Very frequent items sort last, and produce candidates only for sets that contain little else.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    size,
    xxhash64,
)

from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import materialize


def prefix_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket ``node, items`` sets so that any two with a similarity of at least ``percent`` share a bucket.

    Nodes must be unique, as must the items of each node. Each output row has a ``bucket``, its ``size`` (at least two),
    a ``node``, and the number of that node's items that are ``rarer`` than the bucket's item. Null and empty sets are
    not assigned to any bucket.
    """

    def can_meet_threshold(other_rarer_count: Column) -> Column:
        return percent * (col("rarer") + other_rarer_count) <= (100 - percent) * col(
            "rest"
        )

    items = materialize(
        sets.select(
            "node", size("items").alias("length"), explode("items").alias("item")
        )
    )
    shared_items = materialize(items.groupBy("item").count().filter("count > 1"))
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "item"))
        .cast("long")
    )
    ranked = (
        lookup_join(items, shared_items, "item")
        .withColumn("rest", suffix_length)
        .withColumn("rarer", col("length") - col("rest"))
    )
    prefixes = materialize(
        ranked.filter(can_meet_threshold(lit(0))).select(
            "item", "node", "rarer", "rest"
        )
    )

    min_positions = materialize(
        prefixes.groupBy("item").agg(F.min("rarer").alias("fewest"))
    )
    members = materialize(
        lookup_join(prefixes, min_positions, "item").filter(
            can_meet_threshold(col("fewest"))
        )
    )
    # Near-duplicates share many rare items. Key each bucket by a hash of its members to deduplicate identical buckets.
    buckets = members.groupBy("item").agg(
        bit_xor(xxhash64("node")).alias("bucket"), count("*").alias("size")
    )
    bucketed = lookup_join(members, materialize(buckets.filter("size > 1")), "item")
    return bucketed.groupBy("bucket", "size", "node").agg(F.min("rarer").alias("rarer"))
