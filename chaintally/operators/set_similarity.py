"""An exact Jaccard similarity join by prefix filtering (Xiao et al., WWW 2008; Wang, Li and Feng, SIGMOD 2012).

With the items of each set sorted by ascending frequency, two similar sets must share an item in their prefixes. Sets
are therefore compared only if they share a prefix item and pass the length and positional filters. If a signature
still matches many sets, it is repeatedly extended with the next shared item, as long as each extension at least
halves the estimated cost.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from chaintally.operators.joins import fan_out, lookup_join, join_edge_endpoints
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

# Try extending a signature if it yields more than this many candidate pairs per row that the extension would generate.
PAIRS_PER_SET = 16


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, pairs_per_set: int = PAIRS_PER_SET
) -> DataFrame:
    """Return every pair ``src, dst`` of the sets ``id, items`` whose ``jaccard`` similarity is at least the threshold.

    Ids must be unique, and the items of a set distinct. Each pair appears once, in either order.
    """
    sorted_sets = materialize(_sort_items_by_frequency(sets))
    signatures = _build_signatures(sorted_sets, threshold, pairs_per_set)
    set_info = struct("size", "id", "passed")
    smaller_signatures = signatures.filter(_can_match_larger_set(threshold)).select(
        "shared", set_info.alias("smaller")
    )
    matches = fan_out(
        signatures.select("shared", set_info.alias("larger")),
        smaller_signatures,
        "shared",
    )

    smaller = col("smaller")
    larger = col("larger")
    max_overlap = least(
        smaller["size"] - smaller["passed"], larger["size"] - larger["passed"]
    )
    is_candidate = (smaller < larger) & (
        max_overlap >= _min_overlap(smaller["size"], larger["size"], threshold)
    )
    candidates = materialize(
        matches.filter(is_candidate)
        .select("smaller.id", "larger.id")
        .toDF("src", "dst")
        .distinct()
    )
    drop_materialized(signatures)

    pairs = join_edge_endpoints(
        candidates, sorted_sets.select(col("id").alias("node"), "items")
    )
    overlap = F.size(array_intersect("src_items", "dst_items"))
    union_size = F.size("src_items") + F.size("dst_items") - overlap
    similar_pairs = pairs.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select("src", "dst", (overlap / union_size).alias("jaccard"))


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's items by ascending frequency, and count the leading items that are ``unique`` to that set."""
    members = sets.select("id", explode("items").alias("item"))
    with_frequency = lookup_join(members, members.groupBy("item").count(), "item")
    return with_frequency.groupBy("id").agg(
        sort_array(collect_list(struct("count", "item")))["item"].alias("items"),
        count_if(col("count") == 1).cast("int").alias("unique"),
    )


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return ceil(
        (size + other_size)
        * threshold.numerator
        / (threshold.numerator + threshold.denominator)
    )


def _remaining_skips(threshold: Fraction) -> Column:
    """Return how many more items a set can skip and still reach the threshold with its smallest possible match."""
    size = col("size")
    return (
        size
        - ceil(size * threshold.numerator / threshold.denominator).cast("int")
        - col("passed")
    )


def _can_match_larger_set(threshold: Fraction) -> Column:
    """Return whether a signature leaves enough items to match a set of equal or greater size."""
    return col("size") - col("passed") >= _min_overlap(
        col("size"), col("size"), threshold
    )


def _build_signatures(
    sorted_sets: DataFrame, threshold: Fraction, pairs_per_set: int
) -> DataFrame:
    """Build each set's signatures: the possible first items ``shared`` with a match, and the skip count ``passed``."""
    num_pairs = (count("*") - 1) * count_if(_can_match_larger_set(threshold))
    empty_signature = {
        "size": F.size("items"),
        "shared": F.slice("items", 1, 0),
        "passed": col("unique"),
    }
    signatures = materialize(
        _lengthen(sorted_sets.withColumns(empty_signature), threshold).drop("before")
    )
    finalized, intermediates = [], [signatures]
    while True:
        stats = signatures.groupBy("shared").agg(
            num_pairs.alias("pairs"),
            F.sum(_remaining_skips(threshold) + 1).alias("rows"),
        )
        hot_keys, num_hot_keys = materialize_with_count(
            stats.filter(col("pairs") > col("rows") * pairs_per_set)
        )
        intermediates.append(hot_keys)
        if not num_hot_keys:
            break
        hot_signatures = lookup_join(signatures, hot_keys, "shared", "left_semi")
        extended = materialize(
            _lengthen(hot_signatures.join(sorted_sets, "id"), threshold)
        )
        costs = (
            extended.groupBy("before", "shared")
            .agg((num_pairs + count("*")).alias("work"))
            .groupBy("before")
            .sum("work")
        )
        cost_comparison = costs.toDF("shared", "work").join(hot_keys, "shared")
        improved_keys = materialize(
            cost_comparison.filter("2 * work <= pairs").select("shared")
        )
        finalized.append(lookup_join(signatures, improved_keys, "shared", "left_anti"))
        signatures = lookup_join(
            extended, improved_keys.toDF("before"), "before", "left_semi"
        ).drop("before")
        intermediates += [extended, improved_keys]
    signatures = materialize(reduce(DataFrame.unionByName, finalized, signatures))
    drop_materialized(*intermediates)
    return signatures


def _lengthen(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Extend each signature with every possible next shared item. Skipping all remaining items means none is shared."""
    offset = col("passed") + F.size("shared")
    skips = explode(
        sequence(lit(0), least(_remaining_skips(threshold), col("size") - offset))
    )
    return (
        signatures.filter(_remaining_skips(threshold) >= 0)
        .withColumn("skip", skips)
        .select(
            "id",
            "size",
            col("shared").alias("before"),
            concat("shared", F.slice("items", offset + col("skip") + 1, 1)).alias(
                "shared"
            ),
            (col("passed") + col("skip")).alias("passed"),
        )
    )
