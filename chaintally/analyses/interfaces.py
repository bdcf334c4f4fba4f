"""Near-duplicate contract detection based on method selectors."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    count_distinct,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from chaintally.operators.joins import join_edge_endpoints
from chaintally.operators.set_similarity import find_similar_sets
from chaintally.storage.scratch import materialize


def find_similar_interfaces(
    contracts: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all interface pairs with a Jaccard similarity of at least ``threshold``, along with their contract counts.

    An interface is a distinct set of selectors, so exact duplicates are compared only once. Its name is its
    sorted selectors joined by commas.
    """
    selectors = sort_array(array_distinct(array_compact("function_sighashes"))).alias(
        "items"
    )
    interfaces = materialize(
        contracts.select("address", selectors)
        .filter(size("items") > 0)
        .groupBy("items")
        .agg(count_distinct("address").alias("contracts"))
        .withColumn("id", monotonically_increasing_id())
    )
    metadata = struct(array_join("items", ",").alias("name"), "contracts").alias(
        "about"
    )
    similar_pairs = materialize(find_similar_sets(interfaces, threshold))
    enriched_pairs = join_edge_endpoints(
        similar_pairs, interfaces.select(col("id").alias("node"), metadata)
    )
    first = least("src_about", "dst_about")
    second = greatest("src_about", "dst_about")
    return enriched_pairs.select(
        first["name"].alias("interface_a"),
        second["name"].alias("interface_b"),
        "jaccard",
        first["contracts"].alias("contracts_a"),
        second["contracts"].alias("contracts_b"),
    )
