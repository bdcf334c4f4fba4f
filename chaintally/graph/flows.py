"""The transfer graph, with directed edges from ``src`` to ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.analyses.transactions import is_transfer, once


def filter_transfers(txns: DataFrame) -> DataFrame:
    """Return the rows that transfer value between two addresses, including duplicates."""
    return txns.filter(is_transfer()).withColumnsRenamed(
        {"from_address": "src", "to_address": "dst"}
    )


def transfers(txns: DataFrame) -> DataFrame:
    """Return deduplicated transfers as ``src, dst, value``."""
    return once(filter_transfers(txns), "src", "dst", "value").drop("hash")


def build_flow_edges(txns: DataFrame) -> DataFrame:
    """Build one edge per sender-recipient pair, with its total ``value``."""
    return transfers(txns).groupBy("src", "dst").agg(F.sum("value").alias("value"))
