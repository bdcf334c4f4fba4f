"""Fund tracing and exposure scoring for listed scams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from chaintally.analyses.transactions import TIME, distinct_addresses, is_transfer
from chaintally.functions.amounts import ratio
from chaintally.graph.flows import build_flow_edges
from chaintally.operators.joins import RepeatedLookupJoin
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
)

_MIN_TIME_SENTINEL = -1


def trace_funds(txns: DataFrame, scams: DataFrame, max_hops: int = 6) -> DataFrame:
    """Find unlisted addresses reachable from a listed scam address via transfers with non-decreasing timestamps.

    ``hops`` is the length of the shortest such path and ``first_timestamp`` is the earliest arrival over all paths. Paths
    are never enumerated: each address propagates only its earliest arrival, and only if the last iteration improved it.
    """
    timestamped_txns = txns.filter(is_transfer() & col(TIME).isNotNull())
    edges = materialize(
        timestamped_txns.select(
            col("from_address").alias("address"), "to_address", TIME
        ).distinct()
    )
    reached = distinct_addresses(scams).withColumns(
        {
            "hops": lit(0),
            "arrival": lit(_MIN_TIME_SENTINEL).cast("bigint"),
            "improved": lit(True),
        }
    )
    with RepeatedLookupJoin(edges, "address") as out_edges:
        for hops in range(1, max_hops + 1):
            frontier_edges = out_edges.join(
                reached.filter("improved").select("address", "arrival")
            ).filter(f"{TIME} >= arrival")
            previous_arrival = F.min(when(col("hops") < hops, col("arrival")))
            next_reached = (
                reached.select("address", "hops", "arrival")
                .union(frontier_edges.select("to_address", lit(hops), TIME))
                .groupBy("address")
                .agg(
                    F.min("hops").alias("hops"),
                    F.min("arrival").alias("arrival"),
                    (~F.min("arrival").eqNullSafe(previous_arrival)).alias("improved"),
                )
            )
            previous, (reached, improved_count) = reached, materialize_with_metric(
                next_reached, count_if("improved")
            )
            drop_materialized(previous)
            if not improved_count:
                break
    drop_materialized(edges)
    return reached.filter("hops > 0").select(
        "address", "hops", col("arrival").alias("first_timestamp")
    )


def exposure_scores(txns: DataFrame, scams: DataFrame, max_hops: int = 5) -> DataFrame:
    """Return the fraction of each unlisted address's received value traced to scams within ``max_hops``, if above 0.

    Listed addresses have exposure 1. In each iteration, every other address gets the value-weighted mean of its senders.
    """
    scam_sources = distinct_addresses(scams, "src").withColumn("exposure", lit(1.0))
    edges = materialize(build_flow_edges(txns))
    received_totals = materialize(
        edges.groupBy("dst")
        .agg(F.sum("value").alias("received_value"))
        .join(distinct_addresses(scams, "dst"), "dst", "anti")
    )
    scores = received_totals.withColumn("exposure", lit(0.0)).filter(lit(False))
    with RepeatedLookupJoin(edges, "src") as out_edges:
        for _ in range(max_hops):
            tainted_totals = (
                out_edges.join(scam_sources.union(scores.select("dst", "exposure")))
                .groupBy("dst")
                .agg(
                    F.sum(col("value").cast("double") * col("exposure")).alias(
                        "tainted_value"
                    )
                )
                .join(received_totals, "dst")
            )
            exposure = ratio("tainted_value", "received_value").alias("exposure")
            previous, scores = scores, materialize(
                tainted_totals.select("dst", "received_value", exposure)
            )
            drop_materialized(previous)
    drop_materialized(edges)
    return scores.withColumnRenamed("dst", "address")
