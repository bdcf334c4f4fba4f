"""Value-weighted PageRank on the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from chaintally.functions.amounts import zero_if_null, ratio
from chaintally.graph.flows import build_flow_edges
from chaintally.operators.joins import RepeatedLookupJoin, join_edge_endpoints
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)


def pagerank(txns: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute the value-weighted PageRank ``score`` of every ``address`` with a transfer. Scores sum to 1.

    The score of dangling nodes (addresses that never send) is redistributed evenly across all nodes.
    """
    nodes, node_count, edges = _index_graph(materialize(build_flow_edges(txns)))
    if not node_count:
        return nodes.select(col("node").alias("address"), lit(0.0).alias("score"))

    # A score is `base_score + damping * inflow`. All nodes share the base score, so only the inflows are stored.
    base_score = lit(1 / node_count)
    inflows = nodes.select("number", lit(0.0).alias("inflow")).filter(lit(False))
    with RepeatedLookupJoin(edges, "number") as out_edges:
        for _ in range(iterations):
            contribution = col("share") * (
                base_score + damping * zero_if_null("inflow")
            )
            next_inflows = (
                out_edges.join(inflows, "left")
                .groupBy("dst_number")
                .agg(F.sum(contribution))
            )
            previous, inflows = inflows, materialize(
                next_inflows.toDF("number", "inflow")
            )
            drop_materialized(previous)
            base_score = inflows.agg(
                (1 - damping * F.sum("inflow")) / node_count
            ).scalar()
    drop_materialized(edges)
    score = (base_score + damping * zero_if_null("inflow")).alias("score")
    return nodes.join(inflows, "number", "left").select(
        col("node").alias("address"), score
    )


def _index_graph(edges: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Assign integer node IDs to shrink each iteration's shuffle, and normalize edge values by the sender's total."""
    endpoints = edges.select(col("src").alias("node"), "value").union(
        edges.select("dst", lit(None))
    )
    nodes, node_count = materialize_with_count(
        endpoints.groupBy("node")
        .agg(F.sum("value").alias("sent"))
        .withColumn("number", monotonically_increasing_id())
    )
    indexed_edges = materialize(
        join_edge_endpoints(edges, nodes).select(
            col("src_number").alias("number"),
            "dst_number",
            ratio("value", "src_sent").alias("share"),
        )
    )
    drop_materialized(edges)
    return nodes, node_count, indexed_edges
