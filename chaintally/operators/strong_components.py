"""Strongly connected components of a directed graph made up of many disjoint subgraphs.

Joins first trim edges that trivially lie on no cycle, which usually removes most of the graph. A subgraph that is then
small enough is solved in a single task. A larger one is split with joins (after Fleischer, Hendrickson and Pınar,
2000): nodes can only share a component if they have the same minimum ancestor and the same minimum descendant. Where
those two are the same pivot node, the nodes form its component. The remaining nodes form smaller subgraphs.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from chaintally.functions.amounts import sum_or_zero
from chaintally.operators import local_graphs
from chaintally.operators.components import label_by_min_node
from chaintally.operators.joins import (
    RepeatedLookupJoin,
    lookup_join,
    join_edge_endpoints,
)
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Maximum number of edges in a subgraph that is solved in a single task.
MAX_IN_MEMORY_EDGES = 500_000


def strongly_connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_IN_MEMORY_EDGES
) -> DataFrame:
    """Return each ``node`` on a cycle of two or more nodes, labelled with the smallest node of its ``component``.

    ``edges`` has the columns ``part, src, dst``, where ``part`` identifies the subgraph. Subgraphs must share no nodes.
    """
    components = []
    remaining_edges = edges.select("part", "src", "dst")
    while remaining_edges is not None:
        roots, remaining_edges = _solve_small_parts(
            _trim_edges(remaining_edges), edges_in_memory
        )
        components.append(roots)
        if remaining_edges is not None:
            roots, remaining_edges = _split_by_pivots(
                remaining_edges, seed=len(components)
            )
            components.append(roots)
    return label_by_min_node(reduce(DataFrame.union, components))


def _solve_small_parts(
    edges: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the components ``node, root`` of subgraphs with at most ``limit`` edges, and the other edges or None."""
    node_type = edges.schema["src"].dataType.simpleString()
    is_small = col("count") <= limit
    totals = struct(sum_or_zero(when(is_small, col("count"))), count_if(~is_small))
    sizes, (small_edge_count, large_subgraph_count) = materialize_with_metric(
        edges.groupBy("part").count().where("count > 1"), totals
    )

    # Hash whole subgraphs into enough buckets to fit in memory and keep the cluster fully utilized.
    num_buckets = max(
        2 * small_edge_count // limit,
        4 * edges.sparkSession.sparkContext.defaultParallelism,
    )
    roots = materialize(
        lookup_join(edges, sizes.where(is_small), "part", "left_semi")
        .select(pmod(xxhash64("part"), lit(num_buckets)).alias("group"), "src", "dst")
        .groupBy("group")
        .applyInPandas(local_graphs.cycles, f"node {node_type}, root {node_type}")
    )
    return roots, (
        materialize(lookup_join(edges, sizes.where(~is_small), "part", "left_semi"))
        if large_subgraph_count
        else None
    )


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop the edges of source and sink nodes, repeating while each pass removes more than 25% of the edges."""
    edge_count = edges.count()
    while True:
        dst_nodes = edges.select(col("dst").alias("node"))
        internal_nodes = materialize(dst_nodes.intersect(edges.select("src")))
        trimmed, remaining_count = materialize_with_count(
            join_edge_endpoints(edges, internal_nodes)
        )
        drop_materialized(edges, internal_nodes)
        if remaining_count >= 0.75 * edge_count or not remaining_count:
            return trimmed
        edges, edge_count = trimmed, remaining_count


def _split_by_pivots(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the components ``node, root`` of the pivots (local minima), and the edges of the remaining subgraphs."""
    upstream = _propagate_min_labels(edges.select("src", "dst"), seed)
    downstream = _propagate_min_labels(
        edges.select("dst", "src").toDF("src", "dst"), seed
    )
    labels = materialize(
        upstream.toDF("node", "up").join(downstream.toDF("node", "down"), "node")
    )
    drop_materialized(upstream, downstream)

    members = labels.where("up = down AND node != up.node").select(
        "node", col("up.node").alias("root")
    )
    roots = members.union(members.select("root", "root").distinct())

    subgraphs = labels.where("up != down").select(
        "node", xxhash64("up", "down").alias("part")
    )
    internal_edges = join_edge_endpoints(edges, subgraphs).where("src_part = dst_part")
    return roots, materialize(
        internal_edges.select(col("src_part").alias("part"), "src", "dst")
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the ``label`` with the lowest random priority among itself and its ancestors."""
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    labels = materialize(
        nodes.withColumn(
            "label", struct(xxhash64("node", lit(seed)).alias("priority"), "node")
        )
    )
    with RepeatedLookupJoin(edges, "src") as out_edges:
        while True:
            propagated = out_edges.join(
                labels.select(col("node").alias("src"), "label")
            ).select("dst", "label")
            # Pointer jumping: any ancestor of a node's label also reaches the node, so long cycles converge quickly.
            pointers = labels.select("node", col("label.node").alias("source"))
            shortcuts = lookup_join(
                pointers, labels.select(col("node").alias("source"), "label"), "source"
            )
            candidates = (
                shortcuts.select("node", "label")
                .union(propagated)
                .withColumn("before", lit(None))
            )
            new_labels, changed_count = materialize_with_metric(
                candidates.union(labels.select("node", "label", "label"))
                .groupBy("node")
                .agg(
                    F.min("label").alias("label"),
                    (F.min("label") < F.min("before")).alias("changed"),
                ),
                count_if("changed"),
            )
            drop_materialized(labels)
            labels = new_labels
            if not changed_count:
                return labels.drop("changed")
