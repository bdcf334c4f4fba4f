"""Subtree minima for forests of any depth or width.

Each iteration resolves all non-branching paths that end in a leaf using a running minimum, then propagates the results
to the paths' parent nodes. This at least halves the number of leaves, so the number of iterations is logarithmic in
the leaf count regardless of depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, when

from chaintally.operators.components import connected_components
from chaintally.operators.joins import lookup_join
from chaintally.operators.running import preceding_min, with_running_aggregates
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)


def subtree_minima(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum ``value`` over itself and its descendants.

    ``nodes`` must have one ``node, parent, depth, value`` row per node. Roots have a null parent, and every other node
    must have a greater depth than its parent.
    """
    nodes = materialize(nodes.select("node", "parent", "depth", "value"))
    child_counts = nodes.filter("parent IS NOT NULL").groupBy("parent").count()
    forks, num_forks = materialize_with_count(child_counts.filter("count > 1"))
    path_parent = when(col("count").isNull(), col("parent"))
    path_edges = lookup_join(nodes, forks, "parent", "left").select(
        "node", coalesce(path_parent, "node")
    )
    paths = materialize(
        nodes.join(connected_components(path_edges.toDF("src", "dst")), "node")
    )
    internal_paths = materialize(
        paths.join(forks.select(col("parent").alias("node")), "node").select(
            "component"
        )
    )

    leaf_paths = lookup_join(paths, internal_paths, "component", "left_anti")
    scanned = with_running_aggregates(
        leaf_paths,
        by=["component"],
        order=[desc("depth")],
        below=preceding_min("value"),
    )
    resolved = materialize(
        scanned.select("node", "parent", least("value", "below").alias("value"))
    )
    minima = resolved.drop("parent")
    if num_forks:
        child_minima = resolved.groupBy(col("parent").alias("node")).agg(
            F.min("value").alias("offer")
        )
        unresolved = lookup_join(paths, internal_paths, "component", "left_semi").join(
            child_minima, "node", "left"
        )
        minima = minima.union(
            subtree_minima(unresolved.withColumn("value", least("value", "offer")))
        )
    drop_materialized(nodes, forks, paths, internal_paths)
    return minima
