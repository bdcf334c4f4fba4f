"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest random priority among its task-local components. This
shrinks the graph by a constant factor on average, so the number of iterations is logarithmic in the graph's size
regardless of its diameter. Once the graph is small enough, the remainder is processed in a single task.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from chaintally.operators import local_graphs
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

# Approximate number of edges a task processes in memory at a time.
MAX_IN_MEMORY_EDGES = 500_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_IN_MEMORY_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``src, dst`` with the smallest node in its ``component``."""
    schema = "node {0}, root {0}".format(edges.schema["src"].dataType.simpleString())
    find_local_roots = partial(local_graphs.stars, edges_at_once=edges_in_memory)
    root_mappings = []
    edges = contracted = edges.select("src", "dst")
    for step in count():
        prioritized = edges.withColumns(
            {f"{end}_priority": xxhash64(end, lit(step)) for end in ("src", "dst")}
        )
        stars, num_star_edges = materialize_with_count(
            prioritized.mapInPandas(find_local_roots, schema)
        )
        drop_materialized(contracted)
        if num_star_edges <= edges_in_memory:
            break

        min_priority_root = min_by("root", xxhash64("root", lit(step))).alias("root")
        root_mappings.append(materialize(stars.groupBy("node").agg(min_priority_root)))
        contracted, num_edges = materialize_with_count(
            _contract_edges(stars, root_mappings[-1])
        )
        drop_materialized(stars)
        # Local contraction is more effective on larger partitions, so coalesce as the graph shrinks.
        edges = contracted.coalesce(1 + 5 * num_edges // edges_in_memory)

    # The remaining edges fit in one task. Using node IDs as priorities makes each component's smallest node its root.
    remaining = (
        stars.coalesce(1)
        .select("node", "root", "node", "root")
        .toDF("src", "dst", "src_priority", "dst_priority")
    )
    roots = materialize(remaining.mapInPandas(find_local_roots, schema))
    drop_materialized(stars)
    return (
        label_by_min_node(_resolve_merges([*root_mappings, roots]))
        if root_mappings
        else roots.toDF("node", "component")
    )


def label_by_min_node(roots: DataFrame) -> DataFrame:
    """Convert ``node, root`` rows to ``node, component``, labelling each component with its smallest node."""
    labels = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots, labels, "root").select("node", "component")


def _contract_edges(stars: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their roots, dropping self-loops and duplicate edges."""
    edges = (
        stars.where("node != root")
        .join(mapping.toDF("node", "left"), "node")
        .select("left", "root")
        .distinct()
    )
    edges = lookup_join(edges, mapping.toDF("root", "right"), "root", like=stars).where(
        "left != right"
    )
    return edges.select(
        least("left", "right").alias("src"), greatest("left", "right").alias("dst")
    ).distinct()


def _resolve_merges(root_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final root. Composing the mappings in reverse limits each join to its iteration's size."""
    resolved = root_mappings[-1]
    for mapping in reversed(root_mappings[:-1]):
        joined = lookup_join(
            mapping, resolved.toDF("root", "final_root"), "root", "left"
        )
        composed = materialize(
            joined.select("node", coalesce("final_root", "root").alias("root"))
        )
        drop_materialized(mapping, resolved)
        resolved = composed
    return resolved
