"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then collapsed into one
node, and the process repeats until modularity stops improving. Unlike label propagation, this doesn't let a few hubs
merge the whole graph into one community.

Each level distributes its edges once into partitions of bounded size. A sweep then shuffles only node state messages.
"""

from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from chaintally.operators import neighbourhoods
from chaintally.operators.joins import lookup_join, join_edge_endpoints
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
)

# A level ends when a full cycle of sweeps improves modularity by less than this.
TOLERANCE = 0.005
# Approximate number of edges that a task processes at a time.
MAX_IN_MEMORY_EDGES = 500_000
# Fewer edges than this don't justify a separate task.
_MIN_EDGES = 100_000
# Sweeps per cycle: one for each half of the nodes to move freely, then one for moves to larger communities only.
_CYCLE_LENGTH = 3
# Gains that differ by less than this are treated as tied.
_TIE_EPSILON = 1e-9


def louvain(
    edges: DataFrame,
    tolerance: float = TOLERANCE,
    ties_in_memory: int = MAX_IN_MEMORY_EDGES,
) -> tuple[DataFrame, DataFrame]:
    """Detect communities in the undirected graph with edges ``src, dst, weight`` (all integers).

    Returns each ``node`` with its ``community``, and each ``community`` with the total ``degree`` of its members and
    their intra-community degree (``inner``). The per-task edge limit ``ties_in_memory`` affects only the query plan.
    """
    symmetric_edges = edges.select("src", "dst", "weight").union(
        edges.select("dst", "src", "weight")
    )
    level_edges, total_weight = materialize_with_metric(
        _merge_parallel_edges(symmetric_edges), F.sum("weight")
    )
    communities, modularity = _init_communities(level_edges, total_weight or 1)
    members = communities.select(col("community").alias("node"), "community")
    while total_weight:
        assignments = _level(
            level_edges, communities, total_weight, tolerance, ties_in_memory
        )
        collapsed = join_edge_endpoints(level_edges, assignments).select(
            "src_community", "dst_community", "weight"
        )
        previous_edges = level_edges
        level_edges = materialize(
            _merge_parallel_edges(collapsed.toDF(*level_edges.columns))
        )
        drop_materialized(previous_edges)
        new_communities, new_modularity = _init_communities(level_edges, total_weight)
        # Simultaneous moves can conflict, so accept a level only if it improves modularity.
        if new_modularity <= modularity:
            break
        communities = new_communities
        modularity = new_modularity
        reassigned = lookup_join(
            members, assignments.toDF("community", "next"), "community"
        )
        members = materialize(reassigned.select("node", col("next").alias("community")))
    drop_materialized(level_edges)
    return members, communities.drop("ties")


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _init_communities(edges: DataFrame, total_weight: int) -> tuple[DataFrame, float]:
    """Return a singleton community for each node, and the resulting modularity."""
    communities = edges.groupBy(col("src").alias("community")).agg(
        F.sum("weight").alias("degree"),
        F.sum(when(col("src") == col("dst"), col("weight")).otherwise(0)).alias(
            "inner"
        ),
        F.count("*").alias("ties"),
    )
    modularity = F.sum(
        col("inner") / total_weight - (col("degree") / total_weight) ** 2
    )
    return materialize_with_metric(communities, modularity)


class _PartitionedEdges(AbstractContextManager):
    """The cached edges of one level, partitioned by source node.

    A hub has too many edges for one partition, so it is replicated to all and its edges are partitioned by destination.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, ties_in_memory: int):
        is_hub = col("ties") > ties_in_memory
        num_edges, self._hubs = nodes.agg(
            F.sum("ties"), collect_list(when(is_hub, col("node")))
        ).first()
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        num_edges = num_edges or 0
        self._count = max(
            min(parallelism, 1 + num_edges // _MIN_EDGES),
            1 + num_edges // ties_in_memory,
        )
        partition_key = when(col("src").isin(self._hubs), col("dst")).otherwise(
            col("src")
        )
        endpoints = [col(name).cast("long") for name in ("src", "dst")]
        partition_ids = [
            self._part(partition_key).alias("part"),
            self._part(col("dst")).alias("dst_part"),
        ]
        self_loops = self._placed(nodes).select(
            "part", "part", "node", "node", "degree"
        )
        self._ties = self._sent(
            edges.filter("src != dst")
            .select(*partition_ids, *endpoints, "weight")
            .union(self_loops)
        ).persist()
        # Populate the cache now: Spark only uses its partitioning once it is materialized.
        self._ties.count()

    def choices(self, nodes: DataFrame, total_weight: int) -> DataFrame:
        """Find the ``best`` candidate community for each row of ``node, degree, community``.

        Also adds the current community's ``volume`` and the ``weight`` of the node's edges to it.
        """
        partitioned_nodes = self._placed(nodes)
        volumes = partitioned_nodes.groupBy("community").agg(
            F.sum(when(col("part") == self._part(col("node")), col("degree"))).alias(
                "volume"
            ),
            collect_set("part").alias("part"),
        )
        states = partitioned_nodes.select("part", "node", "community").unionByName(
            volumes.withColumn("part", explode("part")), allowMissingColumns=True
        )
        states = states.withColumns(
            {name: col(name).cast("long") for name in ("node", "community")}
        )
        grouped_edges = self._ties.groupBy("part")
        with_states = grouped_edges.cogroup(self._sent(states).groupBy("part"))
        messages = with_states.applyInArrow(
            neighbourhoods.announcements, neighbourhoods.MESSAGE_SCHEMA
        )
        with_messages = grouped_edges.cogroup(
            messages.repartitionById(self._count, "part").groupBy("part")
        )
        return self._best(
            with_messages.applyInArrow(
                neighbourhoods.options, neighbourhoods.CANDIDATES_SCHEMA
            ),
            total_weight,
        )

    def __exit__(self, *exc_info) -> None:
        self._ties.unpersist()

    def _best(self, nodes: DataFrame, total_weight: int) -> DataFrame:
        state_cols = ["node", "degree", "community", "volume"]
        is_hub = col("node").isin(self._hubs)
        metrics = {
            "weight": _current_community_weight,
            "best": lambda option: _score_candidate(option, total_weight),
        }
        choices = nodes.filter(~is_hub).select(
            *state_cols,
            *(
                array_max(transform("options", metric)).alias(name)
                for name, metric in metrics.items()
            ),
        )
        if not self._hubs:
            return choices
        partial_weights = nodes.filter(is_hub).select(
            *state_cols, inline("options").alias("other", "other_volume", "share")
        )
        hub_weights = partial_weights.groupBy(*state_cols, "other", "other_volume").agg(
            F.sum("share").alias("weight")
        )
        candidate = struct(
            col("other").alias("community"),
            col("other_volume").alias("volume"),
            "weight",
        )
        max_metrics = (
            F.max(metric(candidate)).alias(name) for name, metric in metrics.items()
        )
        return choices.union(hub_weights.groupBy(*state_cols).agg(*max_metrics))

    def _part(self, node: Column) -> Column:
        return pmod(xxhash64(node.cast("long")), lit(self._count)).cast("int")

    def _placed(self, nodes: DataFrame) -> DataFrame:
        node = col("node")
        all_partitions = sequence(lit(0), lit(self._count - 1))
        partition_ids = when(node.isin(self._hubs), all_partitions).otherwise(
            array(self._part(node))
        )
        return nodes.withColumn("part", explode(partition_ids))

    def _sent(self, rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(
            neighbourhoods.parcels, neighbourhoods.MESSAGE_SCHEMA
        ).repartitionById(self._count, "part")


def _current_community_weight(option: Column) -> Column:
    return when(option["community"] == col("community"), option["weight"])


def _score_candidate(option: Column, total_weight: int) -> Column:
    """Return a candidate community as a struct that sorts by the node's modularity gain in that community."""
    is_current = option["community"] == col("community")
    volume_without_node = option["volume"] - when(is_current, col("degree")).otherwise(
        0
    )
    # Break ties in favour of the current community, then by a deterministic hash.
    tie_break = when(is_current, 1.0).otherwise(
        F.hash("node", option["community"]) / 2**32
    )
    gain = (
        option["weight"]
        - col("degree") * (volume_without_node / total_weight)
        + _TIE_EPSILON * tie_break
    )
    return struct(
        gain.alias("gain"),
        *(option[name].alias(name) for name in ("volume", "community")),
    )


def _level(
    edges: DataFrame,
    singletons: DataFrame,
    total_weight: int,
    tolerance: float,
    ties_in_memory: int,
) -> DataFrame:
    """Run one Louvain level and return the ``node, community`` assignment with the highest modularity found."""
    nodes = singletons.filter("community IS NOT NULL").withColumn(
        "node", col("community")
    )
    metrics = struct(F.sum("modularity"), bool_or("restless"))
    best, history = nodes, []
    with _PartitionedEdges(edges, nodes, ties_in_memory) as partitioned_edges:
        for sweep in count():
            choices = partitioned_edges.choices(nodes, total_weight)
            updated, (modularity, can_improve) = materialize_with_metric(
                _sweep(choices, total_weight, sweep), metrics
            )
            best, discarded = (
                (nodes, best)
                if all(modularity > previous for previous in history)
                else (best, nodes)
            )
            drop_materialized(discarded)
            history.append(modularity)
            if not can_improve or (
                sweep >= _CYCLE_LENGTH
                and max(history) < max(history[:-_CYCLE_LENGTH]) + tolerance
            ):
                drop_materialized(updated)
                return best.select("node", "community")
            nodes = updated


def _sweep(choices: DataFrame, total_weight: int, sweep: int) -> DataFrame:
    """Move eligible nodes to their best ``community``.

    If all nodes moved freely at once, neighbours would just swap communities. So a sweep either activates half of the
    nodes, or lets all of them move but only to a larger community. Two columns describe the state before the move:
    ``modularity`` is the node's contribution (excluding the constant self-loop term), and ``restless`` flags nodes
    whose best community differs from their current one.
    """
    cycle, phase = divmod(sweep, _CYCLE_LENGTH)
    is_active = pmod(F.hash("node", lit(cycle)), lit(2)) == phase
    is_larger = array("best.volume", "best.community") > array("volume", "community")
    new_community = when(
        is_active if phase < 2 else is_larger, col("best.community")
    ).otherwise(col("community"))
    return choices.select(
        "node",
        "degree",
        new_community.alias("community"),
        (
            (col("weight") - col("degree") * (col("volume") / total_weight))
            / total_weight
        ).alias("modularity"),
        (col("best.community") != col("community")).alias("restless"),
    )
