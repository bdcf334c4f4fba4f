"""Parent hash validation and longest-chain fork resolution."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from chaintally.operators import local_graphs
from chaintally.operators.forests import subtree_minima
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import drop_materialized, materialize


def find_parent_hash_mismatches(exports: dict[str, DataFrame]) -> DataFrame:
    """Find blocks whose ``parent_hash`` differs from the hash of at least one block at the previous height.

    Each export is checked independently and identified by ``source``. The ``finding`` column distinguishes a ``fork``
    from a missing parent hash, a parent at the wrong height, or an unknown parent.
    """
    columns = ["number", "hash", "parent_hash"]
    tagged_exports = (
        export.select(lit(source).alias("source"), *columns)
        for source, export in exports.items()
    )
    blocks = materialize(reduce(DataFrame.union, tagged_exports).distinct())
    # At most one hash at a height can be the parent, so only the count and the two smallest hashes are needed.
    previous_blocks = blocks.select("source", col("number").alias("previous"), "hash")
    height_keys = ["source", "previous"]
    min_hashes = previous_blocks.groupBy(*height_keys).agg(
        F.min("hash").alias("smallest")
    )
    second_min_hash = F.min(when(col("hash") != col("smallest"), col("hash"))).alias(
        "runner_up"
    )
    height_stats = (
        lookup_join(previous_blocks, min_hashes, height_keys)
        .groupBy(*height_keys, "smallest")
        .agg(second_min_hash, count("*").alias("blocks"))
    )

    parent_is_min_hash = col("parent_hash").eqNullSafe(col("smallest"))
    blocks_with_stats = lookup_join(
        blocks.withColumn("previous", col("number") - 1), height_stats, height_keys
    )
    mismatches = materialize(
        blocks_with_stats.filter((col("blocks") > 1) | ~parent_is_min_hash)
    )

    parents = previous_blocks.withColumnRenamed("hash", "parent_hash")
    adjacent_parents = parents.withColumn("adjacent", lit(1))
    known_parents = parents.drop("previous").distinct().withColumn("known", lit(True))
    flagged_mismatches = lookup_join(
        mismatches, adjacent_parents, [*height_keys, "parent_hash"], "left"
    )
    finding = (
        when(coalesce("parent_hash", lit("")) == "", "no_parent_hash")
        .when(col("adjacent").isNotNull(), "fork")
        .when(col("known"), "misplaced_parent")
        .otherwise("unknown_parent")
    )
    return lookup_join(
        flagged_mismatches,
        known_parents,
        ["source", "parent_hash"],
        "left",
        like=mismatches,
    ).select(
        *blocks.columns,
        when(parent_is_min_hash, col("runner_up"))
        .otherwise(col("smallest"))
        .alias("previous_hash"),
        (col("blocks") - coalesce("adjacent", lit(0))).alias("previous_count"),
        finding.alias("finding"),
    )


def resolve_forks(headers: DataFrame) -> DataFrame:
    """Deduplicate blocks and annotate each with the tip of the longest chain built on it and an ``is_main`` flag.

    A block's parent is the block at the previous height that matches its ``parent_hash``. Its tip is its highest
    descendant, or itself if it has none, and ``confirmations`` is the distance to that tip. At each height, the block
    with the highest tip is the main block. All ties are broken by the smaller ``tip_hash``.
    """
    # Assign node IDs by descending height, then by hash, so that a subtree's minimum node ID is its tip.
    sort_order = [desc("number"), "hash"]
    deduped_headers = (
        headers.dropna(subset=["hash", "number"])
        .repartitionByRange(*sort_order)
        .distinct()
    )
    indexed_headers = deduped_headers.sortWithinPartitions(*sort_order).withColumn(
        "_node", monotonically_increasing_id()
    )
    blocks = materialize(_build_chain_segments(indexed_headers))

    junctions = materialize(blocks.filter("_joint = _node"))
    children = junctions.select(
        "_node",
        "_above",
        "_tip",
        "number",
        "parent_hash",
        (col("number") - 1).alias("previous"),
    )
    parents = junctions.select("hash", "number", "_node").toDF(
        "parent_hash", "previous", "parent"
    )
    forest = lookup_join(children, parents, ["parent_hash", "previous"], "left").select(
        "_node", coalesce("_above", "parent"), "number", "_tip"
    )
    global_tips = materialize(
        subtree_minima(forest.toDF("node", "parent", "depth", "value")).toDF(
            "_joint", "_far_tip"
        )
    )
    drop_materialized(junctions)

    blocks_with_tips = lookup_join(blocks, global_tips, "_joint", "left").withColumn(
        "_tip", least("_tip", "_far_tip")
    )
    height_stats = blocks_with_tips.groupBy("number").agg(
        F.min("_tip.node").alias("_best"), count("*").alias("rivals")
    )
    forked_heights = materialize(height_stats.filter("rivals > 1").drop("rivals"))
    return lookup_join(
        blocks_with_tips, forked_heights, "number", "left", like=blocks
    ).select(
        *headers.columns,
        col("_tip.hash").alias("tip_hash"),
        (col("_tip.number") - col("number")).alias("confirmations"),
        (col("_tip.node") == coalesce("_best", "_tip.node")).alias("is_main"),
    )


def _build_chain_segments(blocks: DataFrame) -> DataFrame:
    """Compress the chains within each Arrow batch of sorted blocks, so that only junction nodes need to be joined.

    A junction is a block that may have a parent or child in another batch, or where the paths to two junctions
    diverge. Adds ``_tip`` (the block's tip within the batch), ``_joint`` (the first junction among the block and its
    descendants) and ``_above`` (its nearest ancestor junction).
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nodes, heights = batch["_node"], batch["number"].to_numpy()
            parent_indices = (
                pc.index_in(batch["parent_hash"], value_set=batch["hash"])
                .fill_null(-1)
                .to_numpy()
            )
            is_boundary = (heights >= heights[0].item() - 1) | (
                heights <= heights[-1].item() + 1
            )
            tip_indices, *junction_indices = local_graphs.compress_forest(
                np.where(heights[parent_indices] == heights - 1, parent_indices, -1),
                is_boundary,
            )
            tip_structs = pa.StructArray.from_arrays(
                [nodes, batch["hash"], batch["number"]], ["node", "hash", "number"]
            )
            new_cols = [
                tip_structs.take(tip_indices),
                *(
                    nodes.take(pa.array(indices, mask=indices < 0))
                    for indices in junction_indices
                ),
            ]
            yield pa.record_batch([*batch.columns, *new_cols], schema.names)

    null_node = lit(None).cast("long")
    tip = struct(null_node.alias("node"), "hash", "number")
    schema = blocks.withColumns(
        {"_tip": tip, "_joint": null_node, "_above": null_node}
    ).schema
    return blocks.mapInArrow(compress_batches, schema)
