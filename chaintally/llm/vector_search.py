"""Exact top-k maximum inner product search.

Queries are partitioned into blocks and the data into shards. Both are bounded in size and assigned independently of
vector values, so duplicate vectors don't cause skew. Each task indexes one block and one shard as cover trees and runs
a dual-tree search. Spark then selects each query's top k results across all shards.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from chaintally.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from chaintally.storage.scratch import materialize_with_metric

# Target number of vector components per block or shard.
TILE_COMPONENTS = 1 << 21


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), or null if the result isn't finite or overflows 63 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, tile_components: int = TILE_COMPONENTS
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id, rank, vec_id, score``, breaking ties by smallest id.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. A query never
    matches a row with its own id, and returns fewer than ``k`` results if there are too few rows. Duplicate data rows
    match separately, while queries are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. A row is dropped if its id, its vector or any component is null, or if its squared norm, and so
    potentially its scores, would overflow 63 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shape = struct(count("*"), coalesce(F.max(size("vector")), lit(0)))
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries, (query_count, query_dim) = materialize_with_metric(unique_queries, shape)
    data, (data_count, data_dim) = materialize_with_metric(
        _filter_valid_vectors(data), shape
    )
    dim = max(query_dim, data_dim, 1)
    num_blocks = max(1, ceil(query_count * max(dim, k) / tile_components))
    num_shards = max(1, ceil(data_count * dim / tile_components))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, dim, k)

    # Set the partition count explicitly, or Spark would coalesce these small but compute-heavy partitions.
    num_partitions = min(
        num_blocks * num_shards,
        int(data.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    query_tiles = _tiles(
        queries, "block", num_blocks, "shard", num_shards, num_partitions
    )
    data_tiles = _tiles(data, "shard", num_shards, "block", num_blocks, num_partitions)
    candidates = query_tiles.cogroup(data_tiles).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(col("vec_id").isNotNull() & (squared_norm < 0.999 * 2.0**63))


def _tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
    num_partitions: int,
):
    """Hash rows into buckets by position, replicate them across ``replica_col`` and group them by tile.

    ``df`` must be materialized so that row positions are stable across task retries.
    """
    bucketed = df.withColumn(
        bucket_col,
        pmod(xxhash64(monotonically_increasing_id()), lit(num_buckets)).cast("int"),
    )
    replicated = bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    return replicated.repartition(num_partitions, "block", "shard").groupBy(
        "block", "shard"
    )


def _search_tile(block: pa.Table, shard: pa.Table, dim: int, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")}
        )
    query_tree = _build_index(block, dim)
    top_k = DualTreeSearch(query_tree, _build_index(shard, dim), k)
    rows, cols = np.nonzero(top_k.scores != NO_SCORE)
    matches = {"vec_id": top_k.ids[rows, cols], "score": top_k.scores[rows, cols]}
    return pa.table({"query_id": query_tree.ids[rows], **matches})


def _build_index(table: pa.Table, dim: int) -> CoverTree:
    vectors = np.zeros((table.num_rows, dim), np.int64)
    has_value = (
        np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    vectors[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return CoverTree(vectors, table["vec_id"].to_numpy())
