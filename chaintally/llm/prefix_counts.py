"""Exact next-byte counts for each prefix of a collection of strings too large for a single task.

Sorting co-locates strings with a common prefix, so a block of sorted strings can count most of its prefixes locally.
The exceptions are the prefixes of its first and last strings. Only those are aggregated across blocks, so even a
skewed prefix shared by a third of all strings adds just a few rows to each of its blocks.

Each row has a binary ``string``, the number of its bytes that are ``given`` as context only, and a ``count``. A *step*
is such a row for one prefix and the byte that follows it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    xxhash64,
)

from chaintally.llm.arrays import unpack_binary_array, run_start_mask
from chaintally.llm.context_mixing import LONGEST_PREFIX, PackedStrings
from chaintally.llm.texts import iter_chunk_slices
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import materialize

BLOCK_BYTES = 1 << 16


def assign_blocks(strings: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each string to a ``block`` of about ``block_bytes``, and add the steps needed from other blocks.

    The added rows are flagged as ``elsewhere``. For every prefix of its own strings, a block's rows then sum to the
    global counts.
    """
    sort_keys = [substring("string", 1, LONGEST_PREFIX), xxhash64("string")]
    sorted_strings = strings.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with_row_ids = sorted_strings.select(
        "string", "given", "count", monotonically_increasing_id().alias("row")
    )
    schema = "string binary, given int, count long, block long, shared int"
    blocks = materialize(
        with_row_ids.mapInArrow(
            partial(_split_into_blocks, block_bytes=block_bytes), schema
        )
    )

    local_counts = materialize(
        _sum_prefix_counts(_explode_prefixes(blocks, col("shared")), "block")
    )
    global_counts = lookup_join(
        local_counts.select("block", "prefix").distinct(),
        materialize(_sum_prefix_counts(local_counts)),
        "prefix",
    )
    external_counts = _sum_prefix_counts(
        global_counts.unionByName(local_counts.withColumn("count", -col("count"))),
        "block",
    ).filter("count > 0")
    local_rows = blocks.drop("shared").withColumn("elsewhere", lit(False))
    return local_rows.unionByName(
        materialize(external_counts.drop("prefix")).withColumn("elsewhere", lit(True))
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per block. The input rows must be sorted by ``block``."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["block"].to_numpy())), len(batch)]
        )
    )
    return (
        pa.Table.from_batches(list(block_runs))
        for _, block_runs in groupby(runs, lambda run: run["block"][0].as_py())
    )


def count_prefixes(table: pa.Table) -> pa.Table:
    return PackedStrings.of(table).tallies(table["count"].to_numpy())


def count_selected_prefixes(blocks: DataFrame, predicate: Column) -> DataFrame:
    """Return global counts for the prefixes of strings matching ``predicate``, given :func:`assign_blocks` output."""

    def count_block(block: pa.Table) -> pa.Table:
        counts = count_prefixes(block)
        selected = count_prefixes(block.filter(block["chosen"]))
        matching_counts = counts.filter(
            pc.is_in(counts["prefix"], value_set=selected["prefix"])
        )
        totals = matching_counts.group_by(
            ["prefix", "value"], use_threads=False
        ).aggregate([("count", "sum")])
        return totals.rename_columns({"count_sum": "count"})

    grouped = blocks.withColumn("chosen", predicate & ~col("elsewhere")).groupBy(
        "block"
    )
    # Blocks that share a prefix report the same totals for it, so deduplicate them.
    return (
        grouped.applyInArrow(count_block, "prefix long, value int, count long")
        .filter("count > 0")
        .distinct()
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks, each identified by the id of its first row.

    ``shared`` is the length in bytes of a string's longest common prefix with the block's first or last string. The
    comparison reads past the end of a short string, but that can only add extra steps, which cancel out.
    """
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["string"], block_bytes):
            block = batch[row_slice]
            offsets, data = unpack_binary_array(block["string"])
            prefixes = data.take(
                offsets[:-1, None] + np.arange(LONGEST_PREFIX), mode="clip"
            )
            shared_lengths = (
                np.logical_and.accumulate(prefixes == prefixes[[0, -1], None], axis=2)
                .sum(axis=2)
                .max(axis=0)
            )
            with_block_id = block.drop_columns("row").append_column(
                "block", pa.repeat(block["row"][0], len(block))
            )
            yield with_block_id.append_column(
                "shared", pa.array(shared_lengths, pa.int32())
            )


def _explode_prefixes(strings: DataFrame, max_length: Column) -> DataFrame:
    """Explode each string into its steps, each with a ``prefix`` of at most ``max_length`` bytes."""
    last_index = least(length("string") - 1, max_length)
    steps = strings.filter(col("given") <= last_index).withColumn(
        "given", explode(sequence("given", last_index))
    )
    prefix, string = (
        substring("string", 1, col("given") + extra_bytes) for extra_bytes in (0, 1)
    )
    return steps.withColumns({"prefix": prefix, "string": string})


def _sum_prefix_counts(steps: DataFrame, *group_cols: str) -> DataFrame:
    return steps.groupBy(*group_cols, "prefix", "string", "given").agg(
        F.sum("count").alias("count")
    )
