"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. Here the rows are range-partitioned evenly by sort order, so
a large group spans many tasks. Each partition is scanned independently, then combined with a carry-in: the group's
aggregate over the preceding partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from chaintally.functions.columns import as_column
from chaintally.storage.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the window frame from the start of a group to the row offset ``end``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    end: int = Window.currentRow


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda carry, local: coalesce(carry + local, carry, local),
    )


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> RunningAggregate:
    """Return the sum over the whole group."""
    return RunningAggregate(
        as_column(value), F.sum, coalesce, Window.unboundedFollowing
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Return the maximum non-null value of the preceding rows."""
    return RunningAggregate(as_column(value), F.max, greatest, -1)


def preceding_min(value: Column | str) -> RunningAggregate:
    """Return the minimum non-null value of the preceding rows."""
    return RunningAggregate(as_column(value), F.min, least, -1)


def with_running_aggregates(
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, computed within each group of ``by`` in the given order. Null keys form their own group.

    ``order`` should be unique within a group, since tied rows are never split across partitions.
    """
    # Range bounds are sampled, so materialize the partitions to keep them consistent across both downstream plans.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )

    local_window = Window.partitionBy("_slice", *by).orderBy(*order)
    result_cols = []
    for name, spec in aggregates.items():
        local = spec.aggregate(spec.value).over(
            local_window.rowsBetween(Window.unboundedPreceding, spec.end)
        )
        result_cols.append(spec.combine(col(f"_carried.{name}"), local).alias(name))
    carry_in = broadcast(_carried(partitioned, by, aggregates))
    # Use one task per range partition. Hash partitioning would give some tasks several and others none.
    repartitioned = partitioned.repartitionById(
        len(partitioned.inputFiles()) + 1, "_slice"
    )
    joined = repartitioned.withColumn("_piece", struct("_slice", *by)).join(
        carry_in, "_piece", "left"
    )
    return joined.select(*df.columns, *result_cols)


def _carried(
    df: DataFrame, by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the carry-in aggregates for each partition of a group that spans several.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    if by:
        group = struct(*by)
        bounds = df.groupBy("_slice").agg(
            F.min(group).alias("_first"), F.max(group).alias("_last")
        )
        df = df.join(broadcast(bounds), "_slice").filter(
            (group == col("_first")) | (group == col("_last"))
        )
    partials = df.groupBy("_slice", *by).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_cols = [
        spec.aggregate(col(name))
        .over(unbounded if spec.end == Window.unboundedFollowing else preceding)
        .alias(name)
        for name, spec in aggregates.items()
    ]
    return (
        partials.select(
            struct("_slice", *by).alias("_piece"),
            struct(*carry_cols).alias("_carried"),
            count("*").over(unbounded).alias("_pieces"),
        )
        .filter("_pieces > 1")
        .drop("_pieces")
    )
