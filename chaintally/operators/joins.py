"""Skew-resistant joins that distribute the rows of a hot key across multiple tasks.

Spark's built-in skew handling doesn't apply when one side is an aggregate, when the join feeds an aggregate on the
same key, or in a stateful stream. Those are the usual cases here, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from chaintally.storage.scratch import materialize

# Keys are hashed into this many buckets per task. Buckets are salted so each salt gets at most half a task's rows.
BUCKETS_PER_TASK = 16
SALTS_PER_TASK = 2

# Minimum in-memory size of a broadcast row, regardless of file compression.
MIN_ROW_BYTES = 16
# Skip the row count job when the estimated size is this many times smaller than the broadcast threshold.
NEGLIGIBLE_THRESHOLD = 100

_SALT_COLUMN = "_share"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark derives a size from the files behind it. Where it can't tell, as after a join, it assumes the worst and the
    answer is no. Since compression can hide a large table in small files, the rows are then counted too.
    """
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= limit and (
        size_bytes * NEGLIGIBLE_THRESHOLD <= limit
        or df.count() * MIN_ROW_BYTES <= limit
    )


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table is broadcast if it is small enough.
    Otherwise hot keys are salted, and their lookup rows are replicated for each salt.
    Detecting hot keys requires a scan of ``facts``, or of ``like``, a cheaper DataFrame with a similar key
    distribution. ``weight`` optionally names a column with the number of fact rows each scanned row represents.
    """
    keys = _as_list(on)
    if fits_broadcast(lookup_df):
        return facts.join(broadcast(lookup_df), keys, how)
    plan = _SaltingPlan.of(facts if like is None else like, keys, weight=weight)
    return (
        plan.deal(facts)
        .join(plan.copy(lookup_df), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def join_edge_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner join ``src`` and ``dst`` to ``nodes`` on ``node``, adding node attributes as ``src_*`` and ``dst_*``."""
    attrs = [name for name in nodes.columns if name != "node"]
    joined = edges
    for end in ("src", "dst"):
        lookup_df = nodes.select(
            col("node").alias(end),
            *(col(name).alias(f"{end}_{name}") for name in attrs),
        )
        joined = lookup_join(joined, lookup_df, end, like=edges)
    return joined


def fan_out(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Perform a skew-resistant many-to-many inner join.

    For hot keys, the larger side is salted and the smaller side is replicated. Spark sizes tasks by their input and
    would produce a large output in only a few tasks, so this always uses all shuffle partitions.
    """
    keys = _as_list(on)
    num_tasks = _get_shuffle_partitions(left)
    if fits_broadcast(right):
        return left.repartition(num_tasks, *_get_deterministic_columns(left)).join(
            broadcast(right), keys
        )
    plan = _SaltingPlan.of(left, keys, other_side=right)
    left = plan.deal_or_copy(left, ~col("_outnumbered"))
    right = plan.deal_or_copy(right, col("_outnumbered"))
    return (
        left.repartition(num_tasks, *keys, _SALT_COLUMN)
        .join(right.hint("merge"), [*keys, _SALT_COLUMN])
        .drop(_SALT_COLUMN)
    )


def prefilter(facts: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Drop unmatched fact rows with a broadcast semi join, or do nothing if the keys are too large to broadcast.

    Use this before aggregating by the join key, then join the small, unskewed result to the lookup table.
    """
    keys_df = lookup_df.select(on)
    return (
        facts.join(broadcast(keys_df), on, "left_semi")
        if fits_broadcast(keys_df)
        else facts
    )


class RepeatedLookupJoin(AbstractContextManager):
    """A :func:`lookup_join` for materialized facts that are joined to a new lookup table in each iteration.

    When the lookup tables are too large to broadcast, the facts are shuffled and sorted once, then persisted for reuse.
    """

    def __init__(self, facts: DataFrame, on: str):
        self._facts = facts
        self._key = [on]
        self._split: _SaltingPlan | None = None
        self._dealt: DataFrame | None = None

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        if fits_broadcast(lookup_df):
            return self._facts.join(broadcast(lookup_df), self._key, how)
        keys = [*self._key, _SALT_COLUMN]
        if self._split is None:
            plan = _SaltingPlan.of(self._facts, self._key)
            self._split = replace(plan, busy=materialize(plan.busy))
            self._dealt = (
                self._split.deal(self._facts)
                .repartition(*keys)
                .sortWithinPartitions(*keys)
                .persist()
            )
        return self._dealt.join(self._split.copy(lookup_df), keys, how).drop(
            _SALT_COLUMN
        )

    def __exit__(self, *exc_info) -> None:
        if self._dealt is not None:
            self._dealt.unpersist()


@dataclass(frozen=True)
class _SaltingPlan:
    """Salting plan for a join. ``busy`` holds the number of salts for each hot bucket of keys.

    There are fewer hot buckets than salts, so ``busy`` can be broadcast regardless of data size. Replicating a
    lookup table across all salts grows it by at most 25%.
    """

    bucket: Column
    busy: DataFrame

    @classmethod
    def of(
        cls,
        facts: DataFrame,
        keys: list[str],
        other_side: DataFrame | None = None,
        weight: str | None = None,
    ) -> _SaltingPlan:
        num_tasks = _get_shuffle_partitions(facts)
        # Equal keys of different types hash differently, so cast both sides to the fact table's key types.
        typed_keys = (col(name).try_cast(facts.schema[name].dataType) for name in keys)
        bucket = pmod(xxhash64(*typed_keys), lit(num_tasks * BUCKETS_PER_TASK))
        bucketed = facts.select(
            bucket.alias("_bucket"), (col(weight) if weight else lit(1)).alias("side")
        )
        if other_side is not None:
            bucketed = bucketed.union(other_side.select(bucket, lit(-1)))
        bucket_sizes = bucketed.groupBy("_bucket").agg(
            F.sum(F.abs("side")).alias("size"),
            (F.sum("side") < 0).alias("_outnumbered"),
        )
        fraction = col("size") / F.sum("size").over(Window.partitionBy())
        num_salts = (
            ceil(fraction * num_tasks * SALTS_PER_TASK).cast("int").alias("_shares")
        )
        return cls(
            bucket,
            bucket_sizes.select("_bucket", "_outnumbered", num_salts).filter(
                "_shares > 1"
            ),
        )

    def deal(self, facts: DataFrame) -> DataFrame:
        """Assign one salt to each fact row."""
        return self._with_share(facts, _row_salt(facts))

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row for every salt of its key."""
        return self._with_share(lookup_df, explode(_all_salts()))

    def deal_or_copy(self, df: DataFrame, should_salt: Column) -> DataFrame:
        return self._with_share(
            df, explode(when(should_salt, array(_row_salt(df))).otherwise(_all_salts()))
        )

    def _with_share(self, df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_bucket", self.bucket).join(
            broadcast(self.busy), "_bucket", "left"
        )
        return bucketed.fillna(1, "_shares").select(
            *df.columns, salt.alias(_SALT_COLUMN)
        )


def _row_salt(df: DataFrame) -> Column:
    """Derive a salt from the row's values and partition ID, so that duplicate rows are also distributed."""
    return pmod(
        F.hash(*_get_deterministic_columns(df), spark_partition_id()), col("_shares")
    )


def _all_salts() -> Column:
    return sequence(lit(0), col("_shares") - 1)


def _get_deterministic_columns(df: DataFrame) -> list[str]:
    """Return the non-floating-point columns, which are stable across task retries and so safe to partition by."""
    return [
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
