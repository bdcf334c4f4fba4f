"""Sessionize transactions by sender."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    when,
)

from chaintally.analyses.transactions import TIME
from chaintally.functions.amounts import sum_or_zero
from chaintally.functions.calendar import SECONDS_PER_DAY
from chaintally.functions.text import is_address
from chaintally.storage.scratch import drop_materialized, materialize_with_metric
from chaintally.storage.tables import KeyedTable
from chaintally.streaming.live_table import LiveTable
from chaintally.streaming.repeats import deduplicate_stream

_TOTAL_COLUMNS = ("txn_count", "total_value", "total_gas")


class SenderSessions(LiveTable):
    """Track all sender sessions, including open ones. A session ends after more than ``gap`` seconds of inactivity.

    Spark's ``session_window`` would either drop late rows or rewrite all sessions in every batch, and it sends all of
    a sender's rows to one task. Instead, each batch is pre-aggregated into time buckets and merged with nearby stored
    sessions, and only the changed sessions are written. When a late row merges a session into an earlier one, the
    old session stays in the table as a tombstone with a count of 0.

    Sessions are partitioned into periods of ``period`` seconds and split at period boundaries, so a batch reads only
    the partitions it has rows in, however late they arrive. :meth:`read` merges the split sessions back together.
    """

    sources = {"ledger_txns": ("hash", "from_address", "value", "gas", TIME)}
    mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap: int = 1800,
        period: int = 42 * SECONDS_PER_DAY,
    ):
        super().__init__(spark, location)
        self._gap = gap
        self._period = period

    def _open(self, location: str) -> KeyedTable:
        schema = (
            "from_address string, first_timestamp bigint, last_timestamp bigint, "
            "txn_count bigint, total_value decimal(38,0), total_gas bigint, period bigint"
        )
        return KeyedTable(
            self.spark,
            location,
            schema,
            ["from_address", "first_timestamp"],
            partition_by=["period"],
        )

    def read(self) -> DataFrame:
        stored_sessions = self.table.read().filter("txn_count > 0").drop("period")
        is_near_boundary = (col("first_timestamp") % self._period < self._gap) | (
            col("last_timestamp") % self._period >= self._period - self._gap
        )
        merged_sessions = (
            self._in_sessions(stored_sessions.filter(is_near_boundary), "from_address")
            .groupBy("from_address", "session")
            .agg(F.max("last_timestamp"), *map(F.sum, _TOTAL_COLUMNS))
        )
        return stored_sessions.filter(~is_near_boundary).union(merged_sessions)

    def _transform(self, txns: DataFrame) -> DataFrame:
        valid_txns = txns.filter(col(TIME).isNotNull() & is_address("from_address"))
        return deduplicate_stream(valid_txns, "hash")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets, periods = materialize_with_metric(
            self._slots(batch_df), collect_set("period")
        )
        if periods:
            stored_sessions = self._stored_near(buckets, periods).withColumn(
                "is_new", lit(False)
            )
            changes = self._changes(
                stored_sessions.unionByName(buckets.withColumn("is_new", lit(True)))
            )
            self.table.append(changes.hint("rebalance", "period"), batch_id)
        drop_materialized(buckets)

    def _slots(self, txns: DataFrame) -> DataFrame:
        """Aggregate by sender, period and ``gap``-second time bucket. Rows in one bucket always share a session."""
        period = floor(col(TIME) / self._period)
        bucket = floor(col(TIME) / self._gap)
        buckets = txns.groupBy(
            "from_address", period.alias("period"), bucket.alias("slot")
        ).agg(
            F.min(TIME).alias("first_timestamp"),
            F.max(TIME).alias("last_timestamp"),
            count("*").alias("txn_count"),
            sum_or_zero("value").alias("total_value"),
            sum_or_zero("gas").alias("total_gas"),
        )
        return buckets.drop("slot")

    def _stored_near(self, buckets: DataFrame, periods: list[int]) -> DataFrame:
        """Return the stored sessions that could merge with the new buckets."""
        time_ranges = buckets.groupBy(
            col("from_address").alias("sender"), col("period").alias("touched")
        ).agg(
            (F.min("first_timestamp") - self._gap).alias("since"),
            (F.max("last_timestamp") + self._gap).alias("until"),
        )
        join_condition = expr(
            "from_address = sender AND period = touched AND last_timestamp >= since AND first_timestamp <= until"
        )
        period_filter = col("period").isin(periods)
        candidates = self.table.read(
            lambda df: df.filter(period_filter).join(
                time_ranges, join_condition, "left_semi"
            )
        )
        return candidates.filter("txn_count > 0")

    def _in_sessions(self, intervals: DataFrame, *partition_cols: str) -> DataFrame:
        """Label each activity interval with the start timestamp of its session, in a ``session`` column."""
        start_ts = col("first_timestamp")
        # Even for high-volume senders, this window holds at most two rows per time bucket.
        window = Window.partitionBy(*partition_cols).orderBy(start_ts)
        prev_end_ts = F.max("last_timestamp").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = when(
            prev_end_ts.isNull() | (start_ts - prev_end_ts > self._gap), start_ts
        )
        return intervals.withColumn("opens", session_start).withColumn(
            "session", F.max("opens").over(window)
        )

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Merge buckets with stored sessions, and return new sessions, updated sessions and tombstones."""
        start_ts = col("first_timestamp")
        sessionized_df = self._in_sessions(intervals, "from_address", "period")

        # Each interval counts toward its session. A superseded stored session also emits a tombstone for its old key.
        is_superseded = ~col("is_new") & (start_ts != col("session"))
        keys = when(is_superseded, array("session", start_ts)).otherwise(
            array("session")
        )
        is_session_key = col("key") == col("session")
        return (
            sessionized_df.withColumn("key", explode(keys))
            .groupBy("from_address", "period", "key")
            .agg(
                F.max("last_timestamp").alias("last_timestamp"),
                *(
                    sum_or_zero(when(is_session_key, col(name))).alias(name)
                    for name in _TOTAL_COLUMNS
                ),
                bool_or(col("is_new") | is_superseded).alias("changed"),
            )
            .filter("changed")
            .withColumnRenamed("key", "first_timestamp")
        )
