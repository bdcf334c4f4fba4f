"""Streaming aggregates and rankings. Map-side partial aggregation keeps hot keys from skewing the shuffle."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)

from chaintally.analyses.transactions import (
    TIME,
    GAS_COLUMNS,
    VALUE_TIME_COLUMNS,
    count_address_occurrences,
    recipient,
    join_weighted_addresses,
    select_valid_txns,
)
from chaintally.functions.amounts import ratio
from chaintally.functions.columns import all_not_null
from chaintally.operators.periods import aggregate_by_month
from chaintally.operators.ranking import rank_top_k, top_k
from chaintally.sources.exports import parse_lines
from chaintally.sources.layouts import TRANSACTIONS
from chaintally.storage.scratch import materialize
from chaintally.storage.tables import KeyedTable, StoredTable
from chaintally.streaming.live_table import LiveTable
from chaintally.streaming.repeats import deduplicate_stream


class MonthlyAvgValue(LiveTable):
    """Average transaction value per month from streamed export lines. Late data updates its event-time month."""

    sources = {"txn_lines": ("line",)}
    mode = "complete"

    def _open(self, location: str) -> StoredTable:
        schema = "month string, line_count bigint, total_value decimal(38,0), avg_value double"
        return StoredTable(self.spark, location, schema)

    def _transform(self, txn_lines: DataFrame) -> DataFrame:
        txns = parse_lines(txn_lines, TRANSACTIONS, *VALUE_TIME_COLUMNS).filter(
            all_not_null(*VALUE_TIME_COLUMNS)
        )
        monthly_totals = aggregate_by_month(
            txns, count("*").alias("line_count"), F.sum("value").alias("total_value")
        )
        return monthly_totals.withColumn(
            "avg_value", ratio("total_value", "line_count")
        )


class GasPriceWindows(LiveTable):
    """Gas price statistics over 24-hour block-time windows sliding every 6 hours. Rows are not deduplicated."""

    sources = {"ledger_txns": ("gas", "gas_price", TIME)}
    mode = "update"

    def _open(self, location: str) -> KeyedTable:
        schema = (
            "window_start bigint, txn_count bigint, total_gas bigint, avg_gas_price double, "
            "min_gas_price decimal(38,0), max_gas_price decimal(38,0)"
        )
        return KeyedTable(self.spark, location, schema, key=["window_start"])

    def _transform(self, txns: DataFrame) -> DataFrame:
        window_stats = (
            txns.filter(all_not_null(*txns.columns))
            .groupBy(window(timestamp_seconds(TIME), "24 hours", "6 hours"))
            .agg(
                count("*").alias("txn_count"),
                F.sum("gas").alias("total_gas"),
                ratio(F.sum("gas_price"), count("*")).alias("avg_gas_price"),
                F.min("gas_price").alias("min_gas_price"),
                F.max("gas_price").alias("max_gas_price"),
            )
        )
        return window_stats.withColumn("window_start", unix_seconds("window.start"))


class MinerTotals(LiveTable):
    """Block count and total block size per miner. Redelivered blocks are deduplicated by block number."""

    sources = {"ledger_blocks": ("number", "miner", "size", "timestamp")}
    mode = "update"

    def _open(self, location: str) -> KeyedTable:
        schema = (
            "miner string, block_count bigint, total_size bigint, last_timestamp bigint"
        )
        return KeyedTable(self.spark, location, schema, key=["miner"])

    def _transform(self, blocks: DataFrame) -> DataFrame:
        unique_blocks = deduplicate_stream(
            blocks.filter(all_not_null("miner", "size")), "number"
        )
        return unique_blocks.groupBy("miner").agg(
            count("*").alias("block_count"),
            F.sum("size").alias("total_size"),
            F.max("timestamp").alias("last_timestamp"),
        )


class TopContracts(LiveTable):
    """Top-k contracts by cumulative value received, using the same counting rules as the gas job."""

    sources = {"ledger_txns": ("to_address", *GAS_COLUMNS)}
    mode = "update"

    def __init__(self, contracts: DataFrame, location: str, k: int = 10):
        super().__init__(contracts.sparkSession, location)
        self._contracts = contracts
        self._k = k

    @cached_property
    def _copies(self) -> DataFrame:
        """Occurrence counts per contract address, materialized once on the first micro-batch."""
        return materialize(count_address_occurrences(self._contracts))

    def _open(self, location: str) -> StoredTable:
        schema = "position int, address string, total_value decimal(38,0), pair_count bigint, avg_gas double"
        return StoredTable(self.spark, location, schema)

    def _transform(self, txns: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("value", "gas", "txn_count")]
        return (
            select_valid_txns(txns, GAS_COLUMNS).groupBy("to_address").agg(*sum_exprs)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into the top k. Totals only grow, so only the stored top k and updated recipients qualify."""
        updates = join_weighted_addresses(batch_df, self._copies).select(
            recipient(),
            col("value").alias("total_value"),
            col("txn_count").alias("pair_count"),
            ratio("gas", "txn_count").alias("avg_gas"),
        )
        candidates = top_k(updates, "total_value", "address", self._k).unionByName(
            self.read().drop("position")
        )
        latest_expr = F.max(struct("pair_count", "total_value", "avg_gas")).alias(
            "newest"
        )
        latest_totals = (
            candidates.groupBy("address").agg(latest_expr).select("address", "newest.*")
        )
        self.table.replace(
            rank_top_k(latest_totals, "total_value", "address", self._k), batch_id
        )
