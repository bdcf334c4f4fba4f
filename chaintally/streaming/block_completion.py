"""Publish each block once all of its expected transactions have arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chaintally.functions.amounts import sum_or_zero
from chaintally.storage.tables import KeyedTable
from chaintally.streaming.live_table import LiveTable
from chaintally.streaming.repeats import deduplicate_stream


class BlockCompletion(LiveTable):
    """Track blocks that have received exactly ``transaction_count`` transactions. Any extra retracts the block.

    The two streams are unioned and aggregated per block, so either side may arrive first. A stream-stream join would
    keep every transaction in state, whereas this keeps only the hashes seen and one row per block.
    """

    sources = {
        "ledger_blocks": ("number", "miner", "transaction_count"),
        "ledger_txns": ("hash", "block_number", "value", "gas"),
    }
    mode = "update"

    def _open(self, location: str) -> KeyedTable:
        schema = (
            "block_number bigint, miner string, transaction_count bigint, total_value decimal(38,0), "
            "total_gas bigint, arrived bigint"
        )
        return KeyedTable(self.spark, location, schema, key=["block_number"])

    def read(self) -> DataFrame:
        return self.table.read().filter("arrived = transaction_count").drop("arrived")

    def _transform(self, blocks: DataFrame, txns: DataFrame) -> DataFrame:
        block_headers = blocks.withColumnRenamed("number", "block_number")
        block_txns = txns.filter(col("block_number").isNotNull())
        block_totals = (
            deduplicate_stream(
                block_headers.unionByName(block_txns, allowMissingColumns=True),
                "block_number",
                "hash",
            )
            .groupBy("block_number")
            .agg(
                F.max("miner").alias("miner"),
                F.max("transaction_count").alias("transaction_count"),
                sum_or_zero("value").alias("total_value"),
                sum_or_zero("gas").alias("total_gas"),
                count("hash").alias("arrived"),
            )
        )
        return block_totals.filter("arrived >= transaction_count")
