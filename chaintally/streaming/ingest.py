"""Ingest a stream of export lines into a validated, deduplicated transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chaintally.analyses.transactions import VALUE_TIME_COLUMNS
from chaintally.functions.columns import all_not_null
from chaintally.plans.transaction_merge import (
    COLUMNS,
    SCHEMA,
    TransactionTable,
    get_latest_lines,
    with_precedence,
)
from chaintally.sources.exports import HEADER, LINE_SCHEMA, MALFORMED, inspect_lines
from chaintally.sources.layouts import TRANSACTIONS
from chaintally.storage.tables import StoredTable
from chaintally.streaming.live_table import LiveTable


class TransactionIngest(LiveTable):
    """Keep one row per hash, from the most recently received valid line. Invalid lines go to ``quarantine``.

    The table resolves precedence between lines itself, so the stream is stateless and never reads the table.
    """

    sources = {"txn_lines": ("line_id", "file_name", "received_at", "line")}
    mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.quarantine = StoredTable(
            spark, f"{location}/quarantine", f"{LINE_SCHEMA}, reason string"
        )

    def _open(self, location: str) -> TransactionTable:
        return TransactionTable(self.spark, location, f"{SCHEMA}, line_id bigint")

    def read(self) -> DataFrame:
        return self.table.read().select("hash", "line_id", *COLUMNS[1:])

    def _transform(self, txn_lines: DataFrame) -> DataFrame:
        return txn_lines

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        reject_reason = (
            when(col("shape") == MALFORMED, MALFORMED)
            .when(col("hash") == "", "no_hash")
            .when(~all_not_null(*VALUE_TIME_COLUMNS), "bad_number")
        )
        lines = inspect_lines(with_precedence(batch_df), TRANSACTIONS, *COLUMNS).filter(
            col("shape") != HEADER
        )
        # Parsing twice is cheaper than caching. Write the main table last, as its version marks the batch as committed.
        self.quarantine.append(
            lines.withColumn("reason", reject_reason).dropna(subset="reason"), batch_id
        )
        self.table.append(
            get_latest_lines(lines.filter(reject_reason.isNull())), batch_id
        )
