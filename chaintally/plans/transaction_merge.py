"""Upsert incoming transaction exports into a stored table with one row per transaction."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from chaintally.analyses.transactions import GAS_COLUMNS
from chaintally.functions.columns import all_not_null
from chaintally.sources.exports import inspect_lines
from chaintally.sources.layouts import TRANSACTIONS
from chaintally.storage.tables import KeyedTable, keep_max_by, drop_auxiliary_data

COLUMNS = ("hash", "from_address", "to_address", *GAS_COLUMNS)
SCHEMA = (
    "hash string, from_address string, to_address string, "
    "value decimal(38,0), gas bigint, gas_price decimal(38,0), block_timestamp bigint"
)

# Ordering column for deduplication: among lines with the same hash, the one with the highest value is kept.
PRECEDENCE = "_precedence"


class TransactionTable(KeyedTable):
    """Transactions keyed by hash. Each row stores its source line's precedence, so older lines can't overwrite it."""

    def __init__(self, spark: SparkSession, location: str, schema: str = SCHEMA):
        table_schema = f"{schema}, {PRECEDENCE} struct<received_at: timestamp, file: string, place: bigint>"
        super().__init__(
            spark, location, table_schema, key=["hash"], merge=keep_max_by(PRECEDENCE)
        )

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        return drop_auxiliary_data(super().read(filter_fn))

    def read_with_precedence(self) -> DataFrame:
        return super().read()


def open_transaction_table(spark: SparkSession, location: str) -> TransactionTable:
    """Open the transaction table, which has one row per hash."""
    return TransactionTable(spark, location)


def with_precedence(lines: DataFrame) -> DataFrame:
    """Add the precedence column: ``received_at``, then ``line_id``, or file name and position if ``line_id`` is null.

    Files are always read in full, so positions generated in different runs never break a tie between different lines.
    """
    file_name = when(col("line_id").isNull(), col("file_name")).alias("file")
    position = coalesce("line_id", monotonically_increasing_id()).alias("place")
    return lines.withColumn(PRECEDENCE, struct("received_at", file_name, position))


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the :data:`COLUMNS`, ``line_id`` and precedence of the latest parsed line for each hash."""
    latest = F.max(struct(PRECEDENCE, "line_id", *COLUMNS[1:])).alias("latest")
    return lines.groupBy("hash").agg(latest).select("hash", "latest.*")


def upsert_transactions(
    txn_lines: DataFrame, location: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert the valid lines, and return every stored transaction with its ``action``: inserted, replaced or kept.

    If the table doesn't exist yet, it is seeded from ``initial``, whose rows have the lowest precedence. Older lines
    never overwrite newer rows, so batches can be replayed in any order. Only the incoming batch is written, and it is
    committed atomically, so an interrupted merge can be completed by rerunning it.
    """
    table = open_transaction_table(txn_lines.sparkSession, location)
    if initial is not None:
        table.replace(
            initial.select(*COLUMNS).distinct().withColumn(PRECEDENCE, lit(None)),
            version=0,
        )
    existing = table.read_with_precedence()

    parsed = inspect_lines(with_precedence(txn_lines), TRANSACTIONS, *COLUMNS)
    table.upsert(
        get_latest_lines(
            parsed.filter((col("hash") != "") & all_not_null(*GAS_COLUMNS))
        )
    )

    payload = struct(PRECEDENCE, *COLUMNS[1:])
    joined = existing.select("hash", payload.alias("old")).join(
        table.last_write().select("hash", payload.alias("new")), "hash", "full"
    )
    old, new = col("old"), col("new")
    keep_existing = new.isNull() | (old[PRECEDENCE] > new[PRECEDENCE])
    action = (
        when(keep_existing, "kept").when(old.isNull(), "inserted").otherwise("replaced")
    )
    merged = joined.withColumn("row", when(keep_existing, old).otherwise(new))
    return drop_auxiliary_data(merged.select("hash", "row.*", action.alias("action")))
