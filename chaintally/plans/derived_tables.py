"""Jobs that write a table derived from the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from chaintally.analyses.forks import resolve_forks
from chaintally.analyses.overhead import monthly_column_overhead
from chaintally.analyses.scam_status import status_history
from chaintally.sources.layouts import HEX_COLUMNS
from chaintally.storage.tables import store


def export_slim_blocks(blocks: DataFrame, output: str) -> DataFrame:
    """Write deduplicated blocks without their five hex columns, and return the space saved per month and column.

    Loaded rows with the same block number may differ, so if ``line_id`` is present, the latest row per number is kept
    and rows with a null number are dropped.
    """
    if "line_id" in blocks.columns:
        row_number = F.row_number().over(
            Window.partitionBy("number").orderBy(desc("line_id"))
        )
        latest = (
            blocks.filter("number IS NOT NULL")
            .withColumn("place", row_number)
            .filter("place = 1")
        )
        blocks = latest.drop("place", "line_id")
    store(blocks.drop(*HEX_COLUMNS).distinct(), output)
    return monthly_column_overhead(blocks)


def export_main_chain(headers: DataFrame, output: str) -> DataFrame:
    """Write the main chain (one block per number) for the block analyses, and return every block's fork status."""
    resolved = resolve_forks(headers)
    store(resolved.filter("is_main").select(*headers.columns), output)
    return resolved.select(
        "hash", "number", "miner", "tip_hash", "confirmations", "is_main"
    )


def export_status_history(feeds: DataFrame, output: str) -> DataFrame:
    """Write and return the status history of every scam."""
    return store(status_history(feeds), output)
