"""Entry points that backfill each stream from a ledger directory into scratch storage and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.sources.ledger import Ledger
from chaintally.storage.scratch import scratch_folder
from chaintally.streaming.alerts import ScamAlerts
from chaintally.streaming.block_completion import BlockCompletion
from chaintally.streaming.ingest import TransactionIngest
from chaintally.streaming.sessions import SenderSessions
from chaintally.streaming.totals import (
    GasPriceWindows,
    MinerTotals,
    MonthlyAvgValue,
    TopContracts,
)


def stream_transaction_ingest(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return validated transactions, using the latest line for each hash."""
    return TransactionIngest(spark, scratch_folder(spark, "stream")).backfill(
        Ledger(spark, ledger_dir)
    )


def stream_monthly_avg_value(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the average transaction value per month."""
    return MonthlyAvgValue(spark, scratch_folder(spark, "stream")).backfill(
        Ledger(spark, ledger_dir)
    )


def stream_top_contracts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the top ten contracts by value received."""
    ledger = Ledger(spark, ledger_dir)
    return TopContracts(ledger.contracts, scratch_folder(spark, "stream")).backfill(
        ledger
    )


def stream_miner_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the block count and total block size per miner."""
    return MinerTotals(spark, scratch_folder(spark, "stream")).backfill(
        Ledger(spark, ledger_dir)
    )


def stream_scam_alerts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return one alert per payment to a listed scam address."""
    ledger = Ledger(spark, ledger_dir)
    return ScamAlerts(ledger.scams, scratch_folder(spark, "stream")).backfill(ledger)


def stream_gas_price_windows(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return gas prices aggregated over sliding 24-hour windows."""
    return GasPriceWindows(spark, scratch_folder(spark, "stream")).backfill(
        Ledger(spark, ledger_dir)
    )


def stream_block_completion(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the blocks whose transactions have all arrived."""
    return BlockCompletion(spark, scratch_folder(spark, "stream")).backfill(
        Ledger(spark, ledger_dir)
    )


def stream_sender_sessions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return each sender's activity sessions."""
    return SenderSessions(spark, scratch_folder(spark, "stream")).backfill(
        Ledger(spark, ledger_dir)
    )
