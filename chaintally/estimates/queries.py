"""Entry points that run each approximate query on the ledger tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.estimates import (
    distinct_counts,
    heavy_recipients,
    price_quantiles,
    sampling,
)
from chaintally.sources.ledger import Ledger
from chaintally.storage.scratch import scratch_folder
from chaintally.storage.tables import store


def approx_monthly_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct sending and receiving addresses per month."""
    return distinct_counts.monthly_active_addresses(Ledger(spark, folder).txns)


def approx_contract_callers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store monthly caller sketches for each contract and merge them into yearly and all-time estimates."""
    ledger = Ledger(spark, folder)
    sketches = distinct_counts.build_caller_sketches(ledger.txns, ledger.contracts)
    return distinct_counts.estimate_callers_per_period(
        store(sketches, output or scratch_folder(spark, "output"))
    )


def approx_gas_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly gas price quantiles for contract calls."""
    ledger = Ledger(spark, folder)
    return price_quantiles.monthly_price_quantiles(ledger.txns, ledger.contracts)


def approx_heavy_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Find the addresses that receive at least 0.2% of all transactions."""
    return heavy_recipients.find_heavy_recipients(Ledger(spark, folder).txns)


def monthly_transaction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of each month, with at least 30 transactions where available."""
    return sampling.sample_by_month(Ledger(spark, folder).txns)
