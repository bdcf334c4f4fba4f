"""Entry points that train and apply each model on the ledger tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.models import (
    anomalies,
    call_gas,
    price_forecast,
    scam_classifier,
    usage_segments,
)
from chaintally.sources.ledger import Ledger
from chaintally.storage.scratch import scratch_folder


def scam_address_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each recipient by how closely its activity resembles that of known scam addresses."""
    ledger = Ledger(spark, folder)
    return scam_classifier.score_recipients(ledger.txns, ledger.scams)


def call_gas_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save a gas limit model for contract calls, and return its predictions for the last 90 days."""
    ledger = Ledger(spark, folder)
    return call_gas.backtest(
        ledger.txns, ledger.contracts, output or scratch_folder(spark, "model")
    )


def gas_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the geometric mean gas price for each of the last 90 observed days."""
    return price_forecast.forecast_prices(Ledger(spark, folder).txns)


def contract_usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster contracts into six usage segments."""
    ledger = Ledger(spark, folder)
    return usage_segments.usage_segments(ledger.txns, ledger.contracts)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each transaction's anomaly score relative to its recipient and month."""
    ledger = Ledger(spark, folder)
    return anomalies.compute_anomaly_scores(ledger.txns, ledger.contracts)
