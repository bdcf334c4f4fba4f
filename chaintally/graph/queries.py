"""Entry points that run each graph analysis on the ledger tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.graph import groups, pagerank, scam_flows
from chaintally.sources.ledger import Ledger


def scam_fund_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Find every address that funds from a listed scam can reach within six hops."""
    ledger = Ledger(spark, folder)
    return scam_flows.trace_funds(ledger.txns, ledger.scams)


def scam_exposure_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each address's received value that originates from scams."""
    ledger = Ledger(spark, folder)
    return scam_flows.exposure_scores(ledger.txns, ledger.scams)


def scam_campaign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster scams into campaigns by shared addresses."""
    ledger = Ledger(spark, folder)
    return groups.scam_campaigns(ledger.txns, ledger.scams)


def address_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the value-weighted PageRank of every address."""
    return pagerank.pagerank(Ledger(spark, folder).txns)


def wallet_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of non-contract addresses in the transfer graph."""
    ledger = Ledger(spark, folder)
    return groups.wallet_components(ledger.txns, ledger.contracts)


def circular_flow_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of addresses that transfer the same amount in a cycle."""
    return groups.find_circular_flows(Ledger(spark, folder).txns)


def address_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the transfer graph and count the listed scam addresses in each."""
    ledger = Ledger(spark, folder)
    return groups.address_communities(ledger.txns, ledger.scams)
