"""Query entry points that run each analysis on a folder of ledger tables."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.analyses import (
    activity,
    addresses,
    contracts,
    export_audits,
    forks,
    gas,
    interfaces,
    ledger_audits,
    miners,
    overhead,
    scam_payments,
    scam_status,
    scam_value,
)
from chaintally.sources.feeds import flatten_reports, parse_feeds
from chaintally.sources.ledger import Ledger


def monthly_transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly transaction count, based on the counts declared by blocks."""
    return activity.monthly_transaction_count(Ledger(spark, folder).blocks)


def monthly_avg_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average transaction value per month."""
    return activity.monthly_avg_value(Ledger(spark, folder).txns)


def monthly_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all six monthly time series into one table for charting."""
    ledger = Ledger(spark, folder)
    return activity.monthly_series(
        ledger.blocks, ledger.txns, ledger.contracts, ledger.scams
    )


def monthly_traffic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month into contract creations, scam payments, contract calls and plain transfers."""
    ledger = Ledger(spark, folder)
    return activity.monthly_traffic_mix(ledger.txns, ledger.contracts, ledger.scams)


def top_contracts_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten contracts by value received."""
    ledger = Ledger(spark, folder)
    return contracts.top_contracts_by_value(ledger.txns, ledger.contracts)


def contract_value_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all contracts by value received, with cumulative shares."""
    ledger = Ledger(spark, folder)
    return contracts.rank_contracts_by_value(ledger.txns, ledger.contracts)


def monthly_top_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten contracts per month, with their rank in the previous month."""
    ledger = Ledger(spark, folder)
    return contracts.monthly_top_contracts(ledger.txns, ledger.contracts)


def dormant_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Find contracts that were never called or have had no calls for half a year."""
    ledger = Ledger(spark, folder)
    return contracts.dormant_contracts(ledger.txns, ledger.contracts)


def contract_clone_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group contracts with identical bytecode and aggregate their usage."""
    ledger = Ledger(spark, folder)
    return contracts.group_contract_clones(ledger.txns, ledger.contracts)


def top_contract_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the other contracts called by users of the ten most used contracts."""
    ledger = Ledger(spark, folder)
    return contracts.caller_overlap(ledger.txns, ledger.contracts)


def similar_contract_interfaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate method selector sets, such as variants of one token."""
    return interfaces.find_similar_interfaces(Ledger(spark, folder).contracts)


def contract_monthly_avg_gas_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average gas price of contract calls per month."""
    return gas.monthly_avg_gas_price(_contract_calls(spark, folder))


def contract_monthly_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gas supplied to contract calls per month."""
    return gas.monthly_gas(_contract_calls(spark, folder))


def contract_monthly_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value sent to contracts per month, sorted by descending value."""
    return gas.monthly_value(_contract_calls(spark, folder))


def contract_avg_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average gas across all contract calls."""
    return gas.avg_gas(_contract_calls(spark, folder))


def top_contracts_avg_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten contracts by value received, with their average gas."""
    return gas.top_contracts_avg_gas(_contract_calls(spark, folder))


def top_contracts_vs_avg_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the average gas of the top ten contracts with the overall average."""
    return gas.top_contracts_vs_avg_gas(_contract_calls(spark, folder))


def contract_method_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate gas by contract and called method."""
    ledger = Ledger(spark, folder)
    return gas.method_gas(ledger.txns, ledger.contracts)


def monthly_gas_by_contract_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly gas by contract kind: tokens, collectibles and other contracts."""
    ledger = Ledger(spark, folder)
    return gas.monthly_gas_by_kind(ledger.txns, ledger.contracts)


def gas_price_by_block_fullness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average gas price by month and block utilization."""
    ledger = Ledger(spark, folder)
    return gas.gas_price_by_block_utilization(ledger.blocks, ledger.txns)


def daily_gas_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, median, weighted and seven-day rolling gas price per day."""
    return gas.daily_price_trend(Ledger(spark, folder).txns)


def gas_price_overpayments(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions that offered ten times the median gas price of their block."""
    return gas.find_overpayments(Ledger(spark, folder).txns)


def top_miners_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten miners by total block size."""
    return miners.top_miners_by_size(Ledger(spark, folder).blocks)


def monthly_miner_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure mining concentration per month."""
    return miners.monthly_concentration(Ledger(spark, folder).blocks)


def miner_monthly_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block count and offered fees per miner and month."""
    ledger = Ledger(spark, folder)
    return miners.monthly_fees(ledger.blocks, ledger.txns)


def block_overhead_bits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size in bits of the five hex columns across all blocks."""
    return overhead.overhead_bits(Ledger(spark, folder).blocks)


def address_flow_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the inflows and outflows of each address."""
    ledger = Ledger(spark, folder)
    return addresses.address_flow_stats(ledger.txns, ledger.contracts)


def address_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily net flow and running balance of each address."""
    return addresses.running_balance(Ledger(spark, folder).txns)


def sender_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each monthly cohort of new senders."""
    return addresses.sender_cohorts(Ledger(spark, folder).txns)


def round_trip_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find address pairs that send the same amount in both directions within a week."""
    return addresses.find_round_trips(Ledger(spark, folder).txns)


def flatten_scam_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the downloaded scam reports to one row per listed address."""
    return flatten_reports(parse_feeds(Ledger(spark, folder).feeds))


def scam_value_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return scam revenue per category, highest first."""
    return scam_value.value_by_category(_scam_revenue(spark, folder))


def scam_value_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return scam revenue per category and month."""
    return scam_value.value_by(_scam_revenue(spark, folder), "category", "month")


def scam_value_by_category_status_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return scam revenue per category, status and month."""
    return _scam_revenue(spark, folder)


def scam_value_by_category_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return scam revenue per category and status."""
    return scam_value.value_by(_scam_revenue(spark, folder), "category", "status")


def top_scam_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scam with the highest revenue."""
    ledger = Ledger(spark, folder)
    return scam_value.top_scams_by_value(ledger.txns, ledger.scams)


def scam_monthly_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return scam revenue per month, in chronological order."""
    return scam_value.monthly_value(_scam_revenue(spark, folder))


def scam_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scam category's monthly revenue, share of the month and running total."""
    return scam_value.category_trend(_scam_revenue(spark, folder))


def scam_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly scam revenue per category for each of the four statuses."""
    return scam_value.status_timeline(_scam_revenue(spark, folder))


def scam_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return scam revenue per category and status, ordered by status."""
    return scam_value.status_summary(_scam_revenue(spark, folder))


def scam_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each scam's revenue, victim count and lifetime."""
    ledger = Ledger(spark, folder)
    return scam_payments.scam_profiles(ledger.txns, ledger.scams)


def scam_repeat_victims(spark: SparkSession, folder: str) -> DataFrame:
    """Find senders who paid more than one scam address."""
    ledger = Ledger(spark, folder)
    return scam_payments.find_repeat_victims(ledger.txns, ledger.scams)


def scam_cash_out_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay and destination of the next outgoing transfer after each scam payment."""
    ledger = Ledger(spark, folder)
    return scam_payments.cash_out_delays(ledger.txns, ledger.scams)


def scam_value_by_status_at_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate scam revenue by the scam's status as of the payment time."""
    ledger = Ledger(spark, folder)
    return scam_status.value_by_status_at_payment(
        ledger.txns, ledger.scams, ledger.feeds
    )


def block_transaction_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find blocks whose declared transaction count does not match the transactions table."""
    ledger = Ledger(spark, folder)
    return ledger_audits.reconcile_blocks(ledger.blocks, ledger.txns)


def missing_block_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of missing block numbers to backfill."""
    ledger = Ledger(spark, folder)
    return ledger_audits.missing_block_ranges(ledger.blocks, ledger.txns)


def block_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find blocks whose parent hash does not match the previous block, indicating a fork or an inconsistent export."""
    ledger = Ledger(spark, folder)
    return forks.find_parent_hash_mismatches(
        {name: ledger.table(name) for name in ("ledger_blocks", "block_headers")}
    )


def sender_nonce_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each sender's nonce sequence, which identify transactions to backfill."""
    return ledger_audits.find_nonce_gaps(Ledger(spark, folder).txns)


def repeat_inflation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate rows inflate the monthly contract and scam totals."""
    ledger = Ledger(spark, folder)
    return ledger_audits.measure_duplicate_impact(
        ledger.txns, ledger.contracts, ledger.scams
    )


def scam_address_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find scam payments missed because addresses differ in case or whitespace."""
    ledger = Ledger(spark, folder)
    return ledger_audits.find_missed_scam_payments(ledger.txns, ledger.scams)


def line_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines rejected by the eight validation rules, by file and reason."""
    tables = map(
        Ledger(spark, folder).table,
        ["block_lines", "txn_lines", "contract_lines", "scam_lines"],
    )
    return export_audits.validate_export_lines(*tables)


def recover_quoted_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Recover contracts dropped because of quoted commas and report their uncounted value."""
    ledger = Ledger(spark, folder)
    return export_audits.recover_quoted_contracts(
        ledger.table("contract_lines"), ledger.table("txn_lines")
    )


def _contract_calls(spark: SparkSession, folder: str) -> DataFrame:
    ledger = Ledger(spark, folder)
    return gas.contract_calls(ledger.txns, ledger.contracts)


def _scam_revenue(spark: SparkSession, folder: str) -> DataFrame:
    ledger = Ledger(spark, folder)
    return scam_value.scam_revenue(ledger.txns, ledger.scams)
