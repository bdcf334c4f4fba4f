"""Monthly ledger activity metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from chaintally.analyses.transactions import (
    GAS_COLUMNS,
    VALUE_TIME_COLUMNS,
    join_on_recipient,
    once,
    select_valid_txns,
)
from chaintally.functions.amounts import ratio, sum_or_zero
from chaintally.functions.columns import all_not_null
from chaintally.functions.text import is_address
from chaintally.operators.periods import aggregate_by_month


def monthly_transaction_count(blocks: DataFrame) -> DataFrame:
    """Sum the blocks' declared transaction counts per month, avoiding a scan of the transactions."""
    valid_blocks = blocks.filter(all_not_null("timestamp", "transaction_count"))
    total = F.sum("transaction_count").alias("transaction_count")
    return aggregate_by_month(valid_blocks, total, time="timestamp").orderBy("month")


def monthly_avg_value(txns: DataFrame) -> DataFrame:
    """Return the average transaction value per month, including zero-value transactions."""
    avg_value = ratio(F.sum("value"), F.sum("txn_count")).alias("avg_value")
    return aggregate_by_month(
        select_valid_txns(txns, VALUE_TIME_COLUMNS), avg_value
    ).orderBy("month")


def monthly_series(
    blocks: DataFrame, txns: DataFrame, contracts: DataFrame, scams: DataFrame
) -> DataFrame:
    """Return the six standard monthly series in one table, using a single scan of the transactions."""
    enriched_txns = join_on_recipient(
        select_valid_txns(txns, VALUE_TIME_COLUMNS, "gas", "gas_price"),
        _count_list_entries(contracts, scams),
        "left",
    )
    call_weight = when(all_not_null(*GAS_COLUMNS), col("contract_rows"))
    series = aggregate_by_month(
        enriched_txns,
        ratio(F.sum("value"), F.sum("txn_count")).alias("avg_value"),
        F.sum(col("value") * col("scam_rows")).alias("scam_value"),
        ratio(
            F.sum(col("gas_price") * call_weight), F.sum(col("txn_count") * call_weight)
        ).alias("contract_avg_gas_price"),
        F.sum(col("gas") * call_weight).alias("contract_gas"),
        F.sum(col("value") * call_weight).alias("contract_value"),
    )
    report = monthly_transaction_count(blocks).join(series, "month", "full")
    # An unpartitioned window is safe here: there is only one row per month.
    position = row_number().over(Window.orderBy("month"))
    return report.select("month", position.alias("position"), *report.columns[1:])


def monthly_traffic_mix(
    txns: DataFrame, contracts: DataFrame, scams: DataFrame
) -> DataFrame:
    """Break down monthly transactions into contract creations, scam payments, contract calls and plain transfers."""
    deduped_txns = select_valid_txns(
        once(txns, "to_address", *GAS_COLUMNS, sift=True), (), *GAS_COLUMNS
    )
    kind = (
        when(~is_address("to_address"), "creation")
        .when(col("scam_rows").isNotNull(), "scam")
        .when(col("contract_rows").isNotNull(), "contract")
        .otherwise("plain")
    )
    priced_txn_count = when(col("gas_price").isNotNull(), col("txn_count"))
    mix = aggregate_by_month(
        join_on_recipient(deduped_txns, _count_list_entries(contracts, scams), "left"),
        F.sum("txn_count").alias("txn_count"),
        sum_or_zero("value").alias("total_value"),
        sum_or_zero("gas").alias("total_gas"),
        ratio(F.sum("gas_price"), F.sum(priced_txn_count)).alias("avg_gas_price"),
        by=[kind.alias("kind")],
    )
    share = ratio("txn_count", F.sum("txn_count").over(Window.partitionBy("month")))
    return mix.select("month", "kind", *mix.columns[2:], share.alias("txn_share"))


def _count_list_entries(contracts: DataFrame, scams: DataFrame) -> DataFrame:
    """Count the contract and scam list rows per address. A count is null if the address is not in that list."""
    entries = contracts.select("address", lit(1).alias("contract_rows")).unionByName(
        scams.select("address", lit(1).alias("scam_rows")), allowMissingColumns=True
    )
    return entries.groupBy(col("address").alias("to_address")).agg(
        F.sum("contract_rows").alias("contract_rows"),
        F.sum("scam_rows").alias("scam_rows"),
    )
