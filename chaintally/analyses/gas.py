"""Reports on the gas supplied to contract calls and on transaction gas prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    try_multiply,
    unix_date,
    when,
)

from chaintally.analyses.transactions import (
    TIME,
    GAS_COLUMNS,
    preaggregate,
    once,
    join_address_list,
    recipient,
    filter_sent_to,
    select_valid_txns,
)
from chaintally.functions.amounts import AMOUNT, ratio, sum_or_zero
from chaintally.functions.calendar import utc_day
from chaintally.functions.columns import all_not_null
from chaintally.functions.text import method_selector
from chaintally.operators.joins import lookup_join, prefilter
from chaintally.operators.periods import aggregate_by_month
from chaintally.operators.quantiles import lower_median, rank_histogram
from chaintally.operators.ranking import rank_top_k, top_k
from chaintally.storage.scratch import materialize


def contract_calls(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return transactions with non-null ``GAS_COLUMNS``, counted once per contract row matching their recipient.

    The functions that take ``calls`` aggregate this result. To run several, pre-aggregate and materialize it first.
    """
    return join_address_list(select_valid_txns(txns, GAS_COLUMNS), contracts)


def monthly_avg_gas_price(calls: DataFrame) -> DataFrame:
    """Return the unweighted average gas price of contract calls per month."""
    return aggregate_by_month(calls, _mean("gas_price"))


def monthly_gas(calls: DataFrame) -> DataFrame:
    """Return the total gas supplied to contract calls per month."""
    return aggregate_by_month(calls, _total("gas"))


def monthly_value(calls: DataFrame) -> DataFrame:
    """Return the total value sent to contracts per month, in descending order of value."""
    return aggregate_by_month(calls, _total("value")).orderBy(
        desc("total_value"), "month"
    )


def avg_gas(calls: DataFrame) -> DataFrame:
    """Return the average gas across all contract calls as a single row, or no rows if there are no calls."""
    return calls.agg(_mean("gas")).dropna()


def top_contracts_avg_gas(calls: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` contracts by value received, each with its average gas."""
    return top_k(_aggregate_by_contract(calls), "total_value", "address", k)


def top_contracts_vs_avg_gas(calls: DataFrame, k: int = 10) -> DataFrame:
    """Compare the average gas of the top ``k`` contracts by value received with the average across all calls."""
    calls = materialize(preaggregate(calls.drop("gas_price", TIME)))
    top_contracts = rank_top_k(
        _aggregate_by_contract(calls), "total_value", "address", k
    )
    return top_contracts.withColumn("overall_avg_gas", avg_gas(calls).scalar())


def method_gas(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute gas statistics per contract and method selector to identify expensive methods."""
    selector = method_selector("input").alias("selector")
    calls = filter_sent_to(
        txns.filter(col("gas").isNotNull()), contracts, selector, "gas"
    )
    histogram = calls.groupBy(recipient(), "selector", "gas").agg(
        count("*").alias("calls")
    )
    method_stats = materialize(
        rank_histogram(histogram, ["address", "selector"], "gas", "calls")
        .groupBy("address", "selector")
        .agg(
            F.sum("calls").alias("call_count"),
            F.sum(col("gas") * col("calls")).alias("total_gas"),
            lower_median("gas").alias("median_gas"),
            F.max("gas").alias("max_gas"),
        )
    )
    # Aggregate and join back: selectors are arbitrary input, so a contract may have too many for a window partition.
    contract_gas = method_stats.groupBy("address").agg(
        F.sum("total_gas").alias("contract_gas")
    )
    return lookup_join(method_stats, contract_gas, "address").select(
        "address",
        "selector",
        "call_count",
        "total_gas",
        ratio("total_gas", "call_count").alias("avg_gas"),
        "median_gas",
        "max_gas",
        ratio("total_gas", "contract_gas").alias("gas_share"),
    )


def monthly_gas_by_kind(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Break down monthly contract call gas by contract kind: collectible (ERC-721), token (ERC-20) or other."""
    kind = (
        when(bool_or("is_erc721"), "collectible")
        .when(bool_or("is_erc20"), "token")
        .otherwise("other")
    )
    contract_kinds = contracts.groupBy(col("address").alias("to_address")).agg(
        kind.alias("kind")
    )
    calls = once(
        prefilter(txns, contract_kinds, "to_address"), "to_address", "gas", TIME
    )
    monthly_totals = aggregate_by_month(
        preaggregate(select_valid_txns(calls, ("gas", TIME))).join(
            contract_kinds, "to_address"
        ),
        count("*").alias("contract_count"),
        F.sum("txn_count").alias("call_count"),
        _total("gas"),
        by=["kind"],
    )
    share = ratio("total_gas", F.sum("total_gas").over(Window.partitionBy("month")))
    return monthly_totals.select(
        "month",
        "kind",
        "contract_count",
        "call_count",
        "total_gas",
        share.alias("gas_share"),
    )


def gas_price_by_block_utilization(blocks: DataFrame, txns: DataFrame) -> DataFrame:
    """Return the average gas price by month and block utilization, to show whether congestion raises prices.

    ``full_percent`` is the lower bound of a bucket spanning 10% of the gas limit; the last bucket has no upper bound.
    """
    block_prices = (
        once(
            txns.filter(all_not_null("block_number", "gas_price")),
            "block_number",
            "gas_price",
        )
        .groupBy(col("block_number").alias("number"))
        .agg(count("*").alias("txn_count"), F.sum("gas_price").alias("gas_price"))
    )
    bucket_index = expr(f"CAST(gas_used AS {AMOUNT}) * 10 DIV gas_limit")
    bucketed_blocks = blocks.filter(
        all_not_null("timestamp", "gas_used") & (col("gas_limit") > 0)
    ).select(
        "number",
        "timestamp",
        (least(bucket_index, lit(9)) * 10).cast("int").alias("full_percent"),
    )
    return aggregate_by_month(
        bucketed_blocks.distinct().join(block_prices, "number", "left"),
        count("*").alias("block_count"),
        sum_or_zero("txn_count").alias("txn_count"),
        _mean("gas_price"),
        by=["full_percent"],
        time="timestamp",
    ).select("month", "full_percent", "block_count", "txn_count", "avg_gas_price")


def daily_price_trend(txns: DataFrame) -> DataFrame:
    """Return daily gas price statistics: average, exact median, gas-weighted average and 7-calendar-day average."""
    priced_txns = once(
        txns.filter(all_not_null("gas", "gas_price", TIME)),
        utc_day(TIME).alias("day"),
        "gas",
        "gas_price",
    )
    histogram = priced_txns.groupBy("day", "gas_price").agg(
        count("*").alias("txns"), F.sum("gas").alias("gas")
    )
    daily_stats = (
        rank_histogram(histogram, ["day"], "gas_price", "txns")
        .groupBy("day")
        .agg(
            F.sum("txns").alias("txn_count"),
            F.sum(col("gas_price") * col("txns")).alias("price_sum"),
            lower_median("gas_price").alias("median_gas_price"),
            ratio(
                F.sum(col("gas_price").cast("double") * col("gas")), F.sum("gas")
            ).alias("weighted_gas_price"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per day.
    rolling_window = Window.orderBy(unix_date("day")).rangeBetween(-6, 0)
    return daily_stats.select(
        "day",
        "txn_count",
        ratio("price_sum", "txn_count").alias("avg_gas_price"),
        "median_gas_price",
        "weighted_gas_price",
        ratio(
            F.sum("price_sum").over(rolling_window),
            F.sum("txn_count").over(rolling_window),
        ).alias("avg_gas_price_7d"),
    )


def find_overpayments(
    txns: DataFrame, factor: int = 10, min_block_txns: int = 5
) -> DataFrame:
    """Find transactions that offered at least ``factor`` times the median gas price of their block."""
    priced_txns = txns.filter(all_not_null("block_number", "gas", "gas_price")).select(
        "hash", "block_number", "from_address", "gas", "gas_price"
    )
    txn_row_counts = priced_txns.groupBy("hash", "block_number", "gas_price").count()
    histogram = txn_row_counts.groupBy("block_number", "gas_price").agg(
        count("*").alias("txns"), F.sum("count").alias("rows")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("txns", "rows")]
    block_stats = materialize(
        rank_histogram(histogram, ["block_number"], "gas_price", "txns")
        .groupBy("block_number")
        .agg(
            lower_median("gas_price").alias("median"),
            F.max("gas_price").alias("top"),
            *sum_exprs,
        )
    )
    has_overpayment = (
        (col("txns") >= min_block_txns)
        & (col("median") > 0)
        & _is_overpayment("top", factor)
    )
    medians = block_stats.filter(has_overpayment).select("block_number", "median")
    txns_with_median = lookup_join(
        priced_txns, medians, "block_number", like=block_stats, weight="rows"
    )
    # Deduplicate after filtering, when few rows remain.
    overpayments = txns_with_median.filter(
        _is_overpayment("gas_price", factor)
    ).distinct()
    return overpayments.select(
        "hash",
        "block_number",
        "from_address",
        "gas_price",
        col("median").alias("median_gas_price"),
        ((col("gas_price") - col("median")) * col("gas")).alias("excess_fee"),
    )


def _is_overpayment(price_col: str, factor: int) -> Column:
    return col(price_col) >= try_multiply("median", lit(factor))


def _aggregate_by_contract(calls: DataFrame) -> DataFrame:
    return calls.groupBy(recipient()).agg(_total("value"), _mean("gas"))


def _total(measure: str) -> Column:
    return F.sum(measure).alias(f"total_{measure}")


def _mean(measure: str) -> Column:
    return ratio(F.sum(measure), F.sum("txn_count")).alias(f"avg_{measure}")
