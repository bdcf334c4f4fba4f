"""Reports on contract usage, value received and callers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, col, count, desc, floor, sha2

from chaintally.analyses.transactions import (
    TIME,
    VALUE_TIME_COLUMNS,
    VALUE_COLUMNS,
    distinct_addresses,
    join_address_list,
    aggregate_received,
    recipient,
    select_valid_txns,
)
from chaintally.functions.amounts import zero_if_null, ratio, sum_or_zero
from chaintally.functions.calendar import SECONDS_PER_DAY, month_label, month_start
from chaintally.functions.text import HEX_PREFIX, hex_bits, is_address
from chaintally.operators.joins import lookup_join
from chaintally.operators.ranking import top_k
from chaintally.operators.running import (
    group_sum,
    running_row_number,
    running_sum,
    with_running_aggregates,
)
from chaintally.storage.scratch import materialize


def contract_values(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the ``total_value`` received by each contract ``address`` that has been called."""
    return (
        join_address_list(select_valid_txns(txns, VALUE_COLUMNS), contracts)
        .groupBy(recipient())
        .agg(F.sum("value").alias("total_value"))
    )


def top_contracts_by_value(
    txns: DataFrame, contracts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` contracts by value received."""
    return top_k(contract_values(txns, contracts), "total_value", "address", k)


def rank_contracts_by_value(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rank all contracts by value received, with cumulative totals and shares to show concentration."""
    totals = distinct_addresses(contracts).join(
        contract_values(txns, contracts), "address", "left"
    )
    ranked = with_running_aggregates(
        totals.withColumn("total_value", zero_if_null("total_value")),
        order=[desc("total_value"), "address"],
        position=running_row_number(),
        running_value=running_sum("total_value"),
        overall_value=group_sum("total_value"),
    )
    share = ratio("running_value", "overall_value").alias("running_share")
    return ranked.select("address", "position", "total_value", "running_value", share)


def monthly_top_contracts(
    txns: DataFrame, contracts: DataFrame, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` contracts by value with their prior-month rank, even if outside the top ``k``."""
    monthly_totals = (
        join_address_list(select_valid_txns(txns, VALUE_TIME_COLUMNS), contracts)
        .groupBy(month_start(TIME).alias("month"), recipient())
        .agg(F.sum("value").alias("total_value"))
    )
    ranked = with_running_aggregates(
        monthly_totals,
        by=["month"],
        order=[desc("total_value"), "address"],
        place=running_row_number(),
    )
    previous_ranks = ranked.select(
        add_months("month", 1).alias("month"),
        "address",
        col("place").alias("previous_position"),
    )
    return (
        ranked.filter(col("place") <= k)
        .join(previous_ranks, ["month", "address"], "left")
        .select(
            month_label("month").alias("month"),
            col("place").cast("int").alias("position"),
            "address",
            "total_value",
            "previous_position",
        )
    )


def dormant_contracts(
    txns: DataFrame, contracts: DataFrame, idle_days: int = 180
) -> DataFrame:
    """Return contracts with no calls in the last ``idle_days`` of the ledger, including those never called."""
    timestamped_txns = txns.filter(col(TIME).isNotNull())
    usage = aggregate_received(
        timestamped_txns,
        contracts,
        ["value", TIME],
        count("*").alias("call_count"),
        F.sum("value").alias("total_value"),
        F.max(TIME).alias("last_timestamp"),
    )
    max_timestamp = timestamped_txns.agg(F.max(TIME)).scalar()
    return usage.select(
        "address",
        zero_if_null("call_count").alias("call_count"),
        zero_if_null("total_value").alias("total_value"),
        "last_timestamp",
        floor((max_timestamp - col("last_timestamp")) / SECONDS_PER_DAY).alias(
            "idle_days"
        ),
    ).filter(col("last_timestamp").isNull() | (col("idle_days") >= idle_days))


def group_contract_clones(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Group contracts with identical bytecode and report each group's combined usage and redundant storage."""
    # Replace the bytecode with its digest and size to avoid shuffling it.
    code_digests = (
        contracts.filter(~col("bytecode").isin("", HEX_PREFIX))
        .select(
            sha2("bytecode", 256).alias("code_digest"),
            hex_bits("bytecode").alias("code_bits"),
            "address",
        )
        .distinct()
    )
    usage = aggregate_received(
        txns,
        contracts,
        ["value"],
        count("*").alias("calls"),
        F.sum("value").alias("value"),
    )
    return (
        lookup_join(code_digests, usage, "address")
        .groupBy("code_digest")
        .agg(
            count("*").alias("address_count"),
            F.min("address").alias("first_address"),
            ((count("*") - 1) * F.max("code_bits")).alias("repeated_bits"),
            sum_or_zero("calls").alias("call_count"),
            sum_or_zero("value").alias("total_value"),
        )
        .filter("address_count > 1")
    )


def caller_overlap(txns: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Measure caller overlap between each of the top ``k`` contracts by distinct callers and other contracts."""
    callers = (
        txns.filter(is_address("from_address"))
        .select("to_address", "from_address")
        .distinct()
    )
    contract_callers = materialize(
        lookup_join(
            callers,
            distinct_addresses(contracts, "to_address"),
            "to_address",
            "left_semi",
        )
    )
    caller_counts = contract_callers.groupBy("to_address").agg(count("*").alias("size"))

    # Each caller has at most k rows here, which bounds the fan-out of the join below.
    top_contract_callers = contract_callers.join(
        broadcast(top_k(caller_counts, "size", "to_address", k)), "to_address"
    ).select(
        "from_address",
        col("to_address").alias("leader"),
        col("size").alias("leader_size"),
    )
    overlaps = (
        lookup_join(contract_callers, top_contract_callers, "from_address")
        .filter("to_address != leader")
        .groupBy("to_address", "leader", "leader_size")
        .agg(count("*").alias("shared_senders"))
    )
    union_size = col("leader_size") + col("size") - col("shared_senders")
    return overlaps.join(caller_counts, "to_address").select(
        "leader",
        col("to_address").alias("other_address"),
        "shared_senders",
        ratio("shared_senders", "leader_size").alias("leader_share"),
        ratio("shared_senders", union_size).alias("jaccard"),
    )
