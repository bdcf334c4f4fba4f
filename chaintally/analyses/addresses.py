"""Per-address inflow, outflow and activity metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    month,
    struct,
    when,
    xxhash64,
    year,
)

from chaintally.analyses.transactions import TIME, distinct_addresses, is_transfer, once
from chaintally.functions.amounts import ratio, sum_or_zero
from chaintally.functions.calendar import (
    SECONDS_PER_DAY,
    month_label,
    month_start,
    utc_day,
)
from chaintally.functions.text import is_address
from chaintally.operators.as_of import with_next_event
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import materialize


def explode_by_direction(df: DataFrame) -> DataFrame:
    """Explode each row into a recipient row and a sender row, with ``address``, ``partner`` and ``incoming`` columns.

    Rows with a null or empty ``address`` are dropped.
    """

    def build_direction(address_col: str, partner_col: str, incoming: bool) -> Column:
        return struct(
            col(address_col).alias("address"),
            col(partner_col).alias("partner"),
            lit(incoming).alias("incoming"),
        )

    directions = array(
        build_direction("to_address", "from_address", True),
        build_direction("from_address", "to_address", False),
    )
    return (
        df.select(inline(directions), "*")
        .drop("from_address", "to_address")
        .filter(is_address("address"))
    )


def address_flow_stats(txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return inflows, outflows, counterparty counts and first and last activity timestamps per address."""
    pair_stats = (
        once(txns, "from_address", "to_address", "value", TIME, sift=True)
        .groupBy("from_address", "to_address")
        .agg(
            count("*").alias("txns"),
            F.sum("value").alias("value"),
            F.min(TIME).alias("first"),
            F.max(TIME).alias("last"),
        )
    )
    is_incoming = col("incoming")
    flows = (
        explode_by_direction(pair_stats)
        .groupBy("address")
        .agg(
            sum_or_zero(when(is_incoming, col("txns"))).alias("in_count"),
            sum_or_zero(when(is_incoming, col("value"))).alias("in_value"),
            sum_or_zero(when(~is_incoming, col("txns"))).alias("out_count"),
            sum_or_zero(when(~is_incoming, col("value"))).alias("out_value"),
            count_if(is_incoming & is_address("partner")).alias("sender_count"),
            count_if(~is_incoming & is_address("partner")).alias("recipient_count"),
            F.min("first").alias("first_timestamp"),
            F.max("last").alias("last_timestamp"),
        )
    )
    contract_addresses = distinct_addresses(contracts).withColumn("known", lit(True))
    is_contract = col("known").isNotNull().alias("is_contract")
    return flows.join(contract_addresses, "address", "left").select(
        "address", is_contract, *flows.columns[1:]
    )


def running_balance(txns: DataFrame) -> DataFrame:
    """Return the daily net inflow and running balance per address, ignoring fees and rewards."""
    positive_value_txns = txns.filter(col(TIME).isNotNull() & (col("value") > 0))
    flows = explode_by_direction(
        once(
            positive_value_txns,
            "from_address",
            "to_address",
            "value",
            utc_day(TIME).alias("day"),
            sift=True,
        )
    )
    # Subtract from zero to preserve precision: Spark's unary minus keeps only 34 digits of a decimal.
    signed_value = when(col("incoming"), col("value")).otherwise(0 - col("value"))
    daily_net = flows.groupBy("address", "day").agg(
        F.sum(signed_value).alias("net_value")
    )
    # Each window partition has at most one row per day, even for high-volume addresses.
    cumulative_window = (
        Window.partitionBy("address")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_net.withColumn(
        "running_balance", F.sum("net_value").over(cumulative_window)
    )


def sender_cohorts(txns: DataFrame) -> DataFrame:
    """Compute monthly sender retention, with cohorts defined by each sender's first active month."""
    sender_months = (
        txns.filter(col(TIME).isNotNull() & is_address("from_address"))
        .select("from_address", month_start(TIME).alias("month"))
        .distinct()
    )
    # In both windows, each partition has at most one row per month.
    cohorts = (
        sender_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("from_address"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_senders"))
        .withColumn(
            "cohort_size", F.max("active_senders").over(Window.partitionBy("cohort"))
        )
    )
    months_since = (
        (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
    )
    return cohorts.select(
        month_label("cohort").alias("cohort"),
        months_since.alias("months_since"),
        "active_senders",
        "cohort_size",
        ratio("active_senders", "cohort_size").alias("retention"),
    )


def find_round_trips(
    txns: DataFrame, within_seconds: int = 7 * SECONDS_PER_DAY
) -> DataFrame:
    """Find sender-recipient pairs with transfers whose exact amount was sent back within ``within_seconds``."""
    address_cols = ["from_address", "to_address"]
    transfers = txns.filter(is_transfer() & col(TIME).isNotNull()).select(
        "hash", *address_cols, "value", TIME
    )

    # Few pairs transfer the same amount in both directions, so prefilter to those candidates using compact hashes.
    # A hash collision only adds a false positive, which the exact match below removes.
    transfers = transfers.withColumn(
        "pair", xxhash64(least(*address_cols), greatest(*address_cols))
    )
    is_forward = col("from_address") < col("to_address")
    pair_amounts = transfers.groupBy("pair", xxhash64("value")).agg(
        (F.max(is_forward) != F.min(is_forward)).alias("both_ways")
    )
    candidate_pairs = materialize(
        pair_amounts.filter("both_ways").select("pair").distinct()
    )
    transfer_counts = materialize(
        once(
            lookup_join(transfers, candidate_pairs, "pair", "left_semi"),
            *address_cols,
            "value",
            TIME,
        )
        .groupBy(*address_cols, "value", TIME)
        .agg(count("*").alias("transfers"))
    )

    reverse_transfers = transfer_counts.select(
        "to_address", "from_address", "value", TIME
    ).toDF(*address_cols, "value", TIME)
    is_returned = col(f"event.{TIME}") - col(TIME) <= within_seconds
    returned_count = when(is_returned, col("transfers"))
    return (
        with_next_event(
            transfer_counts, reverse_transfers, [*address_cols, "value"], TIME
        )
        .groupBy(*address_cols)
        .agg(
            F.sum("transfers").alias("transfer_count"),
            F.sum(returned_count).alias("returned_count"),
            F.sum(returned_count * col("value")).alias("returned_value"),
        )
        .filter("returned_count > 0")
    )
