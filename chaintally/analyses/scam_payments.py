"""Per-scam and per-victim payment analyses. Transactions and scam listings are both deduplicated."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, shiftright, sort_array

from chaintally.analyses.transactions import (
    TIME,
    distinct_addresses,
    is_transfer,
    recipient,
    filter_sent_from,
    filter_sent_to,
)
from chaintally.functions.amounts import zero_if_null, sum_or_zero
from chaintally.functions.calendar import LAST_EPOCH_SECOND
from chaintally.functions.text import is_address
from chaintally.operators.as_of import with_next_event
from chaintally.operators.joins import fan_out, lookup_join
from chaintally.operators.running import running_sum, with_running_aggregates
from chaintally.operators.set_unions import compute_union_sizes
from chaintally.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Time bucket widths in log2 seconds, coarse to fine: all time, about half a year, 3 days, 1 hour, 1 minute, 1 second.
_MULTI_PASS_SPAN_BITS = (LAST_EPOCH_SECOND.bit_length(), 24, 18, 12, 6, 0)
_SINGLE_PASS_SPAN_BITS = (LAST_EPOCH_SECOND.bit_length(), 0)


def scam_profiles(txns: DataFrame, scams: DataFrame) -> DataFrame:
    """Return each scam's revenue, victim count, and first, half-revenue and last payment timestamps.

    A shared address counts toward every scam that lists it. Payments are pre-aggregated by address before the join.
    """
    listings = scams.select("id", "address").distinct()
    scam_txns = filter_sent_to(
        _filter_timestamped_payments(txns), scams, "from_address", "value", TIME
    )
    payments, payment_count = materialize_with_count(
        scam_txns.select(recipient(), "from_address", "value", TIME)
    )
    address_totals = payments.groupBy("address").agg(
        count("*").alias("payments"),
        F.sum("value").alias("value"),
        F.min(TIME).alias("first"),
        F.max(TIME).alias("last"),
    )
    totals, fan_out_count = materialize_with_metric(
        lookup_join(listings, address_totals, "address", "left")
        .groupBy("id")
        .agg(
            count("*").alias("address_count"),
            sum_or_zero("payments").alias("payment_count"),
            sum_or_zero("value").alias("total_value"),
            F.min("first").alias("first_timestamp"),
            F.max("last").alias("last_timestamp"),
        ),
        sum_or_zero("payment_count"),
    )
    # A single pass fans each payment out to all its scams. This is cheaper unless many scams share hot addresses.
    span_bits = (
        _SINGLE_PASS_SPAN_BITS
        if fan_out_count <= len(_MULTI_PASS_SPAN_BITS) * payment_count
        else _MULTI_PASS_SPAN_BITS
    )
    senders = (
        payments.filter(is_address("from_address"))
        .select("address", "from_address")
        .distinct()
    )
    victim_counts = compute_union_sizes(
        listings, senders, owner="id", set_key="address", member="from_address"
    )
    return (
        totals.join(victim_counts, "id", "left")
        .join(
            _find_half_revenue_times(listings, payments, totals, span_bits),
            "id",
            "left",
        )
        .select(
            "id",
            "address_count",
            "payment_count",
            "total_value",
            zero_if_null("union_size").alias("victim_count"),
            "first_timestamp",
            "half_timestamp",
            "last_timestamp",
        )
    )


def find_repeat_victims(txns: DataFrame, scams: DataFrame) -> DataFrame:
    """Find unlisted senders who paid at least two scam addresses, with their losses and the scam categories."""
    valid_payments = txns.filter((col("value") > 0) & is_address("from_address"))
    pair_totals = materialize(
        filter_sent_to(valid_payments, scams, "from_address", "value")
        .groupBy("from_address", recipient())
        .agg(count("*").alias("payments"), F.sum("value").alias("value"))
    )
    victims = materialize(
        pair_totals.groupBy("from_address")
        .agg(
            count("*").alias("address_count"),
            F.sum("payments").alias("payment_count"),
            F.sum("value").alias("lost_value"),
        )
        .filter("address_count > 1")
        .join(distinct_addresses(scams, "from_address"), "from_address", "left_anti")
    )
    victim_pairs = lookup_join(
        pair_totals.select("from_address", "address"),
        victims,
        "from_address",
        "left_semi",
    )
    scam_counts = compute_union_sizes(
        victim_pairs,
        scams.select("address", "id").distinct(),
        owner="from_address",
        set_key="address",
        member="id",
    )
    categories = (
        lookup_join(
            victim_pairs,
            scams.select("address", "category").distinct(),
            "address",
            like=pair_totals,
        )
        .groupBy("from_address")
        .agg(sort_array(collect_set("category")).alias("categories"))
    )
    scam_count = col("union_size").alias("scam_count")
    return (
        victims.join(scam_counts, "from_address")
        .join(categories, "from_address")
        .select(
            "from_address",
            "address_count",
            scam_count,
            "payment_count",
            "lost_value",
            "categories",
        )
    )


def cash_out_delays(txns: DataFrame, scams: DataFrame) -> DataFrame:
    """Match each payment to a scam address with that address's next outgoing transfer and compute the delay."""
    valid_txns = _filter_timestamped_payments(txns)
    payments = filter_sent_to(valid_txns, scams, "value", TIME).withColumnRenamed(
        "to_address", "scam_address"
    )
    transfers = filter_sent_from(
        valid_txns.filter(is_transfer()), scams, "to_address", TIME
    )
    cash_outs = transfers.withColumnRenamed("from_address", "scam_address")
    return with_next_event(payments, cash_outs, ["scam_address"], TIME).select(
        "hash",
        "scam_address",
        "value",
        col("event.hash").alias("out_hash"),
        col("event.to_address").alias("out_address"),
        (col(f"event.{TIME}") - col(TIME)).alias("delay_seconds"),
    )


def _filter_timestamped_payments(txns: DataFrame) -> DataFrame:
    return txns.filter(col(TIME).isNotNull() & (col("value") > 0))


def _find_half_revenue_times(
    listings: DataFrame,
    payments: DataFrame,
    totals: DataFrame,
    span_bits: Sequence[int],
) -> DataFrame:
    """For each scam with payments, find the second at which cumulative revenue reaches half of its total.

    The search runs coarse to fine: each pass aggregates payments into narrower time buckets and selects the one that
    reaches the threshold. Small steps limit each listing to a few joined rows, however many payments its address has.
    """
    search_state = totals.select(
        "id", lit(0).alias("span"), col("total_value").alias("lead")
    )
    for coarse_bits, fine_bits in pairwise(span_bits):
        address_buckets = payments.groupBy(
            "address",
            shiftright(TIME, coarse_bits).alias("span"),
            shiftright(TIME, fine_bits).alias("part"),
        ).agg(F.sum("value").alias("value"))
        scam_buckets = (
            fan_out(
                lookup_join(listings, search_state, "id"),
                address_buckets,
                ["address", "span"],
            )
            .groupBy("id", "part")
            .agg(F.sum("value").alias("value"), F.max("lead").alias("lead"))
        )
        # `lead` is remaining revenue minus cumulative revenue, so half of the total is reached once it is <= 0.
        lead_after = col("lead") - col("arrived") - col("arrived")
        search_state = materialize(
            with_running_aggregates(
                scam_buckets, by=["id"], order=["part"], arrived=running_sum("value")
            )
            .filter(lead_after <= 0)
            .select(
                "id",
                col("part").alias("span"),
                (lead_after + col("value") + col("value")).alias("lead"),
            )
            .filter("lead > 0")
        )
    return search_state.select("id", col("span").alias("half_timestamp"))
