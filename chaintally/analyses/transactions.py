"""Shared helpers for filtering, aggregating and joining transactions.

Duplicates are handled in two ways. The standard reports use the exports as delivered, counting duplicate transactions
and duplicate address list entries (:func:`join_address_list`). The other analyses deduplicate by hash (:func:`once`).
Addresses are always matched exactly, without normalization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from chaintally.functions.calendar import month_start
from chaintally.functions.columns import all_not_null
from chaintally.functions.text import is_address
from chaintally.operators.joins import fits_broadcast, lookup_join, prefilter
from chaintally.operators.repeats import split_duplicate_candidates

MEASURES = ("value", "gas", "gas_price")
TIME = "block_timestamp"

# Required non-null columns. These intentionally differ by report so that invalid gas doesn't exclude a payment.
VALUE_COLUMNS = ("value",)
VALUE_TIME_COLUMNS = ("value", TIME)
GAS_COLUMNS = (*MEASURES, TIME)


def select_valid_txns(
    txns: DataFrame, required_cols: tuple[str, ...], *optional_cols: str
) -> DataFrame:
    """Drop transactions with a null required column, and select the recipient, required and optional columns.

    ``txn_count`` is the number of transactions a row represents, which is 1 unless the input is pre-aggregated.
    """
    txn_count = (
        col("txn_count") if "txn_count" in txns.columns else lit(1).cast("bigint")
    )
    return txns.filter(all_not_null(*required_cols)).select(
        "to_address", *required_cols, *optional_cols, txn_count.alias("txn_count")
    )


def preaggregate(txns: DataFrame) -> DataFrame:
    """Aggregate :func:`select_valid_txns` output to a few rows per recipient and month, keeping the same columns.

    Rows are also grouped by which measures are null, so every standard report gives the same result on the
    pre-aggregated rows as on the original transactions.
    """
    measures = [name for name in MEASURES if name in txns.columns]
    group_keys = [col(name).isNull() for name in measures]
    aggregates = [F.sum(name).alias(name) for name in (*measures, "txn_count")]
    if TIME in txns.columns:
        group_keys.append(month_start(TIME))
        aggregates.append(F.min(TIME).alias(TIME))
    return (
        txns.groupBy("to_address", *group_keys).agg(*aggregates).select(*txns.columns)
    )


def preaggregate_for_join(txns: DataFrame, address_list: DataFrame) -> DataFrame:
    """Apply :func:`preaggregate` before an address list join, prefiltering unlisted recipients when that is cheap."""
    return preaggregate(
        prefilter(txns, distinct_addresses(address_list, "to_address"), "to_address")
    )


def join_on_recipient(
    txns: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join :func:`select_valid_txns` output to a lookup table on ``to_address``, for downstream summation.

    A small lookup table is broadcast. Otherwise the transactions are pre-aggregated first, so that high-volume
    recipients don't skew the join.
    """
    if fits_broadcast(lookup):
        return txns.join(broadcast(lookup), "to_address", how)
    return preaggregate(txns).join(lookup, "to_address", how)


def join_address_list(
    txns: DataFrame, address_list: DataFrame, *label_cols: str
) -> DataFrame:
    """Join :func:`select_valid_txns` output by recipient to a list's ``address``, counting each matching entry.

    Duplicate list entries scale the measures and ``txn_count`` instead of producing duplicate joined rows.
    """
    return join_weighted_addresses(
        txns, count_address_occurrences(address_list, *label_cols)
    )


def count_address_occurrences(address_list: DataFrame, *label_cols: str) -> DataFrame:
    """Count list entries by ``to_address`` and the label columns, as ``copies``."""
    return address_list.groupBy(col("address").alias("to_address"), *label_cols).agg(
        count("*").alias("copies")
    )


def join_weighted_addresses(txns: DataFrame, address_counts: DataFrame) -> DataFrame:
    """Join as in :func:`join_address_list`, using precomputed :func:`count_address_occurrences` output."""
    weighted_cols = {
        name: col(name) * col("copies")
        for name in (*MEASURES, "txn_count")
        if name in txns.columns
    }
    return (
        join_on_recipient(txns, address_counts)
        .withColumns(weighted_cols)
        .drop("copies")
    )


def recipient() -> Column:
    """Return ``to_address`` aliased to ``address``, the column name used in reports."""
    return col("to_address").alias("address")


def once(txns: DataFrame, *columns: Column | str, sift: bool = False) -> DataFrame:
    """Deduplicate transactions, returning ``hash`` and the given columns.

    With ``sift``, only duplicate candidates are shuffled. That requires two extra scans of ``txns``,
    so use it on stored tables rather than join results.
    """
    projected = txns.select("hash", *columns)
    # Rows with the same hash are identical, so extra keys are safe. Non-key string columns would force a sort.
    dedup_keys = [name for name, dtype in projected.dtypes if dtype == "string"]
    if not sift:
        return projected.dropDuplicates(dedup_keys)
    unique_txns, duplicate_candidates = split_duplicate_candidates(projected, "hash")
    return unique_txns.union(duplicate_candidates.dropDuplicates(dedup_keys))


def distinct_addresses(
    address_list: DataFrame, output_col: str = "address"
) -> DataFrame:
    """Return the distinct addresses of a contract or scam list as ``output_col``."""
    return address_list.select(col("address").alias(output_col)).distinct()


def filter_sent_to(
    txns: DataFrame, address_list: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated transactions to listed addresses, with ``hash``, ``to_address`` and ``columns``."""
    return _filter_by_listed_address("to_address", txns, address_list, *columns)


def filter_sent_from(
    txns: DataFrame, address_list: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated transactions from listed addresses, with ``hash``, ``from_address`` and ``columns``."""
    return _filter_by_listed_address("from_address", txns, address_list, *columns)


def aggregate_received(
    txns: DataFrame, address_list: DataFrame, columns: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate deduplicated incoming transactions per distinct listed ``address``, with nulls if there are none."""
    addresses = distinct_addresses(address_list, "to_address")
    grouped = once(
        prefilter(txns, addresses, "to_address"), "to_address", *columns
    ).groupBy("to_address")
    return addresses.join(
        grouped.agg(*aggregates), "to_address", "left"
    ).withColumnRenamed("to_address", "address")


def is_transfer() -> Column:
    """Return a predicate for transactions that send a positive value between two different addresses."""
    has_both_addresses = is_address("from_address") & is_address("to_address")
    return (
        has_both_addresses
        & (col("from_address") != col("to_address"))
        & (col("value") > 0)
    )


def _filter_by_listed_address(
    join_key: str, txns: DataFrame, address_list: DataFrame, *columns: Column | str
) -> DataFrame:
    matches = lookup_join(
        txns.select("hash", join_key, *columns),
        distinct_addresses(address_list, join_key),
        join_key,
        "left_semi",
    )
    return once(matches, *matches.drop("hash").columns)
