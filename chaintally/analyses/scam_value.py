"""Scam revenue (the value sent to listed addresses), aggregated by listing attributes.

A payment counts once per listing of its recipient. All months use the listing's current status.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from chaintally.analyses.transactions import (
    TIME,
    VALUE_TIME_COLUMNS,
    preaggregate_for_join,
    join_address_list,
    select_valid_txns,
)
from chaintally.functions.amounts import ratio
from chaintally.operators.joins import lookup_join
from chaintally.operators.periods import aggregate_by_month
from chaintally.operators.ranking import top_k

STATUSES = ("Active", "Inactive", "Suspended", "Offline")


def scam_revenue(txns: DataFrame, scams: DataFrame) -> DataFrame:
    """Return ``total_value`` per ``category``, ``status`` and ``month``.

    Functions with a ``revenue`` parameter roll this result up further.
    """
    payments = join_address_list(
        preaggregate_for_join(select_valid_txns(txns, VALUE_TIME_COLUMNS), scams),
        scams,
        "category",
        "status",
    )
    return aggregate_by_month(
        payments, F.sum("value").alias("total_value"), by=["category", "status"]
    )


def value_by(revenue: DataFrame, *group_cols: str) -> DataFrame:
    """Sum revenue by any subset of ``category``, ``status`` and ``month``."""
    return revenue.groupBy(*group_cols).agg(F.sum("total_value").alias("total_value"))


def value_by_category(revenue: DataFrame) -> DataFrame:
    """Return revenue per scam category, highest first."""
    return value_by(revenue, "category").orderBy(desc("total_value"), "category")


def monthly_value(revenue: DataFrame) -> DataFrame:
    """Return total scam revenue per month, in chronological order."""
    return value_by(revenue, "month").orderBy("month")


def top_scams_by_value(txns: DataFrame, scams: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` scams by revenue across all their addresses."""
    # Pre-aggregate payments by address before the join, since one address can map to many scam ids.
    address_totals = preaggregate_for_join(
        select_valid_txns(txns, VALUE_TIME_COLUMNS).drop(TIME), scams
    ).withColumnRenamed("to_address", "address")
    listings = scams.groupBy("address", "id").agg(count("*").alias("copies"))
    total = F.sum(col("value") * col("copies")).alias("total_value")
    return top_k(
        lookup_join(listings, address_totals, "address").groupBy("id").agg(total),
        "total_value",
        "id",
        k,
    )


def category_trend(revenue: DataFrame) -> DataFrame:
    """Return each category's monthly revenue, share of the month and running total."""
    # Window partitions stay small: one row per category and one row per month, respectively.
    month_total = F.sum("total_value").over(Window.partitionBy("month"))
    running_total = F.sum("total_value").over(
        Window.partitionBy("category").orderBy("month")
    )
    return value_by(revenue, "category", "month").withColumns(
        {
            "month_share": ratio("total_value", month_total),
            "running_value": running_total,
        }
    )


def status_timeline(
    revenue: DataFrame, statuses: Sequence[str] = STATUSES
) -> DataFrame:
    """Return monthly revenue per category for the given statuses, numbered chronologically within each status."""
    filtered = revenue.filter(col("status").isin(*statuses)).select(
        "status", "category", "month", "total_value"
    )
    return _with_position(filtered, by=["status"], order=["month", "category"])


def status_summary(revenue: DataFrame) -> DataFrame:
    """Return revenue per category and status, with rows numbered by status and then category."""
    return _with_position(
        value_by(revenue, "category", "status"), by=[], order=["status", "category"]
    )


def _with_position(
    report: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Window partitions stay small: one row per category and month, or per category and status.
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return report.withColumn("position", position).orderBy(*by, "position")
