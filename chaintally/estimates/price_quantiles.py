"""Gas price quantiles, which are more robust to outliers than the mean."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, count_if, percentile_approx

from chaintally.analyses.transactions import TIME, distinct_addresses
from chaintally.functions.amounts import AMOUNT
from chaintally.functions.calendar import month_label, month_start
from chaintally.functions.columns import all_not_null
from chaintally.operators.joins import lookup_join
from chaintally.operators.quantiles import lower_quantile, rank_histogram
from chaintally.storage.scratch import materialize_with_metric

# Limits the rank error to 1/1000 of the month's call count.
ACCURACY = 1_000
_MAX_EXACT_DOUBLE_INT = 2**53


def monthly_price_quantiles(
    txns: DataFrame, contracts: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return the monthly contract call count and approximate gas price percentiles, each an observed price."""
    month = month_start(TIME).alias("month")
    priced_txns = txns.filter(all_not_null("gas_price", TIME)).select(
        "to_address", month, "gas_price"
    )
    calls = lookup_join(
        priced_txns,
        distinct_addresses(contracts, "to_address"),
        "to_address",
        "left_semi",
    )

    approx_prices = percentile_approx(
        col("gas_price").cast("double"), [pct / 100 for pct in percentiles], ACCURACY
    )
    loses_precision = array_max("prices") >= _MAX_EXACT_DOUBLE_INT
    monthly_stats, imprecise_month_count = materialize_with_metric(
        calls.groupBy("month").agg(
            count("*").alias("txn_count"), approx_prices.alias("prices")
        ),
        count_if(loses_precision),
    )
    estimates = (
        col("prices")[index].cast("bigint").cast(AMOUNT)
        for index in range(len(percentiles))
    )
    report = monthly_stats.filter(~loses_precision).select(
        "month", "txn_count", *estimates
    )

    # The approximation uses doubles. Fall back to exact quantiles for months where that could lose precision.
    if imprecise_month_count:
        histogram = (
            lookup_join(
                calls, monthly_stats.filter(loses_precision), "month", "left_semi"
            )
            .groupBy("month", "gas_price")
            .count()
        )
        exact_quantiles = (
            lower_quantile("gas_price", Fraction(pct, 100)) for pct in percentiles
        )
        ranked = rank_histogram(histogram, ["month"], "gas_price", "count")
        report = report.union(
            ranked.groupBy("month").agg(F.sum("count"), *exact_quantiles)
        )
    percentile_cols = (f"p{pct}" for pct in percentiles)
    return report.toDF("month", "txn_count", *percentile_cols).withColumn(
        "month", month_label("month")
    )
