"""Aggregation by calendar month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from chaintally.functions.calendar import month_label, month_start


def aggregate_by_month(
    df: DataFrame,
    *aggregates: Column,
    by: Sequence[Column | str] = (),
    time: str = "block_timestamp"
) -> DataFrame:
    """Aggregate by the columns ``by`` and the UTC ``month`` (``YYYY-MM``). Null timestamps group under a null month."""
    # Date formatting costs more than the rest of the aggregation, so format once per group rather than per row.
    totals = df.groupBy(*by, month_start(time).alias("month")).agg(*aggregates)
    return totals.withColumn("month", month_label("month"))
