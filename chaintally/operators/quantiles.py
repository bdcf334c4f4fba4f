"""Exact quantiles of groups of any size, from a histogram with one row per group and value."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chaintally.operators.running import group_sum, running_sum, with_running_aggregates


def rank_histogram(
    histogram: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative and total counts per group, so :func:`lower_quantile` can be used alongside other aggregates."""
    return with_running_aggregates(
        histogram,
        by=by,
        order=[value_col],
        _rank=running_sum(count_col),
        _size=group_sum(count_col),
    )


def lower_quantile(value_col: str, q: Fraction) -> Column:
    """Return an aggregate expression for the value at rank ``ceil(q * n)`` of a ranked histogram."""
    return F.min(
        when(col("_rank") * q.denominator >= col("_size") * q.numerator, col(value_col))
    )


def lower_median(value_col: str) -> Column:
    """Return an aggregate expression for the value at rank ``ceil(n / 2)`` of a ranked histogram."""
    return lower_quantile(value_col, Fraction(1, 2))
