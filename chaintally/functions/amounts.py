"""Arithmetic on amounts, which can exceed 64 bits and are summed without loss of precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from chaintally.functions.columns import as_column

AMOUNT = "decimal(38,0)"
BASE_UNITS_PER_COIN = 1e18


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0.

    Means are computed as the ratio of an exact sum to a count, so they don't depend on row order.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
