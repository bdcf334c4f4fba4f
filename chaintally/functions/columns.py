"""Helpers for columns of any type."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: Column | str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet scans."""
    return reduce(
        and_, (as_column(column).isNotNull() for column in columns), lit(True)
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating it.

    Spark inlines a projection into every filter that references it, which makes parsing several times slower. It doesn't
    inline through a generator, so exploding a single-element array acts as an optimization barrier.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
