"""Top-k reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def top_k(df: DataFrame, metric_col: str, key_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows in descending metric order, breaking ties by ascending key.

    Spark keeps a heap of ``k`` rows in each task and never sorts the whole input.
    """
    return df.orderBy(desc(metric_col), key_col).limit(k)


def rank_top_k(df: DataFrame, metric_col: str, key_col: str, k: int) -> DataFrame:
    """Return :func:`top_k` with a leading 1-based ``position`` column. The window runs over only those ``k`` rows."""
    position = row_number().over(Window.orderBy(desc(metric_col), key_col))
    return top_k(df, metric_col, key_col, k).select(position.alias("position"), "*")
