"""Storage overhead of the five hex-encoded block columns, in bits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from chaintally.functions.amounts import sum_or_zero
from chaintally.functions.calendar import month_label, month_start
from chaintally.functions.text import hex_bits
from chaintally.sources.exports import has_all_fields, is_header, split_lines
from chaintally.sources.layouts import BLOCKS, HEX_COLUMNS


def overhead_bits(blocks: DataFrame) -> DataFrame:
    """Return the ``total_bits`` across all block rows as a single row, or no rows if there are no blocks."""
    return blocks.agg(F.sum(_sum_hex_bits(*HEX_COLUMNS)).alias("total_bits")).dropna()


def export_overhead_bits(block_lines: DataFrame) -> DataFrame:
    """Return ``total_bits`` for a raw export's data lines and, separately, ``header_bits`` for its header lines."""
    bits = _sum_hex_bits(*(BLOCKS.column(col("fields"), name) for name in HEX_COLUMNS))
    return (
        split_lines(block_lines)
        .filter(has_all_fields(BLOCKS))
        .agg(
            F.sum(when(~is_header(BLOCKS), bits)).alias("total_bits"),
            sum_or_zero(when(is_header(BLOCKS), bits)).alias("header_bits"),
        )
        .dropna()
    )


def monthly_column_overhead(blocks: DataFrame) -> DataFrame:
    """Return the size in bits of each hex column per month, both in total and for distinct values only."""
    value_counts = (
        blocks.select("number", month_start("timestamp").alias("month"), *HEX_COLUMNS)
        .distinct()
        .unpivot("month", list(HEX_COLUMNS), "column_name", "text")
        .groupBy("month", "column_name", "text")
        .agg(count("*").alias("blocks"))
    )
    totals = value_counts.groupBy("month", "column_name").agg(
        F.sum("blocks").alias("block_count"),
        F.sum(hex_bits("text") * col("blocks")).alias("total_bits"),
        F.sum(hex_bits("text")).alias("distinct_bits"),
    )
    return totals.withColumn("month", month_label("month"))


def _sum_hex_bits(*columns: Column | str) -> Column:
    return sum(map(hex_bits, columns))
