"""Read CSV exports line by line.

Lines are split on every comma, ignoring quotes, and are well-formed if they have the expected number of fields.
Spark's CSV reader can't apply that rule: it respects quotes, and which lines it treats as malformed depends on the
columns that a query selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
)

from chaintally.functions.columns import with_column_computed_once
from chaintally.sources.layouts import Layout
from chaintally.storage.files import HadoopPath
from chaintally.storage.tables import resolve_current_paths

LINE_SCHEMA = "line_id bigint, file_name string, received_at timestamp, line string"

# Possible values of the ``shape`` column, which classifies each line.
HEADER = "header"
MALFORMED = "wrong_field_count"
WELL_FORMED = "whole"

# For each export: the name of its line table, and the name of its text file or folder of text files.
_STANDARD_NAMES = {
    "blocks": ("block_lines.parquet", "blocks.csv"),
    "transactions": ("txn_lines.parquet", "transactions.csv"),
    "contracts": ("contract_lines.parquet", "contracts.csv"),
    "scams": ("scam_lines.parquet", "scams.csv"),
}


@dataclass(frozen=True)
class Exports:
    """Locations of the four exports. A job needs only the locations that it reads."""

    blocks: str | None = None
    transactions: str | None = None
    contracts: str | None = None
    scams: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, location: str) -> Exports:
        """Locate the exports in a folder by their standard names, preferring line tables over text files."""
        folder = HadoopPath(spark, location)
        return cls(
            **{
                export: (
                    folder
                    / (table_name if (folder / table_name).exists() else csv_name)
                ).location
                for export, (table_name, csv_name) in _STANDARD_NAMES.items()
            }
        )

    def location(self, export: str) -> str:
        location = getattr(self, export)
        if location is None:
            raise ValueError(f"no location is given for the {export} export")
        return location


def is_table(location: str) -> bool:
    """Check whether a location refers to a Parquet table rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, location: str, numbered: bool = True) -> DataFrame:
    """Read the lines of an export into a DataFrame with :data:`LINE_SCHEMA`.

    ``location`` is a line table ending in ``.parquet``, a text file, a folder or glob of text files, or the output
    folder of a job that writes CSV. Line IDs generated for text files are not stable across runs, so jobs that
    compare lines across runs should pass ``numbered=False``.
    """
    if is_table(location):
        return spark.read.schema(LINE_SCHEMA).parquet(location)
    return text_as_lines(
        spark.read.text(resolve_current_paths(spark, location)), numbered
    )


def text_as_lines(text_df: DataFrame, numbered: bool) -> DataFrame:
    """Convert a text scan to lines, with the full path as ``file_name`` and the modification time as ``received_at``."""
    return text_df.select(
        (monotonically_increasing_id() if numbered else lit(None).cast("bigint")).alias(
            "line_id"
        ),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line"),
    )


def list_file_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct ``file_name`` values of an export without reading any line contents."""
    if is_table(location):
        return read_lines(spark, location).select("file_name").distinct()
    files = spark.read.format("binaryFile").load(resolve_current_paths(spark, location))
    return files.select(col("_metadata.file_path").alias("file_name")).distinct()


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line on commas into a new array column, ``fields``."""
    return with_column_computed_once(lines, "fields", split("line", ","))


def is_header(layout: Layout) -> Column:
    """Check whether a line matches the header. Files may have no header, and concatenated files have headers mid-file."""
    return col("line") == layout.header


def has_all_fields(layout: Layout) -> Column:
    """Check whether a split line has exactly the number of fields in the layout."""
    return size("fields") == len(layout.fields)


def inspect_lines(lines: DataFrame, layout: Layout, *columns: str) -> DataFrame:
    """Return every line with its ``shape`` and the given layout columns (all by default).

    The shape is :data:`HEADER`, :data:`MALFORMED` or :data:`WELL_FORMED`; only well-formed lines populate the columns.
    An invalid number becomes null without invalidating the line, since each analysis requires different fields.
    """
    shape = (
        when(is_header(layout), HEADER)
        .when(has_all_fields(layout), WELL_FORMED)
        .otherwise(MALFORMED)
    )
    typed_struct = struct(
        *(
            layout.column(col("fields"), name).alias(name)
            for name in columns or layout.columns
        )
    )
    classified = split_lines(lines).withColumn("shape", shape)
    validated = classified.withColumn(
        "fields", when(col("shape") == WELL_FORMED, col("fields"))
    )
    return with_column_computed_once(validated, "typed", typed_struct).select(
        *lines.columns, "shape", "typed.*"
    )


def parse_lines(lines: DataFrame, layout: Layout, *columns: str) -> DataFrame:
    """Parse each well-formed line into a typed row with the given layout columns (all by default)."""
    return (
        inspect_lines(lines, layout, *columns)
        .filter(col("shape") == WELL_FORMED)
        .drop(*lines.columns, "shape")
    )
