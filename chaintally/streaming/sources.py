"""Streaming file sources, and replay of stored tables as streams for backfills."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from chaintally.sources.exports import LINE_SCHEMA, is_table, text_as_lines
from chaintally.sources.ledger import Ledger
from chaintally.storage.scratch import scratch_folder
from chaintally.storage.tables import VersionedFolder


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a directory."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(location)


def stream_lines(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a line table or a directory of text files. Lines from text files have no ``line_id``."""
    if is_table(location):
        return stream_table(spark, location, LINE_SCHEMA, files_per_batch)
    return text_as_lines(
        _build_stream_reader(spark, files_per_batch).text(location), numbered=False
    )


def replay(
    ledger: Ledger, table_name: str, columns: Sequence[str], num_batches: int = 3
) -> DataFrame:
    """Replay the selected columns of a full ledger table as a stream of about ``num_batches`` batches.

    A plain table with enough files is read in place. A versioned table, or one with too few files to split into
    batches, is first copied into smaller scratch files.
    """
    spark = ledger.spark
    location = ledger.location(table_name)
    df = ledger.table(table_name).select(*columns)
    num_files = len(df.inputFiles())
    if num_files < num_batches or VersionedFolder(spark, location).parts():
        location = scratch_folder(spark, "replay")
        df.write.option("maxRecordsPerFile", df.count() // num_batches + 1).parquet(
            location
        )
        num_files = len(spark.read.schema(df.schema).parquet(location).inputFiles())
    return stream_table(
        spark, location, df.schema, max(1, round(num_files / num_batches))
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
