"""Shared DataFrame helpers for applying vectorized functions to text and sampling training data."""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chaintally.llm.texts import CHUNK_BYTES, iter_chunks

# Higher cardinality suggests the wrong label column, and would make the model too large to send to the tasks.
MAX_CLASSES = 256

_SAMPLE_HASH_RANGE = 1 << 40


def valid_utf8_text(column: Column | str = "text") -> Column:
    """Return the column with invalid UTF-8 sequences replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def map_text_chunks(
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct column from ``text`` with an Arrow UDF. ``func`` maps a chunk to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                columns = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(func(chunk), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for each filter on its result.
    return arrow_udf(apply, schema).asNondeterministic()(valid_utf8_text())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name() -> str:
    return f"_{uuid4().hex}"


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping labels other than 0 or 1 and documents with conflicting labels."""
    valid_df = labels.select("doc_id", col("label").try_cast("int").alias("label"))
    valid_df = valid_df.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.where("label = highest").drop("highest")


def bounded_sample(
    df: DataFrame, rows_per_label: int, bytes_per_label: int | None = None
) -> DataFrame:
    """Return a stratified sample of distinct rows, capped per non-null ``label`` by row count and ``text`` bytes.

    Rows are selected by content hash, so the sample is independent of row order and partitioning. Texts are never
    truncated, and only about twice the sample size is shuffled. Raises ``ValueError`` if there are more than
    :data:`MAX_CLASSES` distinct labels.
    """
    label = col("label").cast("string")
    df = df.where(label.isNotNull())
    label_counts = df.groupBy(label).count().take(MAX_CLASSES + 1)
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} different labels")
    if not label_counts:
        return df
    fractions = create_map(
        *(
            lit(value)
            for name, count in label_counts
            for value in (name, 2 * rows_per_label / count)
        )
    )
    row_hash = pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE))
    sampled_df = df.where(row_hash < fractions[label] * _SAMPLE_HASH_RANGE)

    label_window = Window.partitionBy("label").orderBy(row_hash, *df.columns)
    within_limits = row_number().over(label_window) <= rows_per_label
    if bytes_per_label is not None:
        sampled_df = sampled_df.where(octet_length("text") <= bytes_per_label)
        within_limits &= (
            F.sum(octet_length("text")).over(label_window) <= bytes_per_label
        )
    return (
        sampled_df.distinct()
        .withColumn("fits", within_limits)
        .where("fits")
        .drop("fits")
    )


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
