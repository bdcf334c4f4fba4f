"""Tests for the row, byte and label limits on training samples."""

import pytest
from pyspark.sql.functions import col, lpad, when

from chaintally.llm.frames import MAX_CLASSES, bounded_sample
from tests.comparison import assert_rows, collect_rows


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    text = when(col("id") % 3 == 0, "a flood!!!").otherwise(
        lpad(col("id").cast("string"), 10, "0")
    )
    df = spark.range(5000).select(
        when(col("id") > 0, col("id") < 8).alias("label"), text.alias("text")
    )

    sample = bounded_sample(df, rows_per_label=50, bytes_per_label=305)

    assert_rows(sample.groupBy("label").count(), [(True, 6), (False, 30)])
    assert_rows(bounded_sample(df.repartition(3), 50, 305), collect_rows(sample))
    assert bounded_sample(df, 50).count() == 56


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different labels"):
        bounded_sample(spark.range(MAX_CLASSES + 1).toDF("label"), 1)
