"""Deduplicate redelivered rows in a stream."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Keep one row per key, no matter how far apart the duplicates arrive.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key.
    Rows are therefore deduplicated map-side first, so skew from a heavily duplicated row can't stall a batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )
