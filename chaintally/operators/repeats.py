"""Pre-filtering of rows with unique keys, so that deduplication doesn't have to shuffle them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from chaintally.operators.key_filter import KeyFilter
from chaintally.storage.scratch import materialize

_DIGEST_COLUMN = "_digest"


def split_duplicate_candidates(rows: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and possible duplicates. Null keys compare as equal.

    Only a 64-bit digest of each key is shuffled, and only a :class:`KeyFilter` is broadcast. A collision in either
    only adds a false positive to the possible duplicates. The input is read three times and must be deterministic.
    """
    hashed = rows.withColumn(_DIGEST_COLUMN, xxhash64(on))
    # Sorting uses less memory than counting, and Spark shuffles only the first two rows per digest from each task.
    row_number = F.row_number().over(
        Window.partitionBy(_DIGEST_COLUMN).orderBy(_DIGEST_COLUMN)
    )
    duplicate_digests = materialize(
        hashed.select(_DIGEST_COLUMN, row_number.alias("place"))
        .filter("place = 2")
        .drop("place")
    )
    key_filter = KeyFilter(duplicate_digests, _DIGEST_COLUMN)
    return key_filter.excluded(hashed).drop(_DIGEST_COLUMN), key_filter.possible(
        hashed
    ).drop(_DIGEST_COLUMN)
