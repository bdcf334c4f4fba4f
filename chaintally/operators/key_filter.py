"""A DataFrame-backed Bloom filter that separates out most non-matching rows before a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from chaintally.storage.scratch import materialize

# Each key sets a few bits in one 64-bit word. The word count bounds the broadcast size regardless of the key count.
NUM_WORDS = 1 << 18
BITS_PER_KEY = 3


class KeyFilter:
    """Bloom filter over the join keys of a DataFrame.

    The false positive rate is about 3% at eight keys per word and rises with more keys. There are no false negatives.
    """

    def __init__(self, keys_df: DataFrame, on: str, words: int = NUM_WORDS):
        self._on = on
        self._type = keys_df.schema[on].dataType
        self._word_count = words
        word_index, bitmask = self._place(keys_df)
        self._words = materialize(
            keys_df.groupBy(word_index.alias("word")).agg(bit_or(bitmask).alias("bits"))
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return self._join(df, "left_semi")

    def excluded(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = self._place(df)
        might_contain = (self._words["word"] == word_index) & (
            self._words["bits"].bitwiseAND(bitmask) == bitmask
        )
        return df.join(
            broadcast(self._words), might_contain & df[self._on].isNotNull(), how
        )

    def _place(self, df: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(df[self._on].try_cast(self._type))
        bitmask = lit(0).cast("long")
        for index in range(BITS_PER_KEY):
            position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), position)
            )
        return (
            pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(self._word_count)),
            bitmask,
        )
