"""Column expressions for addresses, call data and hex strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, substring, translate, trim, when

from chaintally.functions.columns import as_column

HEX_PREFIX = "0x"
BITS_PER_HEX_DIGIT = 4
SELECTOR_LENGTH = 10


def hex_bits(text: Column | str) -> Column:
    """Return the number of bits a hex string encodes, or 0 if null or empty. The prefix is assumed, not validated."""
    char_count = length(text).cast("bigint")
    return when(
        char_count > 0, (char_count - len(HEX_PREFIX)) * BITS_PER_HEX_DIGIT
    ).otherwise(0)


def is_address(text: Column | str) -> Column:
    """Check that a sender or recipient address is neither null nor empty."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def normal_address(text: Column | str) -> Column:
    """Normalize an address by trimming spaces and lowercasing ASCII letters. Other letters keep their case."""
    trimmed = trim(text)
    lowercased = translate(trimmed, ascii_uppercase, ascii_lowercase)
    # Nearly every address is already lowercase, and this check is much cheaper than translate().
    return when(lower(trimmed) == trimmed, trimmed).otherwise(lowercased)


def method_selector(call_data: Column | str) -> Column:
    """Extract the method selector from a transaction's call data, or return ``''`` if there is none."""
    selector = substring(call_data, 1, SELECTOR_LENGTH)
    return when(length(selector) == SELECTOR_LENGTH, selector).otherwise("")
