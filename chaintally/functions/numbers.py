"""Strict parsers for the numeric fields of an export line. Malformed or out-of-range values return null.

Spark's casts alone are too lenient: they accept tabs and non-ASCII digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, regexp_replace, when

from chaintally.functions.amounts import AMOUNT
from chaintally.functions.calendar import LAST_EPOCH_SECOND

# The two accepted formats: digits only, and digits with an optional fraction and exponent.
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_NUMBER = r"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_NEGATIVE_NUMBER = r"^ *+-[0.]*+[1-9]"


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, rejecting forms such as ``1.5`` and ``1e3``."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse a number as an integer of up to 38 digits, rounding half away from zero."""
    return when(text.rlike(_INTEGER), text.try_cast(AMOUNT)).otherwise(
        _parse_decimal(text, AMOUNT)
    )


def parse_quantity(text: Column) -> Column:
    """Parse a number as a 64-bit integer, rounding half away from zero."""
    return coalesce(
        parse_integer(text), _parse_decimal(text, AMOUNT).try_cast("bigint")
    )


def parse_whole_seconds(text: Column) -> Column:
    """Parse epoch seconds in integer format."""
    return _valid_epoch_or_null(parse_integer(text))


def parse_seconds(text: Column) -> Column:
    """Parse epoch seconds in any numeric format, truncating fractional seconds."""
    # The cast would round a long run of nines up to the next second. A timestamp has at most twelve integer digits,
    # so a thirteenth nine is part of the fraction and can safely be replaced with an eight.
    rounding_safe_text = regexp_replace(text, "9{13}", "9999999999998")
    truncated = when(
        ~text.rlike(_NEGATIVE_NUMBER),
        floor(_parse_decimal(rounding_safe_text, "decimal(38,26)")).cast("bigint"),
    )
    return _valid_epoch_or_null(coalesce(parse_integer(text), truncated))


def parse_flag(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings ``True`` and ``False``."""
    return when(text == "True", True).when(text == "False", False)


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # Check the magnitude first, because the decimal cast would expand an exponent like 1e-999999999.
    magnitude = F.abs(text.try_cast("double"))
    parsed = when(magnitude < 0.1, lit(0).cast(decimal_type)).when(
        magnitude < 1e39, text.try_cast(decimal_type)
    )
    return when(text.rlike(_NUMBER), parsed)


def _valid_epoch_or_null(epoch_seconds: Column) -> Column:
    return when(epoch_seconds.between(0, LAST_EPOCH_SECOND), epoch_seconds)
