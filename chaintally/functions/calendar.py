"""Conversions from epoch seconds to UTC days and months.

These use dates rather than timestamps, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_from_unix_date, floor, trunc

from chaintally.functions.columns import as_column

SECONDS_PER_DAY = 86_400
# 9999-12-31 23:59:59 UTC, the latest timestamp the exports can represent.
LAST_EPOCH_SECOND = 253_402_300_799


def utc_day(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(
        floor(as_column(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    )


def month_start(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(utc_day(epoch_seconds), "month")


def month_label(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``, which sorts chronologically."""
    return date_format(day, "yyyy-MM")
