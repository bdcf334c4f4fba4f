"""Test the column expressions against Python's exact arithmetic."""

import re
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from chaintally.functions.calendar import (
    LAST_EPOCH_SECOND,
    month_label,
    month_start,
    utc_day,
)
from chaintally.functions.numbers import (
    parse_amount,
    parse_flag,
    parse_integer,
    parse_quantity,
    parse_seconds,
    parse_whole_seconds,
)
from chaintally.functions.text import (
    hex_bits,
    is_address,
    method_selector,
    normal_address,
)
from tests.ledgers import SEPTEMBER_2015, make_df

EDGE_CASE_NUMBERS = [
    *[
        "",
        " ",
        "-",
        ".",
        "e5",
        "1e",
        "nan",
        "inf",
        "Infinity",
        "1_000",
        "0x4e20",
        "12 000",
        "\t5",
        "5\n",
        "٣",
        "5d",
    ],
    *[
        "0",
        "-0",
        "+5",
        " 5 ",
        "5.",
        ".5",
        "-0.5",
        "1.5",
        "2.5",
        "0.49999999999999999999999",
        "21000.0",
        "2.5E+19",
    ],
    *[
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        f"{2**63 - 1}.5",
        "9" * 38,
        "9" * 39,
        "9" * 38 + ".5",
        "0" * 50 + "1",
    ],
    *[
        "1e38",
        "9.9e37",
        "0e400",
        "1e400",
        "1e-400",
        "-1e-400",
        "1e-999999999",
        "1e2147483647",
        "0.01e39",
    ],
    *[
        str(LAST_EPOCH_SECOND),
        f"{LAST_EPOCH_SECOND}.9",
        str(LAST_EPOCH_SECOND + 1),
        "-0.0",
        "-0.0000000000001",
    ],
    *["1441065599." + "9" * 40, "9" * 45 + "e-36", "9" * 12 + "." + "9" * 30 + "e-3"],
]


def evaluate(spark, expression, values, data_type="string"):
    input_df = make_df(spark, f"input {data_type}", [(value,) for value in values])
    return [value for (value,) in input_df.select(expression(col("input"))).collect()]


def parse_exact_integer(text, rounding_mode, low, high):
    """Parse text as an integer, or return None if invalid or out of range. Non-integer syntax needs a rounding mode."""
    pattern = (
        r"[0-9]+"
        if rounding_mode is None
        else r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    if not re.fullmatch(f" *[+-]?{pattern} *", text):
        return None
    rounded = Decimal(text).to_integral_value(rounding_mode)
    return int(rounded) if low <= rounded <= high else None


@pytest.mark.parametrize(
    ("parser", "mode", "low", "high"),
    [
        (parse_integer, None, -(2**63), 2**63 - 1),
        (parse_whole_seconds, None, 0, LAST_EPOCH_SECOND),
        (parse_quantity, ROUND_HALF_UP, -(2**63), 2**63 - 1),
        (parse_amount, ROUND_HALF_UP, 1 - 10**38, 10**38 - 1),
        (parse_seconds, ROUND_FLOOR, 0, LAST_EPOCH_SECOND),
    ],
)
def test_numeric_parsers_match_exact_arithmetic(spark, parser, mode, low, high):
    rng = Random(1)
    texts = EDGE_CASE_NUMBERS + [
        "".join(rng.choices("0019955 .e-+", k=rng.randint(1, 8))) for _ in range(3000)
    ]
    assert dict(zip(texts, evaluate(spark, parser, texts))) == {
        text: parse_exact_integer(text, mode, low, high) for text in texts
    }


def test_parse_flag_requires_exact_match(spark):
    assert evaluate(spark, parse_flag, ["True", "False", "true", " True", ""]) == [
        True,
        False,
        None,
        None,
        None,
    ]


def test_days_and_months_are_utc(spark):
    timestamps = [0, SEPTEMBER_2015 - 1, SEPTEMBER_2015, LAST_EPOCH_SECOND, None]
    days = evaluate(
        spark, lambda timestamp: utc_day(timestamp).cast("string"), timestamps, "bigint"
    )
    months = evaluate(
        spark,
        lambda timestamp: month_label(month_start(timestamp)),
        timestamps,
        "bigint",
    )
    assert days == ["1970-01-01", "2015-08-31", "2015-09-01", "9999-12-31", None]
    assert months == ["1970-01", "2015-08", "2015-09", "9999-12", None]


def test_hex_bits_counts_characters_after_assumed_prefix(spark):
    assert evaluate(spark, hex_bits, ["0xaabb", "0x", "f", "", None, "0x😀"]) == [
        16,
        0,
        -4,
        0,
        0,
        4,
    ]


def test_normal_address_only_trims_spaces_and_lowercases_ascii(spark):
    assert evaluate(spark, normal_address, [" 0xAb ", "0xÉA", "\t0xa", None]) == [
        "0xab",
        "0xÉa",
        "\t0xa",
        None,
    ]


def test_addresses_and_selectors(spark):
    assert evaluate(spark, is_address, ["0xa", " ", "", None]) == [
        True,
        True,
        False,
        False,
    ]
    assert evaluate(spark, method_selector, ["0x12345678ff", "0x1234567", None]) == [
        "0x12345678",
        "",
        "",
    ]
