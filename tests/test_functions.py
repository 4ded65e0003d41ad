"""Tests for strict timestamp and number parsing, and time arithmetic in any session time zone.

All malformed values are synthetic.
"""

import random
from datetime import UTC
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct, unix_seconds

from shelfpulse.functions import times
from shelfpulse.functions.numbers import DecimalText, parse_id, parse_price
from shelfpulse.schemas import STRING, TIMESTAMP, schema
from tests.support import at, create_df, session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a function that evaluates an expression on column ``x`` and maps inputs to results."""

    def evaluate_expression(expression, values, data_type=STRING):
        input_df = create_df(spark, [(value,) for value in values], schema(x=data_type))
        return dict(input_df.select("x", expression).collect())

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_parse_event_time_requires_exact_format(evaluate):
    valid = {
        "2024-02-29 23:59:59 UTC": at("2024-02-29 23:59:59"),
        "2024-03-10 02:30:00 UTC": at("2024-03-10 02:30"),
        "1969-12-31 23:00:00 UTC": at("1969-12-31 23:00"),
    }
    invalid = [
        None,
        "",
        "2023-02-29 10:00:00 UTC",
        "2024-10-01 24:00:00 UTC",
        "2024-10-01 10:00:60 UTC",
        "2024-10-01 10:00:00",
        "2024-10-01T10:00:00 UTC",
        "2024-10-01 10:00:00 UTC\n",
        "2024-10-1 10:00:00.1 UTC",
        "２０２４-10-01 10:00:00 UTC",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(times.parse_event_time("x"), expected) == expected


def test_parse_day_first_time_requires_exact_format(evaluate):
    expected = {
        "2/11/24\t08:05:00\tUTC": at("2024-11-02 08:05"),
        "02/01/99\t00:00:00\tUTC": at("2099-01-02 00:00"),
        "11/13/24\t08:05:00\tUTC": None,
        "2/11/2024\t08:05:00\tUTC": None,
        "2/11/24 08:05:00 UTC": None,
        "2024-11-02 08:05:00 UTC": None,
    }
    assert evaluate(times.parse_day_first_time("x"), expected) == expected


def test_parse_id_accepts_only_integers_and_preserves_precision(evaluate):
    valid = {str(number): number for number in (0, -5, 2**53 + 1, 2**63 - 1)} | {
        "007": 7
    }
    expected = valid | dict.fromkeys(
        [None, "", " 1", "1.0", "1e3", "0x1", "1L", str(2**63)]
    )
    assert evaluate(parse_id("x"), expected) == expected


def test_parse_price_accepts_only_finite_decimals(evaluate):
    valid = {"2.50": 2.5, "-1": -1.0, ".5": 0.5, "1e2": 100.0}
    expected = valid | dict.fromkeys(
        ["", "4,90", "NaN", "Infinity", "1e999", "2d", " 2", "free"]
    )
    assert evaluate(parse_price("x"), expected) == expected


def test_decimal_text_matches_python_decimal(evaluate):
    rng = random.Random(5)
    samples = [
        "9223372036854775807.9",
        "-9223372036854775808",
        "9223372036854775808",
        "-0.0",
        "5.",
    ]
    for _ in range(400):
        digits = "".join(rng.choices("00199", k=rng.randint(1, 24)))
        point_index = rng.randint(0, len(digits))
        mantissa = rng.choice(
            [digits, f"{digits[:point_index]}.{digits[point_index:]}"]
        )
        exponent = rng.choice(["", "", f"e{rng.randint(-30, 30)}", "E+2"])
        samples.append(f"{rng.choice(['', '-', '+', ' '])}{mantissa}{exponent} ")

    number = DecimalText("x")
    result_struct = struct(
        number.truncated(), number.is_fractional(), number.is_negative()
    )
    for text, actual in evaluate(result_struct, samples).items():
        exact = Decimal(text)
        if -(2**63) <= int(exact) < 2**63:
            assert actual == (int(exact), exact != int(exact), exact < 0), text
        else:
            assert actual[0] is None, text


def test_decimal_text_handles_invalid_input_and_extreme_exponents(evaluate):
    expected = dict.fromkeys([None, "", "n/a", "NaN", "1,204", "inf", "-", ".", "1e"])
    expected |= {"1e9999999999": None, "1e-9999999999": 0}
    assert evaluate(DecimalText("x").truncated(), expected) == expected


def test_epoch_hour_and_instant_conversions_are_unaffected_by_dst(evaluate):
    timestamps = [
        at("2024-03-10 02:30"),
        at("2024-11-03 01:30"),
        at("1969-12-31 23:59:59"),
    ]
    x = col("x")
    hour = times.from_epoch_hours(times.to_epoch_hours(x))
    instant = times.to_instant(x)
    result_struct = struct(hour, unix_seconds(instant), times.from_instant(instant))
    assert evaluate(result_struct, timestamps, TIMESTAMP) == {
        ts: (ts.replace(minute=0, second=0), ts.replace(tzinfo=UTC).timestamp(), ts)
        for ts in timestamps
    }


def test_milliseconds_between_rounds_down(evaluate):
    expected = {at("10:00:01.9999"): 1999, at("09:59:59.9995"): -1, at("10:00"): 0}
    delay = times.milliseconds_between(times.time_literal(at("10:00")), col("x"))
    assert evaluate(delay, expected, TIMESTAMP) == expected
