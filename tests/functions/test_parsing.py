"""Tests for strict number and date parsing and for text normalization."""

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, text
from tests.support.comparison import collect_rows


@pytest.fixture
def check(table):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(function, data_type, cases):
        input_df = table(f"value {data_type}", zip(cases))
        results = [
            result
            for (result,) in collect_rows(input_df.select(function(F.col("value"))))
        ]
        assert list(zip(cases, results)) == list(cases.items())

    return assert_cases


def test_parse_number_accepts_only_decimal_strings(check):
    valid = {"4": 4, " -4.5 ": -4.5, "+.5": 0.5, "5.": 5, "2.5E4": 25_000, "1e-999": 0}
    invalid = [
        "1d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "12,500",
        "4\n",
        "\t4",
        "",
        ".",
        None,
    ]
    check(numbers.parse_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_integer_rejects_fractions_and_preserves_precision(check):
    valid = {"12": 12, "12.0": 12, "1.2e1": 12, "-0.0": 0, "0e99": 0}
    invalid = [
        "12.5",
        "1e-999999999",
        "12." + "0" * 30 + "1",
        str(2**63),
        "1e19",
        "twelve",
        None,
    ]
    large = {str(number): number for number in (2**53 + 1, -(2**63))}
    check(numbers.parse_integer, "string", {**valid, **large, **dict.fromkeys(invalid)})


def test_money_rounds_decimal_representation_half_away_from_zero(check):
    rng = Random(1)
    values = [
        1.005,
        -2.675,
        0.004,
        -0.0,
        9e15,
        999_999_999_999.99,
        1_000_000_000_000.01,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10**e, d) for e in range(15) for d in (2, 2, 3, 9)
    ]
    expected = {
        v: Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in values
    }
    check(
        numbers.money, "double", {**expected, **dict.fromkeys([1e16, inf, nan, None])}
    )


def test_clip_preserves_nulls(check):
    check(
        lambda v: numbers.clip(v, 0, 10),
        "double",
        {-1.0: 0, 5.0: 5, 11.0: 10, None: None},
    )


def test_round_ratio_rounds_half_away_from_zero(check):
    cases = {0: 0, 1: 0, 2: 1, 6: 2, -1: 0, -2: -1, -6: -2, None: None}
    check(lambda value: numbers.round_ratio(value, F.lit(4)), "bigint", cases)


def test_parse_iso_date_rejects_malformed_and_invalid_dates(check):
    invalid = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29T00",
        "0000-01-01",
        None,
    ]
    check(
        dates.parse_iso_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_two_digit_years_pivot_at_69(check):
    valid = {
        "1/2/68": date(2068, 1, 2),
        "01/02/69": date(1969, 1, 2),
        "2/29/00": date(2000, 2, 29),
    }
    invalid = ["2/29/23", "13/1/24", "1/2/2024", "1/2/4", "001/2/24", "", None]
    check(dates.parse_short_date, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_clock_hour_ignores_daylight_saving_time(check):
    cases = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2),
        "2026-03-08 02:60:00": None,
    }
    check(dates.parse_clock_hour, "string", cases)


def test_utc_date_ignores_session_time_zone(check):
    timestamps = [datetime(2026, 3, 1), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    check(
        dates.utc_date,
        "timestamp",
        {ts.replace(tzinfo=timezone.utc): ts.date() for ts in timestamps},
    )


def test_normalize_label_trims_unicode_whitespace_and_lowercases(check):
    cases = {
        "\N{NO-BREAK SPACE}DÉCOR\N{IDEOGRAPHIC SPACE}": "décor",
        " a b\t": "a b",
        "\n": "",
    }
    check(text.normalize_label, "string", {**cases, None: None})


def test_whitespace_constant_matches_unicode_property(spark):
    char_expr = "decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS c"
    whitespace_df = (
        spark.range(0xD800)
        .selectExpr(char_expr)
        .where(F.col("c").rlike(r"\p{IsWhite_Space}"))
    )
    assert "".join(sorted(c for (c,) in whitespace_df.collect())) == text.WHITESPACE


def test_quoting_round_trips_through_sql_parser(spark):
    unescaped = "it's a `b` \\ c"
    result_df = spark.sql(
        f"SELECT {text.quote_text(unescaped)} AS {text.quote_name(unescaped)}"
    )
    assert result_df.first().asDict() == {unescaped: unescaped}
