"""Edge-case tests for column functions. Malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel.functions import display, json_text, labels, numbers, times
from tests.builders import parse_utc, column, evaluate_column_function


def assert_column_results(spark, column_fn, sql_type, expected: dict):
    results = evaluate_column_function(spark, column_fn, sql_type, list(expected))
    assert dict(zip(expected, results, strict=True)) == expected


def test_parse_timestamp_accepts_only_full_iso_strings(spark):
    valid = {
        "2026-01-01T09:30:00.123456": parse_utc("2026-01-01 09:30:00.123456"),
        "2026-01-01 09:30:00.5Z": parse_utc("2026-01-01 09:30:00.5"),
        "2026-01-01T23:30:00-02:00": parse_utc("2026-01-02 01:30"),
        "2026-03-08T02:30:00": parse_utc("2026-03-08 02:30"),
    }
    invalid = [
        "2026-01-01",
        "2026-01-01T09:30",
        "2026-02-30T00:00:00",
        "2026-01-01T24:00:00",
    ]
    invalid += [
        " 2026-01-01T09:30:00",
        "2026-01-01T09:30:00\n",
        "2026-01-01T09:30:00.1234567",
    ]
    invalid += ["2026-01-01T09:30:00+25:00", "0000-01-01T00:00:00", "now", "", None]
    assert_column_results(
        spark, times.parse_timestamp, "string", valid | dict.fromkeys(invalid)
    )


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    expected = {
        parse_utc("2026-01-01 00:00"): date(2026, 1, 1),
        parse_utc("2025-12-31 23:59:59.999999"): date(2025, 12, 31),
        parse_utc("1969-12-31 23:59:59.999999"): date(1969, 12, 31),
        None: None,
    }
    assert_column_results(spark, times.utc_date, "timestamp", expected)


def test_days_since_rounds_down_and_treats_naive_datetime_as_utc(spark):
    expected = {
        parse_utc("2026-01-11 00:00"): 21,
        parse_utc("2026-01-11 00:00:00.000001"): 20,
        parse_utc("2026-02-01 01:00"): -1,
        None: None,
    }
    assert_column_results(
        spark,
        lambda ts: times.days_since(ts, datetime(2026, 2, 1)),
        "timestamp",
        expected,
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid = {
        " 9.5 ": 9.5,
        "+42": 42.0,
        "1.5e2": 150.0,
        ".5": 0.5,
        "5.": 5.0,
        "-0.01": -0.01,
    }
    invalid = [
        "n/a",
        "$12.50",
        "1,234.50",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        "",
        None,
    ]
    assert_column_results(
        spark, numbers.parse_number, "string", valid | dict.fromkeys(invalid)
    )


def test_to_cents_rounds_shortest_repr_half_up_and_returns_null_on_overflow(spark):
    expected = {1.005: Decimal("1.01"), 0.004: Decimal(0), 1e300: None, None: None}
    assert_column_results(spark, numbers.to_cents, "double", expected)


@pytest.mark.parametrize("digits", [1, 2, 4])
def test_format_dollars_uses_exact_binary_value_at_any_magnitude(spark, digits):
    rng = random.Random(digits)
    values = [
        1e15 + 0.125,
        0.00005,
        2.675,
        0.125,
        0.375,
        999.99995,
        -1234.5,
        1e18,
        1.7e308,
        5e-324,
    ]
    values += [rng.random() * 10 ** rng.randint(-6, 40) for _ in range(300)]
    values += [rng.randrange(10**7) / 10 ** (digits + 1) for _ in range(1000)]
    expected = {value: f"${value:,.{digits}f}" for value in values}
    assert_column_results(
        spark,
        lambda value: display.format_dollars(value, digits),
        "double",
        expected | {None: None},
    )


def test_exact_money_average_avoids_double_rounding_for_large_counts(spark):
    just_below_half_df = spark.sql(
        "SELECT 50000000::DECIMAL(38,2) AS total, 1000000000001 AS n"
    )
    average = numbers.exact_money_average(F.col("total"), F.col("n"))
    assert column(just_below_half_df, average) == [Decimal("0.0000")]


def test_scaled_values_round_half_to_even(spark):
    expected = {0.125e9: 0.12, 0.375e9: 0.38, -0.125e9: -0.12}
    assert_column_results(
        spark,
        lambda value: numbers.round_scaled(value, 2, numbers.BILLION),
        "double",
        expected,
    )


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    constant_df = spark.range(0, 1001, numPartitions=7).select(
        F.lit(1e11 + 0.1).alias("value")
    )
    assert constant_df.agg(numbers.mean_and_deviation(F.col("value"))).first()[0] == (
        1e11 + 0.1,
        0.0,
    )


def test_is_json_requires_single_complete_standard_value(spark):
    valid = ['{"a": 1}', " [1, {}]\n", "null", "7", '"text"']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "1, 2",
        "1]",
        "{'a': 1}",
        "NaN",
        "[1,]",
        " ",
    ]
    invalid += ['1,"x":2', '1,"value":2', '1,"0":null}} x', '1],"x":[1']
    expected = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False)
    assert_column_results(spark, json_text.is_json, "string", expected)


def test_cap_tier_thresholds_are_inclusive(spark):
    expected = {
        1e10: "Large Cap",
        1e10 - 1: "Mid Cap",
        1e9: "Mid Cap",
        1e8: "Small Cap",
    }
    assert_column_results(
        spark,
        labels.cap_tier,
        "double",
        expected | {1e8 - 1: "Micro Cap", None: "Micro Cap"},
    )
    assert_column_results(
        spark,
        labels.tier_order,
        "string",
        {"Large Cap": 1, "Micro Cap": 4, "Nano Cap": None},
    )


def test_market_mood_thresholds_are_inclusive(spark):
    expected = {
        3.0: "strongly bullish",
        0.5: "mildly bullish",
        -0.5: "neutral / sideways",
    }
    expected |= {-3.0: "mildly bearish", -3.01: "strongly bearish"}
    assert_column_results(spark, labels.market_mood, "double", expected)


def test_zero_change_is_bullish_for_coin_and_bearish_for_market(spark):
    assert_column_results(
        spark, labels.direction_label, "double", {0.0: "bullish", -0.1: "bearish"}
    )
    assert_column_results(
        spark,
        labels.market_sentiment,
        "double",
        {0.0: "Bearish", 0.004: "Bullish", None: None},
    )


@pytest.mark.parametrize(
    "rate, spikes, volatile", [(15, 2, False), (15.01, 0, True), (0, 3, True)]
)
def test_volatility_thresholds(spark, rate, spikes, volatile):
    assert column(spark.range(1), labels.is_volatile(F.lit(rate), F.lit(spikes))) == [
        volatile
    ]


def test_prices_are_rounded_from_their_exact_binary_value(spark):
    midpoints = [n / 100_000 for n in range(5, 100_000, 10)]
    midpoints += [n / 1000 for n in range(1005, 9999, 10)]
    prices = [*midpoints, 1e-9, math.nextafter(0.00005, 0), 1.0, 1234.5, 98765432.105]
    expected = [f"${price:,.4f}" if price < 1 else f"${price:,.2f}" for price in prices]
    assert (
        evaluate_column_function(spark, display.price_text, "double", prices)
        == expected
    )


def test_signed_percent_preserves_sign_of_unrounded_value(spark):
    expected = {0.0: "+0.00%", -0.001: "-0.00%", 2.675: "+2.67%", 0.125: "+0.12%"}
    assert_column_results(
        spark, display.signed_percent, "double", expected | {1234.5: "+1234.50%"}
    )


def test_format_billions_puts_minus_after_dollar_sign(spark):
    expected = {1.85e12: "$1,850.0B", -2.5e8: "$-0.2B"}
    assert_column_results(
        spark, lambda value: display.format_billions(value, 1), "double", expected
    )
