"""Parsing, rounding and aggregation for numbers that may be null, infinite or very large."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

BILLION = 1e9

DECIMAL_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above all other numbers."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Return the value if it is finite, otherwise 0."""
    return F.when(is_finite(value), value).otherwise(0.0)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number, ignoring surrounding whitespace.

    Text containing words, currency symbols or thousands separators returns null.
    """
    number = F.when(text.rlike(rf"^\s*{DECIMAL_NUMBER}\s*\z"), text.try_cast("double"))
    return finite_or_null(number)


def round_scaled(value: Column, digits: int, unit: float = 1.0) -> Column:
    """Divide a value by ``unit`` and round half to even."""
    return F.bround(value / unit, digits)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_cents(amount: Column) -> Column:
    """Cast an amount to a decimal, rounded half up to cents. Overflows to null at 1e27."""
    return amount.try_cast("decimal(29,2)")


def exact_money_sum(amount: Column) -> Column:
    """Sum amounts as exact decimals rounded to cents.

    Returns 0 if there are no amounts, or null if a cast fails or the sum overflows.
    """
    decimal_amount = to_cents(amount)
    total = F.when(F.count(amount) == 0, 0).otherwise(F.try_sum(decimal_amount))
    return F.when(F.count(decimal_amount) == F.count(amount), total)


def exact_money_average(total: Column, count: Column) -> Column:
    """Divide an exact total by a count, rounding half up to 4 decimal places.

    Returns null for totals of 1e16 or more.
    """
    # Limiting the dividend's precision gives the quotient a scale of 22, avoiding double rounding.
    return F.round(F.try_divide(total.try_cast("decimal(18,2)"), count), 4)


def mean_and_deviation(value: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate into a struct of ``mean`` and sample standard ``deviation`` (null for one value).

    Constant input returns exactly that value and 0. Otherwise, floating-point error in the sum
    could put identical values many standard deviations from their own mean.
    """
    min_value, max_value, count, mean, stddev = (
        agg_func(value).over(window) if window else agg_func(value)
        for agg_func in (F.min, F.max, F.count, F.avg, F.stddev_samp)
    )
    is_constant = (min_value == max_value) & (count > 1)
    return F.struct(
        F.when(is_constant, min_value).otherwise(mean).alias("mean"),
        F.when(is_constant, 0.0).otherwise(stddev).alias("deviation"),
    )
