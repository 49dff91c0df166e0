"""Locale-independent number formatting for dashboards and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.numbers import BILLION, is_finite

# Big-integer base and limb count: 18 limbs of 18 digits each can hold the largest double.
_LIMB, _LIMBS = 10**18, 18


def _format_large_integer(value: Column) -> Column:
    """Format a double too large for integer types by repeated exact doubling of its significand."""

    def double_limbs(limbs: Column, _step: Column) -> Column:
        def get_carry(index: Column) -> Column:
            return F.when(F.get(limbs, index + 1) >= _LIMB // 2, 1).otherwise(0)

        return F.transform(
            limbs, lambda limb, index: 2 * limb % _LIMB + get_carry(index)
        )

    exponent = F.floor(F.log2(value)) - 55
    significand = (value / F.pow(2, exponent)).cast("long")
    initial_limbs = F.array_append(
        F.array_repeat(F.lit(0).cast("long"), _LIMBS - 1), significand
    )
    limbs = F.aggregate(F.sequence(F.lit(1), exponent), initial_limbs, double_limbs)
    padded = F.transform(limbs, lambda limb: F.lpad(limb.cast("string"), 18, "0"))
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))


def format_fixed_point(value: Column, digits: int) -> Column:
    """Format a number with 1 to 4 decimal places and no thousands separators.

    Rounding uses the exact binary value, so 2.675 becomes 2.67. The fraction is split into high and
    low parts that are scaled without precision loss, so only exact midpoints count as ties.
    """
    magnitude, scale = F.abs(value), 10**digits
    fraction = magnitude % 1
    low_part = fraction % 2.0**-39
    scaled_high = (fraction - low_part) * scale
    midpoint_diff = (scaled_high % 1 - 0.5) + low_part * scale
    rounds_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (scaled_high % 2 >= 1))
    fraction_units = F.floor(scaled_high) + rounds_up.cast("int")
    integer_text = (F.floor(magnitude) + (fraction_units == scale).cast("int")).cast(
        "string"
    )
    text = F.concat(
        F.when(value < 0, "-").otherwise(""),
        F.when(magnitude < _LIMB, integer_text).otherwise(
            _format_large_integer(magnitude)
        ),
        F.lit("."),
        F.lpad((fraction_units % scale).cast("string"), digits, "0"),
    )
    return F.when(is_finite(value), text).otherwise(value.cast("string"))


def format_dollars(value: Column, digits: int = 2) -> Column:
    """Format a dollar amount with thousands separators, e.g. $1,234.50."""
    reversed_text = F.regexp_replace(
        F.reverse(format_fixed_point(value, digits)), r"\d{3}(?=\d+-?$)", "$0,"
    )
    return F.concat(F.lit("$"), F.reverse(reversed_text))


def format_billions(value: Column, digits: int) -> Column:
    """Format a dollar amount in billions, e.g. $1,850.0B."""
    return F.concat(format_dollars(value / BILLION, digits), F.lit("B"))


def price_text(price: Column) -> Column:
    """Format a price with four decimal places if it is below $1, otherwise two."""
    return F.when(price < 1, format_dollars(price, 4)).otherwise(format_dollars(price))


def signed_percent(change: Column) -> Column:
    """Format a percentage with an explicit sign determined before rounding, e.g. +1.25%, -0.00%."""
    sign = F.when(change < 0, "-").otherwise("+")
    return F.concat(sign, format_fixed_point(F.abs(change), 2), F.lit("%"))
