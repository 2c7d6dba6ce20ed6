"""Numeric parsing, formatting, rounding and comparison."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    lpad,
    ltrim,
    reverse,
    rint,
    struct,
    substring,
    transform,
    when,
)

from sigmaloom.settings import TOLERANCE

# A plain cast also accepts strings such as `41F`, `0x1p3` and ` 7 `, so validate with a regex first.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse `text` as a 32-bit integer, returning null if invalid. Integral decimals such as `350.0` are accepted."""
    number = text.try_cast("double")
    return when(
        text.rlike(DECIMAL_PATTERN) & (number == rint(number)), number.try_cast("int")
    )


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number with exactly `decimals` places and no thousands separator.

    Rounds half to even on the exact binary value, so 2.675 gives `2.67`. `round`, `bround` and
    `format_string` all use the shortest decimal representation and give 2.68.
    """
    magnitude = F.abs(number if decimals else rint(number))
    fractional_part = _format_short_number(magnitude % 1, decimals)
    integer_part = _format_integer_digits(
        magnitude - magnitude % 1 + fractional_part.startswith("1").cast("double")
    )
    expanded = concat(
        when(number < 0, "-").otherwise(""),
        integer_part,
        substring(fractional_part, 2, decimals + 1),
    )
    return when(
        finite_or_null(magnitude) >= 10.0 ** max(14 - decimals, 0), expanded
    ).otherwise(_format_short_number(number, decimals))


def _format_short_number(number: Column, decimals: int) -> Column:
    """Format like `format_fixed_point`, up to fourteen digits. Longer numbers keep only enough digits to round-trip."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return call_function("format_number", number, lit(pattern))


def _format_integer_digits(number: Column) -> Column:
    """Format a positive integral double exactly, converting 32 bits at a time into nine-digit groups (base 10**9)."""

    def append_group(acc: Column, group: Column) -> Column:
        value = group * 2**32 + acc["carry"]
        groups = concat(acc["groups"], array(value % 10**9))
        return struct(
            integer_divide(value, 10**9).alias("carry"), groups.alias("groups")
        )

    def shift_in_bits(groups: Column, bit_offset: Column) -> Column:
        bits = (number % F.pow(2.0, bit_offset + 32) / F.pow(2.0, bit_offset)).cast(
            "long"
        )
        initial = struct(
            bits.alias("carry"), array().cast("array<bigint>").alias("groups")
        )
        return aggregate(groups, initial, append_group)["groups"]

    groups = aggregate(
        expr("sequence(992, 0, -32)"), expr("array_repeat(0L, 35)"), shift_in_bits
    )
    digits = transform(
        reverse(groups), lambda group: lpad(group.cast("string"), 9, "0")
    )
    return ltrim(array_join(digits, ""), lit("0"))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round as `format_fixed_point` does. Only apparent ties and very large numbers take the slow string path."""
    scaled = number * 10.0**decimals
    is_unambiguous = (F.abs(scaled - rint(scaled)) < 0.5) & (F.abs(scaled) < 2.0**52)
    return when(is_unambiguous, rint(scaled) / 10.0**decimals).otherwise(
        _format_short_number(number, decimals).try_cast("double")
    )


def above(value: Column, threshold: Column | float) -> Column:
    """Return whether `value` is above `threshold` by more than `TOLERANCE`, or null if either is null."""
    return value > threshold + TOLERANCE


def below(value: Column, threshold: Column | float) -> Column:
    """Return whether `value` is below `threshold` by more than `TOLERANCE`, or null if either is null."""
    return value < threshold - TOLERANCE


def outside(value: Column, lower: Column, upper: Column) -> Column:
    """Return whether `value` breaches either limit by more than `TOLERANCE`. Comparisons with null count as false."""
    return coalesce(above(value, upper) | below(value, lower), lit(False))


def zero_if_tiny(number: Column) -> Column:
    """Replace near-zero floating-point error with zero."""
    return when(F.abs(number) < TOLERANCE, 0.0).otherwise(number)


def integer_divide(number: Column, divisor: int) -> Column:
    """Divide a non-negative integer by `divisor`, discarding the remainder."""
    return call_function("div", number, lit(divisor))
