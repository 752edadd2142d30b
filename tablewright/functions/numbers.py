"""Exact integer arithmetic, digit counting and entropy helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exists,
    floor,
    length,
    lit,
    log,
    log10,
    sequence,
    size,
    when,
)

WIDE_INTEGER = "decimal(38,0)"
BIGINT_DIGITS = 19


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def mul_div_floor(
    value: Column, numerator: Column | int, denominator: Column | int
) -> Column:
    """Compute ``floor(value * numerator / denominator)`` for non-negative integers without overflowing the product."""
    return int_div(value.cast(WIDE_INTEGER) * numerator, denominator)


def div_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers and round to the nearest integer, with ties to even."""
    quotient = int_div(dividend, divisor)
    twice_remainder = dividend % divisor * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return quotient + should_round_up.cast("int")


def digit_count(value: Column) -> Column:
    """Count the digits before the decimal point, ignoring the sign. Zero has one digit."""
    integer_part = F.abs((value - value % 1).try_cast(WIDE_INTEGER))
    overflow_fallback = floor(log10(F.abs(value.cast("double")))) + 1
    return coalesce(length(integer_part.cast("string")), overflow_fallback.cast("int"))


def leading_character_count(low: Column, high: Column) -> Column:
    """Count the distinct leading characters, including ``-`` and ``0``, of the integers from ``low`` to ``high``.

    A positive integer in the range starts with digit d if d lies between the bounds after the same
    number of trailing digits is dropped from both. This avoids enumerating the range.
    """
    powers = lit([10**exponent for exponent in range(BIGINT_DIGITS)])
    leading_digits = F.filter(
        sequence(lit(1), lit(9)),
        lambda digit: exists(
            powers,
            lambda power: digit.between(int_div(low, power), int_div(high, power)),
        ),
    )
    return (
        size(leading_digits)
        + (low < 0).cast("int")
        + ((low <= 0) & (high >= 0)).cast("int")
    )


def x_log_x(value: Column) -> Column:
    """Compute ``x ln x`` for non-negative x, treating ``0 ln 0`` as 0."""
    return when(value > 0, value * log(value)).otherwise(0.0)


def entropy_from_sums(total: Column, sum_x_log_x: Column) -> Column:
    """Compute the entropy, in nats, of the proportions ``x / sum(x)`` from ``sum(x)`` and ``sum(x ln x)``."""
    return when(total > 0, log(total) - sum_x_log_x / total).otherwise(0.0)
