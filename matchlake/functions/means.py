"""Deterministic rounded means that don't depend on summation order.

``round(avg(x), 2)`` uses a floating-point sum, so a mean on a rounding boundary can round either way from
one run to the next. These aggregates sum integers and round once, in integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL_TYPE = "decimal(30, 0)"
_MILLION = 1_000_000
_LARGE_VALUE_THRESHOLD = 1e12


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide an integer by a count, rounding half away from zero. Return null if the count is zero."""
    scale_factor = 10**scale
    dividend = numerator.cast(_WIDE_DECIMAL_TYPE)
    divisor = F.nullif(denominator, F.lit(0)).cast(_WIDE_DECIMAL_TYPE)
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return (
        F.call_function(
            "div", dividend * (2 * scale_factor) + rounding_offset, divisor * 2
        )
        / scale_factor
    )


def integer_mean(value: Column, scale: int = 2) -> Column:
    """Aggregate an integer column into its rounded mean, ignoring nulls."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def decimal_terms(value: Column) -> tuple[Column, Column, Column, Column]:
    """Split a double, rounded to six decimals, into summable terms: integer part, millionths, large value and count.

    The integer part and millionths are separate because two longs are much faster to sum than one wide decimal.
    A very large value lacks six-decimal precision and could overflow the longs, so it is kept as a double instead.
    """
    is_large = F.abs(value) >= _LARGE_VALUE_THRESHOLD
    in_range_value = F.when(is_large, 0.0).otherwise(value)
    integer_part = in_range_value.cast("bigint")
    millionths = F.rint((in_range_value - integer_part) * _MILLION).cast("bigint")
    return (
        integer_part,
        millionths,
        F.when(is_large, value),
        value.isNotNull().cast("bigint"),
    )


def mean_of_terms(
    integer_part: Column,
    millionths: Column,
    large_part: Column,
    count: Column,
    scale: int = 2,
) -> Column:
    """Aggregate ``decimal_terms``, or their partial sums, into a rounded mean."""
    return mean_of_sums(
        *map(F.sum, (integer_part, millionths, large_part, count)), scale
    )


def mean_of_sums(
    integer_part: Column,
    millionths: Column,
    large_part: Column,
    count: Column,
    scale: int = 2,
) -> Column:
    """Compute the rounded mean from already summed ``decimal_terms``."""
    total_millionths = integer_part.cast(_WIDE_DECIMAL_TYPE) * _MILLION + millionths
    mean_with_large = F.round(
        F.try_divide(large_part + total_millionths.cast("double") / _MILLION, count),
        scale,
    )
    return F.coalesce(
        mean_with_large,
        rounded_ratio(
            total_millionths, count.cast(_WIDE_DECIMAL_TYPE) * _MILLION, scale
        ),
    )
