"""Numeric expressions for null handling, exact ratios and the rounding shared by all reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def total(count: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact where a double would lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def ratio(numerator: Column | str, denominator: Column | str, decimals: int) -> Column:
    """Divide two counts, rounding half up in integer arithmetic. Return null if ``denominator`` is 0."""
    numerator = as_column(numerator).cast("bigint")
    denominator = as_column(denominator)
    scale = 10**decimals
    return F.when(
        denominator > 0,
        integer_divide(2 * scale * numerator + denominator, 2 * denominator) / scale,
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded to one decimal place, e.g. 6.3 for 1 out of 16."""
    return ratio(as_column(numerator).cast("bigint") * 100, denominator, decimals=1)


def meets_min_percent(
    numerator: Column | str, denominator: Column | str, min_pct: float
) -> Column:
    """Return whether the unrounded percentage is at least ``min_pct``, or false if ``denominator`` is 0."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return (denominator > 0) & (numerator * 100 >= denominator * min_pct)


def percentage_point_diff(pct: Column | str, other_pct: Column | str) -> Column:
    """Subtract two one-decimal percentages, rounding the result to remove floating-point error."""
    return F.round(as_column(pct) - as_column(other_pct), 1)


def round_half_away(value: Column | str, decimals: int) -> Column:
    """Round half away from zero.

    Floating-point error in currency conversion can leave an exact half slightly too low (2.4999999999999996), so the
    value is first rounded to six decimal places.
    """
    return F.round(F.round(value, 6), decimals)


def round_to_euros(amount: Column | str) -> Column:
    """Round an amount to whole euros, as salaries are shown in reports."""
    return round_half_away(amount, 0).try_cast("bigint")


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of the non-null bounds, or null if both are null."""
    return F.coalesce(low / 2 + high / 2, low, high)
