"""Ratios, percentages and guards against NaN."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
)

from tripmart.functions.columns import ColumnOrName, as_column


def as_double(value: ColumnOrName) -> Column:
    """Cast ``value`` to double."""
    return as_column(value).cast("double")


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is finite. Spark orders NaN above infinity, so one test suffices."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    value = as_double(value)
    return when(is_finite(value), value)


def is_positive(value: ColumnOrName) -> Column:
    """Return ``value > 0``, excluding NaN, which Spark treats as greater than any number."""
    return (as_column(value) > 0) & ~isnan(value)


def is_non_negative(value: ColumnOrName) -> Column:
    """Return ``value >= 0``, excluding NaN, which Spark treats as greater than any number."""
    return (as_column(value) >= 0) & ~isnan(value)


def clamp(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp ``value`` to the given bounds. The input must not be null."""
    value = as_column(value) if low is None else greatest(value, lit(low))
    return value if high is None else least(value, lit(high))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as an unrounded double, or null when ``denominator`` is zero."""
    return try_divide(as_double(numerator), denominator)


def share_of_total(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return ``value`` as a fraction of the column's sum, partitioned by ``partition_cols``.

    This uses a window function, so it is meant for rows that are already aggregated.
    """
    return safe_divide(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, exact to 2 places; null for a zero total."""
    return try_divide(as_column(count).cast("decimal(18,0)") * 100, total).cast(
        "decimal(5,2)"
    )


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, using SQL's ``DIV``."""
    return call_function("div", dividend, lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer by a positive one, rounding half up to an integer."""
    return integer_divide(dividend * 2 + divisor, divisor * 2)


def round_to_two_places(value: Column) -> Column:
    """Round a finite, non-negative double half up to 2 decimal places.

    Meant for per-row use: ``F.round`` converts each double to a string first and is much slower.
    """
    return floor(value * 100 + 0.5) / 100
