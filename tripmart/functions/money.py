"""Exact arithmetic on amounts with two decimal places, using integer cents.

Spark sums, multiplies and rounds decimals in arbitrary precision, which is several times slower
than integer arithmetic. The per-row helpers therefore work in cents, with identical results.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, rint, signum, try_divide, when

from tripmart.functions.columns import ColumnOrName, as_column
from tripmart.functions.numbers import as_double, is_finite, integer_divide

# The largest decimal(12,2) value, in cents.
MAX_CENTS = 10**12 - 1

# Cents are summed as high and low parts, so that trillions of maximum amounts do not overflow.
_SPLIT_BASE = 1_000_000

# The maximum precision, at scale 2, that Spark can cast from an interval to a decimal.
_INTERVAL_DIGITS = 14


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to cents, as an integer-valued double."""
    return rint(as_double(amount) * 100)


def cents(amount: ColumnOrName) -> Column:
    """A ``decimal(12,2)`` in cents, as a bigint."""
    return to_cents(amount).cast("bigint")


def nearest_cents(amount: ColumnOrName) -> Column:
    """Convert a double to whole cents, rounding its decimal form: 1.005 gives 101. NaN stays NaN.

    The double nearest to 1.005 is slightly smaller, so multiplying by 100 would round it down.
    Comparing it with the double nearest to the half-cent midpoint avoids that error.
    """
    abs_amount = F.abs(amount)
    floor_cents = floor(abs_amount * 100)
    return signum(amount) * (
        floor_cents + as_double(abs_amount >= (floor_cents + 0.5) / 100)
    )


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a double's decimal form to 2 places, returning null for NaN and infinite values.

    Most amounts are already in whole cents and skip the slow ``F.round``.
    """
    amount = as_column(amount)
    rounded = when(rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )
    return when(is_finite(amount), rounded)


def from_cents(value: Column, precision: int = 12) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2.

    A seconds interval is the only type that Spark casts to a fractional decimal using integer
    arithmetic alone, so values that fit in one are scaled as hundredths of a second.
    """
    fits_interval = precision <= _INTERVAL_DIGITS
    scale_factor = (
        expr("INTERVAL '0.01' SECOND") if fits_interval else lit(Decimal("0.01"))
    )
    return (scale_factor * value).cast(f"decimal({precision},2)")


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate: the exact sum of a ``decimal(12,2)``, as ``decimal(22,2)``."""
    amount_cents = cents(amount)
    high_sum = F.sum(integer_divide(amount_cents, _SPLIT_BASE))
    low_sum = F.sum(amount_cents % _SPLIT_BASE)
    return from_cents(
        high_sum.cast("decimal(19,0)") * _SPLIT_BASE + low_sum, precision=22
    )


def sum_of_sums(total: ColumnOrName) -> Column:
    """Roll up ``exact_sum`` results, preserving their type."""
    return F.sum(total).cast("decimal(22,2)")


def mean(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Return the mean, rounded once, half away from zero. ``round(avg(x))`` would round twice."""
    return try_divide(total, count).cast(f"decimal(12,{places})")
