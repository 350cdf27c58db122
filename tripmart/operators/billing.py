"""Billing reconciliation: gaps between totals and their components, and reversed revenue."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    negative,
    when,
    zeroifnull,
)

from tripmart.functions import clock, money
from tripmart.functions.columns import ColumnOrName, as_column
from tripmart.functions.numbers import as_double, percent, safe_divide
from tripmart.operators.cleaning import COLUMN_RENAMES
from tripmart.operators.frames import fits_broadcast
from tripmart.operators.totals import roll_up, trip_totals
from tripmart.schemas import FARE_COMPONENT_COLUMNS, MONEY_COLUMNS, TRIP_KEY
from tripmart.session import scratch_table

# Largest difference, in cents, at which a total still matches its components.
TOLERANCE_CENTS = 1

# Charges that meters are known to omit from the total or double-count.
SUSPECT_CHARGES = ("congestion_surcharge", "extra")


def gap_cents(
    total: str = "total_amount", components: Sequence[str] = FARE_COMPONENT_COLUMNS
) -> Column:
    """Return total minus components in cents. Null components count as 0; null totals give null."""
    component_sum = reduce(
        add, (zeroifnull(as_double(component)) for component in components)
    )
    return money.to_cents(as_double(total) - component_sum)


def is_mismatch(gap: ColumnOrName, tolerance_cents: int = TOLERANCE_CENTS) -> Column:
    """Check whether a gap in cents exceeds the rounding tolerance."""
    return F.abs(gap) > tolerance_cents


def is_explained_by(gap: ColumnOrName, charge: str) -> Column:
    """Check whether a gap in cents is a mismatch equal to ``charge`` in absolute value."""
    return is_mismatch(gap) & (F.abs(gap) == F.abs(money.to_cents(charge)))


def total_mismatches(
    trips: DataFrame,
    total: str = "total_amount",
    components: Sequence[str] = FARE_COMPONENT_COLUMNS,
    tolerance_cents: int = TOLERANCE_CENTS,
) -> DataFrame:
    """Return rows whose total differs from the sum of its components, with the signed ``gap``."""
    gap = gap_cents(total, components)
    return trips.filter(is_mismatch(gap, tolerance_cents)).withColumn(
        "gap", _cents_to_dollars(gap)
    )


def gap_attribution(
    trips: DataFrame, charges: Sequence[str] = SUSPECT_CHARGES
) -> DataFrame:
    """Count the mismatches explained by each charge. A row may count toward several charges."""
    counts = trips.withColumn("gap", gap_cents()).agg(
        count_if(is_mismatch("gap")).alias("mismatch_rows"),
        *(count_if(is_explained_by("gap", name)).alias(name) for name in charges),
    )
    return counts.unpivot(
        "mismatch_rows", list(charges), "suspect", "explained_rows"
    ).select(
        "suspect",
        "mismatch_rows",
        "explained_rows",
        percent("explained_rows", "mismatch_rows").alias("explained_pct"),
    )


def gap_distribution(trips: DataFrame) -> DataFrame:
    """Count rows per non-zero gap, to distinguish systematic surcharges from noise."""
    counts = trips.groupBy(gap_cents().alias("gap")).agg(count("*").alias("row_count"))
    return counts.filter("gap != 0").withColumn("gap", _cents_to_dollars("gap"))


def revenue_by_component(trips: DataFrame) -> DataFrame:
    """Break down monthly revenue from clean trips into components and an unexplained residual."""
    residual = col("total_amount") - reduce(add, map(col, FARE_COMPONENT_COLUMNS))
    amounts = [
        *FARE_COMPONENT_COLUMNS,
        residual.cast("decimal(22,2)").alias("unexplained"),
    ]
    return (
        _with_month(trips)
        .groupBy("month")
        .agg(*(zeroifnull(money.exact_sum(name)).alias(name) for name in MONEY_COLUMNS))
        .unpivot(["month", "total_amount"], amounts, "component", "amount")
        .select(
            clock.year_month("month").alias("year_month"),
            "component",
            "amount",
            safe_divide("amount", "total_amount").alias("revenue_share"),
        )
    )


def reversed_revenue(trips: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the monthly count and revenue of clean trips reversed by a negative raw row.

    Cleaning drops the reversal but keeps the original trip, so the marts include refunded revenue.
    A reversal has the same trip key as the original and exactly the negated fare.
    """
    reversals = (
        raw.filter("total_amount < 0 AND fare_amount < 0")
        .select(*TRIP_KEY, negative("fare_amount").alias("fare_amount"))
        .withColumnsRenamed(COLUMN_RENAMES)
        .distinct()
    )
    join_keys = reversals.columns
    measures = ("trip_count", "total_revenue")
    reversal_flags = scratch_table(
        reversals.withColumn("is_reversed", lit(True)), "reversals"
    )
    if fits_broadcast(reversal_flags):
        flagged_trips = _with_month(trips).join(
            broadcast(reversal_flags), join_keys, "left"
        )
        totals = trip_totals(flagged_trips, "month", "is_reversed", only=measures)
    else:
        # Pre-aggregate to avoid join skew: all duplicates of a trip would land in the same task.
        totals = _with_month(trip_totals(trips, *join_keys, only=measures)).join(
            reversal_flags, join_keys, "left"
        )

    reversed_count, reversed_amount = (
        when(col("is_reversed"), col(name)) for name in measures
    )
    return roll_up(
        totals,
        clock.year_month("month").alias("year_month"),
        also=[
            zeroifnull(F.sum(reversed_count)).alias("reversed_trips"),
            zeroifnull(money.sum_of_sums(reversed_amount)).alias("reversed_revenue"),
        ],
    )


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month", clock.month_start("pickup_datetime"))


def _cents_to_dollars(gap: ColumnOrName) -> Column:
    return money.from_cents(as_column(gap).cast("bigint"), precision=14)
