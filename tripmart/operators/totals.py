"""Additive trip totals: the base aggregation from which marts and reports are derived.

Totals hold only counts and sums, never averages, so they can be rolled up to a coarser grain or
merged with a later batch without rescanning the trips. Spark partially aggregates them before the
shuffle, so a skewed zone or day costs no more than any other, and it prunes the measures that a
caller doesn't use.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmart.functions import clock, money
from tripmart.functions.columns import ColumnOrName
from tripmart.functions.numbers import as_double, safe_divide

# Grouping keys derived from the pickup timestamp, in addition to the metrics table's columns.
_DERIVED_KEYS = {
    "trip_date": clock.date_of,
    "hour_start": clock.hour_start,
    "day_type": clock.day_type,
}

# Maps each exact-sum measure to its source decimal column.
_EXACT_SUM_COLUMNS = {
    "total_revenue": "total_amount",
    "total_tips": "tip_amount",
    "total_minutes": "trip_duration_minutes",
}


def trip_totals(metrics: DataFrame, *keys: str, only: Sequence[str] = ()) -> DataFrame:
    """Aggregate trips by ``keys``. If persisting the result, limit the measures with ``only``."""
    return _with_derived_keys(metrics, keys).groupBy(*keys).agg(*_select_measures(only))


def totals_by_grouping_sets(
    metrics: DataFrame,
    *keys: str,
    only: Sequence[str] = (),
    also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate trips by each key separately in one pass. The other keys in each row are null."""
    # Cast the amounts once here instead of once per grouping set.
    metrics = metrics.withColumns(
        {name: as_double(name) for name in _EXACT_SUM_COLUMNS.values()}
    )
    grouped = _with_derived_keys(metrics, keys).groupingSets(
        [[key] for key in keys], *keys
    )
    return grouped.agg(*_select_measures(only), *also)


def roll_up(
    totals: DataFrame, *keys: ColumnOrName, also: Sequence[Column] = ()
) -> DataFrame:
    """Roll up totals to the grain of ``keys``, including any extra aggregates in ``also``."""
    sums = [
        _sum_measure(name) for name in totals.columns if name in _measure_aggregates()
    ]
    return totals.groupBy(*keys).agg(*sums, *also)


def mean_per_trip(measure: str) -> Column:
    """Return the unrounded per-trip average of a summed measure."""
    return safe_divide(measure, "trip_count")


def _with_derived_keys(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    return metrics.withColumns(
        {
            key: _DERIVED_KEYS[key]("pickup_datetime")
            for key in keys
            if key in _DERIVED_KEYS
        }
    )


def _select_measures(names: Sequence[str]) -> list[Column]:
    return [_measure_aggregates()[name] for name in names or _measure_aggregates()]


@cache
def _measure_aggregates() -> dict[str, Column]:
    measures = {
        "trip_count": count("*"),
        "total_distance": F.sum("trip_distance"),
        "total_passengers": F.sum(as_double("passenger_count")),
        "speed_count": count("avg_speed_mph"),
        "speed_sum": F.sum("avg_speed_mph"),
        "tip_rate_sum": F.sum(safe_divide("tip_amount", "fare_amount")),
        **{
            name: money.exact_sum(column) for name, column in _EXACT_SUM_COLUMNS.items()
        },
    }
    return {name: aggregate.alias(name) for name, aggregate in measures.items()}


@cache
def _sum_measure(measure: str) -> Column:
    sum_func = money.sum_of_sums if measure in _EXACT_SUM_COLUMNS else F.sum
    return sum_func(measure).alias(measure)
