"""Plausible speed ranges per hour of day, estimated by iterative sigma clipping."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tripmart.functions.labels import literal_at
from tripmart.operators.metrics import miles_per_hour
from tripmart.operators.quantiles import value_counts
from tripmart.session import scratch_table

# Keeps speeds that fall exactly on a bound, regardless of floating-point rounding.
_TOLERANCE_FACTOR = 1 + 1e-12

# Moments are computed around a value near the mean to keep the variance numerically stable.
_TRIMMED_SPEED_STATS_SQL = """
    SELECT pickup_hour,
           sum(frequency) AS trip_count,
           sum(kept) AS kept_trips,
           sum(kept * value) / kept_trips AS mean_speed,
           sqrt(greatest(
               sum(kept * offset * offset) / kept_trips - pow(sum(kept * offset) / kept_trips, 2), 0
           )) AS std_speed,
           min(value) FILTER (WHERE kept > 0) AS min_speed,
           max(value) FILTER (WHERE kept > 0) AS max_speed
    FROM (
        SELECT *, if(value BETWEEN low AND high, frequency, 0) AS kept, value - centre AS offset
        FROM {speeds}
    )
    GROUP BY pickup_hour"""


class _SpeedBounds(NamedTuple):
    """Inclusive speed bounds for one hour, with an approximate mean used for centering."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0


def trim_speed_outliers(
    metrics: DataFrame, deviations: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Iteratively drop speed outliers per pickup hour and summarize the remaining trips.

    Each iteration permanently drops speeds more than ``deviations`` standard deviations from the
    current mean, so the retained speeds always form one interval. Trips are scanned once to get
    counts per hour and speed; each iteration reads those counts and updates the 24 hourly bounds.
    """
    if deviations < 1:
        raise ValueError(
            f"Under one standard deviation could drop every trip, got {deviations}."
        )
    trip_speeds = metrics.filter("trip_duration_minutes > 0").withColumn(
        "value", miles_per_hour("trip_distance", "trip_duration_minutes")
    )
    speed_counts = scratch_table(value_counts(trip_speeds, "pickup_hour"), "speeds")

    bounds = [_SpeedBounds()] * 24
    for _ in range(max_iterations):
        has_outliers = False
        for stats in _compute_trimmed_stats(speed_counts, bounds).collect():
            bounds[stats.pickup_hour] = new_bounds = _tighten_bounds(stats, deviations)
            has_outliers |= (
                new_bounds.low > stats.min_speed or new_bounds.high < stats.max_speed
            )
        if not has_outliers:
            break
    return _compute_trimmed_stats(speed_counts, bounds).drop("min_speed")


def _tighten_bounds(stats: Row, deviations: float) -> _SpeedBounds:
    if stats.min_speed == stats.max_speed:
        return _SpeedBounds(stats.min_speed, stats.max_speed, centre=stats.max_speed)
    margin = deviations * stats.std_speed * _TOLERANCE_FACTOR
    return _SpeedBounds(
        max(stats.min_speed, stats.mean_speed - margin),
        min(stats.max_speed, stats.mean_speed + margin),
        centre=stats.mean_speed,
    )


def _compute_trimmed_stats(
    speed_counts: DataFrame, bounds: Sequence[_SpeedBounds]
) -> DataFrame:
    hourly_fields = zip(_SpeedBounds._fields, zip(*bounds, strict=True), strict=True)
    with_bounds = speed_counts.withColumns(
        {name: literal_at("pickup_hour", values) for name, values in hourly_fields}
    )
    return speed_counts.sparkSession.sql(_TRIMMED_SPEED_STATS_SQL, speeds=with_bounds)
