"""Anomaly scores for trips that pass the cleaning rules but are outliers for their route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    ln,
    rint,
    when,
)

from tripmart.functions.numbers import as_double, clamp
from tripmart.operators.frames import broadcast_if_small, stack_columns
from tripmart.operators.quantiles import QUARTILES, quantiles_from_counts, value_counts
from tripmart.operators.zones import ROUTE_KEYS
from tripmart.session import scratch_table

ANOMALY_THRESHOLD = 5.0

# Lower bound on duration, so the logarithm is defined for zero-second trips.
_MIN_DURATION_MINUTES = 0.01

# Quartiles use log values binned in 5% steps, which bounds the cardinality per route.
_BINS_PER_LOG_UNIT = 20

# Weight of the citywide prior, in trips per route. Stabilizes estimates for low-volume routes.
_CITYWIDE_PRIOR_WEIGHT = 3

# Interquartile range of the standard normal distribution, and the lower bound on spread.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.15

_TRIP_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_KEYS,
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "total_amount",
)


def score_anomalies(
    metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each clean trip by its largest deviation from the route's typical values.

    ``anomaly_score`` is the largest absolute robust z-score, ``reason`` names the measure and its
    direction, and ``is_anomaly`` flags scores above ``threshold``. Route profiles use medians and
    quartiles so that outliers don't mask each other.
    """
    profiles = broadcast_if_small(
        scratch_table(build_route_profiles(metrics), "route_profiles")
    )
    z_scores = {
        name: (value - col(f"{name}_usual")) / col(f"{name}_spread")
        for name, value in _log_scaled_measures().items()
    }
    score = col("anomaly_score")

    def build_reason(name: str) -> Column:
        direction = when(col(name) < 0, f"low {name}").otherwise(f"high {name}")
        return when(F.abs(name) == score, direction)

    return (
        metrics.join(profiles, list(ROUTE_KEYS), "left")
        .withColumns(z_scores)
        .withColumn("anomaly_score", greatest(*map(F.abs, z_scores)))
        .select(
            *_TRIP_COLUMNS,
            "route_trips",
            score,
            coalesce(*map(build_reason, z_scores)).alias("reason"),
            (score > threshold).alias("is_anomaly"),
        )
    )


def build_route_profiles(metrics: DataFrame) -> DataFrame:
    """Return one row per route with its trip count and each measure's typical value and spread."""
    measures = _log_scaled_measures()
    binned = (
        rint(value * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
        for value in measures.values()
    )
    counts = scratch_table(
        value_counts(
            stack_columns(metrics, binned, *ROUTE_KEYS), *ROUTE_KEYS, "measure_no"
        ),
        "route_values",
    )
    city_counts = counts.groupBy("measure_no", "value").agg(
        F.sum("frequency").alias("frequency")
    )
    median = col("p50")
    iqr = col("p75") - col("p25")
    trip_count = col("value_count")
    # Safe to broadcast: one row per measure, regardless of trip volume.
    city_stats = quantiles_from_counts(city_counts, ["measure_no"], QUARTILES).select(
        "measure_no", median.alias("city_median"), iqr.alias("city_span")
    )

    def shrink_to_prior(route_stat: Column, prior_column: str) -> Column:
        return (
            trip_count * route_stat + _CITYWIDE_PRIOR_WEIGHT * col(prior_column)
        ) / (trip_count + _CITYWIDE_PRIOR_WEIGHT)

    # Cap at the citywide IQR, because an outlier can itself be a quartile on a low-volume route.
    capped_iqr = least(iqr, "city_span")
    stats = {
        "usual": shrink_to_prior(median, "city_median"),
        "spread": clamp(
            shrink_to_prior(capped_iqr, "city_span") / _NORMAL_IQR, low=_MIN_SPREAD
        ),
    }
    measure_aggs = [
        F.max(when(col("measure_no") == index, value)).alias(f"{name}_{stat}")
        for index, name in enumerate(measures)
        for stat, value in stats.items()
    ]
    return (
        quantiles_from_counts(counts, [*ROUTE_KEYS, "measure_no"], QUARTILES)
        .join(broadcast(city_stats), "measure_no")
        .groupBy(*ROUTE_KEYS)
        .agg(F.max(trip_count).alias("route_trips"), *measure_aggs)
    )


def _log_scaled_measures() -> dict[str, Column]:
    """Return measures on a log scale, so double and half the typical value deviate equally."""
    distance = ln("trip_distance")
    duration = ln(clamp(as_double("trip_duration_minutes"), low=_MIN_DURATION_MINUTES))
    return {
        "distance": distance,
        "duration": duration,
        "fare": ln("fare_amount"),
        "speed": distance - duration,
    }
