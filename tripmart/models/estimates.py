"""Per-trip estimates of duration, unrecorded tips and unreported passengers.

Each model trains on trips picked up before ``cutoff`` and scores only out-of-sample trips, so later
labeled trips serve as a holdout set. Targets are not clipped: models sensitive to outliers from
faulty meters are fitted on a log scale. Each zone in the training data has its own effect.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    exp,
    expm1,
    floor,
    hour,
    ln,
    log1p,
    zeroifnull,
)

from tripmart.codes import PAYMENT_CARD, PAYMENT_CASH
from tripmart.functions import clock
from tripmart.functions.labels import array_literal
from tripmart.functions.numbers import as_double, clamp
from tripmart.models.effects import Factor, fit_effects
from tripmart.operators.cleaning import (
    DEFAULT_RULES,
    COLUMN_RENAMES,
    CleaningRules,
    filter_valid_rows,
)
from tripmart.operators.zones import ROUTE_KEYS

LAST_QUARTER_START = datetime(2025, 10, 1)

# Added to every duration to avoid log(0) for zero-second trips.
_ONE_SECOND_IN_MINUTES = 1 / 60


def predict_durations(
    metrics: DataFrame, cutoff: datetime = LAST_QUARTER_START
) -> DataFrame:
    """Compute ``predicted_minutes`` for trips picked up at or after ``cutoff``.

    The model is fitted on log duration because traffic effects are multiplicative. The prediction
    is then a typical duration rather than a mean skewed by traffic jams.
    """
    train_df = metrics.filter(_is_before(cutoff))
    model = fit_effects(
        train_df,
        ln(as_double("trip_duration_minutes") + _ONE_SECOND_IN_MINUTES),
        [
            _log_bucket_factor("trip_distance", 0.05, 100, bands=64, shrinkage=0.3),
            _hour_of_week_factor(shrinkage=2),
            *_zone_factors(train_df, shrinkage=30),
        ],
        default=math.log(12),
    )
    return metrics.filter(~_is_before(cutoff)).select(
        "pickup_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "trip_duration_minutes",
        exp(model.prediction()).alias("predicted_minutes"),
    )


def estimate_tips(trips: DataFrame, cutoff: datetime = LAST_QUARTER_START) -> DataFrame:
    """Compute ``predicted_tip`` for all cash trips and for card trips at or after ``cutoff``.

    The model learns the tip-to-fare ratio from card payments, the only ones that record tips.
    """
    payment = col("payment_type")
    fare = as_double("fare_amount")
    train_df = trips.filter((payment == PAYMENT_CARD) & _is_before(cutoff))
    model = fit_effects(
        train_df,
        log1p(as_double("tip_amount") / fare),
        [
            _log_bucket_factor("fare_amount", 2, 400, bands=32, shrinkage=3),
            _hour_of_week_factor(shrinkage=50),
            *_zone_factors(train_df, shrinkage=15),
        ],
        default=0.0,
    )
    return trips.filter(
        (payment == PAYMENT_CASH) | ((payment == PAYMENT_CARD) & ~_is_before(cutoff))
    ).select(
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "fare_amount",
        "payment_type",
        "tip_amount",
        (fare * clamp(expm1(model.prediction()), low=0)).alias("predicted_tip"),
    )


def estimate_passengers(
    raw: DataFrame,
    cutoff: datetime = LAST_QUARTER_START,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ``predicted_passengers`` for valid trips from ``cutoff`` on or with no passengers.

    Takes raw rows because staging has already imputed missing passenger counts as 1.
    """
    trips = filter_valid_rows(raw, rules=rules).withColumnsRenamed(COLUMN_RENAMES)
    is_training_row = (zeroifnull("passenger_count") > 0) & _is_before(cutoff)
    train_df = trips.filter(is_training_row)
    model = fit_effects(
        train_df,
        col("passenger_count"),
        [
            _log_bucket_factor("trip_distance", 0.5, 50, bands=8, shrinkage=500),
            _hour_of_week_factor(shrinkage=30),
            *_zone_factors(train_df, shrinkage=500),
        ],
        default=1.0,
    )
    return trips.filter(~is_training_row).select(
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "passenger_count",
        clamp(model.prediction(), low=1).alias("predicted_passengers"),
    )


def _is_before(cutoff: datetime) -> Column:
    return col("pickup_datetime") < clock.timestamp_ntz_literal(cutoff)


def _log_bucket_factor(
    column: str, low: float, high: float, bands: int, shrinkage: float
) -> Factor:
    """Build a factor of log-spaced buckets. Out-of-range values go in the first or last bucket."""
    bucket = floor((ln(column) - math.log(low)) * (bands / math.log(high / low)))
    return Factor(clamp(bucket, 0, bands - 1), bands, shrinkage)


def _hour_of_week_factor(shrinkage: float) -> Factor:
    """Build a pickup hour factor with separate levels for weekdays and weekends."""
    level = (
        hour("pickup_datetime") + clock.is_weekend("pickup_datetime").cast("int") * 24
    )
    return Factor(level, 48, shrinkage)


def _zone_factors(train_df: DataFrame, shrinkage: float) -> list[Factor]:
    """Build pickup and dropoff zone factors. Unseen zones map to level 0, which has no effect."""
    zone_ids = train_df.agg(*map(collect_set, ROUTE_KEYS)).first()
    return [
        Factor(
            array_position(array_literal(sorted(ids)), col(key)),
            len(ids) + 1,
            shrinkage,
        )
        for key, ids in zip(ROUTE_KEYS, zone_ids, strict=True)
    ]
