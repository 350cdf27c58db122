"""Per-trip metrics and categories. None of these transformations requires a shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, month, when

from tripmart.codes import PAYMENT_CARD
from tripmart.functions import clock, money
from tripmart.functions.columns import ColumnOrName
from tripmart.functions.labels import LabelledBins
from tripmart.functions.numbers import (
    as_double,
    safe_divide,
    divide_half_up,
    round_to_two_places,
)
from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from tripmart.schemas import DROPOFF_COLUMN, PICKUP_COLUMN

# Distance (miles) and pickup hour bins for the metrics table.
DISTANCE_BANDS = LabelledBins({2: "courte", 10: "moyenne"}, above="longue")
DAY_PERIODS = LabelledBins({6: "nuit", 12: "matin", 18: "apres-midi"}, above="soir")

# Finer distance (miles) and pickup hour bins, used with the strict filter.
DISTANCE_CATEGORIES = LabelledBins(
    {1: "Short", 5: "Medium", 10: "Long"}, above="Very Long", include_limit=True
)
TIME_PERIODS = LabelledBins(
    {6: "Night", 10: "Morning Rush", 16: "Daytime", 20: "Evening Rush"}, above="Evening"
)

MAX_PLAUSIBLE_MPH = 100


def miles_per_hour(miles: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Return the unrounded speed in mph, or null if the duration is zero."""
    return safe_divide(miles, as_double(minutes) / 60)


def trip_metrics(trips_df: DataFrame) -> DataFrame:
    """Add duration, speed, tip rate, time fields and categories to clean trips.

    Duration is the number of second boundaries crossed, in minutes rounded to 2 decimal places.
    Speed uses that rounded duration. The tip rate is computed only for card payments, because
    meters don't record cash tips. No rows are dropped, even those with implausible speeds.
    """
    return trips_df.withColumns(_metric_columns())


def has_plausible_speed(max_mph: float = MAX_PLAUSIBLE_MPH) -> Column:
    """Return a predicate for metrics rows with a speed of at most ``max_mph``."""
    return col("avg_speed_mph") <= max_mph


def filter_plausible_speeds(
    metrics_df: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH
) -> DataFrame:
    """Keep trips with a non-null speed of at most ``max_mph``. This filter is optional."""
    return metrics_df.filter(has_plausible_speed(max_mph))


def metrics_from_raw(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Build the metrics table, applying the speed filter if ``rules.max_mph`` is set."""
    metrics_df = trip_metrics(clean_trips(raw, rules))
    return (
        metrics_df
        if rules.max_mph is None
        else filter_plausible_speeds(metrics_df, rules.max_mph)
    )


def raw_metrics(raw: DataFrame) -> DataFrame:
    """Add unrounded profiling metrics to raw rows, including invalid ones."""
    minutes = clock.seconds_elapsed(PICKUP_COLUMN, DROPOFF_COLUMN) / 60
    fare = col("fare_amount")
    return raw.withColumns(
        {
            "trip_duration_min": minutes,
            "avg_speed_mph": when(
                minutes > 0, miles_per_hour("trip_distance", minutes)
            ),
            "tip_pct": when(fare > 0, safe_divide(as_double("tip_amount") * 100, fare)),
            "pickup_hour": F.hour(PICKUP_COLUMN),
            "pickup_dow": clock.iso_weekday(PICKUP_COLUMN),
        }
    )


def with_trip_categories(raw: DataFrame) -> DataFrame:
    """Add distance category, time period and day type columns to raw rows."""
    return raw.withColumns(
        {
            "distance_category": DISTANCE_CATEGORIES.label("trip_distance"),
            "time_period": TIME_PERIODS.label(F.hour(PICKUP_COLUMN)),
            "day_type": clock.day_type(PICKUP_COLUMN),
        }
    )


@cache
def _metric_columns() -> dict[str, Column]:
    """Build the metric columns. Cached, as most jobs use them and each Column needs JVM calls."""
    pickup = col("pickup_datetime")
    hour = F.hour("pickup_datetime")
    minute_hundredths = divide_half_up(
        clock.second_boundary_diff(pickup, "dropoff_datetime") * 100, 60
    )
    return {
        "trip_duration_minutes": money.from_cents(minute_hundredths),
        "avg_speed_mph": round_to_two_places(
            miles_per_hour("trip_distance", minute_hundredths / 100)
        ),
        "tip_percentage": _card_tip_percentage(),
        "pickup_hour": hour,
        "pickup_day": dayofmonth(pickup),
        "pickup_month": month(pickup),
        "day_of_week": clock.day_name(pickup),
        "categorie_distance": DISTANCE_BANDS.label("trip_distance"),
        "periode_journee": DAY_PERIODS.label(hour),
    }


def _card_tip_percentage() -> Column:
    basis_points = divide_half_up(
        money.cents("tip_amount") * 10_000, money.cents("fare_amount")
    )
    has_card_fare = (col("payment_type") == PAYMENT_CARD) & (col("fare_amount") > 0)
    return when(has_card_fare, money.from_cents(basis_points, precision=18))
