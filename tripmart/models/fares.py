"""Least-squares estimation of the fare structure for each rate code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from tripmart.functions.numbers import as_double

MIN_TRIPS = 30

# Relative tolerances for treating features as constant or collinear, allowing for rounding error.
_VARIANCE_EPSILON = 1e-24
_COLLINEARITY_EPSILON = 1e-11


def fit_fares(metrics: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Fit the base fare, price per mile and price per minute for each rate code, and report RMSE.

    One aggregation computes the means and covariances, and the two-feature regression is solved in
    closed form. Results are null for rate codes with too few trips, or whose miles and minutes are
    constant or collinear.
    """
    trips = metrics.select(
        "rate_code_id",
        col("trip_distance").alias("miles"),
        as_double("trip_duration_minutes").alias("minutes"),
        as_double("fare_amount").alias("fare"),
    )
    mean_miles, mean_minutes, mean_fare = map(avg, ("miles", "minutes", "fare"))
    var_miles, var_minutes, var_fare = map(var_pop, ("miles", "minutes", "fare"))
    cov_miles_minutes = covar_pop("miles", "minutes")
    cov_miles_fare = covar_pop("miles", "fare")
    cov_minutes_fare = covar_pop("minutes", "fare")

    determinant = var_miles * var_minutes - cov_miles_minutes**2
    is_solvable = (
        (count("*") >= min_trips)
        & (var_miles > _VARIANCE_EPSILON * mean_miles**2)
        & (var_minutes > _VARIANCE_EPSILON * mean_minutes**2)
        & (determinant > _COLLINEARITY_EPSILON * var_miles * var_minutes)
    )
    divisor = when(is_solvable, determinant)
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / divisor
    fit = {
        "base_fare": mean_fare - per_mile * mean_miles - per_minute * mean_minutes,
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": sqrt(
            F.abs(var_fare - per_mile * cov_miles_fare - per_minute * cov_minutes_fare)
        ),
    }
    return trips.groupBy("rate_code_id").agg(
        count("*").alias("trip_count"),
        *(F.round(value, 4).alias(name) for name, value in fit.items()),
    )
