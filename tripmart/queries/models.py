"""Queries that fit models to the clean trips."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import (
    anomalies,
    estimates,
    fares,
    flow_rank,
    forecast,
    segments,
    speed_limits,
)
from tripmart.queries import inputs


def speed_limits_by_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate plausible speed bounds per hour of day by iteratively trimming outliers."""
    return speed_limits.trim_speed_outliers(inputs.metrics(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their centrality in the pickup-to-dropoff flow graph."""
    return flow_rank.rank_zones(inputs.trips(spark, data_dir))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate for each rate code."""
    return fares.fit_fares(inputs.metrics(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last quarter's trip durations from distance, zones and pickup time."""
    return estimates.predict_durations(inputs.metrics(spark, data_dir))


def cash_tip_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unrecorded tips on cash trips from card payments."""
    return estimates.estimate_tips(inputs.trips(spark, data_dir))


def passenger_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate passengers per trip, avoiding the bias of imputing a constant 1."""
    return estimates.estimate_passengers(inputs.raw(spark, data_dir))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last quarter's daily trips from prior weekly patterns, seasonality and trend."""
    return forecast.forecast_daily_trips(inputs.trips(spark, data_dir))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into four segments by distance, duration and total amount."""
    return segments.segment_trips(inputs.metrics(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every clean trip, relative to its route."""
    return anomalies.score_anomalies(inputs.metrics(spark, data_dir))
