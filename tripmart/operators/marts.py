"""Data marts for the final layer. Tables are unsorted; reports apply their own ordering."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tripmart.functions import money
from tripmart.operators.frames import broadcast_if_small
from tripmart.operators.metrics import miles_per_hour
from tripmart.operators.totals import (
    mean_per_trip,
    totals_by_grouping_sets,
    trip_totals,
)
from tripmart.operators.zones import ZONE_ATTRIBUTES, enrich_route, enrich_zones
from tripmart.session import checkpoint

DAILY_MEASURES = ("trip_count", "total_distance", "total_revenue", "total_tips")

FACT_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

_MART_KEYS = ("trip_date", "pickup_hour", "pu_location_id")


class Marts(NamedTuple):
    """The three aggregate marts."""

    daily: DataFrame
    hourly: DataFrame
    zone: DataFrame


def daily_summary(metrics_df: DataFrame) -> DataFrame:
    """Aggregate trips, distance, revenue and tips by pickup date. Cash trips count as zero tips."""
    return daily_from_totals(trip_totals(metrics_df, "trip_date", only=DAILY_MEASURES))


def hourly_patterns(metrics_df: DataFrame) -> DataFrame:
    """Aggregate trips, distance, revenue and speed by pickup hour.

    Speed is total miles divided by total hours, so a few very short trips cannot distort it.
    """
    return _hourly_from_totals(trip_totals(metrics_df, "pickup_hour"))


def zone_analysis(metrics_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Aggregate trips, distance and revenue by pickup zone ID, then join the zone names."""
    return _zone_from_totals(trip_totals(metrics_df, "pu_location_id"), zones_df)


def build_all_marts(metrics_df: DataFrame, zones_df: DataFrame) -> Marts:
    """Build the daily, hourly and zone marts in a single pass."""
    return marts_from_totals(mart_totals(metrics_df), zones_df)


def mart_totals(metrics_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute totals and any ``extra_aggs`` by date, by hour and by zone in a single pass."""
    measures = (*DAILY_MEASURES, "total_minutes")
    return checkpoint(
        totals_by_grouping_sets(metrics_df, *_MART_KEYS, only=measures, also=extra_aggs)
    )


def marts_from_totals(totals_df: DataFrame, zones_df: DataFrame) -> Marts:
    """Build the three marts from the output of ``mart_totals``."""
    by_date, by_hour, by_zone = (totals_df.filter(isnotnull(key)) for key in _MART_KEYS)
    return Marts(
        daily_from_totals(by_date),
        _hourly_from_totals(by_hour),
        _zone_from_totals(by_zone, zones_df),
    )


def fact_trips(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Build the fact table: every clean trip, enriched with pickup and dropoff zone names."""
    zone_cols = [
        f"{prefix}_{name}" for prefix in ("pu", "do") for name in ZONE_ATTRIBUTES
    ]
    return enrich_route(trips_df, broadcast_if_small(zones_df)).select(
        *FACT_COLUMNS, *zone_cols
    )


def daily_from_totals(totals_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the daily mart from totals by ``trip_date``, appending ``extra_cols``."""
    return totals_df.select(
        "trip_date",
        "trip_count",
        _avg_distance(),
        "total_revenue",
        money.mean("total_revenue", "trip_count").alias("avg_revenue_per_trip"),
        money.mean("total_tips", "trip_count").alias("avg_tip"),
        *extra_cols,
    )


def _hourly_from_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.select(
        "pickup_hour",
        "trip_count",
        _avg_distance(),
        money.mean("total_revenue", "trip_count", places=0).alias("avg_revenue"),
        F.round(miles_per_hour("total_distance", "total_minutes"), 2).alias(
            "avg_speed"
        ),
    )


def _zone_from_totals(totals_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    return enrich_zones(totals_df, zones_df).select(
        "pu_location_id",
        *ZONE_ATTRIBUTES,
        col("trip_count").alias("total_trips"),
        _avg_distance(),
        money.mean("total_revenue", "trip_count").alias("avg_revenue"),
        "total_revenue",
    )


def _avg_distance() -> Column:
    return F.round(mean_per_trip("total_distance"), 2).alias("avg_distance")
