"""Traffic analysis: origin-destination flows, peak hours, travel times and speeds.

Trips are aggregated by zone ID first. Zone lookups and window functions then run on one row per
zone pair or zone and hour, so a high-volume zone does not cause task skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_if, desc, row_number, when

from tripmart.functions.numbers import as_double, share_of_total
from tripmart.operators.metrics import MAX_PLAUSIBLE_MPH, has_plausible_speed
from tripmart.operators.quantiles import quantiles_from_counts, value_counts
from tripmart.operators.totals import mean_per_trip, roll_up, trip_totals
from tripmart.operators.zones import ROUTE_KEYS, enrich_route


def origin_destination_flows(metrics: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, distance and duration per observed origin-destination pair."""
    return enrich_route(trip_totals(metrics, *ROUTE_KEYS), zones).select(
        *ROUTE_KEYS,
        "pu_zone",
        "do_zone",
        "trip_count",
        "total_revenue",
        mean_per_trip("total_distance").alias("avg_distance"),
        mean_per_trip("total_minutes").alias("avg_duration_minutes"),
        share_of_total("trip_count", "pu_location_id").alias("origin_share"),
    )


def service_zone_breakdown(metrics: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per service zone pair, showing the contribution of airports."""
    route_totals = trip_totals(
        metrics, *ROUTE_KEYS, only=("trip_count", "total_revenue")
    )
    return roll_up(
        enrich_route(route_totals, zones), "pu_service_zone", "do_service_zone"
    ).withColumns(
        {
            "avg_revenue": mean_per_trip("total_revenue"),
            "trip_share": share_of_total("trip_count"),
            "revenue_share": share_of_total("total_revenue"),
        }
    )


def zone_peak_hours(metrics: DataFrame, top: int = 3) -> DataFrame:
    """Return the top hours by trip count per pickup zone, separately for weekdays and weekends."""
    group_cols = ("pu_location_id", "day_type")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("trip_count"), "pickup_hour"
    )
    return (
        trip_totals(metrics, *group_cols, "pickup_hour")
        .select(
            *group_cols,
            row_number().over(rank_window).alias("position"),
            "pickup_hour",
            "trip_count",
            share_of_total("trip_count", *group_cols).alias("trip_share"),
        )
        .filter(col("position") <= top)
    )


def route_duration_quantiles(metrics: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile trip duration per route.

    A clean trip lasts a whole number of seconds up to five hours, so a route has at most about
    18,000 distinct durations. Value counts are exact, and cheaper than a sketch per route.
    """
    durations = metrics.withColumn("value", as_double("trip_duration_minutes"))
    return quantiles_from_counts(
        value_counts(durations, *ROUTE_KEYS),
        ROUTE_KEYS,
        {"p50_minutes": 50, "p90_minutes": 90},
    ).withColumnRenamed("value_count", "trip_count")


def speed_filter_impact(
    metrics: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH
) -> DataFrame:
    """Compare hourly trip counts and average speed before and after the optional speed filter."""
    is_plausible = has_plausible_speed(max_mph)
    speed = col("avg_speed_mph")
    return metrics.groupBy("pickup_hour").agg(
        count("*").alias("trip_count"),
        count_if(is_plausible).alias("kept_trips"),
        (count("*") - count_if(is_plausible)).alias("dropped_trips"),
        avg(speed).alias("avg_speed_before"),
        avg(when(is_plausible, speed)).alias("avg_speed_after"),
    )
