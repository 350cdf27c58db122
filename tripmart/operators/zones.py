"""Joins to the zone lookup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tripmart.functions.labels import literal_at
from tripmart.operators.frames import stack_columns

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
ROUTE_KEYS = ("pu_location_id", "do_location_id")


def enrich_zones(
    df: DataFrame, zones: DataFrame, join_key: str = "pu_location_id", prefix: str = ""
) -> DataFrame:
    """Left join the borough, zone and service zone on ``join_key``. Unmatched IDs get nulls."""
    attributes = zones.select("locationid", *ZONE_ATTRIBUTES).toDF(
        join_key, *(prefix + name for name in ZONE_ATTRIBUTES)
    )
    return df.join(attributes, join_key, "left")


def enrich_route(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the attributes of the pickup zone as ``pu_*`` and of the dropoff zone as ``do_*``."""
    with_pickup = enrich_zones(df, zones, "pu_location_id", prefix="pu_")
    return enrich_zones(with_pickup, zones, "do_location_id", prefix="do_")


def find_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the pickup and dropoff IDs missing from the lookup, with their trip counts."""
    return (
        stack_columns(trips, ROUTE_KEYS)
        .groupBy("measure_no", col("value").alias("location_id"))
        .agg(count("*").alias("trip_count"))
        .join(zones, col("location_id") == col("locationid"), "left_anti")
        .select(
            literal_at("measure_no", ["pickup", "dropoff"]).alias("side"),
            "location_id",
            "trip_count",
        )
    )
