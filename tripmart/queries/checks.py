"""Data quality queries: full suite results and the failing records for each check type."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import checks
from tripmart.operators.zones import ROUTE_KEYS, find_unmatched_zones
from tripmart.plans import suite
from tripmart.plans.layers import derive_layers
from tripmart.queries import inputs
from tripmart.schemas import TRIP_KEY


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of all 41 checks, from the raw table to the marts."""
    layers = derive_layers(inputs.raw(spark, data_dir), inputs.zones(spark, data_dir))
    # The metrics layer has the staging rows plus extra columns, so one scan can validate both.
    return checks.run_checks(layers | {"staging": layers["metrics"]}, suite.SUITE)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null pickup time or zone ID, once per failed check."""
    return checks.find_failing_rows(
        inputs.raw(spark, data_dir), suite.RAW_NOT_NULL_CHECKS
    ).drop("severity")


def check_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a negative fare, total or distance, or a dropoff not after pickup."""
    return checks.find_failing_rows(
        inputs.raw(spark, data_dir), suite.RAW_TRIP_CHECKS
    ).drop("severity")


def check_unique_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate trip keys in the raw table, with their counts."""
    return checks.find_duplicate_keys(inputs.raw(spark, data_dir), *TRIP_KEY)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid payment, rate and vendor codes in clean trips, with their counts."""
    return checks.find_failing_values(
        inputs.trips(spark, data_dir), suite.STAGING_CODE_CHECKS, "bigint"
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips whose duration, speed or tip rate is out of range, with the severity."""
    metrics = inputs.metrics(spark, data_dir)
    return checks.find_failing_rows(
        metrics, suite.METRIC_RANGE_CHECKS, value_type="double"
    ).select(
        "column_name",
        "severity",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "value",
    )


def check_zone_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff IDs in clean trips that are missing from the zone lookup."""
    return find_unmatched_zones(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
