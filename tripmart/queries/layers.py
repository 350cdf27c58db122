"""Queries that ingest data and build the warehouse layers, from raw to marts."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import cleaning, marts, sampling
from tripmart.operators.metrics import with_trip_categories
from tripmart.plans import build
from tripmart.plans.layers import (
    DEV_SAMPLE,
    FACT_TRIPS,
    LAYERS,
    REJECTED_TRIPS,
    publish_staging,
    get_or_create_raw_table,
)
from tripmart.queries import inputs
from tripmart.sources.warehouse import Warehouse


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files, build and validate each layer, and return its status and size."""
    zones = inputs.zones(spark, data_dir)
    return build.full_run(Warehouse.scratch(spark), data_dir, zones).summary()


def ingest_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed monthly files into an empty raw table, and return that table."""
    raw_table = get_or_create_raw_table(Warehouse.scratch(spark))
    raw_table.load_new_files(data_dir)
    return raw_table.read()


def build_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging, metrics and marts without quality checks, and return totals to reconcile."""
    warehouse = inputs.create_warehouse_from_raw(spark, data_dir)
    sizes = build.build_layers(
        warehouse, inputs.zones(spark, data_dir), suite={}
    ).sizes()
    return sizes.filter(
        sizes.layer.isin([name for name in LAYERS if LAYERS[name].depends_on])
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of valid, renamed and labelled trips, and return its rows."""
    return publish_staging(inputs.create_warehouse_from_raw(spark, data_dir))


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every clean trip with its duration, speed, tip rate, time fields and categories."""
    return _publish_to_scratch(
        LAYERS["metrics"].address, inputs.metrics(spark, data_dir)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: trips, distance, revenue and tips per pickup date."""
    return _publish_to_scratch(
        LAYERS["daily"].address, marts.daily_summary(inputs.metrics(spark, data_dir))
    )


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly mart: demand, distance, revenue and traffic speed per hour of day."""
    return _publish_to_scratch(
        LAYERS["hourly"].address, marts.hourly_patterns(inputs.metrics(spark, data_dir))
    )


def zone_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart: trips, distance and revenue per pickup zone, with zone names."""
    mart = marts.zone_analysis(
        inputs.metrics(spark, data_dir), inputs.zones(spark, data_dir)
    )
    return _publish_to_scratch(LAYERS["zone"].address, mart)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table: every clean trip with its pickup and dropoff zone names."""
    mart = marts.fact_trips(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
    return _publish_to_scratch(FACT_TRIPS, mart)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning, listing every rule that each row violates."""
    return _publish_to_scratch(
        REJECTED_TRIPS, cleaning.rejected_trips(inputs.raw(spark, data_dir))
    )


def dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 1% sample of raw rows, with valid and invalid trips from every file."""
    return _publish_to_scratch(
        DEV_SAMPLE, sampling.dev_sample(inputs.raw(spark, data_dir))
    )


def strict_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict filter to raw rows and add distance, rush-hour and weekend categories."""
    return with_trip_categories(
        cleaning.apply_strict_filter(inputs.raw(spark, data_dir))
    )


def _publish_to_scratch(address: str, rows: DataFrame) -> DataFrame:
    return Warehouse.scratch(rows.sparkSession).publish_table(address, rows)
