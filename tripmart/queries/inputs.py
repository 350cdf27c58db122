"""Shared inputs for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.metrics import trip_metrics
from tripmart.plans.layers import LAYERS
from tripmart.session import read_with_small_partitions
from tripmart.sources.dataset import read_table, get_table_path
from tripmart.sources.warehouse import Warehouse


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips table."""
    return read_table(spark, data_dir, "raw_trips")


def read_raw_in_small_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips in small partitions, for queries that group by all columns."""
    return read_with_small_partitions(spark, lambda session: raw(session, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_table(spark, data_dir, "taxi_zones")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips, computed on read."""
    return clean_trips(raw(spark, data_dir))


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip metrics, computed on read."""
    return trip_metrics(trips(spark, data_dir))


def create_warehouse_from_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse whose raw layer reads the trips in ``data_dir`` in place."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(
        LAYERS["raw"].address, get_table_path(spark, data_dir, "raw_trips")
    )
    return warehouse
