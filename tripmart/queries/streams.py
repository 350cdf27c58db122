"""Streaming jobs that each process all available data in an input table and then stop."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.queries import inputs
from tripmart.session import make_temp_path
from tripmart.sources.dataset import stream_table
from tripmart.sources.tables import StoredTable
from tripmart.streaming import trips, usage


def stream_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich streamed trips, append them to a table, and return that table."""
    raw_stream = stream_table(spark, data_dir, "raw_trips")
    return trips.append_trip_metrics(
        raw_stream, _create_temp_table(spark, "trip_metrics")
    ).drain()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from streamed trips, including arbitrarily late data."""
    raw_stream = stream_table(spark, data_dir, "raw_trips")
    return trips.maintain_daily_summary(
        raw_stream, _create_temp_table(spark, "daily_summary")
    ).drain()


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate trip count and revenue per named pickup zone and clock hour."""
    raw_stream = stream_table(spark, data_dir, "raw_trips")
    zones = inputs.zones(spark, data_dir)
    return trips.maintain_zone_hourly_demand(
        raw_stream, zones, _create_temp_table(spark, "zone_demand")
    ).drain()


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed trips, within and across files."""
    raw_stream = stream_table(spark, data_dir, "raw_trips")
    return trips.append_distinct_trips(
        raw_stream, _create_temp_table(spark, "distinct_trips")
    ).drain()


def stream_query_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track query volume, failures and durations per warehouse over a one-hour sliding window."""
    query_log = stream_table(spark, data_dir, "query_history")
    return usage.maintain_query_health(
        query_log, _create_temp_table(spark, "query_health")
    ).drain()


def stream_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit monthly credit quota alerts from metering rows that arrive out of order."""
    metering = stream_table(spark, data_dir, "warehouse_metering")
    return usage.maintain_quota_alerts(
        metering, _create_temp_table(spark, "quota_alerts")
    ).drain()


def stream_warehouse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streamed queries into activity sessions per warehouse."""
    query_log = stream_table(spark, data_dir, "query_history")
    return usage.maintain_warehouse_sessions(
        query_log, _create_temp_table(spark, "sessions")
    ).drain()


def _create_temp_table(spark: SparkSession, name: str) -> StoredTable:
    return StoredTable(spark, make_temp_path(spark, name))
