"""Queries that monitor platform cost and health from usage logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import monitoring, usage
from tripmart.plans.monitor import publish_monitoring, count_view_rows
from tripmart.queries import inputs
from tripmart.sources.dataset import read_table

# Default reference time, fixed so that query results are reproducible.
AS_OF = datetime(2026, 2, 20, 12)


def monitoring_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the seven monitoring views and return the row count of each.

    ``data_dir`` has no materialized layers, so the freshness view infers sizes from the raw trips.
    """
    warehouse = inputs.create_warehouse_from_raw(spark, data_dir)
    return count_view_rows(
        warehouse, publish_monitoring(warehouse, data_dir, as_of, implied_sizes=True)
    )


def credits_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return credits used per day and warehouse over the last 30 days."""
    return monitoring.credits_daily(_read_metering(spark, data_dir), as_of)


def credits_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily compute credits over the last 30 days, across all warehouses."""
    return monitoring.credits_trend(_read_metering(spark, data_dir), as_of)


def cost_month(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the current month's total and compute-only cost."""
    return monitoring.cost_month(_read_metering(spark, data_dir), as_of)


def cost_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each metered month and the cumulative project cost."""
    return monitoring.cost_to_date(_read_metering(spark, data_dir))


def queries_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return query volume, failure rate and durations for the last seven days."""
    return monitoring.queries_health(_read_query_log(spark, data_dir), as_of)


def slowest_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten longest-running queries of the last seven days."""
    return monitoring.slowest_queries(_read_query_log(spark, data_dir), as_of)


def costliest_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten queries of the last seven days by cloud-service credits used."""
    return monitoring.costliest_queries(_read_query_log(spark, data_dir), as_of)


def failed_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the failed queries of the last seven days."""
    return monitoring.failed_queries(_read_query_log(spark, data_dir), as_of)


def failed_query_texts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the failed queries of the last seven days with untruncated text, newest first."""
    failures = monitoring.failed_queries(
        _read_query_log(spark, data_dir), as_of, whole_text=True
    )
    return failures.orderBy("start_time", "query_id", ascending=[False, True])


def storage_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily table, stage and fail-safe storage over the last 30 days, in gigabytes."""
    return monitoring.storage_recent(
        read_table(spark, data_dir, "storage_usage"), as_of
    )


def load_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest raw load time and the row count of each layer."""
    metadata = read_table(spark, data_dir, "table_metadata")
    return monitoring.load_freshness(inputs.raw(spark, data_dir), metadata, as_of)


def quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each warehouse first reached each threshold of its monthly credit quota."""
    return usage.quota_alerts(_read_metering(spark, data_dir))


def credits_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each warehouse's compute credits to users in proportion to query runtime."""
    return usage.credits_by_user(
        _read_metering(spark, data_dir), _read_query_log(spark, data_dir)
    )


def _read_metering(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_metering")


def _read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_history")
