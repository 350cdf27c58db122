"""Cost, query health, storage and freshness metrics computed from usage log DataFrames.

``as_of`` is the reference time and defaults to the UTC time at which the result is evaluated.
Operators that are also published as views are defined in ``monitoring_views``.
"""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tripmart.functions import clock
from tripmart.functions.sql import as_of_or_now
from tripmart.operators import monitoring_views as views
from tripmart.operators.frames import rank_rows


def credits_daily(metering_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Sum credits by day and warehouse over the last 30 days."""
    return metering_df.sparkSession.sql(
        views.credits_daily(as_of_or_now(as_of)), metering=metering_df
    )


def credits_trend(metering_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return unrounded daily compute credits for the last 30 days, across all warehouses."""
    return (
        metering_df.filter(views.within_days(views.USAGE_DAYS, as_of_or_now(as_of)))
        .groupBy(clock.date_of("start_time").alias("day"))
        .agg(F.sum("credits_used_compute").alias("daily_credits"))
        .orderBy("day")
    )


def cost_month(
    metering_df: DataFrame,
    as_of: datetime | None = None,
    price: Decimal = views.CREDIT_PRICE_USD,
) -> DataFrame:
    """Return the current month's credits, total cost and compute-only cost."""
    return metering_df.sparkSession.sql(
        views.cost_month(as_of_or_now(as_of), price), metering=metering_df
    )


def cost_to_date(
    metering_df: DataFrame, price: Decimal = views.CREDIT_PRICE_USD
) -> DataFrame:
    """Return monthly credits, cost and cumulative cost over the full metering history."""
    by_month = metering_df.groupBy(clock.month_start("start_time").alias("month"))
    cumulative_credits = F.sum("credits").over(Window.orderBy("month"))
    return by_month.agg(F.sum("credits_used").alias("credits")).withColumns(
        {
            "cost_usd": (col("credits") * price).cast("decimal(22,2)"),
            "cost_to_date_usd": (cumulative_credits * price).cast("decimal(22,2)"),
        }
    )


def queries_health(log_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return query volume, failure rate and durations for the last 7 days."""
    return log_df.sparkSession.sql(
        views.queries_health(as_of_or_now(as_of)), query_log=log_df
    )


def slowest_queries(
    log_df: DataFrame, as_of: datetime | None = None, top: int = 10
) -> DataFrame:
    """Return the longest-running queries of the last 7 days."""
    return log_df.sparkSession.sql(
        views.slowest_queries(as_of_or_now(as_of), top), query_log=log_df
    )


def costliest_queries(
    log_df: DataFrame, as_of: datetime | None = None, top: int = 10
) -> DataFrame:
    """Return the queries that used the most cloud services credits in the last 7 days."""
    recent_df = log_df.filter(views.within_days(views.QUERY_DAYS, as_of_or_now(as_of)))
    credits_desc = desc_nulls_last("credits_used_cloud_services")
    return rank_rows(recent_df, credits_desc, "query_id", top=top).select(
        "query_id",
        "position",
        "query_text",
        "user_name",
        (col("total_elapsed_time") * Decimal("0.001"))
        .cast("decimal(19,3)")
        .alias("seconds"),
        "credits_used_cloud_services",
    )


def failed_queries(
    log_df: DataFrame, as_of: datetime | None = None, whole_text: bool = False
) -> DataFrame:
    """Return failed queries from the last 7 days, with truncated or full query text."""
    return log_df.sparkSession.sql(
        views.failed_queries(as_of_or_now(as_of), whole_text), query_log=log_df
    )


def storage_recent(storage_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return daily table, stage and fail-safe storage in gigabytes for the last 30 days."""
    return storage_df.sparkSession.sql(
        views.storage_recent(as_of_or_now(as_of)), storage=storage_df
    )


def load_freshness(
    raw: DataFrame,
    metadata_df: DataFrame,
    as_of: datetime | None = None,
    built_layers: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the latest raw load time and the row count of each layer.

    ``built_layers`` holds whichever of the ``metrics``, ``daily``, ``zone`` and ``hourly`` tables
    exist; the others get a null count. Counts are derived from ``raw`` only when it is ``None``.
    """
    counts_sql = (
        views.implied_layer_sizes()
        if built_layers is None
        else views.stored_layer_sizes(built_layers)
    )
    sources = {**(built_layers or {}), "raw": raw, "table_metadata": metadata_df}
    return raw.sparkSession.sql(
        views.load_freshness(as_of_or_now(as_of), counts_sql), **sources
    )
