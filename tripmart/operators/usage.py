"""Compute warehouse usage: quota alerts, cost per user and activity sessions."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    try_add,
    try_multiply,
    zeroifnull,
)

from tripmart.functions import clock
from tripmart.functions.labels import code_label
from tripmart.functions.numbers import as_double, share_of_total

# Credit quota per warehouse and calendar month, and the action for each percentage threshold.
MONTHLY_QUOTA = Decimal(100)
QUOTA_ACTIONS = {50: "NOTIFY", 80: "NOTIFY", 95: "SUSPEND", 100: "SUSPEND_IMMEDIATE"}

# A warehouse auto-suspends after this long without a query.
IDLE_SECONDS = 60

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def quota_alerts(
    metering: DataFrame,
    quota: Decimal = MONTHLY_QUOTA,
    actions: Mapping[int, str] = QUOTA_ACTIONS,
) -> DataFrame:
    """Return when each warehouse first reached each threshold of its monthly quota.

    Quotas are not enforced. Metering is hourly, so each window partition has at most about 744
    rows regardless of query volume.
    """
    month_to_date = Window.partitionBy("month", "warehouse_name").orderBy("start_time")
    return (
        metering.withColumn("month", clock.month_start("start_time"))
        .withColumn("spent", F.sum("credits_used").over(month_to_date))
        .withColumn("threshold_pct", explode(lit(list(actions))))
        .filter(col("spent") * 100 >= col("threshold_pct") * quota)
        .groupBy("month", "warehouse_name", "threshold_pct")
        .agg(
            code_label("threshold_pct", actions).alias("action"),
            F.min("start_time").alias("reached_at"),
            min_by("spent", "start_time")
            .cast("decimal(28,9)")
            .alias("running_credits"),
        )
    )


def credits_by_user(metering: DataFrame, query_log: DataFrame) -> DataFrame:
    """Allocate each metered hour's compute credits to users in proportion to their query runtime.

    Hours without queries roll up to one ``idle`` row per warehouse, so all credits are counted.
    """
    start = clock.epoch_micros("start_time")
    metered_hours = metering.select(
        "warehouse_name",
        start.alias("meter_start"),
        (start + _MICROS_PER_HOUR).alias("meter_end"),
        as_double("credits_used_compute").alias("credits"),
    )
    hour_key = ["warehouse_name", "meter_start"]
    user_share = coalesce(share_of_total("busy_seconds", *hour_key), lit(1))
    return (
        metered_hours.join(
            _compute_overlap_seconds(metered_hours, query_log), hour_key, "left"
        )
        .withColumns(
            {"idle": isnull("busy_seconds"), "credits": col("credits") * user_share}
        )
        .groupBy("warehouse_name", "user_name", "idle")
        .agg(
            zeroifnull(F.sum("busy_seconds")).alias("busy_seconds"),
            F.sum("credits").alias("credits"),
        )
    )


def activity_spans(query_log: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Aggregate queries into possibly overlapping spans during which their warehouse was active.

    Queries that start less than the idle timeout apart always share a session. Bucketing by that
    interval yields at most one row per warehouse and bucket, regardless of query volume.
    """
    active_millis = greatest("total_elapsed_time", lit(0)) + 1000 * idle_seconds
    active_until = col("start_time") + expr("INTERVAL 1 MILLISECOND") * active_millis
    time_bucket = floor(clock.epoch_seconds("start_time") / idle_seconds)
    return (
        query_log.filter(isnotnull("warehouse_name"))
        .groupBy("warehouse_name", time_bucket.alias("slot"))
        .agg(
            F.min("start_time").alias("session_start"),
            F.max(active_until).alias("session_end"),
            count("*").alias("query_count"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each warehouse's overlapping or adjacent spans into sessions.

    Each window partition holds at most about one span per minute, rather than one row per query.
    Sessions are also spans, so stored sessions can be merged with spans of late-arriving queries.
    """
    window = Window.partitionBy("warehouse_name").orderBy("session_start")
    active_until = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("wakes_up", col("session_start") > active_until)
        .withColumn("session_no", count_if("wakes_up").over(window))
        .groupBy("warehouse_name", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("query_count").alias("query_count"),
        )
        .drop("session_no")
    )


def _compute_overlap_seconds(hours: DataFrame, query_log: DataFrame) -> DataFrame:
    """Return each user's query runtime in seconds within each metered hour.

    Queries are matched to metered hours with an equi-join on warehouse and clock hour, which also
    reduces skew by spreading the busiest warehouse over many tasks.
    """
    start = clock.epoch_micros("start_time")
    end = try_add(start, try_multiply("total_elapsed_time", lit(1000)))
    # Clamp queries to the metered range so an extreme duration cannot explode into too many rows.
    queries = (
        query_log.filter("total_elapsed_time > 0")
        .withColumns(
            {
                "first_metered": hours.agg(F.min("meter_start")).scalar(),
                "last_metered": hours.agg(F.max("meter_end")).scalar(),
            }
        )
        .withColumn("query_start", greatest(start, "first_metered"))
        .withColumn("query_end", least(end, "last_metered"))
        .filter("query_start < query_end AND last_metered IS NOT NULL")
    )
    overlap_start = greatest("query_start", "meter_start")
    overlap = least("query_end", "meter_end") - overlap_start
    # A pair can match in two clock hours. Count it once, in the hour where its overlap starts.
    return (
        _explode_clock_hours(queries, "query_start", "query_end")
        .join(
            _explode_clock_hours(hours, "meter_start", "meter_end"),
            ["warehouse_name", "clock_hour"],
        )
        .filter((overlap > 0) & (col("clock_hour") == _clock_hour(overlap_start)))
        .groupBy("warehouse_name", "meter_start", "user_name")
        .agg((F.sum(overlap) / _MICROS_PER_SECOND).alias("busy_seconds"))
    )


def _explode_clock_hours(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    clock_hours = sequence(_clock_hour(col(start_col)), _clock_hour(col(end_col) - 1))
    return spans.withColumn("clock_hour", explode(clock_hours))


def _clock_hour(micros: Column) -> Column:
    return floor(micros / _MICROS_PER_HOUR)
