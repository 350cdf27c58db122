"""Streaming jobs that process compute warehouse usage logs."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window

from tripmart.functions import clock
from tripmart.operators import usage
from tripmart.operators.monitoring_views import HEALTH_MEASURES
from tripmart.sources.tables import StoredTable
from tripmart.streaming import sinks


def maintain_query_health(
    query_log: DataFrame, table: StoredTable, interval: str | None = None
) -> sinks.RunningStream:
    """Upsert query volume, failures and durations per warehouse over a one-hour sliding window."""
    keys = ("window_start", "warehouse_name")
    health_df = (
        query_log.groupBy(
            window("start_time", "1 hour", "15 minutes"), "warehouse_name"
        )
        .agg(
            *(expr(sql_expr).alias(name) for name, sql_expr in HEALTH_MEASURES.items())
        )
        .select(
            col("window.start").alias("window_start"),
            "warehouse_name",
            *HEALTH_MEASURES,
        )
    )
    return sinks.upsert_aggregate(
        health_df, table, keys, clock.year_month("window_start"), interval
    )


def maintain_quota_alerts(
    metering: DataFrame,
    table: StoredTable,
    interval: str | None = None,
    quota: Decimal = usage.MONTHLY_QUOTA,
    actions: Mapping[int, str] = usage.QUOTA_ACTIONS,
) -> sinks.RunningStream:
    """Incrementally update quota alerts from metering rows that may arrive out of order.

    A late-arriving hourly row changes all subsequent running totals, so it can move an existing
    alert to an earlier time. Metering rows are therefore stored in a ledger table, from which
    alerts are recomputed for the month partitions affected by each micro-batch.
    """
    ledger = StoredTable(table.spark, f"{table.location}/ledger")
    partition_expr = clock.year_month("start_time")

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = ledger.current()
        if not snapshot.has_batch(batch_id):
            progress = {
                "batch": batch_id,
                "months": list(
                    sinks.count_rows_per_partition(batch_df, partition_expr)
                ),
            }
            snapshot = ledger.append(batch_df, snapshot, progress, partition_expr)
        affected_months = snapshot.progress["months"]
        alerts_df = usage.quota_alerts(
            ledger.read(snapshot, affected_months), quota, actions
        )
        table.append(
            alerts_df,
            table.current(),
            {"batch": batch_id},
            clock.year_month("month"),
            affected_months,
        )

    hourly_usage_df = metering.select("start_time", "warehouse_name", "credits_used")
    schema = usage.quota_alerts(hourly_usage_df, quota, actions).schema
    return sinks.start_foreach_batch(
        hourly_usage_df, update_alerts, table, schema, interval
    )


def maintain_warehouse_sessions(
    query_log: DataFrame,
    table: StoredTable,
    interval: str | None = None,
    idle_seconds: int = usage.IDLE_SECONDS,
) -> sinks.RunningStream:
    """Incrementally sessionize queries per warehouse. A late-arriving query may merge two sessions.

    Sessions are partitioned by end month. A query cannot overlap a session that ended before the
    query started, so only partitions from the month of a micro-batch's earliest query onward are
    read and overwritten.
    """
    partition_expr = clock.year_month("session_end")

    def merge_sessions(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = table.current()
        if snapshot.has_batch(batch_id):
            return
        spans_df = usage.activity_spans(batch_df, idle_seconds)
        affected_months = []
        if snapshot.parts:
            (earliest_month,) = batch_df.agg(
                clock.year_month(F.min("start_time"))
            ).first()
            affected_months = [
                month
                for month in snapshot.parts
                if earliest_month and month >= earliest_month
            ]
            spans_df = spans_df.unionByName(table.read(snapshot, affected_months))
        table.append(
            usage.merge_spans(spans_df),
            snapshot,
            {"batch": batch_id},
            partition_expr,
            affected_months,
        )

    queries_df = query_log.select("warehouse_name", "start_time", "total_elapsed_time")
    schema = usage.activity_spans(queries_df, idle_seconds).schema
    return sinks.start_foreach_batch(
        queries_df, merge_sessions, table, schema, interval
    )
