"""Spark SQL definitions of the monitoring views.

Each function returns one view's query. Sources are placeholders in braces, which ``spark.sql``
binds to DataFrames and the monitoring job replaces with relation names. ``now`` is a SQL expression
for the current time. Lookback windows have an exclusive lower bound and no upper bound. Casts to
decimal round half away from zero.
"""

from collections.abc import Collection
from decimal import Decimal

from tripmart.functions import sql
from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripmart.schemas import PICKUP_COLUMN

CREDIT_PRICE_USD = Decimal("3.00")
USAGE_DAYS = 30
QUERY_DAYS = 7
EXCERPT_LENGTH = 200
GIGABYTE = 1024**3

# The raw table's schema and name in the table metadata.
RAW_TABLE = ("RAW", "RAW_TRIPS")

_FAILED_PREDICATE = "execution_status = 'FAIL'"

# Aggregate expressions for query volume, failures and durations.
HEALTH_MEASURES = {
    "total_queries": "count(*)",
    "failed_queries": f"count_if({_FAILED_PREDICATE})",
    "fail_rate_pct": f"CAST(try_divide(count_if({_FAILED_PREDICATE}) * 100.0, count(*)) AS DECIMAL(5, 2))",
    "avg_duration_s": "CAST(sum(total_elapsed_time) * 0.001 / count(*) AS DECIMAL(18, 2))",
    "max_duration_s": "CAST(max(total_elapsed_time) * 0.001 AS DECIMAL(18, 2))",
}

# Maps each layer downstream of raw to its row count column in the freshness view.
LAYER_COUNT_COLUMNS = {
    "metrics": "staging_metric_rows",
    "daily": "final_daily_rows",
    "zone": "final_zone_rows",
    "hourly": "final_hourly_rows",
}


def stored_layer_sizes(built_layers: Collection[str]) -> str:
    """Return SQL for the latest load timestamp and each layer's row count (null if not built)."""
    counts = ", ".join(
        (
            f"(SELECT count(*) FROM {{{layer}}}) AS {name}"
            if layer in built_layers
            else f"CAST(NULL AS BIGINT) AS {name}"
        )
        for layer, name in LAYER_COUNT_COLUMNS.items()
    )
    return f"""
        SELECT *, {counts}
        FROM (SELECT max(loaded_at) AS last_stamp, count(*) AS raw_rows FROM {{raw}})"""


def implied_layer_sizes(rules: CleaningRules = DEFAULT_RULES) -> str:
    """Return SQL that derives the expected ``stored_layer_sizes`` from one scan of ``{raw}``."""
    return f"""
        SELECT max(last_stamp) AS last_stamp,
               zeroifnull(sum(raw_rows)) AS raw_rows,
               zeroifnull(sum(raw_rows) FILTER (WHERE is_clean)) AS staging_metric_rows,
               count(DISTINCT trip_date) AS final_daily_rows,
               count(DISTINCT zone_id) AS final_zone_rows,
               CAST(zeroifnull(bit_count(bit_or(hours_seen))) AS BIGINT) AS final_hourly_rows
        FROM (
            SELECT is_clean,
                   if(is_clean, CAST({PICKUP_COLUMN} AS DATE), NULL) AS trip_date,
                   if(is_clean, pulocationid, NULL) AS zone_id,
                   bit_or(if(is_clean, shiftleft(1, hour({PICKUP_COLUMN})), 0)) AS hours_seen,
                   count(*) AS raw_rows,
                   max(loaded_at) AS last_stamp
            FROM (SELECT *, ({rules.predicate()}) IS TRUE AS is_clean FROM {{raw}})
            GROUP BY ALL
        )"""


def within_days(days: int, now: str) -> str:
    """Return a SQL predicate that restricts ``start_time`` to a lookback window."""
    return f"start_time > {now} - INTERVAL {days} DAY"


def credits_daily(now: str) -> str:
    """Return SQL for credits by day and warehouse over the last 30 days of ``{metering}``."""
    return f"""
        SELECT CAST(start_time AS DATE) AS day,
               warehouse_name,
               CAST(sum(credits_used_compute) AS DECIMAL(24, 4)) AS credits_compute,
               CAST(sum(credits_used_cloud_services) AS DECIMAL(24, 4)) AS credits_cloud_services,
               CAST(sum(credits_used) AS DECIMAL(24, 4)) AS credits_total
        FROM {{metering}}
        WHERE {within_days(USAGE_DAYS, now)}
        GROUP BY ALL"""


def cost_month(now: str, price: Decimal = CREDIT_PRICE_USD) -> str:
    """Return SQL for the current month's cost in ``{metering}``.

    The compute-only cost excludes rows that start exactly at midnight on the first of the month.
    """
    month = f"trunc(CAST({now} AS DATE), 'month')"
    month_start = f"CAST({month} AS TIMESTAMP_NTZ)"
    return f"""
        SELECT {month} AS month,
               CAST(sum(credits_used) AS DECIMAL(22, 2)) AS credits,
               CAST(sum(credits_used) * {price} AS DECIMAL(22, 2)) AS estimated_cost_usd,
               CAST(
                   sum(credits_used_compute) FILTER (WHERE start_time > {month_start}) * {price}
                   AS DECIMAL(28, 9)
               ) AS compute_cost_usd
        FROM {{metering}}
        WHERE start_time >= {month_start}"""


def queries_health(now: str) -> str:
    """Return SQL for volume, failure rate and durations over the last 7 days of ``{query_log}``."""
    measures = ", ".join(f"{expr} AS {name}" for name, expr in HEALTH_MEASURES.items())
    return f"SELECT {measures} FROM {{query_log}} WHERE {within_days(QUERY_DAYS, now)}"


def slowest_queries(now: str, top: int = 10) -> str:
    """Return SQL for the longest-running queries in the last 7 days of ``{query_log}``."""
    order_by = "ORDER BY total_elapsed_time DESC, query_id"
    return f"""
        SELECT query_id,
               row_number() OVER ({order_by}) AS position,
               left(query_text, {EXCERPT_LENGTH}) AS query_excerpt,
               user_name,
               warehouse_name,
               CAST(total_elapsed_time * 0.001 AS DECIMAL(18, 2)) AS duration_s,
               credits_used_cloud_services
        FROM (
            SELECT * FROM {{query_log}} WHERE {within_days(QUERY_DAYS, now)} {order_by} LIMIT {top}
        )"""


def failed_queries(now: str, whole_text: bool = False) -> str:
    """Return SQL for failures in the last 7 days of ``{query_log}``, with truncated or full text."""
    text_expr = (
        "query_text"
        if whole_text
        else f"left(query_text, {EXCERPT_LENGTH}) AS query_excerpt"
    )
    return f"""
        SELECT query_id, {text_expr}, error_code, error_message, user_name, start_time
        FROM {{query_log}}
        WHERE {_FAILED_PREDICATE} AND {within_days(QUERY_DAYS, now)}"""


def storage_recent(now: str) -> str:
    """Return SQL for daily storage in gigabytes over the last 30 days of ``{storage}``."""
    sizes = ", ".join(
        f"double(round(CAST({kind}_bytes AS DECIMAL(28, 9)) / {GIGABYTE}, 3)) AS {kind}_gb"
        for kind in ("storage", "stage", "failsafe")
    )
    return f"""
        SELECT usage_date, {sizes}
        FROM {{storage}}
        WHERE usage_date > date_sub(CAST({now} AS DATE), {USAGE_DAYS})"""


def load_freshness(
    now: str, counts_sql: str, raw_table: tuple[str, str] = RAW_TABLE
) -> str:
    """Return SQL for the latest raw load time and the per-layer row counts from ``counts_sql``.

    If no row has a load timestamp, fall back to the raw table's ``last_altered`` time in
    ``{table_metadata}``.
    """
    schema, name = map(sql.literal, raw_table)
    return f"""
        WITH sizes AS ({counts_sql}),
        raw_table AS (
            SELECT max(last_altered) AS last_altered
            FROM {{table_metadata}}
            WHERE table_schema = {schema} AND table_name = {name}
        )
        SELECT last_load_at,
               {sql.boundary_diff("HOUR", "last_load_at", now)} AS hours_since_last_load,
               * EXCEPT (last_load_at, last_stamp),
               {now} AS checked_at
        FROM (
            SELECT *, coalesce(last_stamp, (SELECT last_altered FROM raw_table)) AS last_load_at
            FROM sizes
        )"""
