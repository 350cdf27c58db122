"""Registry of streaming jobs, each of which maintains one warehouse table."""

from tripmart.plans.incremental import append_metrics, merge_days
from tripmart.plans.layers import LAYERS, get_or_create_raw_table, load_cleaning_rules
from tripmart.sources.dataset import read_table, stream_table
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import following, trips, usage
from tripmart.streaming.sinks import RunningStream

LIVE_LAYER = "live"

# Maps each job name to its source table.
JOB_SOURCE_TABLES = {
    "trip_metrics": "raw_trips",
    "daily_summary": "raw_trips",
    "zone_hourly_demand": "raw_trips",
    "distinct_trips": "raw_trips",
    "query_health": "query_history",
    "warehouse_sessions": "query_history",
    "quota_alerts": "warehouse_metering",
}


def start_raw_table_refresh(
    warehouse: Warehouse, job_name: str, interval: str | None = None
) -> RunningStream:
    """Start or resume the job that updates ``live.<job_name>`` from the warehouse's raw table."""
    if JOB_SOURCE_TABLES[job_name] != "raw_trips":
        raise ValueError(
            f"{job_name} follows {JOB_SOURCE_TABLES[job_name]}, which a warehouse does not hold."
        )
    backlog_handlers = {
        "trip_metrics": append_metrics,
        "daily_summary": merge_days,
        "zone_hourly_demand": lambda backlog: following.merge_zone_hourly_demand(
            backlog, warehouse.read(LAYERS["lookup"].address)
        ),
        "distinct_trips": following.add_distinct_trips,
    }
    raw_table = get_or_create_raw_table(warehouse).table
    target_table = warehouse.table(f"{LIVE_LAYER}.{job_name}")
    return following.start_incremental_refresh(
        raw_table,
        target_table,
        backlog_handlers[job_name],
        interval,
        load_cleaning_rules(warehouse),
    )


def start_job(
    warehouse: Warehouse, job_name: str, data_dir: str, interval: str | None = None
) -> RunningStream:
    """Start or resume the job that updates ``live.<job_name>`` from a table in ``data_dir``."""
    stream_df = stream_table(warehouse.spark, data_dir, JOB_SOURCE_TABLES[job_name])
    table = warehouse.table(f"{LIVE_LAYER}.{job_name}")
    rules = load_cleaning_rules(warehouse)
    launchers = {
        "trip_metrics": lambda: trips.append_trip_metrics(
            stream_df, table, interval, rules
        ),
        "daily_summary": lambda: trips.maintain_daily_summary(
            stream_df, table, interval, rules
        ),
        "zone_hourly_demand": lambda: trips.maintain_zone_hourly_demand(
            stream_df,
            read_table(warehouse.spark, data_dir, "taxi_zones"),
            table,
            interval,
            rules,
        ),
        "distinct_trips": lambda: trips.append_distinct_trips(
            stream_df, table, interval
        ),
        "query_health": lambda: usage.maintain_query_health(stream_df, table, interval),
        "warehouse_sessions": lambda: usage.maintain_warehouse_sessions(
            stream_df, table, interval
        ),
        "quota_alerts": lambda: usage.maintain_quota_alerts(stream_df, table, interval),
    }
    return launchers[job_name]()
