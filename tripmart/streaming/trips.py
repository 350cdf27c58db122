"""Streaming jobs over raw trips. They share all transformation logic with the batch pipeline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64, year

from tripmart.functions import clock
from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripmart.operators.frames import (
    broadcast_if_small,
    gathered_by,
    null_safe_anti_join,
)
from tripmart.operators.marts import daily_summary
from tripmart.operators.metrics import metrics_from_raw
from tripmart.operators.totals import trip_totals
from tripmart.operators.zones import enrich_zones
from tripmart.schemas import PICKUP_COLUMN, SOURCE_SCHEMA, SOURCE_COLUMNS, TRIP_KEY
from tripmart.session import checkpoint
from tripmart.sources.tables import StoredTable, Version
from tripmart.streaming import sinks

DEMAND_KEYS = ("hour_start", "pu_location_id")

_DEMAND_MEASURES = ("trip_count", "total_revenue")


def append_trip_metrics(
    raw: DataFrame,
    table: StoredTable,
    interval: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> sinks.RunningStream:
    """Clean and enrich incoming trips and append each exactly once. The query is stateless."""
    return sinks.append_exactly_once(metrics_from_raw(raw, rules), table, interval)


def maintain_daily_summary(
    raw: DataFrame,
    table: StoredTable,
    interval: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> sinks.RunningStream:
    """Upsert the daily summary mart. State is one row per day in the cleaning rules' date range."""
    daily_df = daily_summary(metrics_from_raw(raw, rules))
    return sinks.upsert_aggregate(
        daily_df, table, ["trip_date"], year("trip_date"), interval
    )


def maintain_zone_hourly_demand(
    raw: DataFrame,
    zones_df: DataFrame,
    table: StoredTable,
    interval: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> sinks.RunningStream:
    """Upsert trip counts and revenue by pickup zone and hour.

    Regardless of trip volume, state is bounded by one row per zone and hour in the cleaning rules'
    date range.
    """
    demand_df = add_zone_names(aggregate_demand(raw, rules), zones_df)
    return sinks.upsert_aggregate(
        demand_df, table, DEMAND_KEYS, get_demand_month_partition(), interval
    )


def aggregate_demand(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Aggregate trip counts and revenue by pickup zone and hour."""
    return trip_totals(
        metrics_from_raw(raw, rules), *DEMAND_KEYS, only=_DEMAND_MEASURES
    )


def add_zone_names(totals_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add borough and zone names to the output of ``aggregate_demand``."""
    return enrich_zones(totals_df, zones_df).select(
        *DEMAND_KEYS, "borough", "zone", *_DEMAND_MEASURES
    )


def get_demand_month_partition() -> Column:
    """Return the year-month partition expression for the demand table."""
    return clock.year_month("hour_start")


def append_distinct_trips(
    raw: DataFrame, table: StoredTable, interval: str | None = None
) -> sinks.RunningStream:
    """Deduplicate raw trips into ``table``, regardless of arrival time or source file.

    Duplicates are detected against the target table itself. A state store would have to retain a
    second copy of every trip indefinitely, and would shuffle all duplicates of a trip to one task.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = table.current()
        if not base.has_batch(batch_id):
            append_deduplicated_trips(batch_df, table, base, {"batch": batch_id})

    return sinks.start_foreach_batch(
        raw.select(*SOURCE_COLUMNS), append_batch, table, SOURCE_SCHEMA, interval
    )


def append_deduplicated_trips(
    raw: DataFrame, table: StoredTable, base: Version, progress: Mapping
) -> None:
    """Deduplicate a batch and append the trips that are not already in ``base``.

    Duplicates share a pickup time, so the table is partitioned by pickup date and only the batch's
    partitions are read. Only the trip key hashes of those rows are shuffled. Full rows are compared
    where the hashes match.
    """
    partition_col = coalesce(
        clock.date_of(PICKUP_COLUMN).cast("string"), lit("undated")
    )
    new_df = raw.select(*SOURCE_COLUMNS).distinct()
    affected_partitions = (
        sinks.count_rows_per_partition(raw, partition_col) if base.parts else {}
    )
    if base.folders(affected_partitions):
        existing_df = table.read(base, affected_partitions)
        key_hash = xxhash64(*TRIP_KEY).alias("key_hash")
        matching_hashes_df = checkpoint(
            existing_df.select(key_hash).intersect(raw.select(key_hash).distinct())
        )
        candidates_df = existing_df.select("*", key_hash).join(
            broadcast_if_small(matching_hashes_df), "key_hash", "semi"
        )
        new_df = null_safe_anti_join(new_df, candidates_df, SOURCE_COLUMNS)
    table.append(gathered_by(new_df, partition_col), base, progress, partition_col)
