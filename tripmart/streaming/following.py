"""Incrementally refresh live tables from the warehouse's raw table.

A file stream cannot read the raw table's data directories, because they include uncommitted and
superseded data. Jobs stream the commit files instead and process their backlog on each new commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmart.operators.cleaning import CleaningRules
from tripmart.operators.frames import gathered_by
from tripmart.operators.totals import roll_up
from tripmart.plans.incremental import Backlog, find_backlog
from tripmart.session import checkpoint
from tripmart.sources.tables import StoredTable
from tripmart.streaming import sinks, trips


def start_incremental_refresh(
    raw_table: StoredTable,
    target_table: StoredTable,
    process_backlog: Callable[[Backlog], object],
    interval: str | None,
    rules: CleaningRules,
) -> sinks.RunningStream:
    """Process any backlog now, and after each load or reset that leaves ``target_table`` stale."""

    def refresh(*_) -> None:
        backlog = find_backlog(target_table, raw_table, rules)
        if not backlog.is_empty:
            process_backlog(backlog)

    refresh()
    writer = raw_table.changes().writeStream.foreachBatch(refresh)
    return sinks.start(
        writer, target_table, f"{target_table.location}/seen_versions", interval
    )


def add_distinct_trips(backlog: Backlog) -> None:
    """Deduplicate the backlog and append trips that are not already in the target table."""
    trips.append_deduplicated_trips(
        backlog.rows, backlog.table, backlog.base, backlog.progress
    )


def merge_zone_hourly_demand(backlog: Backlog, zones_df: DataFrame) -> None:
    """Merge trip counts and revenue by zone and hour, rewriting only affected month partitions."""
    table = backlog.table
    base = backlog.base
    partition_col = trips.get_demand_month_partition()
    totals_df = checkpoint(trips.aggregate_demand(backlog.rows, backlog.rules))
    affected_partitions = sinks.count_rows_per_partition(totals_df, partition_col)
    if base.folders(affected_partitions):
        existing_df = table.read(base, affected_partitions).select(*totals_df.columns)
        totals_df = roll_up(totals_df.unionByName(existing_df), *trips.DEMAND_KEYS)
    demand_df = gathered_by(trips.add_zone_names(totals_df, zones_df), partition_col)
    table.append(
        demand_df, base, backlog.progress, partition_col, replacing=affected_partitions
    )
