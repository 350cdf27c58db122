"""Test that streaming results are unaffected by arrival order, batch boundaries, crashes and restarts."""

import os
import random
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.building import (
    ZONES,
    parse_timestamp,
    make_df,
    make_query_log_row,
    make_metering_row,
    make_metrics_df,
    trip,
    write,
    zones,
)
from tests.comparing import (
    ROUNDED_MEAN_COLUMNS,
    assert_same_rows,
    run_sql,
    collect_tuples,
)
from tests.measuring import counting_reads
from tests.stopping import stop_after_publishing, stop_before_publishing
from tripmart.plans.layers import LAYERS, get_or_create_raw_table
from tripmart.queries.expected import expected_sql
from tripmart.sources.dataset import TABLE_SCHEMAS, stream_table
from tripmart.sources.tables import StoredTable
from tripmart.streaming import jobs, trips, usage


class StreamingJob(NamedTuple):
    source: str
    all_rows: Callable
    start: Callable


JOBS = {
    "stream_trip_metrics": StreamingJob(
        "raw_trips", awkward.raw_trips, trips.append_trip_metrics
    ),
    "stream_daily_summary": StreamingJob(
        "raw_trips", awkward.raw_trips, trips.maintain_daily_summary
    ),
    "stream_drop_duplicates": StreamingJob(
        "raw_trips", awkward.raw_trips, trips.append_distinct_trips
    ),
    "stream_zone_hourly_demand": StreamingJob(
        "raw_trips",
        awkward.raw_trips,
        lambda raw, table: trips.maintain_zone_hourly_demand(
            raw, zones(table.spark), table
        ),
    ),
    "stream_query_health": StreamingJob(
        "query_history", awkward.query_log, usage.maintain_query_health
    ),
    "stream_warehouse_sessions": StreamingJob(
        "query_history", awkward.query_log, usage.maintain_warehouse_sessions
    ),
    "stream_quota_alerts": StreamingJob(
        "warehouse_metering", awkward.metering, usage.maintain_quota_alerts
    ),
}


class MicroBatchSource:
    """A file-based streaming source for tests that reads each added file as one micro-batch."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.pieces = 0

    def add(self, rows) -> Path:
        self.pieces += 1
        path = self.folder / f"{self.name}.parquet" / f"{self.pieces}.parquet"
        write(path, rows, TABLE_SCHEMAS[self.name])
        return path

    def stream(self):
        return stream_table(self.spark, str(self.folder), self.name, files_per_batch=1)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "result"))


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_despite_out_of_order_rows_and_crashes(
    spark, tmp_path, table, name
):
    job = JOBS[name]
    source = MicroBatchSource(spark, tmp_path, job.source)
    rows = job.all_rows()
    random.Random(1).shuffle(rows)
    write(tmp_path / "taxi_zones.parquet", ZONES, TABLE_SCHEMAS["taxi_zones"])

    source.add(rows[0::3])
    job.start(source.stream(), table).drain()
    source.add(rows[1::3])
    for inject_failure in (stop_before_publishing, stop_after_publishing):
        with inject_failure(table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job.start(source.stream(), table).drain()
    source.add([])
    source.add(rows[2::3])
    assert_same_rows(
        job.start(source.stream(), table).drain(),
        run_sql(tmp_path, expected_sql(name)),
        ROUNDED_MEAN_COLUMNS.get(name, ()),
    )


def test_stream_rejects_existing_table_with_missing_checkpoint(spark, tmp_path, table):
    source = MicroBatchSource(spark, tmp_path, "raw_trips")
    source.add([trip()])
    table.replace(make_metrics_df(spark, [trip()]), progress={"batch": 3})
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        trips.append_trip_metrics(source.stream(), table)


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path, table):
    source = MicroBatchSource(spark, tmp_path, "raw_trips")
    source.add([trip()])
    trips.append_trip_metrics(source.stream(), table).drain()
    os.utime(source.add([trip()]), (1, 1))
    assert trips.append_trip_metrics(source.stream(), table).drain().count() == 2


@pytest.mark.parametrize("name", jobs.JOB_SOURCE_TABLES)
def test_job_started_by_name_populates_warehouse_table(warehouse, awkward_dir, name):
    result = jobs.start_job(warehouse, name, awkward_dir).drain()
    query_name = (
        "stream_drop_duplicates" if name == "distinct_trips" else f"stream_{name}"
    )
    assert_same_rows(
        result,
        run_sql(awkward_dir, expected_sql(query_name)),
        ROUNDED_MEAN_COLUMNS.get(query_name, ()),
    )
    assert_same_rows(warehouse.read(f"live.{name}"), result)


def test_late_query_merges_sessions_across_month_boundary(spark, tmp_path, table):
    source = MicroBatchSource(spark, tmp_path, "query_history")
    source.add(
        [
            make_query_log_row("a", "2026-01-31 23:50"),
            make_query_log_row("b", "2026-02-01 00:10"),
        ]
    )
    assert (
        usage.maintain_warehouse_sessions(source.stream(), table).drain().count() == 2
    )
    source.add([make_query_log_row("bridge", "2026-01-31 23:51", 18 * 60_000)])
    assert collect_tuples(
        usage.maintain_warehouse_sessions(source.stream(), table).drain()
    ) == [
        (
            "MAIN",
            parse_timestamp("2026-01-31 23:50"),
            parse_timestamp("2026-02-01 00:11:01"),
            3,
        )
    ]


def test_late_metering_rows_backdate_or_retract_alert(spark, tmp_path, table):
    source = MicroBatchSource(spark, tmp_path, "warehouse_metering")

    def ingest_and_collect_alerts(*hourly_usage):
        source.add(
            [make_metering_row(start, credits) for start, credits in hourly_usage]
        )
        return collect_tuples(
            usage.maintain_quota_alerts(source.stream(), table).drain(), "reached_at"
        )

    assert ingest_and_collect_alerts(("2026-02-05", 30), ("2026-02-09", 25)) == [
        (parse_timestamp("2026-02-09"),)
    ]
    assert ingest_and_collect_alerts(("2026-02-03", 20)) == [
        (parse_timestamp("2026-02-05"),)
    ]
    assert ingest_and_collect_alerts(("2026-02-02", -40)) == []


def test_small_aggregate_writes_one_file_per_month(spark, tmp_path, table):
    source = MicroBatchSource(spark, tmp_path, "raw_trips")
    source.add(awkward.generate_valid_trips(500))
    result = trips.maintain_zone_hourly_demand(
        source.stream(), zones(spark), table
    ).drain()
    assert len(result.inputFiles()) == 24


def test_running_stream_rewrites_only_changed_month_partitions(spark, tmp_path, table):
    source = MicroBatchSource(spark, tmp_path, "raw_trips")
    source.add([trip("2024-01-05"), trip("2024-02-05")])
    trips.maintain_zone_hourly_demand(source.stream(), zones(spark), table).drain()
    old_partitions = table.current().parts

    source.add([trip("2024-01-05")])
    job = trips.maintain_zone_hourly_demand(
        source.stream(), zones(spark), table, "1 second"
    )
    try:
        job.query.processAllAvailable()
        assert job.query.isActive
    finally:
        job.query.stop()
    new_partitions = table.current().parts
    assert [
        month
        for month in old_partitions
        if old_partitions[month] != new_partitions[month]
    ] == ["2024-01"]
    assert sorted(collect_tuples(table.read(), "trip_count")) == [(1,), (2,)]


def test_deduplicating_late_rows_reads_only_matching_days(spark, table):
    months = [f"{year}-{month:02}" for year in (2024, 2025) for month in range(1, 13)]
    days = [f"{month}-{day}" for month in months for day in ("01", "02")]
    existing_rows = [trip(day, seconds) for day in days for seconds in range(60, 80)]
    trips.append_deduplicated_trips(
        make_df(spark, existing_rows), table, table.current(), {}
    )
    late_batch = make_df(
        spark, [existing_rows[0], trip("2025-07-02", 90), trip("2025-07-03")]
    )
    with counting_reads(spark) as read_metrics:
        trips.append_deduplicated_trips(late_batch, table, table.current(), {})
    # Two days of 20 trips are scanned twice: once for the keys and once to fetch rows with matching keys.
    assert read_metrics.rows // 20 == 2 * 2
    assert table.read().count() == len(existing_rows) + 2


@pytest.mark.parametrize(
    "name",
    [job for job, source in jobs.JOB_SOURCE_TABLES.items() if source == "raw_trips"],
)
def test_job_reflects_raw_table_loads_and_resets(spark, warehouse, tmp_path, name):
    rows = awkward.raw_trips()
    raw_table = get_or_create_raw_table(warehouse)
    write(tmp_path / "raw_trips.parquet", rows, TABLE_SCHEMAS["raw_trips"])
    write(tmp_path / "taxi_zones.parquet", ZONES, TABLE_SCHEMAS["taxi_zones"])
    warehouse.publish_table(LAYERS["lookup"].address, zones(spark))

    raw_table.insert(make_df(spark, [trip("2025-03-03", extra=77)]))
    assert jobs.start_raw_table_refresh(warehouse, name).drain().count() == 1
    raw_table.reset()
    for batch in (rows[::2], rows[1::2]):
        raw_table.insert(make_df(spark, batch))
        result = jobs.start_raw_table_refresh(warehouse, name).drain()
    query_name = (
        "stream_drop_duplicates" if name == "distinct_trips" else f"stream_{name}"
    )
    expected = run_sql(tmp_path, expected_sql(query_name))
    assert_same_rows(
        result.select(expected.column_names),
        expected,
        ROUNDED_MEAN_COLUMNS.get(query_name, ()),
    )


def test_running_job_processes_new_load(spark, warehouse):
    job = jobs.start_raw_table_refresh(warehouse, "trip_metrics", "1 second")
    try:
        get_or_create_raw_table(warehouse).insert(make_df(spark, [trip()]))
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert job.table.read().count() == 1
