"""Tests for the warehouse outputs of the reporting, profiling and monitoring jobs."""

from datetime import datetime

from tests import awkward
from tests.building import make_df, make_query_log_row, trip, write, zones
from tests.comparing import (
    ROUNDED_MEAN_COLUMNS,
    assert_same_rows,
    collect_by_key,
    run_sql,
    collect_tuples,
)
from tests.measuring import counting_reads
from tripmart import schemas
from tripmart.plans.build import build_layers
from tripmart.plans.layers import get_or_create_raw_table
from tripmart.plans.monitor import publish_monitoring
from tripmart.plans.profile import expected_period, profile_months
from tripmart.plans.report import write_report
from tripmart.queries import inputs
from tripmart.queries.expected import expected_sql
from tripmart.queries.monitoring import AS_OF
from tripmart.queries.profiling import PROFILED_MONTHS


def test_report_tables_match_reference_sql(spark, awkward_dir):
    warehouse = inputs.create_warehouse_from_raw(spark, awkward_dir)
    build_result = build_layers(warehouse, inputs.zones(spark, awkward_dir), suite={})
    tables = write_report(warehouse, build_result.layers)
    assert len(tables) == 12
    for name in tables:
        sql = expected_sql("analysis_report" if name == "headline_figures" else name)
        assert_same_rows(
            warehouse.read(f"report.{name}"),
            run_sql(awkward_dir, sql),
            ROUNDED_MEAN_COLUMNS.get(name, ()),
        )


def test_profile_sections_match_reference_sql(warehouse, small_dir):
    def read_section(name):
        return warehouse.read(f"profile.{name}")

    def run_reference_sql(name, source_sql):
        filtered_sql = (
            f"SELECT * FROM ({source_sql}) WHERE source_file NOT LIKE '%2026%'"
        )
        return run_sql(
            small_dir, f"WITH raw_trips AS ({filtered_sql}) FROM ({expected_sql(name)})"
        )

    assert len(profile_months(warehouse, small_dir, PROFILED_MONTHS)) == 10
    rounded_sql = expected_sql("loaded_trips")
    unrounded_sql = f"SELECT *, source_month AS source_file FROM ({expected_sql('scan_monthly_union')})"
    source_sql_by_section = {
        "anomaly_counts": rounded_sql,
        "gap_attribution": rounded_sql,
        "value_histograms": rounded_sql,
        "code_distributions": rounded_sql,
        "pickup_time_counts": rounded_sql,
        "top_pickup_zones": rounded_sql,
        "describe_numeric": unrounded_sql,
    }
    for name, source_sql in source_sql_by_section.items():
        assert_same_rows(read_section(name), run_reference_sql(name, source_sql))
    assert (
        read_section("null_profile").count(),
        read_section("schema_drift").count(),
    ) == (20, 60)


def test_expected_period_spans_first_through_last_month():
    assert expected_period(["2024-12", "2024-02"]) == (
        datetime(2024, 2, 1),
        datetime(2025, 1, 1),
    )


def test_monitoring_views_match_reference_sql(spark, awkward_dir):
    warehouse = inputs.create_warehouse_from_raw(spark, awkward_dir)
    publish_monitoring(warehouse, awkward_dir, datetime(2000, 1, 1))
    for name in publish_monitoring(warehouse, awkward_dir, AS_OF, implied_sizes=True):
        view_df = warehouse.read(f"monitoring.{name}")
        assert_same_rows(view_df, run_sql(awkward_dir, expected_sql(name)))


def test_monitoring_views_reflect_log_and_layer_updates(spark, warehouse, tmp_path):
    def get_monitoring_counts():
        freshness_df = warehouse.read("monitoring.load_freshness")
        (row_counts,) = collect_tuples(freshness_df, "raw_rows", "staging_metric_rows")
        return warehouse.read("monitoring.failed_queries").count(), *row_counts

    logs_dir = tmp_path / "logs"
    raw = get_or_create_raw_table(warehouse)
    raw.insert(make_df(spark, [trip()]))
    build_layers(warehouse, zones(spark), suite={})
    publish_monitoring(warehouse, awkward.write_tables(logs_dir), AS_OF)
    assert get_monitoring_counts() == (4, 1, 1)

    failed_query = make_query_log_row("new", "2026-02-20", execution_status="FAIL")
    write(
        logs_dir / "query_history.parquet" / "later.parquet",
        [failed_query],
        schemas.QUERY_LOG_SCHEMA,
    )
    raw.insert(make_df(spark, [trip()]))
    assert get_monitoring_counts() == (5, 2, 1)


def test_freshness_counts_are_null_for_layers_blocked_by_failed_checks(
    spark, warehouse, awkward_dir
):
    def get_layer_counts():
        freshness_df = warehouse.read("monitoring.load_freshness")
        return collect_tuples(
            freshness_df, "raw_rows", "staging_metric_rows", "final_daily_rows"
        )

    raw = get_or_create_raw_table(warehouse)
    raw.insert(make_df(spark, [trip(), trip(), trip(pulocationid=None)]))
    assert build_layers(warehouse, zones(spark)).failed
    publish_monitoring(warehouse, awkward_dir, AS_OF)
    assert get_layer_counts() == [(3, None, None)]
    build_layers(warehouse, zones(spark), suite={})
    assert get_layer_counts() == [(3, 2, 1)]


def test_profiling_scans_files_five_times(spark, warehouse, landing):
    write(landing / "tripdata_2024-05.parquet", [trip()] * 1500)
    write(
        landing / "tripdata_2024-06.parquet", [trip(), trip(passenger_count=None)] * 250
    )
    with counting_reads(spark) as reads:
        sections = profile_months(warehouse, str(landing), ["2024-05", "2024-06"])
    assert reads.rows // 2000 == 5
    assert collect_by_key(
        sections["overview"], "source_month", "duplicate_rows", "kept_rows"
    ) == {
        "2024-05": (1499, 1500),
        "2024-06": (498, 250),
        "total": (1998, 1750),
    }
    null_counts_df = sections["null_profile"].filter("null_count > 0")
    assert collect_tuples(null_counts_df) == [("passenger_count", "bigint", 250, 12.5)]
