"""Test profiling and usage monitoring against hand-computed results on small inputs."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import (
    parse_timestamp,
    make_df,
    make_query_log_row,
    make_metering_row,
    trip,
)
from tests.comparing import collect_by_key, collect_tuples
from tripmart import schemas
from tripmart.operators import monitoring, profiling

NOW = parse_timestamp("2026-02-20 12:00")


@pytest.fixture(scope="module")
def raw(spark):
    """Three clean trips (two Mondays, one Sunday) and a row with a null pickup time and zone."""
    rows = [
        trip("2024-05-06 08:00", pulocationid=2),
        trip("2024-05-13 08:59", pulocationid=2, ratecodeid=None, passenger_count=None),
        trip(
            "2024-05-19 23:00",
            ratecodeid=99,
            passenger_count=0,
            payment_type=4,
            vendorid=5,
        ),
        trip(pulocationid=None, passenger_count=None, loaded_at=None)
        | {schemas.PICKUP_COLUMN: None},
    ]
    return make_df(spark, rows)


@pytest.fixture(scope="module")
def metering(spark):
    rows = [
        make_metering_row("2026-01-21 12:00", 100),
        make_metering_row("2026-01-21 13:00", 1.00002, 0.5),
        make_metering_row("2026-01-21 23:00", 2.00003),
        make_metering_row("2026-01-21 23:00", 4, warehouse="OTHER"),
        make_metering_row("2026-02-20 18:00", 8),
    ]
    return make_df(spark, rows, schemas.METERING_SCHEMA)


def test_rows_per_source_reports_zero_for_empty_source(spark, raw):
    counts_df = profiling.rows_per_source(
        {"2024-05": raw, "2024-06": make_df(spark, [])}
    )
    assert sorted(collect_tuples(counts_df)) == [
        ("2024-05", 4),
        ("2024-06", 0),
        ("total", 4),
    ]


def test_null_profile(raw):
    assert collect_tuples(
        profiling.null_profile(raw, ["passenger_count", schemas.PICKUP_COLUMN, "extra"])
    ) == [
        ("passenger_count", "bigint", 2, 50),
        (schemas.PICKUP_COLUMN, "timestamp_ntz", 1, 25),
        ("extra", "decimal(12,2)", 0, 0),
    ]


def test_null_and_unmapped_codes_are_counted_with_unknown_label(raw):
    assert set(collect_tuples(profiling.code_distributions(raw))) == {
        ("payment_type", "1", "Carte bancaire", 3, 75),
        ("payment_type", "4", "Litige", 1, 25),
        ("ratecodeid", "1", "Standard", 2, 50),
        ("ratecodeid", "99", "Null/inconnu", 1, 25),
        ("ratecodeid", None, "?", 1, 25),
        ("vendorid", "2", "Curb Mobility", 3, 75),
        ("vendorid", "5", "?", 1, 25),
        ("store_and_fwd_flag", "N", "?", 4, 100),
    }


def test_pickup_time_counts_include_null_bucket(raw):
    assert set(collect_tuples(profiling.pickup_time_counts(raw))) == {
        *(("hour", *bucket) for bucket in [(8, 2), (23, 1), (None, 1)]),
        *(("weekday", *bucket) for bucket in [(1, 2), (7, 1), (None, 1)]),
    }


def test_null_zone_ranks_last_in_ties_but_counts_towards_shares(raw):
    assert collect_tuples(profiling.top_pickup_zones(raw, top=2)) == [
        (1, 2, 2, 50),
        (2, 1, 1, 25),
    ]


def test_tolerated_issues_are_counted_for_clean_trips_only(raw):
    issues = collect_by_key(
        profiling.count_tolerated_issues(raw), "flaw", "trip_count", "trip_pct"
    )
    assert list(issues.values()) == [(1, Decimal("33.33"))] * 5


def test_load_control_accepts_zero_but_not_null_passenger_count(raw):
    assert collect_tuples(profiling.load_control_totals(raw)) == [(4, 2, 1)]


def test_daily_credits_exclude_cutoff_hour_and_round_sums(metering):
    assert sorted(collect_tuples(monitoring.credits_daily(metering, NOW))) == [
        (
            date(2026, 1, 21),
            "MAIN",
            Decimal("3.0001"),
            Decimal("0.5"),
            Decimal("3.5001"),
        ),
        (date(2026, 1, 21), "OTHER", 4, 0, 4),
        (date(2026, 2, 20), "MAIN", 8, 0, 8),
    ]


def test_credits_trend_sums_unrounded_compute_across_warehouses(metering):
    expected = [(date(2026, 1, 21), Decimal("7.00005")), (date(2026, 2, 20), 8)]
    assert collect_tuples(monitoring.credits_trend(metering, NOW)) == expected


def test_costliest_queries_break_ties_by_id_and_sort_nulls_last(spark):
    costs = {"unknown": None, "b": 0.5, "free": 0, "a": 0.5}
    log_rows = [
        make_query_log_row(
            "on the limit", "2026-02-13 12:00", credits_used_cloud_services=9
        ),
        *(
            make_query_log_row(
                query_id,
                "2026-02-19",
                1234,
                credits_used_cloud_services=costs[query_id],
            )
            for query_id in costs
        ),
    ]
    costliest_df = monitoring.costliest_queries(
        make_df(spark, log_rows, schemas.QUERY_LOG_SCHEMA), NOW
    )
    assert collect_tuples(costliest_df, "position", "query_id", "seconds") == [
        (rank, query_id, Decimal("1.234"))
        for rank, query_id in enumerate(["a", "b", "free", "unknown"], start=1)
    ]


def test_recent_storage_is_in_gib_and_excludes_cutoff_date(spark):
    sizes = {"storage_bytes": 3 * 2**29, "stage_bytes": 2**26, "failsafe_bytes": None}
    rows = [{"usage_date": date(2026, 1, day), **sizes} for day in (21, 22)]
    recent_df = monitoring.storage_recent(
        make_df(spark, rows, schemas.STORAGE_SCHEMA), NOW
    )
    assert collect_tuples(recent_df) == [(date(2026, 1, 22), 1.5, 0.063, None)]
