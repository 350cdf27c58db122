"""Tests for marts and their reports, using hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import parse_timestamp, make_df, make_metrics_df, trip, zones
from tests.comparing import assert_same_rows, collect_by_key, collect_tuples
from tripmart.operators import frames, marts, reports, traffic
from tripmart.operators.cleaning import CleaningRules, clean_trips
from tripmart.operators.totals import roll_up, trip_totals
from tripmart.queries import inputs


def test_daily_average_tip_includes_cash_trips(spark):
    rows = [
        trip(trip_distance=1.0, tip_amount=3.01, total_amount=13.01),
        trip(trip_distance=4.0, tip_amount=0, total_amount=10, payment_type=2),
    ]
    assert collect_tuples(marts.daily_summary(make_metrics_df(spark, rows))) == [
        (date(2024, 5, 6), 2, 2.5, Decimal("23.01"), Decimal("11.51"), Decimal("1.51"))
    ]


def test_hourly_speed_is_total_distance_over_total_duration(spark):
    rows = [
        trip(seconds=600, trip_distance=1.0, total_amount=9),
        trip(seconds=1800, trip_distance=30.0, total_amount=48),
    ]
    assert collect_tuples(marts.hourly_patterns(make_metrics_df(spark, rows))) == [
        (8, 2, 15.5, 29, 46.5)
    ]


def test_zone_analysis_groups_by_id_and_keeps_unmatched_zones(spark):
    metrics_df = make_metrics_df(
        spark, [trip(pulocationid=zone_id) for zone_id in (1, 1, 2, 999)]
    )
    mart_df = marts.zone_analysis(metrics_df, zones(spark))
    assert collect_by_key(
        mart_df, "pu_location_id", "zone", "total_trips", "total_revenue"
    ) == {
        1: ("Harbour", 2, 24),
        2: ("Harbour", 1, 12),
        999: (None, 1, 12),
    }


def test_single_pass_marts_match_individual_builds(spark, awkward_dir):
    metrics_df = inputs.metrics(spark, awkward_dir)
    zones_df = inputs.zones(spark, awkward_dir)
    all_marts = marts.build_all_marts(metrics_df, zones_df)
    rounded_columns = ["avg_distance", "avg_speed"]
    assert_same_rows(all_marts.daily, marts.daily_summary(metrics_df), rounded_columns)
    assert_same_rows(
        all_marts.hourly, marts.hourly_patterns(metrics_df), rounded_columns
    )
    assert_same_rows(
        all_marts.zone, marts.zone_analysis(metrics_df, zones_df), rounded_columns
    )


def test_rolled_up_totals_match_direct_aggregation(spark, awkward_dir):
    metrics_df = inputs.metrics(spark, awkward_dir)
    fine_grained_df = trip_totals(metrics_df, "day_type", "pu_location_id")
    assert_same_rows(
        roll_up(fine_grained_df, "day_type"), trip_totals(metrics_df, "day_type")
    )


def test_fact_trips_are_unchanged_when_lookup_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    trips_df = inputs.trips(spark, awkward_dir)
    zones_df = inputs.zones(spark, awkward_dir)
    broadcast_result_df = marts.fact_trips(trips_df, zones_df)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    assert not frames.fits_broadcast(zones_df)
    assert_same_rows(marts.fact_trips(trips_df, zones_df), broadcast_result_df)


def test_day_and_month_rankings_break_ties_by_earliest_date(spark):
    days = [
        "2024-02-01",
        "2024-02-01",
        "2024-02-02",
        "2024-01-09",
        "2024-01-08",
        "2024-01-08",
    ]
    daily_df = marts.daily_summary(make_metrics_df(spark, map(trip, days)))
    assert collect_by_key(reports.busiest_days(daily_df), "position", "trip_date") == {
        1: date(2024, 1, 8),
        2: date(2024, 2, 1),
        3: date(2024, 1, 9),
    }
    assert collect_by_key(
        reports.record_periods(daily_df), "record", "period", "pct_vs_daily_mean"
    ) == {
        "best_month_trips": ("2024-01", None),
        "best_month_revenue": ("2024-01", None),
        "quietest_day": ("2024-01-09", pytest.approx(-100 / 3)),
    }


def test_yearly_growth_is_null_without_previous_calendar_year(spark):
    raw_df = make_df(
        spark,
        map(trip, ["2021-06-01", "2023-06-01", "2023-06-02", *["2024-06-01"] * 3]),
    )
    daily_df = marts.daily_summary(
        clean_trips(raw_df, CleaningRules(period_start=parse_timestamp("2020-01-01")))
    )
    growth_by_year = collect_by_key(
        reports.yearly_growth(daily_df), "pickup_year", "trips_growth_pct"
    )
    assert growth_by_year == {2021: None, 2023: None, 2024: 50}


def test_null_payment_type_ranks_last_in_ties(spark):
    metrics_df = make_metrics_df(
        spark, [trip(payment_type=code) for code in (None, 2, 1, 9, 9)]
    )
    assert sorted(
        collect_tuples(reports.payment_mix(trip_totals(metrics_df, "payment_type")))
    ) == [
        (1, 9, 2, 0.4, None),
        (2, 1, 1, 0.2, 20.0),
        (3, 2, 1, 0.2, None),
        (4, None, 1, 0.2, None),
    ]


def test_unknown_zone_share_includes_zones_missing_from_lookup(spark):
    metrics_df = make_metrics_df(
        spark, [trip(pulocationid=zone_id) for zone_id in (1, 2, 4, 999)]
    )
    share_df = reports.unknown_zone_share(marts.zone_analysis(metrics_df, zones(spark)))
    assert collect_tuples(share_df) == [(4, 2, 0.5)]


def test_route_duration_quantiles_are_not_interpolated(spark):
    metrics_df = make_metrics_df(
        spark, [trip(seconds=60 * minutes) for minutes in range(1, 11)]
    )
    assert collect_tuples(traffic.route_duration_quantiles(metrics_df)) == [
        (1, 2, 10, 5.0, 9.0)
    ]
