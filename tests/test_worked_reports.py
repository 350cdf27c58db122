"""Test the report and traffic tables against hand-computed results for six trips."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from tests.building import make_df, make_metrics_df, trip, zones
from tests.comparing import collect_by_key, collect_tuples
from tripmart.operators import billing, marts, reports, traffic
from tripmart.operators.totals import trip_totals
from tripmart.session import checkpoint


def make_report_trip(
    pickup, minutes, miles, pickup_zone, dropoff_zone, total, **overrides
):
    route = {
        "trip_distance": miles,
        "pulocationid": pickup_zone,
        "dolocationid": dropoff_zone,
    }
    return trip(
        pickup,
        60 * minutes,
        fare_amount=total - 2,
        total_amount=total,
        **route | overrides
    )


# Zone 9 is not in the lookup. The speeds are 6, 12, 20, 24, 120 and 6 mph.
TRIPS = [
    make_report_trip("2024-05-06 08:00", 10, 1.0, 1, 2, 10),
    make_report_trip("2024-05-06 08:30", 20, 4.0, 1, 2, 20, passenger_count=4),
    make_report_trip("2024-05-13 09:00", 30, 10.0, 1, 3, 30, tolls_amount=5),
    make_report_trip("2024-05-18 09:00", 30, 12.0, 3, 1, 60),
    make_report_trip("2024-06-02 23:00", 1, 2.0, 9, 1, 50, passenger_count=None),
    make_report_trip("2024-06-02 23:30", 10, 1.0, 9, 1, 10),
]


def approx_rows(*rows):
    return [approx(row) for row in rows]


@pytest.fixture(scope="module")
def metrics(spark):
    return checkpoint(make_metrics_df(spark, TRIPS).coalesce(1))


@pytest.fixture(scope="module")
def totals(metrics):
    return trip_totals(metrics, "categorie_distance", "periode_journee", "day_type")


@pytest.fixture(scope="module")
def mart(spark, metrics):
    return marts.build_all_marts(metrics, zones(spark))


def test_cleaning_yield(spark, totals):
    raw_df = make_df(spark, [*TRIPS, trip(fare_amount=0), trip(dolocationid=None)])
    assert collect_tuples(reports.cleaning_yield(raw_df, totals)) == [(8, 6, 2, 25)]


def test_global_kpis_use_unweighted_mean_speed(totals):
    expected = approx_rows((6, 180, 30, 5, 30, 101 / 6, 188 / 6, 1.5))
    assert collect_tuples(reports.global_kpis(totals)) == expected


def test_distance_mix_breaks_ties_by_name(totals):
    assert collect_tuples(reports.distance_mix(totals)) == approx_rows(
        ("courte", 1, 2, 10, 1 / 3, 20 / 180),
        ("longue", 2, 2, 45, 1 / 3, 90 / 180),
        ("moyenne", 3, 2, 35, 1 / 3, 70 / 180),
    )


def test_period_mix_omits_periods_without_trips(totals):
    expected = approx_rows(("matin", 1, 4, 4 / 6), ("soir", 2, 2, 2 / 6))
    assert collect_tuples(reports.period_mix(totals)) == expected


def test_weekend_is_saturday_and_sunday(totals):
    actual = sorted(collect_tuples(reports.weekend_comparison(totals)))
    assert actual == [("Weekday", 3, 5, 20), ("Weekend", 3, 5, 40)]


def test_daily_averages_count_only_days_with_trips(mart):
    assert collect_tuples(reports.daily_average(mart.daily)) == [(4, 1.5, 45)]
    expected = [(1, "Mon", 1.5), (6, "Sat", 1), (7, "Sun", 2)]
    assert collect_tuples(reports.weekday_profile(mart.daily)) == expected


def test_monthly_trend(mart):
    assert collect_tuples(reports.monthly_trend(mart.daily)) == [
        ("2024-05", 4, 120),
        ("2024-06", 2, 60),
    ]


def test_busiest_days_break_ties_by_date(mart):
    expected = [
        (1, date(2024, 5, 6), 2),
        (2, date(2024, 6, 2), 2),
        (3, date(2024, 5, 13), 1),
    ]
    assert collect_tuples(reports.busiest_days(mart.daily)) == expected


def test_top_revenue_zones_break_ties_by_id(mart):
    assert collect_tuples(reports.top_revenue_zones(mart.zone, top=2)) == [
        (1, 1, "Harbour", "North", 3, 60),
        (2, 3, "Airfield", "South", 1, 60),
    ]


def test_null_borough_is_grouped_separately_and_ranks_last_in_ties(mart):
    assert collect_tuples(reports.borough_totals(mart.zone)) == approx_rows(
        (1, "North", 3, 60, 3 / 6, 1 / 3),
        (2, "South", 1, 60, 1 / 6, 1 / 3),
        (3, None, 2, 60, 2 / 6, 1 / 3),
    )


def test_peak_hour_speed_is_total_distance_over_total_duration(mart):
    expected = [(1, 8, 2, 10), (2, 9, 2, 22), (3, 23, 2, 16.36)]
    assert collect_tuples(reports.peak_hours(mart.hourly)) == expected


def test_build_kpi_summary(totals, mart):
    assert set(collect_tuples(reports.headline_figures(totals, *mart))) == {
        ("monthly_trips", "2024-05", None, 4),
        ("monthly_trips", "2024-06", None, 2),
        ("peak_hours", "8", 1, 2),
        ("peak_hours", "9", 2, 2),
        ("peak_hours", "23", 3, 2),
        ("top_pickup_zones", "1", 1, 3),
        ("top_pickup_zones", "9", 2, 2),
        ("top_pickup_zones", "3", 3, 1),
        ("avg_revenue_per_trip", "all", None, 30),
        ("avg_distance", "all", None, 5),
        ("trips_per_day", "all", None, 1.5),
        ("revenue_per_day", "all", None, 45),
    }


def test_flow_shares_are_computed_per_origin(spark, metrics):
    assert sorted(
        collect_tuples(traffic.origin_destination_flows(metrics, zones(spark)))
    ) == approx_rows(
        (1, 2, "Harbour", "Harbour", 2, 30, 2.5, 15, 2 / 3),
        (1, 3, "Harbour", "Airfield", 1, 30, 10, 30, 1 / 3),
        (3, 1, "Airfield", "Harbour", 1, 60, 12, 30, 1),
        (9, 1, None, "Harbour", 2, 60, 1.5, 5.5, 1),
    )


def test_unmatched_zone_has_null_service_zone(spark, metrics):
    breakdown_df = traffic.service_zone_breakdown(metrics, zones(spark))
    assert collect_tuples(
        breakdown_df.orderBy("pu_service_zone", "do_service_zone")
    ) == approx_rows(
        (None, "Yellow Zone", 2, 60, 30, 2 / 6, 1 / 3),
        ("Airports", "Yellow Zone", 1, 60, 60, 1 / 6, 1 / 3),
        ("Yellow Zone", "Airports", 1, 30, 30, 1 / 6, 1 / 6),
        ("Yellow Zone", "Boro Zone", 2, 30, 15, 2 / 6, 1 / 6),
    )


def test_zone_peak_hour_share_is_computed_over_all_hours(metrics):
    assert sorted(
        collect_tuples(traffic.zone_peak_hours(metrics, top=1))
    ) == approx_rows(
        (1, "Weekday", 1, 8, 2, 2 / 3),
        (3, "Weekend", 1, 9, 1, 1),
        (9, "Weekend", 1, 23, 2, 1),
    )


def test_speed_filter_affects_only_hour_with_outlier(metrics):
    assert sorted(collect_tuples(traffic.speed_filter_impact(metrics))) == [
        (8, 2, 2, 0, 9, 9),
        (9, 2, 2, 0, 22, 22),
        (23, 2, 1, 1, 63, 6),
    ]


def test_toll_missing_from_total_is_reported_as_unexplained(metrics):
    may_df = billing.revenue_by_component(metrics).filter(
        "year_month = '2024-05' AND amount != 0"
    )
    assert collect_by_key(may_df, "component", "amount", "revenue_share") == {
        "fare_amount": (Decimal(112), approx(112 / 120)),
        "tip_amount": (Decimal(8), approx(8 / 120)),
        "tolls_amount": (Decimal(5), approx(5 / 120)),
        "unexplained": (Decimal(-5), approx(-5 / 120)),
    }
