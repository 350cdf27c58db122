"""Tests for per-trip metrics and categories, using hand-calculated expected values."""

from decimal import Decimal

import pytest

from tests.building import make_df, make_metrics_df, trip
from tests.comparing import collect_tuples
from tripmart.operators import metrics


def test_speed_is_derived_from_rounded_duration(spark):
    rows = [
        trip(seconds=45, trip_distance=0.25),
        trip(seconds=20, trip_distance=1.0),
        trip("2024-03-10 02:30:10", 2390),
        trip("2024-05-06 08:00:00.9", 0.2, trip_distance=0.01),
        trip("2024-05-06 08:00:00.1", 0.2),
    ]
    assert collect_tuples(
        make_metrics_df(spark, rows), "trip_duration_minutes", "avg_speed_mph"
    ) == [
        (Decimal("0.75"), 20.0),
        (Decimal("0.33"), 181.82),
        (Decimal("39.83"), 3.01),
        (Decimal("0.02"), 30.0),
        (Decimal("0.00"), None),
    ]


def test_tip_percentage_is_card_only_and_uncapped(spark):
    rows = [
        trip(fare_amount=8, tip_amount=0.01),
        trip(fare_amount=3, tip_amount=10),
        trip(tip_amount=0),
        trip(payment_type=2),
        trip(payment_type=None),
    ]
    actual = [
        tip_pct
        for (tip_pct,) in collect_tuples(make_metrics_df(spark, rows), "tip_percentage")
    ]
    assert actual == [Decimal("0.13"), Decimal("333.33"), 0, None, None]


def test_time_fields_are_derived_from_pickup_timestamp(spark):
    metrics_df = make_metrics_df(spark, [trip("2024-03-31 23:55")])
    fields = collect_tuples(
        metrics_df, "pickup_hour", "pickup_day", "pickup_month", "day_of_week"
    )
    assert fields == [(23, 31, 3, "Sun")]


def test_distance_bands_include_lower_bound_and_categories_include_upper_bound(spark):
    rows = [trip(trip_distance=miles) for miles in (1.0, 1.99, 2.0, 5.0, 10.0, 10.01)]
    bands = collect_tuples(make_metrics_df(spark, rows), "categorie_distance")
    categories = collect_tuples(
        metrics.with_trip_categories(make_df(spark, rows)), "distance_category"
    )
    assert [band for (band,) in bands] == ["courte"] * 2 + ["moyenne"] * 2 + [
        "longue"
    ] * 2
    assert [name for (name,) in categories] == [
        "Short",
        *["Medium"] * 3,
        "Long",
        "Very Long",
    ]


def test_each_hour_maps_to_expected_time_periods(spark):
    def expand_hourly_labels(hours_by_period):
        return [
            (period,) for period, hours in hours_by_period.items() for _ in range(hours)
        ]

    rows = [trip(f"2024-05-06 {hour:02}:59") for hour in range(24)]
    assert collect_tuples(
        make_metrics_df(spark, rows), "periode_journee"
    ) == expand_hourly_labels({"nuit": 6, "matin": 6, "apres-midi": 6, "soir": 6})
    assert collect_tuples(
        metrics.with_trip_categories(make_df(spark, rows)), "time_period"
    ) == expand_hourly_labels(
        {"Night": 6, "Morning Rush": 4, "Daytime": 6, "Evening Rush": 4, "Evening": 4}
    )


def test_speed_filter_drops_excessive_and_null_speeds(spark):
    rows = [trip(seconds=72), trip(seconds=71), trip(seconds=0.5)]
    assert collect_tuples(
        metrics.filter_plausible_speeds(make_metrics_df(spark, rows)), "avg_speed_mph"
    ) == [(100.0,)]


def test_raw_metrics_are_unrounded_and_allow_invalid_rows(spark):
    rows = [
        trip(seconds=20.9, trip_distance=1.0, payment_type=2),
        trip(seconds=-90.9, fare_amount=0),
    ]
    columns = (
        "trip_duration_min",
        "avg_speed_mph",
        "tip_pct",
        "pickup_hour",
        "pickup_dow",
    )
    valid_row, invalid_row = collect_tuples(
        metrics.raw_metrics(make_df(spark, rows)), *columns
    )
    assert valid_row == pytest.approx((1 / 3, 180, 20, 8, 1))
    assert invalid_row == (-1.5, None, None, 8, 1)
