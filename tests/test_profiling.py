"""Test data profiling, billing gaps and duplicate counts against hand-calculated results."""

import math
from decimal import Decimal

import pytest

from tests.building import LANDING_SCHEMA, parse_timestamp, make_df, trip
from tests.comparing import collect_by_key, collect_tuples
from tripmart.operators import billing, duplicates, frames, profiling
from tripmart.operators.cleaning import clean_trips, passes_strict_filter
from tripmart.schemas import SOURCE_COLUMNS


@pytest.fixture(params=[frames.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", request.param)


def test_one_cent_gap_is_within_mismatch_tolerance(spark):
    totals = (12, 12.01, 11.99, 12.02, 11.98, None)
    raw = make_df(spark, [trip(total_amount=total, extra=None) for total in totals])
    assert collect_tuples(billing.total_mismatches(raw), "gap") == [
        (Decimal("0.02"),),
        (Decimal("-0.02"),),
    ]
    gap_counts = collect_by_key(billing.gap_distribution(raw), "gap", "row_count")
    assert gap_counts == {Decimal(cents) / 100: 1 for cents in (-2, -1, 1, 2)}


def test_gap_attribution_matches_both_components_and_either_sign(spark):
    rows = [
        trip(congestion_surcharge=2.5, extra=2.5, total_amount=14.5),
        trip(congestion_surcharge=2.5, total_amount=17),
        trip(congestion_surcharge=None, total_amount=20),
        trip(extra=0.01),
    ]
    assert sorted(collect_tuples(billing.gap_attribution(make_df(spark, rows)))) == [
        ("congestion_surcharge", 3, 2, Decimal("66.67")),
        ("extra", 3, 1, Decimal("33.33")),
    ]


@pytest.mark.usefixtures("either_join")
def test_duplicate_reversals_apply_once_per_trip(spark):
    reversal_amounts = {"fare_amount": -10, "total_amount": -12}
    rows = [
        *[trip()] * 2,
        *[trip(**reversal_amounts)] * 3,
        trip(fare_amount=11),
        trip(vendorid=None),
        trip(vendorid=None, **reversal_amounts),
    ]
    raw = make_df(spark, rows)
    assert collect_tuples(billing.reversed_revenue(clean_trips(raw), raw)) == [
        ("2024-05", 4, 48, 2, 24)
    ]


def test_duplicates_are_counted_exactly(spark):
    rows = [
        trip(),
        trip(source_file="another"),
        trip(fare_amount=11),
        trip("2024-06-01"),
        *[trip(trip_distance=math.nan, vendorid=None)] * 3,
        *(trip("2024-07-01", trip_distance=zero) for zero in (0.0, -0.0)),
        trip(store_and_fwd_flag="n"),
    ]
    counts = duplicates.duplicate_count(make_df(spark, rows), SOURCE_COLUMNS)
    assert collect_tuples(counts) == [(10, 6, 4, 40)]


def test_corrected_trip_is_not_counted_as_duplicate(spark):
    raw = make_df(spark, [trip(), trip(fare_amount=11), trip("2024-06-01")])
    assert collect_tuples(duplicates.duplicate_count(raw, SOURCE_COLUMNS)) == [
        (3, 3, 0, 0)
    ]


def test_null_filter_predicate_counts_row_as_removed(spark):
    raw = make_df(spark, [trip(), trip(passenger_count=0), trip(passenger_count=None)])
    assert collect_tuples(
        profiling.filter_retention_stats(raw, passes_strict_filter())
    ) == [(3, 1, 2, Decimal("33.33"), Decimal("66.67"))]


def test_each_anomaly_rule_counts_matching_rows(spark):
    rows = [
        trip(),
        trip(total_amount=12.000000000000002, tip_amount=2.004),
        trip(fare_amount=-10, tip_amount=-2, total_amount=-12),
        trip(fare_amount=0, tip_amount=0, total_amount=-0.004),
        trip(congestion_surcharge=2.5),
        trip(extra=1),
        trip(trip_distance=4.25, seconds=153),
        *(
            trip(trip_distance=miles)
            for miles in (0.0, 101.0, 1001.0, math.nan, math.inf)
        ),
        *(trip(seconds=seconds) for seconds in (0, 0.9, 86400.9, 86401)),
        *(trip(passenger_count=count) for count in (0, None)),
        *map(trip, ("2023-12-31 23:59", "2025-02-01")),
    ]
    rules = profiling.anomaly_rules(
        parse_timestamp("2024-01-01"), parse_timestamp("2025-02-01")
    )
    counts = profiling.anomaly_counts(
        profiling.normalize_numeric_columns(make_df(spark, rows, LANDING_SCHEMA)), rules
    )
    rules_with_two_matches = {
        "total differs from its components",
        "distance above 100 miles",
        "duration of zero or less",
        "speed above 100 mph",
        "pickup outside the period",
    }
    assert len(rules) == 17
    assert collect_by_key(counts, "rule_name", "row_count") == {
        name: 2 if name in rules_with_two_matches else 1 for name in rules
    }


def test_file_scorecard_uses_month_from_filename(spark):
    rows = [
        *map(trip, ("2024-04-30 23:59", "2024-05-01", "2024-05-01", "2024-06-01")),
        trip("2024-05-01", source_file="tripdata_2024-13.parquet"),
    ]
    columns = ("file_month", "late_rows", "early_rows", "duplicate_rows")
    assert collect_by_key(
        profiling.file_scorecard(make_df(spark, rows)), "source_file", *columns
    ) == {
        "tripdata_2024-05.parquet": ("2024-05", 1, 1, 1),
        "tripdata_2024-13.parquet": (None, 0, 0, 0),
    }


def test_sole_failure_count_excludes_rows_failing_other_rules(spark):
    raw = make_df(
        spark, [trip(), trip(fare_amount=0), trip(fare_amount=0, ratecodeid=7)]
    )
    impact = profiling.cleaning_rule_impact(raw).filter("failed_rows > 0")
    actual = collect_by_key(impact, "rule_name", "failed_rows", "sole_failure_rows")
    assert actual == {"amounts": (2, 1), "rate_code": (1, 0)}
