"""Tests for trip validation rules and staging transformations."""

import math

from tests.building import parse_timestamp, make_df, trip
from tests.comparing import assert_same_rows, collect_by_key, collect_tuples
from tripmart.operators import cleaning
from tripmart.schemas import DROPOFF_COLUMN, PICKUP_COLUMN
from tripmart.sources.dataset import read_table

# Maps each case name to a raw row and the rules it violates.
CASES = {
    "ordinary": (trip(), None),
    "no tip": (trip(tip_amount=0), None),
    "negative tip": (trip(tip_amount=-0.01), "amounts"),
    "missing tip": (trip(tip_amount=None), "amounts"),
    "zero fare": (trip(fare_amount=0), "amounts"),
    "zero total": (trip(total_amount=0), "amounts"),
    "very short": (trip(trip_distance=0.05), None),
    "no distance": (trip(trip_distance=0.0), "distance"),
    "a hundred miles": (trip(trip_distance=100.0), "distance"),
    "distance not a number": (trip(trip_distance=math.nan), "distance"),
    "under a second": (trip(seconds=0.001), None),
    "no time": (trip(seconds=0), "chronology"),
    "300 boundaries": (trip("2024-05-06 00:00:00", 5 * 3600 + 59), None),
    "301 boundaries": (trip("2024-05-06 00:00:59", 5 * 3600 + 1), "duration"),
    "across a clock change": (trip("2024-11-03 00:30", 5 * 3600), None),
    "missing tariff": (trip(ratecodeid=None), None),
    "unknown tariff": (trip(ratecodeid=99), None),
    "unlisted tariff": (trip(ratecodeid=7), "rate_code"),
    "unlisted zone": (trip(pulocationid=999), None),
    "missing zone": (trip(dolocationid=None), "zones"),
    "first moment": (trip("2024-01-01"), None),
    "too late": (trip("2026-01-01"), "period"),
    "missing dropoff": (trip(**{DROPOFF_COLUMN: None}), "chronology,duration"),
    "missing pickup": (trip(**{PICKUP_COLUMN: None}), "chronology,duration,period"),
    "missing passengers": (trip(passenger_count=None), None),
}


def make_cases_df(spark):
    return make_df(
        spark, [row | {"source_file": name} for name, (row, _) in CASES.items()]
    )


def names(df):
    return {name for (name,) in collect_tuples(df, "source_file")}


def test_clean_trips_keeps_only_valid_rows(spark):
    valid_cases = {name for name, (_, reasons) in CASES.items() if not reasons}
    assert names(cleaning.clean_trips(make_cases_df(spark))) == valid_cases


def test_rejected_rows_list_all_violated_rules(spark):
    actual = collect_by_key(
        cleaning.rejected_trips(make_cases_df(spark)), "source_file", "reasons"
    )
    assert actual == {name: reasons for name, (_, reasons) in CASES.items() if reasons}


def test_each_rule_can_be_applied_independently(spark):
    raw_df = make_cases_df(spark)
    for rule in cleaning.DEFAULT_RULES.by_name():
        passing_cases = {
            name for name, (_, reasons) in CASES.items() if rule not in (reasons or "")
        }
        assert names(cleaning.filter_valid_rows(raw_df, rule)) == passing_cases, rule


def test_rule_thresholds_are_configurable(spark):
    raw_df = make_cases_df(spark)
    rules = cleaning.CleaningRules(
        min_miles=0.1,
        max_miles=101,
        max_minutes=301,
        period_end=parse_timestamp("2027-01-01"),
    )
    default_cases = names(cleaning.clean_trips(raw_df))
    custom_cases = names(cleaning.clean_trips(raw_df, rules))
    assert custom_cases - default_cases == {
        "a hundred miles",
        "301 boundaries",
        "too late",
    }
    assert default_cases - custom_cases == {"very short"}


def test_strict_filter_and_default_rules_reject_different_rows(spark):
    raw_df = make_cases_df(spark)
    default_cases = names(cleaning.clean_trips(raw_df))
    strict_cases = names(cleaning.apply_strict_filter(raw_df))
    assert default_cases - strict_cases == {"very short", "missing passengers"}
    assert strict_cases - default_cases == {
        "a hundred miles",
        "301 boundaries",
        "unlisted tariff",
        "too late",
    }


def test_null_and_zero_passenger_counts_default_to_one(spark):
    raw_df = make_df(spark, [trip(passenger_count=count) for count in (None, 0, 3)])
    assert collect_tuples(cleaning.clean_trips(raw_df), "passenger_count") == [
        (1,),
        (1,),
        (3,),
    ]


def test_known_unmapped_and_null_codes_are_labelled(spark):
    rows = [
        trip(vendorid=7, ratecodeid=99, payment_type=0),
        trip(vendorid=3, ratecodeid=None, payment_type=None),
    ]
    trips_df = cleaning.clean_trips(make_df(spark, rows))
    assert collect_tuples(
        trips_df, "vendor_libelle", "rate_code_libelle", "payment_libelle"
    ) == [
        ("Helix", "Null/unknown", "Flex Fare trip"),
        ("Autre/Inconnu", "Inconnu", "Autre"),
    ]


def test_clean_trips_preserves_duplicates(spark):
    assert cleaning.clean_trips(make_df(spark, [trip()] * 3)).count() == 3


def test_every_raw_row_is_either_valid_or_rejected(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_trips")
    union_df = cleaning.filter_valid_rows(raw_df).unionByName(
        cleaning.rejected_trips(raw_df).drop("reasons")
    )
    assert_same_rows(union_df, raw_df)
