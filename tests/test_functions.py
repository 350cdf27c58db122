"""Tests for shared column expressions, using Python arithmetic as the reference."""

import math
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.building import parse_timestamp, setting
from tests.comparing import collect_tuples
from tripmart.functions import clock, money, numbers, sql
from tripmart.functions.labels import LabelledBins, code_label, literal_at
from tripmart.operators.frames import create_small_dataframe

EPOCH = datetime(1970, 1, 1)
SECOND = timedelta(seconds=1)

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
times = st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1))
amounts = st.decimals("-9999999999.99", "9999999999.99", places=2)


def round_half_up(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def evaluate(spark, expression, data_type, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@few_examples
@given(st.lists(st.tuples(times, times), min_size=20, max_size=40))
@example(
    [
        (parse_timestamp("2024-03-10 02:30:10"), parse_timestamp("2024-03-10 03:10")),
        (
            parse_timestamp("2024-11-03 00:59:59.9"),
            parse_timestamp("2024-11-03 02:00:00.1"),
        ),
        (
            parse_timestamp("1969-12-31 23:59:59.5"),
            parse_timestamp("1970-01-01 00:00:00.2"),
        ),
    ]
)
def test_timestamp_arithmetic_ignores_session_timezone(spark, zone, intervals):
    def count_boundaries(start, end, unit):
        return (end - EPOCH) // unit - (start - EPOCH) // unit

    expected = [
        (
            count_boundaries(start, end, SECOND),
            count_boundaries(start, end, 60 * SECOND),
            count_boundaries(start, end, 3600 * SECOND),
            abs(end - start) // SECOND * (1 if end >= start else -1),
            (start - EPOCH) // timedelta(microseconds=1),
            start.replace(minute=0, second=0, microsecond=0),
            start.date().replace(day=1),
            f"{start:%Y-%m}",
            start.isoweekday(),
            start.ctime()[:3],
            "Weekend" if start.isoweekday() in (6, 7) else "Weekday",
        )
        for start, end in intervals
    ]
    with setting(spark, "spark.sql.session.timeZone", zone):
        actual_df = create_small_dataframe(
            spark, intervals, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
        ).select(
            clock.second_boundary_diff("a", "b"),
            expr(sql.boundary_diff("MINUTE", "a", "b")),
            expr(sql.boundary_diff("HOUR", "a", "b")),
            clock.seconds_elapsed("a", "b"),
            clock.epoch_micros("a"),
            clock.hour_start("a"),
            clock.month_start("a"),
            clock.year_month("a"),
            clock.iso_weekday("a"),
            clock.day_name("a"),
            clock.day_type("a"),
        )
        assert collect_tuples(actual_df) == expected


def test_as_of_defaults_to_current_utc_time(spark):
    before = clock.utc_now()
    (now,) = spark.sql(f"SELECT {sql.as_of_or_now()}").first()
    assert before - SECOND <= now <= clock.utc_now() + SECOND


def test_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        sql.literal(datetime(2024, 1, 1, tzinfo=timezone.utc))


def test_literals_and_identifiers_escape_special_characters(spark):
    text = "it's a \\ `b`.c"
    result_df = spark.sql(f"SELECT {sql.literal(text)} AS {sql.identifier(text)}")
    assert result_df.first().asDict() == {text: text}


@few_examples
@given(st.lists(amounts, min_size=20, max_size=60))
@example([Decimal("9999999999.99")] * 3 + [Decimal("-0.01")])
def test_money_sum_and_mean_are_exact(spark, values):
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None]], "x DECIMAL(12,2)"
    )
    total = money.exact_sum("x")
    assert collect_tuples(df.agg(total, money.mean(total, F.count("x")))) == [
        (sum(values), round_half_up(sum(values) / len(values)))
    ]


def test_money_sum_does_not_overflow_when_cents_exceed_bigint(spark):
    count = 10_000_000
    max_amount = Decimal("9999999999.99")
    df = spark.range(count).select(lit(max_amount).alias("x"))
    assert df.agg(money.exact_sum("x")).first()[0] == count * max_amount


def test_money_mean_avoids_double_rounding(spark):
    just_under_half_a_cent = money.mean(lit(Decimal("49999.99")), "x")
    assert evaluate(spark, just_under_half_a_cent, "BIGINT", [10_000_000, 0]) == [
        0,
        None,
    ]


@few_examples
@given(
    st.lists(st.integers(-money.MAX_CENTS, money.MAX_CENTS), min_size=50, max_size=100)
)
@example(list(range(-2000, 2000)))
def test_doubles_round_to_cents_by_decimal_representation(spark, cents):
    boundaries = [(cent + offset) / 100 for cent in cents for offset in (0, 0.5)]
    values = [
        math.nextafter(boundary, target)
        for boundary in boundaries
        for target in (-math.inf, boundary, math.inf)
    ]
    expected = [float(round_half_up(Decimal(repr(value)))) for value in values]
    invalid_values = [math.nan, math.inf, -math.inf, None]
    actual = evaluate(
        spark, money.round_to_cents("x"), "DOUBLE", values + invalid_values
    )
    assert actual == expected + [None] * len(invalid_values)
    assert evaluate(spark, money.nearest_cents("x") / 100, "DOUBLE", values) == expected


@pytest.mark.parametrize("precision", [12, 14, 18])
def test_from_cents_supports_full_decimal_precision(spark, precision):
    values = [0, 1, -1, 10**precision - 1, 1 - 10**precision]
    actual = evaluate(spark, money.from_cents(col("x"), precision), "BIGINT", values)
    assert actual == [Decimal(value) / 100 for value in values]


def test_nan_is_neither_positive_nor_finite(spark):
    values = [math.nan, math.inf, 0.0, 1.0]
    assert evaluate(spark, numbers.is_positive("x"), "DOUBLE", values) == [
        False,
        True,
        False,
        True,
    ]
    assert evaluate(spark, numbers.is_non_negative("x"), "DOUBLE", values) == [
        False,
        True,
        True,
        True,
    ]
    assert evaluate(spark, numbers.finite("x"), "DOUBLE", values) == [
        None,
        None,
        0.0,
        1.0,
    ]


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    actual = evaluate(spark, numbers.percent(lit(1), "x"), "BIGINT", [800, 3, 1, 0])
    assert actual == [Decimal("0.13"), Decimal("33.33"), 100, None]


def test_bins_support_exclusive_and_inclusive_upper_bounds(spark):
    values = [1.9, 2.0, 2.1, None]
    exclusive_bins = LabelledBins({2: "low"}, above="high").label("x")
    inclusive_bins = LabelledBins({2: "low"}, above="high", include_limit=True).label(
        "x"
    )
    assert evaluate(spark, exclusive_bins, "DOUBLE", values) == [
        "low",
        "high",
        "high",
        None,
    ]
    assert evaluate(spark, inclusive_bins, "DOUBLE", values) == [
        "low",
        "low",
        "high",
        None,
    ]


def test_unmapped_codes_use_default_and_invalid_indexes_return_null(spark):
    labels = code_label("x", {1: "one", 99: "many"}, "other")
    assert evaluate(spark, labels, "BIGINT", [1, 99, 2, None]) == [
        "one",
        "many",
        "other",
        "other",
    ]
    assert evaluate(spark, literal_at("x", ["a", "b"]), "INT", [1, 2, None]) == [
        "b",
        None,
        None,
    ]
