"""Test costs, query health, quotas and sessions against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

from tests.building import (
    parse_timestamp,
    make_df,
    make_query_log_row,
    make_metering_row,
    trip,
)
from tests.comparing import collect_by_key, collect_tuples
from tripmart import schemas
from tripmart.functions import clock
from tripmart.operators import monitoring, usage

AS_OF = parse_timestamp("2026-02-20 12:00")


def make_query_log_df(spark, *rows):
    return make_df(spark, rows, schemas.QUERY_LOG_SCHEMA)


def make_metering_df(spark, *rows):
    return make_df(spark, rows, schemas.METERING_SCHEMA)


def test_lookback_window_excludes_lower_bound_and_has_no_upper_bound(spark):
    query_log = make_query_log_df(
        spark,
        make_query_log_row("on the limit", "2026-02-13 12:00", 99_000),
        make_query_log_row(
            "inside", "2026-02-13 12:00:00.000001", 1005, execution_status="FAIL"
        ),
        make_query_log_row("later", "2027-01-01", 4, execution_status="INCIDENT"),
    )
    health = collect_tuples(monitoring.queries_health(query_log, AS_OF))
    assert health == [(2, 1, 50, Decimal("0.50"), Decimal("1.01"))]


def test_as_of_defaults_to_current_time(spark):
    start_times = {
        days: str(clock.utc_now() - timedelta(days=days)) for days in (6.9, 7.1)
    }
    query_log = make_query_log_df(
        spark,
        *(make_query_log_row(str(days), start) for days, start in start_times.items()),
    )
    assert collect_tuples(monitoring.slowest_queries(query_log), "query_id") == [
        ("6.9",)
    ]


def test_cost_uses_unrounded_credits_and_compute_cost_excludes_month_start(spark):
    metering = make_metering_df(
        spark,
        make_metering_row("2026-01-31 23:00", 50),
        make_metering_row("2026-02-01 00:00", 1),
        make_metering_row("2026-02-01 01:00", 2, 0.004),
    )
    assert collect_tuples(
        monitoring.cost_month(metering, AS_OF, price=Decimal("2.50"))
    ) == [(date(2026, 2, 1), 3, Decimal("7.51"), 5)]
    cumulative_costs = collect_by_key(
        monitoring.cost_to_date(metering), "month", "cost_to_date_usd"
    )
    assert cumulative_costs == {
        date(2026, 1, 1): 150,
        date(2026, 2, 1): Decimal("159.01"),
    }


def test_query_excerpt_truncates_by_characters_not_bytes(spark):
    text = "🚕" * 300
    query_log = make_query_log_df(
        spark,
        make_query_log_row("a", "2026-02-20", query_text=text, execution_status="FAIL"),
    )
    assert (
        monitoring.failed_queries(query_log, AS_OF).first().query_excerpt == text[:200]
    )
    assert (
        monitoring.failed_queries(query_log, AS_OF, whole_text=True).first().query_text
        == text
    )


def test_freshness_falls_back_to_table_last_altered(spark):
    metadata_row = {"table_schema": "RAW", "table_name": "RAW_TRIPS"}
    last_altered = parse_timestamp("2026-02-20 11:59")
    metadata = make_df(
        spark,
        [metadata_row | {"last_altered": last_altered}],
        schemas.TABLE_METADATA_SCHEMA,
    )
    raw = make_df(spark, [trip(loaded_at=None), trip(loaded_at=None, fare_amount=0)])
    freshness = monitoring.load_freshness(raw, metadata, AS_OF)
    assert collect_tuples(freshness) == [(last_altered, 1, 2, 1, 1, 1, 1, AS_OF)]


def test_one_hour_can_trigger_multiple_alerts_and_quota_resets_monthly(spark):
    metering = make_metering_df(
        spark,
        make_metering_row("2026-01-31 23:00", 46),
        make_metering_row("2026-01-02 00:00", 50),
        make_metering_row("2026-02-01 00:00", 49),
    )
    alerts = usage.quota_alerts(metering)
    assert collect_by_key(
        alerts, "threshold_pct", "action", "reached_at", "running_credits"
    ) == {
        50: ("NOTIFY", parse_timestamp("2026-01-02 00:00"), 50),
        80: ("NOTIFY", parse_timestamp("2026-01-31 23:00"), 96),
        95: ("SUSPEND", parse_timestamp("2026-01-31 23:00"), 96),
    }
    assert usage.quota_alerts(metering, Decimal(50), {90: "PAGE"}).count() == 2


def test_credits_are_allocated_by_query_overlap_with_each_hour(spark):
    metering = make_metering_df(
        spark,
        make_metering_row("2026-02-02 09:00", 4),
        make_metering_row("2026-02-02 10:30", 6),
        make_metering_row("2026-02-02 15:00", 1),
    )
    query_log = make_query_log_df(
        spark,
        make_query_log_row("long", "2026-02-02 09:30", 2 * 3_600_000, user_name="A"),
        make_query_log_row("short", "2026-02-02 09:00", 600_000, user_name="B"),
        make_query_log_row("unmetered", "2026-02-02 13:00", user_name="C"),
    )
    allocations = usage.credits_by_user(metering, query_log)
    assert collect_by_key(
        allocations, "user_name", "idle", "busy_seconds", "credits"
    ) == {
        "A": (False, 5400, 9),
        "B": (False, 600, 1),
        None: (True, 0, 1),
    }


def test_extreme_query_duration_is_clamped_to_metered_period(spark):
    query_log = make_query_log_df(
        spark, make_query_log_row("endless", "2026-02-02 08:00", 2**63 - 1)
    )
    allocations = usage.credits_by_user(
        make_metering_df(spark, make_metering_row("2026-02-02 09:00", 4)), query_log
    )
    assert collect_tuples(allocations) == [("MAIN", "ANALYST", False, 3600, 4)]


def test_session_splits_only_when_gap_exceeds_idle_timeout(spark):
    query_log = make_query_log_df(
        spark,
        make_query_log_row("long", "2026-02-02 09:00", 600_000),
        make_query_log_row("within the long one", "2026-02-02 09:02"),
        make_query_log_row("on the limit", "2026-02-02 09:11", 0),
        make_query_log_row("just too late", "2026-02-02 09:12:00.001", -5),
    )
    sessions = usage.merge_spans(usage.activity_spans(query_log))
    assert collect_by_key(sessions, "session_start", "session_end", "query_count") == {
        parse_timestamp("2026-02-02 09:00"): (parse_timestamp("2026-02-02 09:12"), 3),
        parse_timestamp("2026-02-02 09:12:00.001"): (
            parse_timestamp("2026-02-02 09:13:00.001"),
            1,
        ),
    }
