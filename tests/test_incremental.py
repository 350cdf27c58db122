"""Tests that incremental updates produce the same tables as a full rebuild."""

from datetime import date

import pytest

from tests.awkward import generate_valid_trips
from tests.building import parse_timestamp, make_df, make_metrics_df, trip
from tests.comparing import assert_same_rows, collect_by_key, collect_tuples
from tests.measuring import counting_reads
from tests.stopping import Stopped, stop_after_publishing, stop_before_publishing
from tripmart.operators.cleaning import CleaningRules
from tripmart.operators.marts import daily_summary
from tripmart.plans.incremental import (
    STORED_TOTAL_COLUMNS,
    append_new_loads,
    merge_daily_summary,
)
from tripmart.plans.layers import get_or_create_raw_table


@pytest.fixture
def table(warehouse):
    return warehouse.table("final.kept_current")


@pytest.fixture
def raw(warehouse):
    return get_or_create_raw_table(warehouse)


@pytest.fixture
def run_after(spark, table, raw):
    """Provide a function that inserts any given raw rows, then runs an incremental append."""

    def insert_and_append(*rows):
        if rows:
            raw.insert(make_df(spark, rows))
        return append_new_loads(table, raw.table)

    return insert_and_append


def test_each_load_is_appended_once_regardless_of_timestamp(spark, table, run_after):
    first_batch = [trip(source_file="a")] * 2 + [trip(source_file="b", loaded_at=None)]
    second_batch = [
        trip(source_file="same stamp"),
        trip(source_file="no stamp", loaded_at=None),
        trip(source_file="earlier stamp", loaded_at=parse_timestamp("2024-06-01")),
        trip(source_file="a", loaded_at=parse_timestamp("2025-01-01")),
    ]
    assert [
        run_after(*rows).count() for rows in (first_batch, [], second_batch, [])
    ] == [3, 3, 7, 7]
    assert_same_rows(
        table.read().drop("run_no"), make_metrics_df(spark, first_batch + second_batch)
    )
    assert sorted(collect_tuples(table.read(), "run_no")) == [(1,)] * 3 + [(3,)] * 4


def test_appends_new_rows_with_previously_seen_file_and_timestamp(spark, run_after):
    run_after(trip())
    assert_same_rows(
        run_after(trip()).drop("run_no"), make_metrics_df(spark, [trip(), trip()])
    )


def test_incremental_run_reads_only_new_raw_rows(spark, raw, run_after):
    run_after(*generate_valid_trips(200))
    raw.insert(make_df(spark, [trip()] * 3))
    with counting_reads(spark) as incremental_reads:
        run_after()
    with counting_reads(spark) as noop_reads:
        run_after()
    assert (incremental_reads.rows, noop_reads.rows) == (3, 0)


def test_first_run_handles_empty_source(run_after):
    assert run_after().isEmpty()


def test_append_does_not_rewrite_existing_files(run_after):
    before_df = run_after(trip())
    after_df = run_after(trip(source_file="next"))
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())


def test_rebuilds_metrics_when_append_is_unsafe(spark, table, raw, run_after):
    table.replace(make_metrics_df(spark, [trip()]))
    assert run_after(trip()).count() == 1
    raw.reset()
    assert run_after(trip()).count() == 1
    assert append_new_loads(table, raw.table, CleaningRules(min_miles=5)).count() == 0


def test_metrics_are_correct_after_compacting_processed_and_new_rows(
    spark, raw, run_after
):
    run_after(trip())
    raw.insert(make_df(spark, [trip()]))
    raw.table.compact()
    assert run_after().count() == 2


@pytest.mark.parametrize("stop", [stop_before_publishing, stop_after_publishing])
def test_interrupted_append_can_be_retried(table, run_after, stop):
    run_after(trip(source_file="a"))
    with stop(table), pytest.raises(Stopped):
        run_after(trip(source_file="b"))
    assert collect_by_key(run_after(), "source_file", "run_no") == {"a": 1, "b": 2}


def test_merged_batches_match_full_rebuild(spark, table):
    batches = [generate_valid_trips(300, seed) for seed in range(3)]
    for batch_id, rows in enumerate(batches):
        with stop_before_publishing(table), pytest.raises(Stopped):
            merge_daily_summary(table, make_df(spark, rows), batch_id)
        assert merge_daily_summary(table, make_df(spark, rows), batch_id)
        assert not merge_daily_summary(table, make_df(spark, rows), batch_id)
    rebuilt_df = daily_summary(
        make_metrics_df(spark, [row for rows in batches for row in rows])
    )
    assert_same_rows(
        table.read().drop("last_batch", *STORED_TOTAL_COLUMNS),
        rebuilt_df,
        ["avg_distance"],
    )


def test_merge_upserts_only_dates_with_valid_trips(spark, table):
    merge_daily_summary(
        table, make_df(spark, [trip("2024-05-01"), trip("2024-05-02")]), 1
    )
    late_rows = [
        trip("2024-05-01", fare_amount=0),
        trip("2024-05-02"),
        trip("2024-05-03"),
    ]
    merge_daily_summary(table, make_df(spark, late_rows), 2)
    assert collect_by_key(table.read(), "trip_date", "trip_count", "last_batch") == {
        date(2024, 5, 1): (1, 1),
        date(2024, 5, 2): (2, 2),
        date(2024, 5, 3): (1, 2),
    }


def test_merge_into_rebuilt_mart_is_rejected(spark, table):
    table.replace(daily_summary(make_metrics_df(spark, [trip()])))
    with pytest.raises(ValueError, match="rebuilt"):
        merge_daily_summary(table, make_df(spark, [trip()]), 1)
