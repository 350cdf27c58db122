"""Compaction and version expiry preserve the data in every retained version."""

import shutil

import pytest
from pyspark.sql.functions import col, floor

from tests.building import make_df, trip
from tests.comparing import collect_tuples
from tests.stopping import Stopped, stop_after_publishing, stop_before_publishing
from tripmart.plans.incremental import append_new_loads
from tripmart.plans.layers import get_or_create_raw_table
from tripmart.plans.upkeep import run_maintenance
from tripmart.sources.tables import StoredTable


def ids(df):
    return sorted(row_id for (row_id,) in collect_tuples(df, "id"))


def make_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=1)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_expire_drops_old_versions_and_keeps_retained_versions_readable(spark, table):
    version_dfs = [
        table.replace(make_range_df(spark, size, 2 * size)) for size in range(1, 6)
    ]
    assert table.expire(keep=2) == []
    assert (list(table.kept_versions()), len(table.stored_files())) == ([4, 5], 2)
    assert ids(version_dfs[3]) == ids(table.read(table.version(4))) == [4, 5, 6, 7]
    table.expire(keep=3)
    assert list(table.kept_versions()) == [4, 5]
    with pytest.raises(ValueError, match="must be kept"):
        table.expire(keep=0)


def test_expire_lists_but_does_not_delete_folders_from_another_process(
    spark, table, tmp_path
):
    for size in (1, 2):
        table.replace(make_range_df(spark, 0, size))
    copied_table = StoredTable(
        spark, str(shutil.copytree(table.location, tmp_path / "inherited"))
    )
    assert len(copied_table.expire(keep=1)) == 1
    assert len(copied_table.stored_files()) == 2


def test_compact_merges_appended_batches_into_one_file(spark, table):
    for batch in range(100):
        table.append(
            make_range_df(spark, batch, batch + 1), table.current(), {"batch": batch}
        )
    compacted = table.compact()
    assert table.expire(keep=1) == []
    assert (compacted.number, compacted.progress) == (101, {"batch": 99})
    assert (ids(table.read()), len(table.stored_files())) == (list(range(100)), 1)
    assert table.compact() == compacted


def test_compact_preserves_partitions_and_skips_large_files(spark, table):
    partition_key = floor(col("id") / 10)
    table.append(make_range_df(spark, 5, 25), table.current(), {}, partition_key)
    before = table.append(
        make_range_df(spark, 15, 35), table.current(), {}, partition_key
    )
    assert table.compact(file_bytes=100) == before
    after = table.compact()
    assert {
        name for name in after.parts if after.parts[name] != before.parts[name]
    } == {"1", "2"}
    assert ids(table.read(parts=["1"])) == sorted([*range(10, 20), *range(15, 20)])
    assert table.read().columns == ["id"] and len(after.folders()) == 4


@pytest.mark.parametrize("stop", [stop_before_publishing, stop_after_publishing])
def test_interrupted_maintenance_can_be_rerun(spark, warehouse, stop):
    table = warehouse.table("live.numbers")
    for start in range(3):
        table.append(make_range_df(spark, start, start + 1), table.current(), {})
    with stop(table), pytest.raises(Stopped):
        run_maintenance(warehouse, keep=1)
    run_maintenance(warehouse, keep=1)
    assert ids(table.read()) == ids(warehouse.read("live.numbers")) == [0, 1, 2]
    assert len(table.current().folders()) == 1


def test_maintenance_preserves_incremental_progress(spark, warehouse):
    raw = get_or_create_raw_table(warehouse)
    metrics = warehouse.table("staging.trip_metrics")
    for batch in range(4):
        raw.insert(make_df(spark, [trip()]))
        if batch == 1:
            append_new_loads(metrics, raw.table)
    run_maintenance(warehouse, keep=1)
    assert len(raw.table.current().folders()) == 3
    run_numbers = collect_tuples(append_new_loads(metrics, raw.table), "run_no")
    assert sorted(run_numbers) == [(1,), (1,), (2,), (2,)]
