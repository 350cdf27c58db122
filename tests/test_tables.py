"""Test read isolation and write atomicity for stored tables and the warehouse."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, lit

from tests.comparing import collect_tuples
from tripmart import session
from tripmart.sources.tables import StoredTable
from tripmart.sources.warehouse import Warehouse


def ids(df):
    return sorted(row_id for (row_id,) in collect_tuples(df, "id"))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_reading_nonexistent_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    before = table.replace(spark.range(2))
    after = table.replace(spark.range(5, 7).withColumn("added", lit("x")))
    assert (ids(before), ids(after), table.read().columns) == (
        [0, 1],
        [5, 6],
        ["id", "added"],
    )
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_rows_for_all_readers(spark, warehouse):
    warehouse.publish_table("final.numbers", spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        warehouse.publish_table("final.numbers", failing_df)
    assert ids(warehouse.table("final.numbers").read()) == [0, 1]
    assert ids(warehouse.read("final.numbers")) == [0, 1]


def test_append_from_stale_version_is_rejected(spark, table):
    base_version = table.current()
    table.append(spark.range(1), base_version, {})
    with pytest.raises(FileExistsError):
        table.append(spark.range(1), base_version, {})
    assert ids(table.read()) == [0]


def test_only_specified_partitions_are_replaced(spark, warehouse):
    table = warehouse.table("final.numbers")
    partition_key = floor(col("id") / 10)
    first_version = table.append(
        spark.range(8, 23, 2), table.current(), {}, partition_key
    )
    second_version = table.append(
        spark.range(11, 12),
        first_version,
        {"batch": 4},
        partition_key,
        replacing=["1", "2"],
    )
    assert ids(table.read()) == ids(warehouse.read("final.numbers")) == [8, 11]
    assert table.read().columns == warehouse.read("final.numbers").columns == ["id"]
    assert ids(table.read(parts=["1", "7"])) == [11]
    assert second_version.parts["0"] == first_version.parts["0"]
    assert [second_version.has_batch(batch_id) for batch_id in (3, 4, 5)] == [
        True,
        True,
        False,
    ]


def test_view_reflects_updates_to_underlying_table(spark, warehouse):
    warehouse.publish_table("raw.numbers", spark.range(3))
    view_sql = f"SELECT * FROM {warehouse.catalog_name('raw.numbers')} WHERE id % 2 = 0"
    warehouse.publish_view("staging.even", view_sql)
    warehouse.publish_table("raw.numbers", spark.range(5))
    assert ids(warehouse.read("staging.even")) == [0, 2, 4]


def test_new_catalog_registers_tables_under_path_with_special_characters(
    spark, warehouse, tmp_path
):
    root = str(tmp_path / "it's [a] {path} 100%")
    Warehouse(spark, root, f"{warehouse.prefix}_a").publish_table(
        "final.numbers", spark.range(2)
    )
    reopened = Warehouse(spark, root, f"{warehouse.prefix}_b")
    assert not reopened.has("final.numbers")
    reopened.register_tables()
    assert ids(reopened.read("final.numbers")) == [0, 1]


@pytest.mark.parametrize(
    "address", ["numbers", "final.a.b", "final.x; DROP", "../final.x"]
)
def test_rejects_invalid_table_identifier(warehouse, address):
    with pytest.raises(ValueError, match="layer"):
        warehouse.table(address)


def test_rejects_invalid_prefix(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), "two words")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_SETTING)
    assert ids(session.checkpoint(spark.range(2))) == [0, 1]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    files = session.scratch_table(spark.range(2), "numbers").inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_unconfigured_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert session.get_checkpoint_dir(make_unconfigured_session("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_SETTING):
        session.get_checkpoint_dir(make_unconfigured_session("yarn"))


def test_all_parallel_jobs_finish_before_failure_is_raised(spark):
    results = []

    def run_job(name):
        if name == "bad":
            raise KeyError(name)
        results.append(spark.range(3).count())

    with pytest.raises(KeyError):
        session.run_in_parallel(spark, run_job, ["bad", "good"])
    assert results == [3]
