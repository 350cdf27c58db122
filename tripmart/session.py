"""Spark session setup, shared temporary storage and concurrent job execution."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.files import Folder

Name = TypeVar("Name")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_JOBS = 12

# Rows take at least ten times as much space in a hash table as in Parquet.
SMALL_PARTITION_BYTES = 16 * 1024 * 1024
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every Column makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM won't JIT-compile larger methods, and interpreting them is far slower than
    # skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Late data is always included, so streams never evict state. Keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session, applying ``DEFAULT_SETTINGS`` then ``settings`` over spark-submit config."""
    builder = SparkSession.builder.appName("tripmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def read_with_small_partitions(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` with small file partitions, for tasks that hold all their rows in memory.

    Each task scans ``SMALL_PARTITION_BYTES``, or one row group if that is larger, and shuffles use
    at least as many partitions as the scan. More input therefore means more tasks, not larger
    ones. The DataFrame belongs to a cloned session, so the config of ``spark`` is unchanged.
    """
    cloned_session = _clone_session(spark)
    for key in _PARTITION_SIZE_SETTINGS:
        cloned_session.conf.set(key, SMALL_PARTITION_BYTES)
    df = read_fn(cloned_session)
    configured_counts = (
        int(cloned_session.conf.get(key) or 0) for key in _PARTITION_COUNT_SETTINGS
    )
    num_partitions = max(df.rdd.getNumPartitions(), *configured_counts)
    for key in _PARTITION_COUNT_SETTINGS:
        cloned_session.conf.set(key, num_partitions)
    return df


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, shared by all executors.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory, which is removed when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return f"file:{Path(_get_local_temp_dir().name).as_posix()}"


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet; cheaper than ``checkpoint`` for large results read repeatedly.

    The files are removed when the application ends.
    """
    spark = df.sparkSession
    temp_path = make_temp_path(spark, prefix)
    df.write.parquet(temp_path)
    Folder(spark, temp_path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(temp_path)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Result]:
    """Run ``job`` concurrently for all names, so straggler tasks don't leave the cluster idle.

    Every job is allowed to finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a new session that also inherits the runtime config of ``spark``."""
    cloned_session = spark.newSession()
    # Without this, the session rejects Spark core settings such as the checkpoint directory.
    cloned_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tripmart-", ignore_cleanup_errors=True)
