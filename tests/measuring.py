"""Helpers for collecting Spark input and memory metrics across all jobs in a block of code."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class ReadMetrics:
    """Number of rows read from files and checkpoints, populated when the context exits."""

    rows: int = 0


@contextmanager
def counting_reads(spark: SparkSession) -> Iterator[ReadMetrics]:
    """Count the rows read by tasks run in this context, using a temporary event log."""
    read_metrics = ReadMetrics()
    with recording_tasks(spark) as task_metrics:
        yield read_metrics
    read_metrics.rows = sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    )


@contextmanager
def recording_tasks(spark: SparkSession) -> Iterator[list[dict]]:
    """Record metrics for each task run in this context. The yielded list is populated on exit."""
    task_metrics = []
    with TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, Path(log_dir)):
            yield task_metrics
        events = map(json.loads, (Path(log_dir) / "block").read_bytes().splitlines())
        task_metrics += [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]


@contextmanager
def _capture_event_log(spark: SparkSession, log_dir: Path) -> Iterator[None]:
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
