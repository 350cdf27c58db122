"""Shared fixtures for the Spark session and input tables."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tripmart.session import CHECKPOINT_DIR_SETTING, build_session
from tripmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with two attempts per task and a non-UTC zone to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            CHECKPOINT_DIR_SETTING: str(base_dir / "shared"),
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            # Test jobs are too short to benefit from the JVM's optimising (C2) compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest realistic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a realistic dataset with enough trips for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a directory of tables with nulls, NaNs, ties, duplicates and boundary values."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a directory of empty tables."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create an empty landing directory for monthly files."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir
