"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from carelake.operators.skew import ROWS_PER_SLICE_SETTING
from carelake.sources.files import FileSystem
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def small_slices(spark):
    """Lower the per-task row limit so that small tables trigger skew handling."""
    spark.conf.set(ROWS_PER_SLICE_SETTING, "12")
    yield
    spark.conf.unset(ROWS_PER_SLICE_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def any_slices(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "sliced":
        request.getfixturevalue("small_slices")


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a function that makes the named table's next commit fail after its data files are written."""
    original_rename = FileSystem.rename
    tables_to_fail = set()

    def rename_or_fail(fs: FileSystem, source: str, target: str) -> None:
        table = target.partition("/_versions/")[0].rpartition("/")[2]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise OSError("simulated crash")
        original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename", rename_or_fail)
    return tables_to_fail.add


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
