"""Shared pytest fixtures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from railtide.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with nulls, duplicates, irregular timestamps, unusual names and malformed files."""
    return write_tables(
        str(tmp_path_factory.mktemp("awkward")), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def without_coalescing(settings):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones would."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def written_plans(monkeypatch, capsys) -> dict[str, str]:
    """Capture the physical plan of every Parquet or CSV write during the test, keyed by output path."""
    plans = {}

    def with_plan_capture(write):
        def wrapper(writer, path, *args, **options):
            writer._df.explain()
            plans[path] = capsys.readouterr().out
            write(writer, path, *args, **options)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans
