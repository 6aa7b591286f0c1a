"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtide.sources import filesystem

MONDAY = datetime(2024, 1, 1)


def at(hours: float, start: datetime = MONDAY) -> datetime:
    """Return ``start`` offset by the given number of hours."""
    return start + timedelta(hours=hours)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in glob.glob(f"{data_dir}/*.parquet"):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {os.path.basename(path).removesuffix('.parquet')} AS FROM '{files}'"
            )
        return pa.table(connection.sql(sql))


def rmse(actual: pd.Series, predicted: pd.Series) -> float:
    """Return the root mean squared error, or NaN if any value is missing."""
    return float(
        np.sqrt(
            np.mean((np.asarray(actual, float) - np.asarray(predicted, float)) ** 2)
        )
    )


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error.

    The columns other than floats and lists are the sort key, so they must uniquely identify a row.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not _is_inexact(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"lengths differ in {name}"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right), f"values differ in {name}"


def run_in_subprocess(script: str, working_dir: Path) -> None:
    """Run a script with its own ``spark`` session, in a directory from which workers cannot import the library."""
    preamble = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from railtide import build_session
spark = build_session("local[4]", {{"spark.sql.shuffle.partitions": "2", "spark.log.level": "OFF"}})
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", preamble + script],
        cwd=working_dir,
        env=environment,
        check=True,
        timeout=600,
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Crash the given upsert (1-based, across all tables) after it writes its files but before it commits."""
    upsert_counter = count(1)
    commit = filesystem.write_text

    def commit_or_crash(*args) -> None:
        if next(upsert_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        commit(*args)

    with patch.object(filesystem, "write_text", commit_or_crash):
        yield
