"""Tests for bucketed series tables, which support windows and joins without a shuffle."""

import pytest

from railtide import cli
from railtide.operators.features import history_features
from railtide.plans import features, features_sql
from railtide.sources.series_table import SeriesTable
from railtide.sources.tables import get_table_path
from tests.helpers import assert_tables_equal, at, make_df, run_sql, collect_sorted


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, sample_dir, tmp_path_factory):
    """Write a series store and drop its catalog entries to simulate a new session."""
    store_dir = f"{tmp_path_factory.mktemp('series')}/the store"
    cli.main(
        [
            "store-series",
            get_table_path(sample_dir, "station_hours"),
            store_dir,
            "--buckets",
            "4",
        ]
    )
    for table in spark.catalog.listTables(pattern="series_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return store_dir


def test_lags_and_rolling_statistics_need_no_exchange(spark, settings, store):
    assert "Exchange" not in get_executed_plan(
        SeriesTable.open(spark, store).look_back(history_features())
    )
    settings("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
    assert "Sort" not in get_executed_plan(
        SeriesTable.open(spark, store).look_back(history_features())
    )


def test_stored_features_match_features_from_raw_readings(
    spark, sample_dir, store, tmp_path
):
    features_df = features.run_stored_features(spark, store, str(tmp_path))
    assert_tables_equal(features_df, run_sql(features_sql.STATION_FEATURES, sample_dir))


def test_writing_new_version_does_not_affect_existing_readers(spark, tmp_path):
    versions = [
        make_df(
            spark, [("A", at(hour)), (None, at(0))], "line string, ts timestamp_ntz"
        )
        for hour in (1, 2)
    ]
    old_table, _ = (SeriesTable.write(df, str(tmp_path), ["line"]) for df in versions)
    assert collect_sorted(old_table.rows) == [("A", at(1))]
    assert collect_sorted(SeriesTable.open(spark, str(tmp_path)).rows) == [("A", at(2))]
