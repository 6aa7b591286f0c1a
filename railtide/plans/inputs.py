"""Cleaned views of the source tables, used as the input to most queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtide.operators.evaluation import join_forecast_feeds
from railtide.operators.gaps import fill_gaps, series_spans
from railtide.operators.holdout import TEST_DAYS, label_split, get_max_timestamp
from railtide.operators.lookback import Lookback
from railtide.operators.patterns import filter_line
from railtide.operators.skew import SeriesSizes
from railtide.operators.versions import (
    get_latest_readings,
    get_latest_reports,
    nullify_non_finite,
)
from railtide.schemas import LINE_HOUR_KEYS, STATION_HOUR_KEYS, STATION_KEYS
from railtide.scratch import materialize
from railtide.session import SMALL_SPLIT_SETTINGS, preferring
from railtide.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each reported station hour."""
    return get_latest_readings(read_table(spark, data_dir, "station_hours"))


def station_grid(
    spark: SparkSession,
    data_dir: str,
    interpolate: Sequence[str] = (),
    carry: Sequence[str] = (),
    lookback: Lookback | None = None,
    sizes: SeriesSizes | None = None,
) -> DataFrame:
    """Return gap-filled hourly ridership per station. Other columns are read and filled only if requested."""
    readings_df = nullify_non_finite(read_table(spark, data_dir, "station_hours"))
    numeric_cols = list(dict.fromkeys(["ridership", *interpolate]))
    filled_df = fill_gaps(
        readings_df,
        STATION_KEYS,
        numeric_cols,
        carry,
        version="reading_id",
        lookback=lookback,
        sizes=sizes,
    )
    return filled_df.drop("is_added", "is_measured")


def split_station_grid(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return ``station_grid`` with a ``split`` column. Series sizes and end timestamps are computed in one pass."""
    spans_df = materialize(
        series_spans(read_table(spark, data_dir, "station_hours"), STATION_KEYS),
        "spans",
    )
    grid_df = station_grid(
        spark, data_dir, sizes=SeriesSizes.of_spans(spans_df, STATION_KEYS)
    )
    return label_split(grid_df, test_days, get_max_timestamp(spans_df, "last_ts"))


def station_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns of each reported station hour."""
    return readings(spark, data_dir).select(*STATION_HOUR_KEYS)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each line hour."""
    return get_latest_reports(read_table(spark, data_dir, "line_hours"))


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line hours with non-null ridership, materialized because models read them several times."""
    counts_df = (
        reports(spark, data_dir)
        .select(*LINE_HOUR_KEYS, "ridership")
        .filter(col("ridership").isNotNull())
    )
    with preferring(spark, SMALL_SPLIT_SETTINGS):
        return materialize(counts_df, "line-counts")


def forecast_pairs(
    spark: SparkSession, data_dir: str, line: str | None = None
) -> DataFrame:
    """Join the latest forecasts to actual counts, dropping invalid pairs and optionally filtering to one line."""
    forecasts_df, readings_df = (
        filter_line(read_table(spark, data_dir, name), line)
        for name in ("forecast_log", "station_hours")
    )
    return join_forecast_feeds(forecasts_df, readings_df)
