"""Feature tables and training sets for the forecasters."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtide.functions.clock import HOURS_PER_WEEK
from railtide.operators import features
from railtide.operators.gaps import fill_gaps
from railtide.operators.holdout import (
    TEST_DAYS,
    MinMaxScaler,
    build_input_windows,
    label_split,
)
from railtide.operators.lookback import apply_lookback_globally, lagged, rolling
from railtide.operators.versions import clean_report_versions
from railtide.plans import inputs
from railtide.plans.loading import write_splits, run_line_rollup, run_series_store
from railtide.schemas import (
    LINE_HOUR_KEYS,
    LINE_KEYS,
    STATION_KEYS,
    get_existing_columns,
)
from railtide.scratch import materialize, new_scratch_dir
from railtide.sources.csv_files import read_published_csv
from railtide.sources.filesystem import is_write_complete, write_text
from railtide.sources.loaders import (
    build_line_series,
    load_line_data,
    read_source,
    build_station_series,
)
from railtide.sources.series_table import SeriesTable
from railtide.sources.tables import read_table, get_table_path, write_table

log = logging.getLogger(__name__)

Sizes = Sequence[int] | None


def _publish_features(
    table: DataFrame, output: str, lags: Sizes, windows: Sizes
) -> DataFrame:
    """Write the table, with the names of its engineered features beside it in ``_features.json``."""
    written_df = write_table(table, output)
    write_text(
        table.sparkSession,
        f"{output}/_features.json",
        json.dumps(features.get_feature_names(lags, windows)),
    )
    log.info(
        "Wrote %d rows of %d columns to %s",
        written_df.count(),
        len(written_df.columns),
        output,
    )
    return written_df


def run_line_features(
    spark: SparkSession,
    source: str,
    output: str,
    lags: Sizes = None,
    windows: Sizes = None,
    file_format: str | None = None,
) -> DataFrame:
    """Build and write the forecasting feature table for line-level data."""
    series = build_line_series(
        read_source(spark, source, "line data", file_format), keep_versions=True
    )
    features_df = features.build_features(
        series,
        lags,
        windows,
        version="report_id" if "report_id" in series.columns else None,
    )
    return _publish_features(features_df, output, lags, windows)


def run_station_features(
    spark: SparkSession,
    source: str,
    output: str,
    lags: Sizes = None,
    windows: Sizes = None,
    file_format: str | None = None,
) -> DataFrame:
    """Build and write the forecasting feature table for all stations from raw readings."""
    readings = read_source(spark, source, "station data", file_format)
    series = build_station_series(readings, features.history_features(lags, windows))
    features_df = features.finalize_features(
        series, features.history_feature_names(lags, windows)
    )
    return _publish_features(features_df, output, lags, windows)


def _build_features(
    series_table: SeriesTable, lags: Sizes, windows: Sizes
) -> DataFrame:
    with_history = series_table.look_back(features.history_features(lags, windows))
    return features.finalize_features(
        with_history, features.history_feature_names(lags, windows)
    )


def run_stored_features(
    spark: SparkSession,
    store: str,
    output: str,
    lags: Sizes = None,
    windows: Sizes = None,
) -> DataFrame:
    """Build and write the feature table from stored series in a single stage, without a shuffle."""
    return _publish_features(
        _build_features(SeriesTable.open(spark, store), lags, windows),
        output,
        lags,
        windows,
    )


def run_training_sets(
    spark: SparkSession,
    source: str,
    output: str,
    test_days: int = TEST_DAYS,
    file_format: str | None = None,
) -> DataFrame:
    """Aggregate station readings into line totals (``line_table``), then write training and test sets (``sets``).

    A rerun with the same ``output`` reuses the line table if its write completed.
    """
    line_table_path = f"{output}/line_table"
    if not is_write_complete(spark, line_table_path):
        run_line_rollup(spark, source, line_table_path, file_format)
    totals = read_published_csv(spark, line_table_path)
    measures = get_existing_columns(
        totals, ["ridership", "avg_temperature", "is_ramadan"]
    )
    filled_df = fill_gaps(
        totals, LINE_KEYS, measures, lookback=features.history_features()
    )
    features_df = features.finalize_features(
        filled_df.drop("is_added", "is_measured"), features.history_feature_names()
    )
    return write_splits(
        label_split(materialize(features_df, "features"), test_days), f"{output}/sets"
    )


def build_line_features(
    spark: SparkSession, data_dir: str, lags: Sizes = None, windows: Sizes = None
) -> DataFrame:
    """Build the full forecasting feature table for the line feed."""
    return run_line_features(
        spark,
        get_table_path(data_dir, "line_hours"),
        new_scratch_dir(spark, "features"),
        lags,
        windows,
    )


def build_station_features(
    spark: SparkSession, data_dir: str, lags: Sizes = None, windows: Sizes = None
) -> DataFrame:
    """Build the full forecasting feature table for all stations."""
    source = get_table_path(data_dir, "station_hours")
    return run_station_features(
        spark, source, new_scratch_dir(spark, "features"), lags, windows
    )


def stored_station_features(
    spark: SparkSession, data_dir: str, lags: Sizes = None, windows: Sizes = None
) -> DataFrame:
    """Store the station series in a bucketed, sorted table, then build features from it without a shuffle."""
    series_table = run_series_store(
        spark,
        get_table_path(data_dir, "station_hours"),
        new_scratch_dir(spark, "series-table"),
    )
    return _build_features(series_table, lags, windows)


def stations_to_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line-level training and test sets end to end from the station readings."""
    return run_training_sets(
        spark,
        get_table_path(data_dir, "station_hours"),
        new_scratch_dir(spark, "training-sets"),
    )


def prayer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the five daily prayers fall in each station hour."""
    return features.add_prayer_flags(inputs.station_timestamps(spark, data_dir)).drop(
        "hour", "month"
    )


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the line hours that fall on a fixed-date holiday or during an Eid."""
    return features.add_holiday_flags(
        inputs.reports(spark, data_dir).select(*LINE_HOUR_KEYS)
    )


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sine/cosine encodings of hour, day of week and month, plus a weekend flag, to each station hour."""
    with_date_parts = features.add_date_parts(
        inputs.station_timestamps(spark, data_dir), ["hour", "day_of_week", "month"]
    )
    return features.add_weekend_flag(features.add_cyclical_features(with_date_parts))


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature features from the gap-filled station measurements."""
    return features.add_temperature_features(
        inputs.station_grid(spark, data_dir, interpolate=["temperature"])
    )


def normal_temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature features for the line feed from monthly climate normals."""
    counts = inputs.reports(spark, data_dir).select(*LINE_HOUR_KEYS, "ridership")
    return features.add_temperature_features(
        features.add_date_parts(counts, ["month"])
    ).drop("month")


def lag_features(
    spark: SparkSession, data_dir: str, column: str = "ridership", lags: Sizes = None
) -> DataFrame:
    """Add lags of ``column`` to the gap-filled station series (default: one hour, one day and one week)."""
    return inputs.station_grid(
        spark,
        data_dir,
        [column],
        lookback=lagged(column, lags or features.DEFAULT_LAGS),
    )


def rolling_features(
    spark: SparkSession, data_dir: str, column: str = "ridership", windows: Sizes = None
) -> DataFrame:
    """Add the rolling mean and stddev of ``column`` to the gap-filled station series (default: day and week)."""
    return inputs.station_grid(
        spark,
        data_dir,
        [column],
        lookback=rolling(column, windows or features.DEFAULT_WINDOWS),
    )


def whole_table_lag_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics over the globally ordered station table, across series boundaries."""
    return apply_lookback_globally(
        inputs.station_grid(spark, data_dir), STATION_KEYS, features.history_features()
    ).select(
        *STATION_KEYS, "ts", "position", "ridership", *features.history_feature_names()
    )


def whole_table_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line feature table with lags that cross line boundaries, so later lines keep their first week."""
    return features.build_features(
        load_line_data(spark, get_table_path(data_dir, "line_hours")),
        across_series=True,
    )


def past_only_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics for the line feed, excluding the current hour to avoid target leakage."""
    counts = clean_report_versions(read_table(spark, data_dir, "line_hours")).select(
        *LINE_HOUR_KEYS, "ridership", "report_id"
    )
    return features.add_rolling_features(
        counts, include_current=False, version="report_id"
    )


def _split_counts_and_fit_scaler(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MinMaxScaler]:
    split_df = label_split(inputs.line_counts(spark, data_dir))
    return split_df, MinMaxScaler.fit(split_df.filter(col("split") == "train"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale line ridership using the training range, and include the inverse-transformed values."""
    split_df, scaler = _split_counts_and_fit_scaler(spark, data_dir)
    scaled_df = split_df.select(
        *LINE_HOUR_KEYS,
        "split",
        "ridership",
        scaler.scale(col("ridership")).alias("scaled"),
    )
    return scaled_df.withColumn("restored", scaler.restore(col("scaled")))


def sequence_windows(
    spark: SparkSession, data_dir: str, length: int = HOURS_PER_WEEK
) -> DataFrame:
    """Build scaled input windows per line and split, with the next value as the target."""
    split_df, scaler = _split_counts_and_fit_scaler(spark, data_dir)
    return build_input_windows(split_df, ["line", "split"], scaler, length).select(
        *LINE_HOUR_KEYS, "split", "history", "target"
    )


def forecast_horizon(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Generate hourly rows for each line's next ``days`` days, with the calendar features known in advance."""
    return features.build_future_hours(
        read_table(spark, data_dir, "line_hours"), LINE_KEYS, days
    )
