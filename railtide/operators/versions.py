"""Deduplicate feeds that contain resent and corrected rows, keeping the latest version of each."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from railtide.functions.numbers import finite_or_null
from railtide.schemas import (
    FORECAST_HOUR_KEYS,
    LINE_HOUR_KEYS,
    LINE_MEASURES,
    STATION_HOUR_KEYS,
    STATION_MEASURES,
    get_existing_columns,
)


def keys_not_null(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null, in a form that supports predicate pushdown."""
    return reduce(operator.and_, [col(key).isNotNull() for key in keys])


def latest_versions(
    df: DataFrame, keys: Sequence[str], version: str | Column, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key with the ``value_cols`` of its highest version, even if they are null.

    Rows with the same key and version must be exact duplicates. Using an aggregation instead of a ranking window
    lets partial aggregation reduce even a hot key to one row per task before the shuffle.
    """
    valid_df = df.filter(keys_not_null(keys))
    if not value_cols:
        return valid_df.select(*keys).distinct()
    # Strings force sort-based aggregation, which is fastest with the most granular key first and values in one struct.
    grouped = valid_df.groupBy(*reversed(keys))
    if any(dtype == "string" for name, dtype in df.dtypes if name in value_cols):
        return grouped.agg(
            max_by(struct(*value_cols), version).alias("_latest")
        ).select(*keys, "_latest.*")
    return grouped.agg(
        *[max_by(name, version).alias(name) for name in value_cols]
    ).select(*keys, *value_cols)


def deduplicate_by_version(
    df: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Apply ``latest_versions`` to all columns, dropping ``version`` and preserving column order."""
    output_cols = [name for name in df.columns if name != version]
    return latest_versions(
        df, keys, version, [name for name in output_cols if name not in keys]
    ).select(*output_cols)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values, such as those from faulty sensors, with null."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def get_latest_readings(
    readings: DataFrame, value_cols: Sequence[str] = STATION_MEASURES
) -> DataFrame:
    """Return the latest reading for each station hour, with whichever ``value_cols`` exist in the feed."""
    return nullify_non_finite(
        latest_versions(
            readings,
            STATION_HOUR_KEYS,
            "reading_id",
            get_existing_columns(readings, value_cols),
        )
    )


def clean_report_versions(reports: DataFrame) -> DataFrame:
    """Return all line reports with their ``report_id``, nulling non-finite measures and casting ridership to double."""
    cleaned_df = nullify_non_finite(
        reports.select(
            *LINE_HOUR_KEYS, *get_existing_columns(reports, LINE_MEASURES), "report_id"
        )
    )
    return cleaned_df.withColumn("ridership", col("ridership").cast("double"))


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each line hour, after applying ``clean_report_versions``."""
    return deduplicate_by_version(
        clean_report_versions(reports), LINE_HOUR_KEYS, "report_id"
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each model and station hour."""
    return latest_versions(forecasts, FORECAST_HOUR_KEYS, "forecast_id", ["predicted"])
