"""Load station counts, line totals and network plans and normalize them for analysis."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from railtide.functions.calendar import HOLIDAYS, Holidays
from railtide.functions.clock import DATE_PARTS
from railtide.operators.features import add_date_parts
from railtide.operators.gaps import fill_gaps
from railtide.operators.lookback import Lookback
from railtide.operators.skew import SeriesSizes
from railtide.operators.versions import (
    get_latest_reports,
    nullify_non_finite,
    clean_report_versions,
)
from railtide.schemas import (
    LINE_PLANS_SCHEMA,
    REPORTED_FLAGS,
    STATION_KEYS,
    get_existing_columns,
    require_columns,
)
from railtide.sources.csv_files import read_csv
from railtide.sources.filesystem import read_text, require_path, has_magic_bytes
from railtide.sources.tables import read_parquet

REQUIRED_COLUMNS = ("ts", "line", "ridership")

_PARQUET_MAGIC = b"PAR1"

# Ingestion metadata and columns derived by a previous load; these are excluded from gap filling.
_NON_MEASURE_COLUMNS = (
    "reading_id",
    "received_at",
    "is_added",
    "is_measured",
    *DATE_PARTS,
)


def read_source(
    spark: SparkSession,
    path: str,
    description: str,
    file_format: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Read hourly counts and validate the required columns. File and date formats are auto-detected by default."""
    if file_format is None:
        is_parquet = has_magic_bytes(
            spark, require_path(spark, path, description), _PARQUET_MAGIC
        )
        file_format = (
            "parquet" if is_parquet or path.rstrip("/").endswith(".parquet") else "csv"
        )
    if file_format not in ("csv", "parquet"):
        raise ValueError(f"unknown file format {file_format!r}; use 'csv' or 'parquet'")
    df = (
        read_parquet(spark, path, description)
        if file_format == "parquet"
        else read_csv(spark, path, date_format)
    )
    return require_columns(
        df.withColumnRenamed("timestamp", "ts"),
        REQUIRED_COLUMNS,
        f"{description} at {path}",
    )


def build_station_series(
    readings: DataFrame,
    lookback: Lookback | None = None,
    mark_added: bool = False,
    sizes: SeriesSizes | None = None,
) -> DataFrame:
    """Convert raw readings to gap-filled hourly series with date parts.

    Series are keyed by line and station, or by line alone if there is no ``station_id``. Numeric columns, including
    flags, are interpolated; others are forward-filled. If ``reading_id`` is present, the row with the highest ID is
    kept for each hour; otherwise hours must be unique within a series. ``lookback`` and ``sizes`` are passed to
    ``fill_gaps``, and ``mark_added`` keeps its ``is_added`` column.
    """
    require_columns(readings, REQUIRED_COLUMNS, "the station data")
    keys = get_existing_columns(readings, STATION_KEYS)
    value_fields = [
        field
        for field in readings.schema
        if field.name not in (*keys, "ts", *_NON_MEASURE_COLUMNS)
    ]
    filled_df = fill_gaps(
        nullify_non_finite(readings),
        keys,
        interpolate=[
            field.name
            for field in value_fields
            if isinstance(field.dataType, NumericType)
        ],
        carry=[
            field.name
            for field in value_fields
            if not isinstance(field.dataType, NumericType)
        ],
        version="reading_id" if "reading_id" in readings.columns else None,
        lookback=lookback,
        sizes=sizes,
    )
    series = add_date_parts(filled_df.drop("is_measured"))
    return series if mark_added else series.drop("is_added")


def build_line_series(reports: DataFrame, keep_versions: bool = False) -> DataFrame:
    """Add date parts to line totals, without filling gaps.

    If ``report_id`` is present, the row with the highest ID is kept for each line and hour. ``keep_versions`` defers
    this deduplication to a downstream step that sorts the series anyway.
    """
    require_columns(reports, REQUIRED_COLUMNS, "the line data")
    if "report_id" in reports.columns:
        cleaned_df = (
            clean_report_versions(reports)
            if keep_versions
            else get_latest_reports(reports)
        )
    else:
        cleaned_df = nullify_non_finite(reports)
    flags = {
        name: col(name).cast("int")
        for name in get_existing_columns(cleaned_df, REPORTED_FLAGS)
    }
    return add_date_parts(
        cleaned_df.withColumns(flags), ["hour", "day_of_week", "month"]
    )


def load_ridership_data(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Load station readings and apply ``build_station_series``."""
    return build_station_series(
        read_source(spark, path, "station data", file_format, date_format)
    )


def load_line_data(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Load line totals and apply ``build_line_series``."""
    return build_line_series(
        read_source(spark, path, "line data", file_format, date_format)
    )


def load_line_plans(spark: SparkSession, path: str) -> DataFrame:
    """Load the network plan from Parquet, or from an array in a .json file (convenient for hand-written plans)."""
    if not path.endswith(".json"):
        return read_parquet(spark, path, "line plans")
    return spark.read.json(
        require_path(spark, path, "line plans"),
        LINE_PLANS_SCHEMA,
        multiLine=True,
        mode="FAILFAST",
    )


def load_holidays(spark: SparkSession, path: str | None) -> Holidays:
    """Load a JSON file mapping each holiday to a month-day or date ranges; return ``HOLIDAYS`` if no path is given."""
    return (
        json.loads(read_text(spark, require_path(spark, path, "holiday calendar")))
        if path
        else HOLIDAYS
    )
