"""Key columns and schemas of the input feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

LINE_KEYS = ("line",)
STATION_KEYS = ("line", "station_id")
LINE_HOUR_KEYS = (*LINE_KEYS, "ts")
STATION_HOUR_KEYS = (*STATION_KEYS, "ts")
FORECAST_HOUR_KEYS = ("model", *STATION_HOUR_KEYS)

REPORTED_FLAGS = ("is_weekend", "is_holiday", "is_ramadan")
STATION_MEASURES = ("ridership", "temperature", *REPORTED_FLAGS)
STATION_VALUE_COLUMNS = ("station_type", *STATION_MEASURES)
LINE_MEASURES = ("ridership", "avg_temperature", *REPORTED_FLAGS)

STATION_HOUR_KEYS_DDL = "line string, station_id string, ts timestamp_ntz"
REPORTED_FLAGS_DDL = "is_weekend int, is_holiday int, is_ramadan int"

STATION_HOURS_SCHEMA = (
    "reading_id bigint, ts timestamp_ntz, line string, station_id string, station_type string, "
    f"ridership int, temperature double, {REPORTED_FLAGS_DDL}, received_at timestamp_ntz"
)
STATION_COUNTS_SCHEMA = (
    "reading_id bigint, ts timestamp_ntz, line string, station_id string, ridership int"
)
LINE_HOURS_SCHEMA = (
    "report_id bigint, ts timestamp_ntz, line string, ridership int, avg_temperature double, "
    f"{REPORTED_FLAGS_DDL}, received_at timestamp_ntz"
)
FORECAST_LOG_SCHEMA = (
    "forecast_id bigint, model string, ts timestamp_ntz, line string, station_id string, "
    "predicted double, issued_at timestamp_ntz"
)
LINE_PLANS_SCHEMA = (
    "plan_id bigint, line string, corridor string, start_date date, periods_days int, first_idx int, "
    "num_stations int, base_ridership int, station_types array<struct<station_type: string, indices: array<int>>>"
)


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "the input"
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ValueError listing the missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")
    return df


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, preserving their order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]
