"""Jobs and queries for holiday calendars and the ridership impact of calendar periods."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from railtide.operators import periods
from railtide.operators.demand import build_planning_calendar
from railtide.operators.holidays import (
    as_calendar,
    holidays_between,
    holiday_periods_covering,
)
from railtide.operators.versions import get_latest_readings
from railtide.plans import inputs
from railtide.sources.filesystem import write_text
from railtide.sources.loaders import read_source
from railtide.sources.tables import read_parquet, read_table, write_table

YEARS_AHEAD = 30
NETWORK_PERIODS = ("is_ramadan", "is_hajj", "is_holiday")


def run_calendar_export(
    spark: SparkSession, first_year: int, last_year: int, output: str
) -> None:
    """Export the holidays for a range of years to the JSON calendar file used by other jobs."""
    write_text(
        spark,
        output,
        json.dumps(as_calendar(holidays_between(spark, first_year, last_year))),
    )


def run_period_impact(
    spark: SparkSession,
    source: str,
    period_table: str,
    output: str,
    days_before: int = periods.BASELINE_DAYS,
    file_format: str | None = None,
) -> DataFrame:
    """Compare ridership during each period in a Parquet table with a baseline of the preceding days.

    The table has the columns ``period``, ``start_ts``, ``end_ts`` and ``line`` (null for network-wide periods).
    """
    readings = read_source(spark, source, "station data", file_format)
    latest_readings = (
        get_latest_readings(readings) if "reading_id" in readings.columns else readings
    )
    periods_df = read_parquet(spark, period_table, "table of periods")
    return write_table(
        periods.compute_period_impact(latest_readings, periods_df, days_before), output
    )


def holiday_calendar(
    spark: SparkSession, data_dir: str, years_ahead: int = YEARS_AHEAD
) -> DataFrame:
    """Return all public holidays from the line feed's first year through ``years_ahead`` years after its last."""
    return holiday_periods_covering(
        read_table(spark, data_dir, "line_hours"), years_ahead
    )


def period_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's mean ridership during its plans, Ramadan, Hajj and holidays with the preceding baseline."""
    plans = read_table(spark, data_dir, "line_plans")
    periods_df = periods.plans_to_periods(plans).unionByName(
        periods.flags_to_periods(build_planning_calendar(plans), NETWORK_PERIODS)
    )
    return periods.compute_period_impact(inputs.readings(spark, data_dir), periods_df)
