"""Trends, statistics, patterns and dashboards of measured ridership."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from railtide.functions.clock import month_start
from railtide.operators import patterns, quality
from railtide.operators.dashboards import (
    compute_overview_metrics,
    overview_summary,
    seasonal_figures,
)
from railtide.operators.holdout import TEST_DAYS
from railtide.operators.statistics import (
    QUARTILES,
    approximate_quantiles,
    describe,
    round_float_columns,
)
from railtide.plans import inputs
from railtide.schemas import STATION_HOUR_KEYS, get_existing_columns
from railtide.scratch import materialize, new_scratch_dir
from railtide.sources.loaders import (
    build_line_series,
    read_source,
    build_station_series,
)
from railtide.sources.tables import get_table_path, write_table

TRUNK_LINE = "L00000 (Trunk)"
DASHBOARD_TEST_DAYS = range(7, 91)


def write_statistics(stats_df: DataFrame, output: str) -> DataFrame:
    """Write statistics to ``exact`` and, at one decimal place, to ``rounded``. Return the exact values."""
    exact_df = write_table(stats_df, f"{output}/exact")
    write_table(round_float_columns(exact_df), f"{output}/rounded")
    return exact_df


def _summarize_source(
    spark: SparkSession,
    source: str,
    file_format: str | None,
    line: str,
    measures: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialize a summary of the latest records in a source. Station-level data is gap-filled first."""
    try:
        source_df = patterns.filter_line(
            read_source(spark, source, "dashboard data", file_format), line
        )
        selected_df = source_df.select(
            *get_existing_columns(
                source_df, ["reading_id", "report_id", *STATION_HOUR_KEYS, *measures]
            )
        )
        series_df = (
            build_station_series(selected_df)
            if "station_id" in source_df.columns
            else build_line_series(selected_df)
        )
        return materialize(summarize(series_df), "dashboard")
    except (PySparkException, Py4JJavaError) as exc:
        raise RuntimeError(f"could not load the dashboard data at {source}") from exc


def run_line_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    line: str = patterns.ALL_LINES,
    test_days: int = TEST_DAYS,
    file_format: str | None = None,
) -> DataFrame:
    """Write trends, patterns, statistics and split sizes for one or all lines, partitioned by ``report``.

    The source may be station-level or line-level. Only station-level data is gap-filled.
    """
    if test_days not in DASHBOARD_TEST_DAYS:
        raise ValueError(
            f"test_days must be from {DASHBOARD_TEST_DAYS[0]} to {DASHBOARD_TEST_DAYS[-1]}"
        )
    summary_df = _summarize_source(
        spark, source, file_format, line, ["ridership"], overview_summary
    )
    return write_table(
        compute_overview_metrics(summary_df, test_days), output, partition_by=["report"]
    )


def run_seasonal_dashboard(
    spark: SparkSession, source: str, output: str, file_format: str | None = None
) -> DataFrame:
    """Write seasonal, prayer, Ramadan and temperature patterns per line and overall, partitioned by ``report``.

    The source may be station-level or line-level. Only station-level data is gap-filled.
    """
    measures = ["ridership", "is_ramadan", "temperature"]
    metrics_df = _summarize_source(
        spark, source, file_format, patterns.ALL_LINES, measures, seasonal_figures
    )
    return write_table(metrics_df, output, partition_by=["report"])


def line_dashboard(
    spark: SparkSession, data_dir: str, line: str = TRUNK_LINE
) -> DataFrame:
    """Compute dashboard metrics for one line from the station data."""
    return run_line_dashboard(
        spark,
        get_table_path(data_dir, "station_hours"),
        new_scratch_dir(spark, "dashboard"),
        line,
    )


def network_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics across all lines from the station data."""
    return line_dashboard(spark, data_dir, patterns.ALL_LINES)


def line_feed_dashboard(
    spark: SparkSession, data_dir: str, line: str = patterns.ALL_LINES
) -> DataFrame:
    """Compute dashboard metrics from the line feed."""
    return run_line_dashboard(
        spark,
        get_table_path(data_dir, "line_hours"),
        new_scratch_dir(spark, "dashboard"),
        line,
    )


def seasonal_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seasonal patterns from the line feed, per line and overall."""
    return run_seasonal_dashboard(
        spark,
        get_table_path(data_dir, "line_hours"),
        new_scratch_dir(spark, "dashboard"),
    ).drop("n")


def station_seasonal_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal, prayer, Ramadan and temperature reports from the station data, per line and overall."""
    return run_seasonal_dashboard(
        spark,
        get_table_path(data_dir, "station_hours"),
        new_scratch_dir(spark, "dashboard"),
    )


def daily_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total ridership per line: the main trend report."""
    return patterns.daily_totals(inputs.station_grid(spark, data_dir), ["line"])


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide daily total ridership, filling missing days with zero."""
    return patterns.network_daily_totals(inputs.station_grid(spark, data_dir))


def describe_ridership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute network-wide statistics of gap-filled hourly station ridership, with exact quartiles."""
    stats_df = describe(inputs.station_grid(spark, data_dir))
    return write_statistics(stats_df, output or new_scratch_dir(spark, "statistics"))


def describe_by_line(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute statistics of measured hourly station ridership per line, with exact quartiles."""
    stats_df = describe(inputs.readings(spark, data_dir), ["line"])
    return write_statistics(stats_df, output or new_scratch_dir(spark, "statistics"))


def approx_describe_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of measured ridership per line and month, with approximate quartiles."""
    ridership = col("ridership").cast("double")
    return (
        inputs.readings(spark, data_dir)
        .filter(ridership.isNotNull())
        .groupBy("line", month_start(col("ts")).alias("month_start"))
        .agg(
            count("*").alias("n"),
            avg(ridership).alias("mean"),
            F.min(ridership).alias("min"),
            *approximate_quantiles(ridership, QUARTILES),
            F.max(ridership).alias("max"),
        )
    )


def top_stations_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busiest stations on each line."""
    return patterns.top_stations(inputs.station_grid(spark, data_dir), within=["line"])


def top_station_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average ridership by hour of day for the network's 20 busiest stations."""
    return patterns.station_heatmap(inputs.station_grid(spark, data_dir))


def line_station_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heatmaps of the 20 busiest stations, per line and overall."""
    return patterns.line_station_heatmaps(inputs.station_grid(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average station ridership by hour of day."""
    return patterns.hourly_pattern(inputs.station_grid(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average station ridership by day of week."""
    return patterns.weekday_pattern(inputs.station_grid(spark, data_dir))


def monthly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average station ridership by month of year."""
    return patterns.monthly_pattern(inputs.station_grid(spark, data_dir))


def prayer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average ridership in prayer and non-prayer hours."""
    return patterns.prayer_effect(inputs.station_grid(spark, data_dir))


def ramadan_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly ridership profiles during and outside Ramadan."""
    return patterns.ramadan_effect(
        inputs.station_grid(spark, data_dir, interpolate=["is_ramadan"])
    )


def temperature_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average ridership by temperature bin."""
    return patterns.temperature_effect(
        inputs.station_grid(spark, data_dir, interpolate=["temperature"])
    )


def station_type_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly demand profile of each station type, on workdays and weekends."""
    return patterns.station_type_patterns(
        inputs.station_grid(spark, data_dir, carry=["station_type"])
    )


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of weekends, Ramadan, Hajj, holidays and school terms on measured ridership per line."""
    return patterns.calendar_effects(inputs.readings(spark, data_dir))


def calendar_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per line between the calendars and the reported weekend, holiday and Ramadan flags."""
    return quality.audit_calendar_flags(inputs.readings(spark, data_dir))
