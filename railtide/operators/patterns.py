"""Ridership reports: trends, daily, weekly and yearly patterns, calendar and weather effects, busiest stations.

All reports take hourly rows with ``ts`` and ``ridership``, at station or line level. Each uses map-side
partial aggregation, so only a few rows per group are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    lit,
    month,
    sequence,
    try_divide,
    weekday,
    when,
)

from railtide.functions import calendar, climate
from railtide.functions.clock import DAY_NAMES, HOURS_PER_DAY
from railtide.functions.numbers import to_indicator, lookup_label, total
from railtide.operators.ordering import top_n_per_group, with_table_offset
from railtide.scratch import materialize
from railtide.session import create_literal_df

ALL_LINES = "All Lines"
TOP_STATIONS = 20
PRAYER_LABELS = ("Non-Prayer", "Prayer Hour")
CALENDAR_EFFECTS = ("is_weekend", "is_ramadan", "is_hajj", "is_holiday", "is_school")


def filter_line(df: DataFrame, line: str | None) -> DataFrame:
    """Filter to one line; None or 'All Lines' returns every row."""
    return df if line in (None, ALL_LINES) else df.filter(col("line") == line)


def aggregate_with_line_rollup(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by ``keys`` per line and across all lines, flagging the rollup rows with ``all_lines``."""
    grouped = df.groupingSets([["line", *keys], list(keys)], "line", *keys)
    aggregated_df = grouped.agg((grouping("line") == 1).alias("all_lines"), *aggregates)
    line_label = when(col("all_lines"), ALL_LINES).otherwise(col("line"))
    return aggregated_df.withColumn("line", line_label).select(
        "all_lines", *aggregated_df.drop("all_lines").columns
    )


def get_line_names(df: DataFrame) -> DataFrame:
    """Return the distinct line names with their 1-based ``position`` in code point order."""
    lines_df = with_table_offset(
        df.select("line").na.drop().distinct(), ["line"], lit(1)
    )
    return lines_df.select("line", (col("preceding") + 1).cast("int").alias("position"))


def mean_ridership_by(df: DataFrame, **group_exprs: Column) -> DataFrame:
    """Compute ``n`` and ``mean_ridership`` grouped by the named expressions, dropping rows with a null group key."""
    valid_df = df.select(
        *[value.alias(name) for name, value in group_exprs.items()], "ridership"
    ).na.drop(subset=[*group_exprs])
    return valid_df.groupBy(*group_exprs).agg(
        count("ridership").alias("n"), avg("ridership").alias("mean_ridership")
    )


def daily_totals(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ridership per group for each ``day`` present in the data."""
    return df.groupBy(*keys, col("ts").cast("date").alias("day")).agg(
        total("ridership").alias("ridership")
    )


def network_daily_totals(df: DataFrame) -> DataFrame:
    """Sum ridership for every date from the first to the last, filling missing dates with 0."""
    daily_df = materialize(daily_totals(df), "daily")
    date_spine_df = daily_df.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(explode("days").alias("day"))
    return date_spine_df.join(daily_df, "day", "left").na.fill({"ridership": 0.0})


def hourly_pattern(df: DataFrame) -> DataFrame:
    """Compute mean ridership by hour of day."""
    return mean_ridership_by(df, hour=F.hour("ts"))


def weekday_pattern(df: DataFrame) -> DataFrame:
    """Compute mean ridership by day of week, including the day name."""
    means_df = mean_ridership_by(df, day_of_week=weekday("ts"))
    day_name = lookup_label(DAY_NAMES, col("day_of_week")).alias("day_name")
    return means_df.select("day_of_week", day_name, "n", "mean_ridership")


def monthly_pattern(df: DataFrame) -> DataFrame:
    """Compute mean ridership by month across all years."""
    return mean_ridership_by(df, month=month("ts"))


def prayer_effect(df: DataFrame) -> DataFrame:
    """Compute mean ridership for prayer and non-prayer hours."""
    means_df = mean_ridership_by(
        df, any_prayer=to_indicator(calendar.is_prayer_hour(F.hour("ts"), month("ts")))
    )
    label = lookup_label(PRAYER_LABELS, col("any_prayer")).alias("label")
    return means_df.select("any_prayer", label, "n", "mean_ridership")


def ramadan_period(is_ramadan: Column) -> Column:
    """Map a reported Ramadan flag to its label. Any value other than 0 or 1, including a fraction, maps to null."""
    return when(is_ramadan == 1, "Ramadan").when(is_ramadan == 0, "Normal")


def ramadan_effect(df: DataFrame) -> DataFrame:
    """Compute mean ridership by hour during and outside Ramadan, using the reported ``is_ramadan`` flag."""
    return mean_ridership_by(
        df, period=ramadan_period(col("is_ramadan")), hour=F.hour("ts")
    )


def temperature_effect(df: DataFrame) -> DataFrame:
    """Compute mean ridership per temperature bin, including empty bins."""
    binned_df = df.select(
        climate.temperature_bin(col("temperature")).alias("temp_bin"), "ridership"
    )
    bin_rows = [{"temp_bin": label} for label in climate.TEMPERATURE_BINS]
    all_bins_df = create_literal_df(
        df.sparkSession, bin_rows, "temp_bin string, ridership double"
    )
    return mean_ridership_by(
        binned_df.unionByName(all_bins_df), temp_bin=col("temp_bin")
    )


def station_type_patterns(df: DataFrame) -> DataFrame:
    """Compute mean ridership by station type and hour, separately for workdays and weekends."""
    is_weekend = to_indicator(calendar.is_weekend(weekday("ts")))
    return mean_ridership_by(
        df, station_type=col("station_type"), is_weekend=is_weekend, hour=F.hour("ts")
    )


def calendar_effects(df: DataFrame) -> DataFrame:
    """Compute mean ridership per line with each planning calendar flag on and off, and the ratio of the two."""
    calendar_flags = calendar.planning_calendar(col("ts"))
    flag_totals_df = (
        df.filter(col("ridership").isNotNull())
        .groupBy(
            "line", *[calendar_flags[name].alias(name) for name in CALENDAR_EFFECTS]
        )
        .agg(count("*").alias("n"), F.sum("ridership").alias("passengers"))
    )
    is_on, is_off = col("is_on"), ~col("is_on")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def mean_where(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, col("passengers"))), count_where(condition)
        )

    return (
        flag_totals_df.unpivot(
            ["line", "n", "passengers"], list(CALENDAR_EFFECTS), "flag", "is_on"
        )
        .groupBy("line", "flag")
        .agg(
            count_where(is_on).alias("n_on"),
            count_where(is_off).alias("n_off"),
            mean_where(is_on).alias("mean_on"),
            mean_where(is_off).alias("mean_off"),
        )
        .withColumn("ratio", try_divide("mean_on", "mean_off"))
    )


def _top_by_mean_ridership(
    means_df: DataFrame, within: Sequence[str], limit: int
) -> DataFrame:
    order_by = [desc("mean_ridership"), asc("station_id")]
    ranked_df = top_n_per_group(
        means_df.filter(col("mean_ridership").isNotNull()), within, order_by, limit
    )
    leading_cols = [*within, "station_id", "rank"]
    return ranked_df.select(
        *leading_cols, *[name for name in means_df.columns if name not in leading_cols]
    )


def top_stations(
    df: DataFrame, within: Sequence[str] = (), limit: int = TOP_STATIONS
) -> DataFrame:
    """Return the top stations by mean ridership, overall or ``within`` groups, breaking ties by lowest station ID."""
    return _top_by_mean_ridership(
        df.groupBy(*within, "station_id").agg(avg("ridership").alias("mean_ridership")),
        within,
        limit,
    )


def _aggregate_station_hours(df: DataFrame, *keys: str) -> DataFrame:
    grouped = df.groupBy(*keys, "station_id", F.hour("ts").alias("hour"))
    return grouped.agg(
        count("ridership").alias("n"), F.sum("ridership").alias("passengers")
    )


def _heatmap_means() -> list[Column]:
    hour_filters = {"mean_ridership": "true"} | {
        f"h{hour:02d}": f"hour = {hour}" for hour in range(HOURS_PER_DAY)
    }
    mean_template = (
        "try_divide(sum(passengers) FILTER (WHERE {0}), sum(n) FILTER (WHERE {0}))"
    )
    return [
        expr(mean_template.format(condition)).alias(name)
        for name, condition in hour_filters.items()
    ]


def station_heatmap(df: DataFrame, limit: int = TOP_STATIONS) -> DataFrame:
    """Compute the ``top_stations`` and their mean ridership per hour, ``h00`` to ``h23``, in one pass."""
    return _top_by_mean_ridership(
        _aggregate_station_hours(df).groupBy("station_id").agg(*_heatmap_means()),
        [],
        limit,
    )


def line_station_heatmaps(df: DataFrame, limit: int = TOP_STATIONS) -> DataFrame:
    """Compute the ``station_heatmap`` per line and across all lines in one pass."""
    means_df = aggregate_with_line_rollup(
        _aggregate_station_hours(df, "line"), ["station_id"], _heatmap_means()
    )
    return _top_by_mean_ridership(means_df, ["all_lines", "line"], limit)
