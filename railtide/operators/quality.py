"""Data quality reports for the station feed: gaps, load coverage and incorrect calendar flags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    xxhash64,
)

from railtide.functions.calendar import is_observed_holiday, planning_calendar
from railtide.functions.clock import (
    from_epoch_hours,
    to_epoch_hours,
    month_start,
    offset_within_hour,
)
from railtide.functions.numbers import to_indicator
from railtide.operators.versions import keys_not_null
from railtide.schemas import STATION_HOUR_KEYS, STATION_KEYS
from railtide.scratch import materialize

# The theta sketch keeps the 2 ** 14 smallest hashes: standard error is below 1%, and row order has no effect.
_SKETCH_BITS = 14

_MASK_HOURS = 48


def _summarize_hour_bitmaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the distinct hour count, range and longest gap per series, sub-hour ``offset`` and two-day bucket.

    Hours are aggregated into a bitmap, which deduplicates them and keeps the shuffle small.
    """
    hour = to_epoch_hours(col("ts"))
    bitmaps = (
        df.filter(keys_not_null([*keys, "ts"]))
        .select(
            *keys, offset_within_hour(col("ts")).alias("offset"), hour.alias("hour")
        )
        .groupBy(*keys, "offset", expr(f"hour - hour % {_MASK_HOURS}").alias("start"))
        .agg(expr(f"bit_or(shiftleft(1L, int(hour % {_MASK_HOURS})))").alias("mask"))
    )
    return bitmaps.selectExpr(
        *keys,
        "offset",
        "bit_count(mask) AS n",
        "start + bit_count((mask & -mask) - 1) AS first",
        "start + length(bin(mask)) - 1 AS last",
        "length(array_max(split(trim(TRAILING '0' FROM bin(mask)), '1'))) AS gap",
    )


def measure_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the observed and missing grid hours per series, without building the grid."""
    offset, last_hour = col("offset"), col("last")
    next_observed_hour = lead("first").over(
        Window.partitionBy(*keys, offset).orderBy("first")
    )
    offset_stats = (
        _summarize_hour_bitmaps(df, keys)
        .withColumn("gap", greatest("gap", next_observed_hour - last_hour - 1))
        .groupBy(*keys, offset)
        .agg(
            F.sum("n").alias("n"),
            F.min("first").alias("first"),
            F.max(last_hour).alias("last"),
            F.max("gap").alias("gap"),
        )
        .withColumn("first_ts", from_epoch_hours(col("first"), offset))
    )
    series_stats = offset_stats.groupBy(*keys).agg(
        F.min(struct("first_ts", offset, "n", "first", last_hour, "gap")).alias("grid"),
        F.max(from_epoch_hours(last_hour, offset)).alias("latest"),
        F.sum("n").alias("n_readings"),
    )
    grid_end = to_epoch_hours(col("latest") - offset)
    n_grid = grid_end - col("first") + 1
    return series_stats.select("*", "grid.*").select(
        *keys,
        "first_ts",
        from_epoch_hours(grid_end, offset).alias("last_ts"),
        n_grid.alias("n_grid"),
        "n_readings",
        (col("n_readings") - col("n")).alias("n_off_step"),
        (n_grid - col("n")).alias("n_added"),
        greatest("gap", grid_end - last_hour).alias("longest_gap"),
    )


def _combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def summarize_load(
    readings: DataFrame, keys: Sequence[str] = STATION_KEYS
) -> DataFrame:
    """Return a one-row summary of the rows read, kept and filled when loading a raw feed, without building the grid."""
    gap_stats = materialize(measure_gaps(readings, keys), "series")
    totals = gap_stats.agg(
        coalesce(F.sum("n_readings"), lit(0)).alias("kept_rows"),
        coalesce(F.sum("n_grid"), lit(0)).alias("loaded_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    metrics = _combine_single_rows(
        readings.agg(count("*").alias("raw_rows")), totals, grid_coverage(gap_stats)
    )
    net_filled = (col("loaded_rows") - col("kept_rows")).alias("net_filled")
    return metrics.select(
        "raw_rows",
        "kept_rows",
        "loaded_rows",
        net_filled,
        "first_ts",
        "last_ts",
        "n_lines",
        "n_days",
    )


def observe_load(filled_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an Observation to a gap-filled DataFrame with ``is_added``, to collect load metrics as it is written."""
    observation = Observation()
    metrics = {
        "loaded_rows": count("*"),
        "first_ts": F.min("ts").cast("string"),
        "last_ts": F.max("ts").cast("string"),
        "hours_filled": count_if("is_added"),
    }
    return (
        filled_df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def grid_coverage(spans: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of the lines and days covered by the ``series_spans`` grids."""
    date_ranges = spans.groupBy(to_date("first_ts").alias("first")).agg(
        to_date(F.max("last_ts")).alias("last")
    )
    days = date_ranges.select(explode(sequence("first", "last")).alias("day"))
    n_lines = count_distinct("line").alias("n_lines")
    n_days = count_distinct("day").alias("n_days")
    return _combine_single_rows(spans.agg(n_lines), days.agg(n_days))


def _approx_count_distinct(*columns: str) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS))


def monthly_coverage(readings: DataFrame) -> DataFrame:
    """Compute the raw feed's monthly row count, time range and approximate distinct counts, shuffling only sketches."""
    return (
        readings.filter(keys_not_null(STATION_HOUR_KEYS))
        .groupBy(month_start(col("ts")).alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            _approx_count_distinct("line").alias("n_lines"),
            _approx_count_distinct("station_id").alias("n_stations"),
            _approx_count_distinct(*STATION_HOUR_KEYS).alias("n_station_hours"),
        )
    )


def audit_calendar_flags(readings: DataFrame) -> DataFrame:
    """Count null and incorrect reported flags per line and calendar rule."""
    planning_flags = planning_calendar(col("ts"))
    rules = {
        "weekend": ("is_weekend", planning_flags["is_weekend"]),
        "ramadan": ("is_ramadan", planning_flags["is_ramadan"]),
        "demand_holiday": ("is_holiday", planning_flags["is_holiday"]),
        "feature_holiday": ("is_holiday", is_observed_holiday(col("ts"))),
    }
    rule_metrics = [
        struct(
            lit(rule).alias("rule"),
            count("*").alias("n_rows"),
            count_if(col(flag_col).isNull()).alias("n_null"),
            count_if(col(flag_col) != to_indicator(expected)).alias("n_wrong"),
        )
        for rule, (flag_col, expected) in rules.items()
    ]
    return (
        readings.groupBy("line")
        .agg(array(*rule_metrics).alias("findings"))
        .select("line", inline("findings"))
    )
