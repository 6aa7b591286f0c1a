"""Expand line plans into expected passengers per station and hour.

Each small plan row fans out to many hourly rows, so rows are exploded in stages and repartitioned between stages.
Overlapping plans are deduplicated per station and day, before the hours are generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    min_by,
    month,
    posexplode,
    sequence,
    substring,
    try_divide,
    when,
)

from railtide.functions.calendar import planning_calendar
from railtide.functions.climate import normal_temperature
from railtide.functions.clock import HOURS_PER_DAY, hours_interval, offset_within_hour
from railtide.functions.demand_factors import calendar_factor, baseline_factor
from railtide.functions.numbers import to_indicator, total
from railtide.operators.versions import latest_versions
from railtide.schemas import REPORTED_FLAGS, STATION_HOUR_KEYS, STATION_KEYS
from railtide.session import repartition_for_fanout

DEFAULT_STATION_TYPE = "residential"

_STATION_DAY_KEYS = (*STATION_KEYS, "day")

# Maximum number of stations per line and day that are batched into one task for hourly expansion.
_STATION_BATCH_SIZE = 256


def _explode_range(
    df: DataFrame, count_col: str, index_col: str, partition_cols: list[str], batch: int
) -> DataFrame:
    """Repeat each row with ``index_col`` from 0 to ``count_col`` - 1, repartitioning long ranges in batches."""
    batch_starts = expr(f"explode(sequence(0, {count_col} - 1, {batch}))")
    batches_df = repartition_for_fanout(
        df.filter(col(count_col) > 0).withColumn("_start", batch_starts),
        *partition_cols,
        "_start",
    )
    indices = expr(
        f"explode(sequence(_start, _start + least({count_col} - _start, {batch}) - 1))"
    )
    return batches_df.withColumn(index_col, indices).drop("_start")


def _explode_hours() -> Column:
    return explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))


def _with_hours_of_day(days_df: DataFrame) -> DataFrame:
    ts = col("day").cast("timestamp_ntz") + hours_interval(col("hour"))
    return days_df.withColumn("hour", _explode_hours()).withColumn("ts", ts)


def station_id(line: Column, index: Column) -> Column:
    """Build a station ID from the line's first six characters, an underscore, and the index zero-padded to two digits."""
    return format_string("%s_%02d", substring(line, 1, 6), index)


def expand_plan_stations(plans_df: DataFrame) -> DataFrame:
    """Return one row per plan and station, adding ``station_idx``, ``station_id`` and ``station_type``.

    Each station gets the first listed type whose indices contain it, falling back to the default type.
    """
    declared_types_df = (
        plans_df.select("plan_id", posexplode("station_types").alias("rank", "entry"))
        .filter(col("entry.station_type").isNotNull())
        .select(
            "plan_id",
            "rank",
            "entry.station_type",
            explode("entry.indices").alias("station_idx"),
        )
    )
    station_types_df = declared_types_df.groupBy("plan_id", "station_idx").agg(
        min_by("station_type", "rank").alias("station_type")
    )
    return (
        _explode_range(
            plans_df.drop("station_types"),
            "num_stations",
            "_nth",
            ["plan_id"],
            batch=256,
        )
        .withColumn("station_idx", col("first_idx") + col("_nth"))
        .drop("_nth")
        .join(station_types_df, ["plan_id", "station_idx"], "left")
        .na.fill({"station_type": DEFAULT_STATION_TYPE})
        .withColumn("station_id", station_id(col("line"), col("station_idx")))
    )


def compute_typical_demand(stations_df: DataFrame) -> DataFrame:
    """Compute ``typical`` demand per planned station for each hour of a regular workday and weekend day."""
    hourly_df = stations_df.withColumn("hour", _explode_hours()).withColumn(
        "is_weekend", explode(lit([0, 1]))
    )
    factor = baseline_factor(col("station_type"), col("hour"), col("is_weekend") == 1)
    return hourly_df.withColumn("typical", col("base_ridership") * factor)


def add_planning_flags(df: DataFrame) -> DataFrame:
    """Set the 0/1 planning calendar flags from ``ts``."""
    return df.withColumns(
        {
            name: to_indicator(condition)
            for name, condition in planning_calendar(col("ts")).items()
        }
    )


def hourly_spine(date_range_df: DataFrame) -> DataFrame:
    """Generate an hourly ``ts`` for the days from ``first_day`` through ``last_day`` of each input row."""
    day_counts_df = date_range_df.withColumn(
        "_days", datediff("last_day", "first_day") + 1
    )
    days_df = _explode_range(day_counts_df, "_days", "_nth", [], batch=92).withColumn(
        "day", date_add("first_day", "_nth")
    )
    return _with_hours_of_day(days_df).select("ts")


def build_planning_calendar(plans_df: DataFrame) -> DataFrame:
    """Build an hourly spine from the first planned day through the last, with the planning calendar flags."""
    last_day = date_add("start_date", col("periods_days") - 1)
    non_empty_plans_df = plans_df.filter(col("periods_days") > 0)
    date_range_df = non_empty_plans_df.agg(
        F.min("start_date").alias("first_day"), F.max(last_day).alias("last_day")
    )
    return add_planning_flags(hourly_spine(date_range_df))


def _expand_station_days(plans_df: DataFrame) -> DataFrame:
    """Return one row per planned station and day, keeping the highest ``plan_id`` where plans overlap."""
    day_offsets_df = _explode_range(
        expand_plan_stations(plans_df),
        "periods_days",
        "_nth",
        ["plan_id", "station_idx"],
        batch=366,
    )
    days_df = day_offsets_df.withColumn("day", date_add("start_date", "_nth"))
    value_cols = ["plan_id", "station_idx", "station_type", "base_ridership"]
    return latest_versions(days_df, _STATION_DAY_KEYS, "plan_id", value_cols)


def _with_expected_demand(station_hours_df: DataFrame) -> DataFrame:
    flagged_df = add_planning_flags(station_hours_df)
    calendar_flags = {
        name: col(name) == 1
        for name in flagged_df.columns
        if name not in station_hours_df.columns
    }
    hour = col("hour")
    rate = (
        col("base_ridership")
        * baseline_factor(col("station_type"), hour, calendar_flags["is_weekend"])
        * calendar_factor(hour, month("day"), calendar_flags)
    )
    return flagged_df.withColumn("expected", greatest(rate, lit(1.0)))


def compute_expected_demand(plans_df: DataFrame) -> DataFrame:
    """Compute ``expected`` passengers (at least 1) and calendar flags for every planned station and hour.

    Stations are co-located by line and day, so line totals are mostly aggregated map-side before the shuffle.
    """
    days_df = _expand_station_days(plans_df).withColumn(
        "_stretch", floor(col("station_idx") / _STATION_BATCH_SIZE)
    )
    return _with_expected_demand(
        _with_hours_of_day(
            repartition_for_fanout(days_df, "line", "day", "_stretch").drop(
                "station_idx", "_stretch"
            )
        )
    )


def as_readings(expected_df: DataFrame) -> DataFrame:
    """Convert ``compute_expected_demand`` output to the station readings schema, using monthly normal temperatures."""
    return expected_df.select(
        "ts",
        *STATION_KEYS,
        "station_type",
        col("expected").alias("ridership"),
        normal_temperature(month("day")).alias("temperature"),
        *REPORTED_FLAGS,
    )


def compare_with_plan(readings_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Compare actual and expected passengers per planned line and day, over the hours that have both.

    Readings are joined on station and day, so planned hours without a reading are counted but never generated.
    """
    actuals_df = readings_df.filter(
        col("ridership").isNotNull()
        & (offset_within_hour(col("ts")) == hours_interval(0))
    ).select(
        *STATION_HOUR_KEYS,
        "ridership",
        col("ts").cast("date").alias("day"),
        F.hour("ts").alias("hour"),
    )
    station_totals_df = (
        _with_expected_demand(
            _expand_station_days(plans_df).join(
                actuals_df.hint("merge"), list(_STATION_DAY_KEYS), "left"
            )
        )
        .groupBy(*_STATION_DAY_KEYS)
        .agg(
            count("ridership").alias("n_matched"),
            F.sum("ridership").alias("actual"),
            F.sum(when(col("ridership").isNotNull(), col("expected"))).alias(
                "expected"
            ),
        )
    )
    line_totals_df = station_totals_df.groupBy("line", "day").agg(
        (count("*") * HOURS_PER_DAY).alias("n_planned"),
        F.sum("n_matched").alias("n_matched"),
        total("actual").alias("actual"),
        total("expected").alias("expected"),
    )
    return line_totals_df.withColumn("ratio", try_divide("actual", "expected"))
