"""Range join of timestamped rows to a periods table of any size, implemented as an equi-join on time bins.

A period is the half-open interval [``start_ts``, ``end_ts``) for a ``line``; a null line means it is network-wide.
Periods may overlap and last from seconds to centuries, so bins come in widths of 1, 4, 16, ... hours, and each period
is exploded into a few bins of a width that matches its duration. Each row probes one bin per width in use, which
leaves few false-positive matches to filter out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    stack,
    struct,
    try_divide,
    when,
)

from railtide.functions.clock import HOURS_PER_DAY, to_epoch_hours, hours_interval
from railtide.functions.numbers import finite_or_null
from railtide.operators.versions import keys_not_null
from railtide.schemas import LINE_HOUR_KEYS, require_columns
from railtide.scratch import materialize

PERIOD_COLUMNS = ("period", "start_ts", "end_ts", "line")
BASELINE_DAYS = 28

# Network-wide periods match every line, so they are salted to avoid skew: replicated to all buckets, one hit per row.
NETWORK_SALT_BUCKETS = 16
MAX_BROADCAST_ROWS = 200_000

_RANGE_JOIN_KEYS = ("_scope", "_copy", "_shift", "_bin")


def join_periods(
    df: DataFrame, periods: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Inner join each row to every period that matches its ``line`` and contains its ``ts``.

    Rows with a null line or timestamp never match, nor do empty periods or those with a null bound. If ``periods`` has
    no ``line`` column, all periods are network-wide. The inputs must not share any column name other than ``line``.
    If the exploded periods have at most ``max_broadcast_rows`` rows, they are broadcast and ``df`` is not shuffled.
    """
    require_columns(df, LINE_HOUR_KEYS, "the rows")
    periods = _clean_periods(periods)
    period_cols = [name for name in periods.columns if name != "line"]
    if conflicting_cols := sorted(set(period_cols) & set(df.columns)):
        raise ValueError(
            f"the rows and the periods both have the columns {', '.join(conflicting_cols)}"
        )

    start_hour = to_epoch_hours(col("start_ts"))
    end_hour = to_epoch_hours(col("end_ts"))
    # With a bin width of 2 ** shift hours, a period spans one to five bins.
    shift = (2 * floor(log2(end_hour - start_hour + 1) / 2)).cast("int")
    sized_periods = periods.withColumns(
        {"_shift": shift, "_everywhere": col("line").isNull()}
    )
    salts = sequence(
        lit(0), when(col("_everywhere"), NETWORK_SALT_BUCKETS - 1).otherwise(0)
    )
    binned_periods = (
        sized_periods.withColumn(
            "_bin", explode(sequence(_hour_bin(start_hour), _hour_bin(end_hour)))
        )
        .withColumn("_copy", explode(salts))
        .select(*period_cols, _scope(), *_RANGE_JOIN_KEYS[1:])
    )

    # Safe to collect: there are at most two groups for each of about a dozen bin widths.
    entry_count = F.sum(
        (_hour_bin(end_hour) - _hour_bin(start_hour) + 1) * size(salts)
    ).alias("entries")
    bin_stats = (
        sized_periods.groupBy("_shift", "_everywhere").agg(entry_count).collect()
    )
    binned_periods = binned_periods.hint(
        "broadcast"
        if sum(row.entries for row in bin_stats) <= max_broadcast_rows
        else "merge"
    )
    bin_specs = array(*(struct(*map(lit, row[:2])) for row in bin_stats))
    bin_specs = bin_specs.cast("array<struct<_shift: int, _everywhere: boolean>>")
    salt = when(
        col("_everywhere"), pmod(F.hash(*LINE_HOUR_KEYS), NETWORK_SALT_BUCKETS)
    ).otherwise(0)
    probe_df = df.filter(keys_not_null(LINE_HOUR_KEYS)).select("*", inline(bin_specs))
    probe_df = probe_df.select(
        "*",
        _scope(),
        salt.alias("_copy"),
        _hour_bin(to_epoch_hours(col("ts"))).alias("_bin"),
    )
    in_period = (col("ts") >= col("start_ts")) & (col("ts") < col("end_ts"))
    return (
        probe_df.join(binned_periods, list(_RANGE_JOIN_KEYS))
        .filter(in_period)
        .drop(*_RANGE_JOIN_KEYS, "_everywhere")
    )


def compute_period_impact(
    readings: DataFrame, periods: DataFrame, days_before: int = BASELINE_DAYS
) -> DataFrame:
    """Compare reading count and mean ridership per period and line with a baseline of the prior ``days_before`` days.

    ``periods`` has the ``PERIOD_COLUMNS`` and is deduplicated. Readings with null or non-finite ridership are ignored,
    and lines with no readings in a period are omitted. ``ratio`` is the period mean divided by the baseline mean, or
    null if the baseline mean is null or 0.

    Readings are pre-aggregated before the join: by day for a period's full days, and by timestamp for the partial days
    at either end. This keeps large lines and many periods from fanning out the raw readings.
    """
    require_columns(periods, PERIOD_COLUMNS[:3], "the table of periods")
    start, end = col("start_ts"), col("end_ts")
    baseline_start = start - hours_interval(days_before * HOURS_PER_DAY)
    segments = array(
        *_split_at_day_boundaries(start, end, is_before=False),
        *_split_at_day_boundaries(baseline_start, start, is_before=True),
    )
    distinct_periods = (
        _clean_periods(periods)
        .select(*PERIOD_COLUMNS)
        .distinct()
        .withColumn("of", struct(*PERIOD_COLUMNS))
    )
    segments = materialize(
        distinct_periods.select("of", "line", inline(segments)), "period-stretches"
    )

    grouped = readings.filter(finite_or_null(col("ridership")).isNotNull()).groupBy(
        *LINE_HOUR_KEYS
    )
    ts_totals = materialize(
        grouped.agg(count("*").alias("n"), F.sum("ridership").alias("total")),
        "line-times",
    )
    daily_totals = ts_totals.groupBy(
        "line", _truncate_to_day(col("ts")).alias("ts")
    ).agg(*_conditional_sums(lit(True), "n", "total"))
    joined = join_periods(daily_totals, segments.filter("whole_days")).unionByName(
        join_periods(ts_totals, segments.filter(~col("whole_days")))
    )
    is_before = col("is_before")
    totals = joined.groupBy("of", "line").agg(
        *_conditional_sums(~is_before, "n", "total"),
        *_conditional_sums(is_before, "n_before", "before"),
    )
    mean = col("total") / col("n")
    baseline_mean = col("before") / col("n_before")
    return totals.filter(col("n") > 0).select(
        *(f"of.{name}" for name in PERIOD_COLUMNS[:3]),
        "line",
        col("n").alias("n_readings"),
        mean.alias("mean_ridership"),
        coalesce("n_before", lit(0)).alias("n_before"),
        baseline_mean.alias("mean_before"),
        try_divide(mean, baseline_mean).alias("ratio"),
    )


def flags_to_periods(calendar: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Convert each run of consecutive 1s in an hourly calendar to a network-wide period named after its flag.

    ``calendar`` must have one row per hour. Each flagged hour emits +1 at its start and -1 an hour later. These cancel
    out within a run, so only the run boundaries need to be sorted.
    """
    flagged_hours = calendar.unpivot("ts", list(flags), "period", "flag").filter(
        col("flag") == 1
    )
    deltas = stack(lit(2), "ts", lit(1), col("ts") + hours_interval(1), lit(-1)).alias(
        "start_ts", "step"
    )
    boundaries = (
        flagged_hours.select("period", deltas)
        .groupBy("period", "start_ts")
        .agg(F.sum("step").alias("step"))
    )
    next_boundary = lead("start_ts").over(
        Window.partitionBy("period").orderBy("start_ts")
    )
    runs = (
        boundaries.filter(col("step") != 0)
        .withColumn("end_ts", next_boundary)
        .filter(col("step") > 0)
    )
    return runs.withColumn("line", lit(None).cast("string")).select(*PERIOD_COLUMNS)


def plans_to_periods(plans: DataFrame) -> DataFrame:
    """Convert each line plan that covers at least one day to a period named ``plan_<plan_id>``."""
    date_bounds = col("start_date"), date_add("start_date", "periods_days")
    return (
        plans.filter(col("periods_days") > 0)
        .select(
            concat(lit("plan_"), "plan_id"),
            *(bound.cast("timestamp_ntz") for bound in date_bounds),
            "line",
        )
        .toDF(*PERIOD_COLUMNS)
    )


def _clean_periods(periods: DataFrame) -> DataFrame:
    require_columns(periods, ("start_ts", "end_ts"), "the table of periods")
    ts_casts = {
        name: col(name).cast("timestamp_ntz") for name in ("start_ts", "end_ts")
    }
    line = col("line") if "line" in periods.columns else lit(None)
    return periods.withColumns({**ts_casts, "line": line.cast("string")}).filter(
        col("start_ts") < col("end_ts")
    )


def _scope() -> Column:
    """Build a null-safe join key by wrapping the line (null if network-wide) in a struct."""
    return struct(when(~col("_everywhere"), col("line")).alias("line")).alias("_scope")


def _hour_bin(hour: Column) -> Column:
    return call_function("shiftright", hour, col("_shift"))


def _truncate_to_day(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")


def _split_at_day_boundaries(
    start: Column, end: Column, is_before: bool
) -> list[Column]:
    """Split an interval into a leading partial day, full days and a trailing partial day. Any may be empty."""
    next_midnight = _truncate_to_day(
        start - expr("INTERVAL 1 MICROSECOND")
    ) + hours_interval(HOURS_PER_DAY)
    full_days_start = least(next_midnight, end)
    full_days_end = greatest(_truncate_to_day(end), full_days_start)
    field_names = ("start_ts", "end_ts", "whole_days", "is_before")
    return [
        struct(
            *(
                lit(value).alias(name)
                for name, value in zip(field_names, (*segment, is_before))
            )
        )
        for segment in (
            (start, full_days_start, False),
            (full_days_start, full_days_end, True),
            (full_days_end, end, False),
        )
    ]


def _conditional_sums(
    condition: Column, count_alias: str, total_alias: str
) -> list[Column]:
    return [
        F.sum(when(condition, col(column))).alias(alias)
        for column, alias in (("n", count_alias), ("total", total_alias))
    ]
