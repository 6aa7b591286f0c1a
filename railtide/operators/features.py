"""Forecasting features. Every ``add_*`` function takes and returns a DataFrame, so it works with ``df.transform``."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod, sequence

from railtide.functions import calendar, climate
from railtide.functions.clock import DATE_PARTS, HOURS_PER_DAY, hours_interval
from railtide.functions.numbers import ZERO_TOLERANCE, to_indicator, lookup
from railtide.operators.holidays import as_calendar
from railtide.operators.lookback import (
    Lookback,
    apply_lookback_by_series,
    apply_lookback_globally,
    lag_name,
    lagged,
    rolling,
    rolling_names,
)
from railtide.operators.skew import SeriesSizes
from railtide.operators.versions import (
    keys_not_null,
    nullify_non_finite,
    deduplicate_by_version,
)
from railtide.schemas import STATION_KEYS, get_existing_columns, require_columns
from railtide.session import repartition_for_fanout

DEFAULT_LAGS = (1, 24, 168)
DEFAULT_WINDOWS = (24, 168)

# Cyclical date parts, mapped to (feature prefix, period).
_CYCLES = {"hour": ("hour", 24), "day_of_week": ("dow", 7), "month": ("month", 12)}
_TRIG_FUNCTIONS = {"sin": math.sin, "cos": math.cos}

PRAYER_FEATURES = (*(f"prayer_{name}" for name in calendar.PRAYER_HOURS), "any_prayer")
HOLIDAY_FEATURES = (*calendar.OBSERVED_HOLIDAYS, "is_holiday")
CYCLICAL_FEATURES = tuple(
    f"{prefix}_{suffix}" for prefix, _ in _CYCLES.values() for suffix in _TRIG_FUNCTIONS
)
HEAT_FEATURES = ("temp_squared", "is_extreme_heat", "temp_ridership_interaction")


def add_date_parts(
    df: DataFrame, parts: Sequence[str] = tuple(DATE_PARTS)
) -> DataFrame:
    """Add date parts from ``ts``: hour, day_of_week (Monday = 0), month, day_of_year and ISO week_of_year."""
    return df.withColumns({name: DATE_PARTS[name]("ts") for name in parts})


def _with_missing_date_parts(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    return add_date_parts(df, [name for name in parts if name not in df.columns])


def add_prayer_flags(df: DataFrame) -> DataFrame:
    """Add a flag for each daily prayer hour, which varies by month, plus ``any_prayer``."""
    df = _with_missing_date_parts(df, ["hour", "month"])
    conditions = calendar.prayer_flags(col("hour"), col("month"))
    flags = {
        f"prayer_{name}": to_indicator(condition)
        for name, condition in conditions.items()
    }
    return df.withColumns(flags).withColumn("any_prayer", greatest(*flags))


def add_holiday_flags(
    df: DataFrame, holidays: calendar.Holidays | DataFrame = calendar.HOLIDAYS
) -> DataFrame:
    """Add an ``is_<name>`` flag per holiday and set ``is_holiday`` if any applies, overwriting the reported value."""
    conditions = calendar.holiday_flags(col("ts"), as_calendar(holidays))
    flags = {
        f"is_{name}": to_indicator(condition) for name, condition in conditions.items()
    }
    return df.withColumns(flags).withColumn(
        "is_holiday", to_indicator(sum(map(col, flags), lit(0)) > 0)
    )


def add_cyclical_features(df: DataFrame) -> DataFrame:
    """Add sine and cosine encodings for whichever of hour, day_of_week and month are present."""
    features = {}
    for part in get_existing_columns(df, _CYCLES):
        prefix, period = _CYCLES[part]
        cycle_index = pmod(col(part).cast("int"), lit(period))
        for name, trig_fn in _TRIG_FUNCTIONS.items():
            values = [trig_fn(math.tau * index / period) for index in range(period)]
            features[f"{prefix}_{name}"] = lookup(
                [0 if abs(value) < ZERO_TOLERANCE else value for value in values],
                cycle_index,
            )
    return df.withColumns(features)


def add_weekend_flag(
    df: DataFrame, weekend_days: Sequence[int] = calendar.WEEKEND_DAYS
) -> DataFrame:
    """Set ``is_weekend`` from ``day_of_week`` if that column is present, overwriting the reported value."""
    if "day_of_week" not in df.columns:
        return df
    return df.withColumn(
        "is_weekend",
        to_indicator(calendar.is_weekend(col("day_of_week"), weekend_days)),
    )


def add_temperature_features(df: DataFrame) -> DataFrame:
    """Add heat features from ``temperature``. If that column is missing, use the normal for ``month`` when available."""
    if "temperature" not in df.columns:
        if "month" not in df.columns:
            return df
        df = df.withColumn("temperature", climate.normal_temperature(col("month")))
    temperature = col("temperature")
    features = {
        "temp_squared": temperature * temperature,
        "is_extreme_heat": to_indicator(climate.is_extreme_heat(temperature)),
    }
    if "ridership" in df.columns:
        features["temp_ridership_interaction"] = temperature * col("ridership")
    return df.withColumns(features)


def _apply_lookback(
    df: DataFrame,
    lookback: Lookback,
    series: Sequence[str] | None,
    across_series: bool,
    version: str | None,
    sizes: SeriesSizes | None,
) -> DataFrame:
    keys = get_existing_columns(df, STATION_KEYS) if series is None else series
    if not across_series:
        return apply_lookback_by_series(
            df, keys, lookback, version=version, sizes=sizes
        )
    latest_df = deduplicate_by_version(df, [*keys, "ts"], version) if version else df
    return apply_lookback_globally(latest_df, keys, lookback).drop("position")


def add_lag_features(
    df: DataFrame,
    column: str = "ridership",
    lags: Sequence[int] | None = None,
    *,
    series: Sequence[str] | None = None,
    across_series: bool = False,
    version: str | None = None,
    sizes: SeriesSizes | None = None,
) -> DataFrame:
    """Add ``<column>_lag_<k>``, the value k rows earlier. None or empty ``lags`` defaults to an hour, a day and a week.

    ``series`` lists the series key columns and defaults to whichever of line and station_id are present.
    With ``across_series``, the table is treated as one sequence, so lags can read from the preceding series.
    ``version`` names the column used to deduplicate rows by series and timestamp, keeping the highest value.
    Each call measures series sizes first; chained calls can reuse one ``SeriesSizes.measure`` result as ``sizes``.
    """
    return _apply_lookback(
        df, lagged(column, lags or DEFAULT_LAGS), series, across_series, version, sizes
    )


def add_rolling_features(
    df: DataFrame,
    column: str = "ridership",
    windows: Sequence[int] | None = None,
    *,
    include_current: bool = True,
    series: Sequence[str] | None = None,
    across_series: bool = False,
    version: str | None = None,
    sizes: SeriesSizes | None = None,
) -> DataFrame:
    """Add ``<column>_roll_mean_<n>`` and ``<column>_roll_std_<n>``. None or empty ``windows`` defaults to a day and a week.

    By default the window frame includes the current row, whose value is unknown at forecast time; pass
    ``include_current=False`` to avoid target leakage. See ``add_lag_features`` for the other options.
    """
    rolling_stats = rolling(column, windows or DEFAULT_WINDOWS, include_current)
    return _apply_lookback(df, rolling_stats, series, across_series, version, sizes)


def history_features(
    lags: Sequence[int] | None = None,
    rolling_windows: Sequence[int] | None = None,
    include_current: bool = True,
) -> Lookback:
    """Return the ``Lookback`` that defines the feature table's ridership lags and rolling statistics."""
    rolling_stats = rolling(
        "ridership", rolling_windows or DEFAULT_WINDOWS, include_current
    )
    return lagged("ridership", lags or DEFAULT_LAGS) + rolling_stats


def history_feature_names(
    lags: Sequence[int] | None = None, rolling_windows: Sequence[int] | None = None
) -> list[str]:
    """Return the names of the columns that ``history_features`` adds."""
    names = [lag_name("ridership", offset) for offset in lags or DEFAULT_LAGS]
    names += [
        name
        for size in rolling_windows or DEFAULT_WINDOWS
        for name in rolling_names("ridership", size)
    ]
    return list(dict.fromkeys(names))


def get_feature_names(
    lags: Sequence[int] | None = None, rolling_windows: Sequence[int] | None = None
) -> list[str]:
    """Return the engineered feature names from ``build_features`` (28 with the default lags and windows)."""
    history_cols = history_feature_names(lags, rolling_windows)
    return [
        *PRAYER_FEATURES,
        *HOLIDAY_FEATURES,
        *CYCLICAL_FEATURES,
        *history_cols,
        *HEAT_FEATURES,
        "is_weekend",
    ]


def finalize_features(
    df: DataFrame,
    history_cols: Sequence[str],
    holidays: calendar.Holidays | DataFrame = calendar.HOLIDAYS,
) -> DataFrame:
    """Drop rows with any null and add the remaining features to a DataFrame that already has ``history_cols``.

    The remaining features are never null for a complete row, so filtering first avoids unnecessary computation.
    """
    features_df = df.drop("is_weekend", "is_holiday")
    features_df = _with_missing_date_parts(
        features_df.filter(keys_not_null(features_df.columns)), _CYCLES
    )
    holidays = as_calendar(holidays)
    features_df = add_holiday_flags(features_df, holidays)
    for transform in (
        add_prayer_flags,
        add_cyclical_features,
        add_weekend_flag,
        add_temperature_features,
    ):
        features_df = transform(features_df)
    feature_cols = [
        *PRAYER_FEATURES,
        *(f"is_{name}" for name in holidays),
        "is_holiday",
        *CYCLICAL_FEATURES,
        *history_cols,
    ]
    feature_cols += ["is_weekend", "temperature", *HEAT_FEATURES]
    return features_df.select(
        *[name for name in features_df.columns if name not in feature_cols],
        *feature_cols,
    )


def build_features(
    df: DataFrame,
    lags: Sequence[int] | None = None,
    rolling_windows: Sequence[int] | None = None,
    *,
    include_current: bool = True,
    series: Sequence[str] | None = None,
    across_series: bool = False,
    version: str | None = None,
    sizes: SeriesSizes | None = None,
    holidays: calendar.Holidays | DataFrame = calendar.HOLIDAYS,
) -> DataFrame:
    """Build the complete forecasting feature table, dropping rows with a null in any column.

    See ``add_rolling_features`` and ``add_holiday_flags`` for the options.
    """
    require_columns(df, ["ts", "ridership"])
    lookback = history_features(lags, rolling_windows, include_current)
    history_df = _apply_lookback(
        nullify_non_finite(df), lookback, series, across_series, version, sizes
    )
    return finalize_features(
        history_df, history_feature_names(lags, rolling_windows), holidays
    )


def build_future_hours(df: DataFrame, keys: Sequence[str], days: int = 30) -> DataFrame:
    """Generate hourly rows after each series' last timestamp, numbered by ``step``, with the features known in advance."""
    series_ends_df = (
        df.filter(keys_not_null([*keys, "ts"]))
        .groupBy(*keys)
        .agg(F.max("ts").alias("_end"))
    )
    steps_df = repartition_for_fanout(series_ends_df, *keys).withColumn(
        "step", explode(sequence(lit(1), lit(days * HOURS_PER_DAY)))
    )
    future_df = steps_df.select(
        *keys, (col("_end") + hours_interval(col("step"))).alias("ts"), "step"
    )
    known_features = {
        "is_holiday": to_indicator(calendar.is_observed_holiday(col("ts"))),
        "any_prayer": to_indicator(calendar.is_prayer_hour(col("hour"), col("month"))),
        "temperature": climate.normal_temperature(col("month")),
    }
    return add_weekend_flag(add_date_parts(future_df, list(_CYCLES))).withColumns(
        known_features
    )
