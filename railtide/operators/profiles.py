"""Station profile features (ridership level, daily pattern, weekend effect, variability) and their standardization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    hour,
    lit,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from railtide.functions.calendar import is_weekend
from railtide.functions.numbers import total, snap_to_zero
from railtide.operators.versions import keys_not_null
from railtide.schemas import get_existing_columns, require_columns

# Hours included in each time-of-day band.
DAY_BANDS = {
    "morning_avg": (6, 7, 8, 9),
    "midday_avg": (10, 11, 12, 13, 14, 15),
    "evening_avg": (16, 17, 18, 19),
    "night_avg": (20, 21, 22, 23, 0, 1, 2, 3, 4, 5),
}

PROFILE_FEATURES = (
    "mean_ridership",
    "std_ridership",
    *DAY_BANDS,
    "peak_ratio",
    "weekend_ratio",
    "cv",
)

# A standard deviation this small relative to the mean is floating-point noise, so the feature is treated as constant.
_ZERO_SCALE_TOLERANCE = 1e-12


def hourly_moments(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate hourly rows to count, sum, variance and maximum per station, hour of day and weekend flag.

    This is the only pass over the hourly rows; profiles and hourly curves are both derived from its small
    output. ``by`` lists additional grouping columns.
    """
    require_columns(df, ["station_id", "ts", "ridership"], "the data to profile")
    attribute_cols = get_existing_columns(df, ["line", "station_type"])
    return (
        df.filter(col("station_id").isNotNull())
        .groupBy(
            *by,
            "station_id",
            *attribute_cols,
            hour("ts").alias("hour"),
            is_weekend(weekday("ts")).alias("weekend"),
        )
        .agg(
            count("ridership").alias("n"),
            F.sum("ridership").alias("passengers"),
            var_pop("ridership").alias("variance"),
            F.max("ridership").cast("double").alias("highest"),
            F.min("ts").alias("first_ts"),
        )
    )


def _mean_where(condition: Column, default: float) -> Column:
    mean = try_divide(
        F.sum(when(condition, col("passengers"))), F.sum(when(condition, col("n")))
    )
    return coalesce(mean, lit(default))


def profiles_from_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``hourly_moments`` into one profile per station, across all lines that report it."""
    station_window = Window.partitionBy(*by, "station_id")
    station_mean = try_divide(
        F.sum("passengers").over(station_window), F.sum("n").over(station_window)
    )
    delta, weekend = col("shift"), col("weekend")
    attribute_cols = get_existing_columns(moments, ["line", "station_type"])
    sort_key = struct(*get_existing_columns(moments, ["line"]), "first_ts")
    profiles = (
        moments.withColumn("shift", try_divide("passengers", "n") - station_mean)
        .groupBy(*by, "station_id")
        .agg(
            try_divide(F.sum("passengers"), F.sum("n")).alias("mean_ridership"),
            try_divide(
                F.sum(col("n") * (col("variance") + delta * delta)), F.sum("n") - 1
            ).alias("variance"),
            F.max("highest").alias("max_ridership"),
            total("passengers").alias("total_ridership"),
            *[
                _mean_where(col("hour").isin(*hours), 0.0).alias(name)
                for name, hours in DAY_BANDS.items()
            ],
            try_divide(_mean_where(weekend, 0.0), _mean_where(~weekend, 1.0)).alias(
                "weekend_ratio"
            ),
            *[
                min_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
                for name in attribute_cols
            ],
        )
    )
    return profiles.select(
        *by,
        "station_id",
        "mean_ridership",
        sqrt("variance").alias("std_ridership"),
        "max_ridership",
        "total_ridership",
        *DAY_BANDS,
        try_divide(
            col("morning_avg") + col("evening_avg"), col("midday_avg") + 1
        ).alias("peak_ratio"),
        "weekend_ratio",
        try_divide(sqrt("variance"), col("mean_ridership") + 1).alias("cv"),
        *attribute_cols,
    )


def station_profiles(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one profile per station from hourly rows, taking the first non-null line and type by line and time."""
    return profiles_from_moments(hourly_moments(df, by), by)


def is_complete() -> Column:
    """Return whether all features are non-null. For example, a station with one reading has no standard deviation."""
    return keys_not_null(PROFILE_FEATURES)


def incomplete_profiles(profiles: DataFrame) -> DataFrame:
    """Return the stations with null features, listing the feature names in ``missing_features``."""
    missing_features = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in PROFILE_FEATURES]
    )
    id_cols = ["station_id", *get_existing_columns(profiles, ["line"])]
    return profiles.filter(~is_complete()).select(
        *id_cols, missing_features.alias("missing_features")
    )


@dataclass(frozen=True)
class ProfileScaler:
    """Standard scaler holding each feature's mean and population standard deviation over complete profiles."""

    stations: int
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, profiles: DataFrame) -> ProfileScaler:
        """Fit the scaler on ``profiles``, ignoring incomplete ones."""
        agg_exprs = [
            array(*[agg_fn(name) for name in PROFILE_FEATURES])
            for agg_fn in (avg, stddev_pop)
        ]
        num_stations, means, stddevs = (
            profiles.filter(is_complete()).agg(count("*"), *agg_exprs).first()
        )
        return cls(
            num_stations,
            tuple(mean or 0.0 for mean in means),
            tuple(std or 0.0 for std in stddevs),
        )

    def scores(self) -> dict[str, Column]:
        """Return a z-score expression for each feature; constant features score 0."""
        return {
            name: (
                snap_to_zero((col(name) - mean) / std)
                if std > _ZERO_SCALE_TOLERANCE * abs(mean)
                else lit(0.0)
            )
            for name, mean, std in zip(PROFILE_FEATURES, self.means, self.deviations)
        }

    def with_points(self, profiles: DataFrame) -> DataFrame:
        """Return the complete profiles with their z-scores in the array column ``point``."""
        return profiles.filter(is_complete()).withColumn(
            "point", array(*self.scores().values())
        )
