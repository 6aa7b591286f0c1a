"""Chronological train/test splits, min-max scaling by the training range, and input windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from railtide.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    hours_interval,
    timestamp_ntz_literal,
)
from railtide.functions.numbers import snap_to_zero
from railtide.operators.lookback import apply_lookback_by_series, preceding_values

TEST_DAYS = 30
WINDOW_LENGTHS = range(24, 337)


def get_max_timestamp(df: DataFrame, timestamp_col: str = "ts") -> datetime | None:
    """Return the maximum timestamp, or None if there is none."""
    return df.agg(F.max(timestamp_col)).first()[0]


def train_cutoff(latest: datetime | None, test_days: int) -> Column:
    """Return the inclusive end of the training period when the ``test_days`` up to ``latest`` are held out."""
    if test_days < 1:
        raise ValueError(f"the holdout must be at least one day, got {test_days}")
    return timestamp_ntz_literal(latest) - hours_interval(test_days * HOURS_PER_DAY)


def label_split(
    df: DataFrame, test_days: int = TEST_DAYS, latest: datetime | None = None
) -> DataFrame:
    """Add ``split``: 'test' for the last ``test_days`` of the whole table, else 'train'.

    Pass ``latest`` if the maximum timestamp is already known, to save a pass over the data.
    """
    is_test = col("ts") > train_cutoff(latest or get_max_timestamp(df), test_days)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def split_by_date(
    df: DataFrame, test_days: int = TEST_DAYS, latest: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test DataFrames, using the same cutoff as ``label_split``."""
    cutoff = train_cutoff(latest or get_max_timestamp(df), test_days)
    return df.filter(col("ts") <= cutoff), df.filter(col("ts") > cutoff)


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales the training range to [0, 1] without clipping. Always yields null if fitted on no values."""

    low: float | None
    width: float

    @classmethod
    def fit(cls, train_df: DataFrame, column: str = "ridership") -> MinMaxScaler:
        """Fit the scaler to a column's range. A constant column gets a width of 1."""
        min_value, max_value = train_df.agg(F.min(column), F.max(column)).first()
        return (
            cls(None, 1.0)
            if min_value is None
            else cls(float(min_value), float(max_value - min_value) or 1.0)
        )

    def scale(self, value: Column) -> Column:
        """Scale passenger counts to the unit range."""
        return (value - lit(self.low).cast("double")) / self.width

    def restore(self, scaled: Column) -> Column:
        """Inverse-transform scaled values to passenger counts."""
        return snap_to_zero(scaled * self.width + lit(self.low).cast("double"))


def build_input_windows(
    df: DataFrame,
    keys: Sequence[str],
    scaler: MinMaxScaler,
    length: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Build a scaled ``history`` array and ``target`` for each row with at least ``length`` earlier rows in its group.

    Rows with null ridership are skipped. ``window_number`` is the window's position in its group and ``series_windows``
    is the group's window count. The arrays are built after the last shuffle, so they never cross the network.
    """
    if length not in WINDOW_LENGTHS:
        raise ValueError(
            f"the window length must be from {WINDOW_LENGTHS[0]} to {WINDOW_LENGTHS[-1]}, got {length}"
        )
    scaled_df = (
        df.select(*keys, "ts", "ridership")
        .na.drop()
        .withColumn("target", scaler.scale(col("ridership")))
    )
    windows_df = apply_lookback_by_series(
        scaled_df, keys, preceding_values("target", length, "history"), numbered=True
    )
    return windows_df.filter(size("history") == length).select(
        *keys,
        "ts",
        "ridership",
        "history",
        "target",
        (col("position") - length).alias("window_number"),
        (col("series_rows") - length).alias("series_windows"),
    )
