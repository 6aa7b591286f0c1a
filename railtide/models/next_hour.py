"""Forecast the next hour from calendar and lag features, using only data available at prediction time.

The model is a periodic autoregression: a weighted sum of recent values whose weights depend on the hour
of day and on whether it is a weekend. The weights are shared across all series and applied as plain
column expressions, which suits both live scoring and recursive forecasting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc,
    col,
    collect_list,
    count,
    desc,
    element_at,
    get,
    greatest,
    hour,
    inline,
    lit,
    sort_array,
    stddev_pop,
    struct,
    weekday,
)

from railtide.functions.calendar import is_weekend
from railtide.functions.clock import HOURS_PER_DAY
from railtide.functions.numbers import to_indicator, lookup
from railtide.models.base import Forecaster, NotEnoughData, clip_forecast
from railtide.operators.lookback import (
    apply_lookback_by_series,
    lag_name,
    lagged,
    rolling,
    rolling_names,
)
from railtide.operators.ordering import top_n_per_group
from railtide.scratch import materialize

LAGS = (1, 2, 3, 24, 25, 168)
ROLLING_WINDOWS = (24, 168)
INPUT_FEATURES = (
    *(lag_name("ridership", lag) for lag in LAGS),
    *(rolling_names("ridership", size)[0] for size in ROLLING_WINDOWS),
)
INPUT_LOOKBACK = lagged("ridership", LAGS) + rolling(
    "ridership", ROLLING_WINDOWS, include_current=False
)

NUM_HOUR_SLOTS = 2 * HOURS_PER_DAY

# The ridge penalty, in standard deviations of ridership.
RIDGE_PENALTY = 1e-3


def _hour_slot(ts: Column) -> Column:
    return hour(ts) + HOURS_PER_DAY * to_indicator(is_weekend(weekday(ts)))


def _with_input_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return apply_lookback_by_series(
        df.filter(col("ridership").isNotNull()), keys, INPUT_LOOKBACK
    )


def _input_features_from_history(history: Column) -> list[Column]:
    """Compute ``INPUT_FEATURES`` from an array of past values ordered oldest to newest."""
    rolling_means = [
        aggregate(F.slice(history, -size, size), lit(0.0), lambda acc, x: acc + x)
        / size
        for size in ROLLING_WINDOWS
    ]
    return [*(element_at(history, -lag) for lag in LAGS), *rolling_means]


@dataclass(frozen=True)
class NextHourForecaster(Forecaster):
    """Periodic autoregressive forecaster. ``weights[i][slot]`` is the weight of ``INPUT_FEATURES[i]`` in that hour slot."""

    name = "next_hour"

    keys: Sequence[str]
    intercept: float
    weights: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, train: DataFrame, keys: Sequence[str]) -> NextHourForecaster:
        """Fit shared weights plus per-slot offsets, so slots with little data shrink towards the shared weights."""
        features_df = (
            _with_input_features(train, keys)
            .select("ridership", _hour_slot(col("ts")).alias("slot"), *INPUT_FEATURES)
            .na.drop()
        )
        features_df = materialize(features_df, "training-rows")
        row_count, stddev = features_df.agg(count("*"), stddev_pop("ridership")).first()
        if not row_count:
            raise NotEnoughData(
                f"no series has more than {INPUT_LOOKBACK.rows} training rows"
            )
        stages = [
            VectorAssembler(inputCols=list(INPUT_FEATURES), outputCol="common"),
            OneHotEncoder(
                inputCol="slot",
                outputCol="is_slot",
                dropLast=False,
                handleInvalid="keep",
            ),
            Interaction(inputCols=["is_slot", "common"], outputCol="by_slot"),
            VectorAssembler(inputCols=["common", "by_slot"], outputCol="features"),
            LinearRegression(
                labelCol="ridership", regParam=RIDGE_PENALTY * stddev, solver="normal"
            ),
        ]
        regression = Pipeline(stages=stages).fit(features_df).stages[-1]
        shared_weights, *slot_offsets = regression.coefficients.toArray().reshape(
            -1, len(INPUT_FEATURES)
        )[: 1 + NUM_HOUR_SLOTS]
        weights = np.tile(shared_weights, (NUM_HOUR_SLOTS, 1))
        weights[: len(slot_offsets)] += slot_offsets
        return cls(list(keys), regression.intercept, weights.T.tolist())

    def _value(self, ts: Column, features: Sequence[Column]) -> Column:
        slot = _hour_slot(ts)
        return sum(
            (
                lookup(slot_weights, slot) * feature
                for slot_weights, feature in zip(self.weights, features)
            ),
            lit(self.intercept),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows with the ``INPUT_LOOKBACK`` columns, dropping those with insufficient history."""
        prediction = self._value(col("ts"), [col(name) for name in INPUT_FEATURES])
        return df.na.drop(subset=list(INPUT_FEATURES)).withColumn(
            "predicted", clip_forecast(prediction)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Forecast one step ahead from actual values, for each row with at least a week of history."""
        return self.score(_with_input_features(df, self.keys)).select(
            *df.columns, "predicted"
        )

    def predict_ahead(
        self, history_df: DataFrame, future_df: DataFrame, steps: int = HOURS_PER_DAY
    ) -> DataFrame:
        """Recursively forecast the first ``steps`` future rows of each series, feeding predictions back as inputs.

        Only series with more than a week of history are forecast. The recursion is an array aggregate over one
        row per series, which holds the recent history and the future rows.
        """
        lookback_rows = INPUT_LOOKBACK.rows
        recent_df = top_n_per_group(
            history_df.filter(col("ridership").isNotNull()),
            self.keys,
            [desc("ts")],
            lookback_rows + 1,
        )
        sorted_history = sort_array(
            collect_list(struct("ts", col("ridership").cast("double").alias("value")))
        )
        history_arrays_df = (
            recent_df.groupBy(*self.keys)
            .agg(sorted_history["value"].alias("past"))
            .filter(F.size("past") > lookback_rows)
        )

        passthrough_cols = [
            name for name in future_df.columns if name not in (*self.keys, "ts", "step")
        ]
        horizon_df = top_n_per_group(future_df, self.keys, [asc("ts")], steps)
        sorted_horizon = sort_array(
            collect_list(struct("ts", col("rank").alias("step"), *passthrough_cols))
        ).alias("ahead")

        def append_prediction(history: Column, row: Column) -> Column:
            return array_append(
                history,
                greatest(
                    self._value(row["ts"], _input_features_from_history(history)),
                    lit(0.0),
                ),
            )

        return (
            history_arrays_df.join(
                horizon_df.groupBy(*self.keys).agg(sorted_horizon), list(self.keys)
            )
            .withColumn("extended", aggregate("ahead", "past", append_prediction))
            .select(*self.keys, "extended", inline("ahead"))
            .withColumn("predicted", get("extended", lookback_rows + col("step")))
            .drop("extended")
        )

    def _store(self, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def _restore(
        cls, spark: SparkSession, folder: str, settings: dict
    ) -> NextHourForecaster:
        return cls(**settings)
