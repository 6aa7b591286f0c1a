"""Per-series additive model with automatic changepoint detection (based on Taylor and Letham, 2018).

The trend is continuous and piecewise linear, with candidate changepoints spaced evenly over the first 80% of the rows.
Each slope change has a Laplace prior, so most are exactly zero in the MAP estimate. Daily, weekly and yearly
seasonality and holiday effects are fitted jointly with the trend.

Fitting needs only each series' Gram matrix, and fitted values are plain column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    element_at,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sin,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from railtide.functions.calendar import HOLIDAYS, Holidays, holiday_index
from railtide.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    MICROS_PER_HOUR,
    from_epoch_micros,
    to_epoch_micros,
)
from railtide.functions.numbers import finite_or_null, integer_divide
from railtide.models.base import Forecaster, clip_forecast, new_part_name
from railtide.models.seasonal_terms import HOURS_PER_YEAR, YEARLY_HARMONICS
from railtide.models.trend_sums import (
    BLOCK_ROWS,
    NUM_CHANGEPOINT_CANDIDATES,
    select_valid_rows,
    in_blocks,
    compute_series_stats,
    compute_gram_matrices,
)
from railtide.models.trend_terms import fit_batch
from railtide.operators.holidays import as_calendar
from railtide.schemas import require_columns
from railtide.scratch import materialize
from railtide.session import repartition_for_fanout

PRIOR_SCALE = 0.05
CHANGEPOINT_THRESHOLD = 0.01
INTERVAL_COVERAGE = 0.8

COMPONENTS = ("trend", "daily", "weekly", "yearly", "holiday")

_WEIGHTS_SCHEMA = (
    "level double, slope double, bends array<double>, daily array<double>, weekly array<double>, "
    "yearly array<double>, holidays array<double>"
)


def is_changepoint(slope_change: Column) -> Column:
    """Return whether a scaled slope change is large enough to count as a changepoint."""
    return F.abs(slope_change) >= CHANGEPOINT_THRESHOLD


def z_score_for_coverage(coverage: float) -> float:
    """Return the z-score of a two-sided normal interval with the given coverage."""
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage must lie between 0 and 1, got {coverage}")
    return NormalDist().inv_cdf((1 + coverage) / 2)


@dataclass(frozen=True)
class TrendForecaster(Forecaster):
    """Additive forecaster with a piecewise linear trend.

    ``parameters`` has one row per series. Its ``_times`` column holds the series' first timestamp, the candidate
    changepoint timestamps, and the last timestamp.
    """

    name = "trend"

    keys: Sequence[str]
    parameters: DataFrame
    holidays: Holidays

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        keys: Sequence[str],
        holidays: Holidays | DataFrame = HOLIDAYS,
        prior_scale: float = PRIOR_SCALE,
        n_candidates: int = NUM_CHANGEPOINT_CANDIDATES,
        block_rows: int = BLOCK_ROWS,
        own_priors: DataFrame | None = None,
    ) -> TrendForecaster:
        """Fit each series on all of its rows with a non-null timestamp and finite ridership.

        ``prior_scale`` is the prior scale of slope changes, with the series' time span and maximum absolute ridership
        normalized to 1. Larger values make the trend more flexible. ``block_rows`` only limits memory use per task.
        A positive ``prior_scale`` in ``own_priors`` overrides it for that series; the smallest is used if there are several.
        """
        if prior_scale <= 0:
            raise ValueError(
                f"the scale of the prior must be positive, got {prior_scale}"
            )
        holidays = as_calendar(holidays)
        n_holidays = len(holidays)

        @arrow_udf(_WEIGHTS_SCHEMA)
        def fit_weights(
            priors: pa.Array, gram_matrices: pa.Array, times: pa.Array
        ) -> pa.Array:
            return fit_batch(n_holidays, priors, gram_matrices, times)

        blocks_df = in_blocks(train, keys, holidays, block_rows)
        stats_df = compute_series_stats(blocks_df, keys, n_candidates)
        prior = lit(float(prior_scale))
        gram_df = compute_gram_matrices(blocks_df, stats_df, keys, n_holidays).join(
            stats_df, list(keys)
        )
        if own_priors is not None:
            require_columns(own_priors, [*keys, "prior_scale"], "the table of priors")
            valid_priors_df = own_priors.filter(finite_or_null(col("prior_scale")) > 0)
            overrides_df = valid_priors_df.groupBy(*keys).agg(
                F.min("prior_scale").alias("own")
            )
            gram_df = gram_df.join(overrides_df, list(keys), "left")
            prior = coalesce("own", prior)
        weights = fit_weights(prior, "products", "_times").alias("_weights")
        parameters = repartition_for_fanout(gram_df, *keys).select(
            *stats_df.columns, weights
        )
        return cls(list(keys), materialize(parameters, "trend-model"), holidays)

    def changepoints(self) -> DataFrame:
        """Return one row per series and 1-based ``candidate``, with its ``ts``, ``trend`` and ``is_changepoint`` flag.

        ``slope_before`` and ``slope_change`` are in passengers per day, and sum to the next ``slope_before``.
        """
        index = col("number")
        slope_change = col("bend")
        ts_micros = col("_times")[index + 1]
        per_day_factor = (
            col("_scale") * HOURS_PER_DAY * MICROS_PER_HOUR / _training_span()
        )
        slope = aggregate(
            F.slice("_weights.bends", 1, index),
            col("_weights.slope"),
            lambda acc, x: acc + x,
        )
        return self.parameters.select(
            "*", posexplode("_weights.bends").alias("number", "bend")
        ).select(
            *self.keys,
            (index + 1).alias("candidate"),
            from_epoch_micros(ts_micros).alias("ts"),
            (_trend_at(ts_micros) * col("_scale")).alias("trend"),
            (slope * per_day_factor).alias("slope_before"),
            (slope_change * per_day_factor).alias("slope_change"),
            is_changepoint(slope_change).alias("is_changepoint"),
        )

    def components(self, df: DataFrame) -> DataFrame:
        """Return the rows of fitted series with their ``COMPONENTS`` in passengers and the total as ``fitted``.

        The trend is extrapolated with its final slope. A holiday absent from a series' training data gets the effect
        shared by that series' other holidays.
        """
        hour, weights = col("_hour"), col("_weights")
        angle = hour % HOURS_PER_YEAR * (math.tau / HOURS_PER_YEAR)
        fourier_terms = [
            trig_fn(angle * order)
            for trig_fn in (sin, cos)
            for order in range(1, YEARLY_HARMONICS + 1)
        ]
        scaled_components = (
            _trend_at(col("_at")),
            weights.daily[(hour % HOURS_PER_DAY).cast("int")],
            weights.weekly[(hour % HOURS_PER_WEEK).cast("int")],
            sum(
                weights.yearly[index] * term for index, term in enumerate(fourier_terms)
            ),
            weights.holidays[
                (col("_holiday") * HOURS_PER_DAY + hour % HOURS_PER_DAY).cast("int")
            ],
        )
        return (
            self._joined(df)
            .withColumn("_hour", integer_divide(col("_at"), MICROS_PER_HOUR))
            .withColumn("_holiday", holiday_index(col("ts"), self.holidays))
            .select(
                *df.columns,
                *(
                    (component * col("_scale")).alias(name)
                    for name, component in zip(COMPONENTS, scaled_components)
                ),
            )
            .withColumn("fitted", sum(map(col, COMPONENTS)))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Forecast the rows of fitted series using only their timestamps."""
        return self.components(df).select(
            *df.columns, clip_forecast("fitted").alias("predicted")
        )

    def with_deviation(self, history: DataFrame, df: DataFrame) -> DataFrame:
        """Return the rows of fitted series with their ``fitted`` value and its predictive standard ``deviation``.

        The deviation combines the residual variance in ``history`` for that hour of day with trend uncertainty, assuming
        future slope changes match past ones in frequency and magnitude. It is null for a series without history.
        """
        # Add the series' overall variance as one pseudo-observation per hour to stabilize hours with little data.
        hour_stats = try_element_at("_by_hour", F.hour("ts"))
        noise_variance = coalesce(
            (hour_stats.squares + col("_noise")) / (hour_stats.n + 1), "_noise"
        )
        trend_variance = (
            col("_drift")
            * greatest(to_epoch_micros(col("ts")) - col("_end"), lit(0)) ** 3
        )
        joined_df = self.components(df).join(
            self._uncertainty(history), list(self.keys), "left"
        )
        return joined_df.select(
            *df.columns,
            "fitted",
            sqrt(noise_variance + trend_variance).alias("deviation"),
        )

    def predict_bands(
        self,
        history: DataFrame,
        df: DataFrame,
        coverage: float = INTERVAL_COVERAGE,
        widths: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``predict``, but add the ``lower`` and ``upper`` bounds of a prediction interval with the given coverage.

        A ``width`` in ``widths`` sets that series' half-width in standard deviations; the largest is used if there are
        several. Other series assume normal errors and ignore parameter uncertainty, so their intervals are too narrow
        until the history covers every season. A series without history gets no interval.
        """
        width = lit(z_score_for_coverage(coverage))
        forecast_df = self.with_deviation(history, df)
        if widths is not None:
            require_columns(widths, [*self.keys, "width"], "the table of widths")
            overrides_df = widths.groupBy(*self.keys).agg(
                F.max(finite_or_null(col("width"))).alias("_width")
            )
            forecast_df = forecast_df.join(overrides_df, list(self.keys), "left")
            width = coalesce("_width", width)
        fitted = col("fitted")
        margin = width * col("deviation")
        output_cols = {
            "predicted": fitted,
            "lower": fitted - margin,
            "upper": fitted + margin,
        }
        return forecast_df.select(
            *df.columns,
            *(clip_forecast(value).alias(name) for name, value in output_cols.items()),
        )

    def with_growth(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return the rows of fitted series with the trend's relative difference from the series' mean ridership."""
        growth = try_divide(_trend_at(col("_at")) * col("_scale"), "_average") - 1
        return self._joined(df).select(
            *df.columns, coalesce(growth, lit(0.0)).alias(output_col)
        )

    def _uncertainty(self, history: DataFrame) -> DataFrame:
        """Compute each series' squared residuals, overall and by hour, and its trend ``_drift`` beyond ``_end``.

        Random slope changes add variance that grows with the cube of the forecast horizon. ``_drift`` is the coefficient:
        one third of the sum of squared slope changes per unit of time, over the range in which changepoints can occur.
        """
        fitted_df = self.components(select_valid_rows(history, self.keys))
        residual = col("ridership") - col("fitted")
        hourly_df = fitted_df.groupBy(*self.keys, F.hour("ts").alias("hour")).agg(
            count("*").alias("n"), F.sum(residual**2).alias("squares")
        )
        noise_df = hourly_df.groupBy(*self.keys).agg(
            (F.sum("squares") / F.sum("n")).alias("_noise"),
            map_from_entries(
                collect_list(struct("hour", struct("n", "squares")))
            ).alias("_by_hour"),
        )
        slope_change_ss = aggregate(
            "_weights.bends", lit(0.0), lambda acc, x: acc + x * x
        )
        changepoint_span = element_at("_times", -2) - col("_times")[0]
        drift = coalesce(
            try_divide(
                slope_change_ss * (col("_scale") / _training_span()) ** 2,
                changepoint_span,
            )
            / 3,
            lit(0.0),
        )
        drift_df = self.parameters.select(
            *self.keys, drift.alias("_drift"), element_at("_times", -1).alias("_end")
        )
        return materialize(
            noise_df.join(drift_df, list(self.keys)), "trend-uncertainty"
        )

    def _joined(self, df: DataFrame) -> DataFrame:
        timestamped_df = df.filter(col("ts").isNotNull()).withColumn(
            "_at", to_epoch_micros(col("ts"))
        )
        return timestamped_df.join(self.parameters, list(self.keys))

    def _store(self, folder: str) -> dict:
        part_name = new_part_name("parameters")
        self.parameters.write.parquet(f"{folder}/{part_name}")
        return {
            "keys": self.keys,
            "parameters": part_name,
            "holidays": dict(self.holidays),
        }

    @classmethod
    def _restore(
        cls, spark: SparkSession, folder: str, settings: dict
    ) -> TrendForecaster:
        return cls(
            settings["keys"],
            spark.read.parquet(f"{folder}/{settings['parameters']}"),
            settings["holidays"],
        )


def _training_span() -> Column:
    return greatest(element_at("_times", -1) - col("_times")[0], lit(1))


def _trend_at(ts_micros: Column) -> Column:
    """Evaluate the scaled trend at a time in epoch microseconds. The row must include its series' parameters."""
    times = col("_times")
    weights = col("_weights")
    hinge_terms = transform(
        weights.bends,
        lambda slope_change, index: slope_change
        * greatest(ts_micros - times[index + 1], lit(0)),
    )
    return (
        weights.level
        + aggregate(
            hinge_terms, weights.slope * (ts_micros - times[0]), lambda acc, x: acc + x
        )
        / _training_span()
    )
