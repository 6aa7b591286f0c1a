"""Score forecasts. Each keyed row holds the prediction in ``predicted`` and the actual value in ``ridership``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    hour,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from railtide.functions.clock import week_start
from railtide.functions.errors import (
    ERROR_SUMS,
    error_metrics,
    error_sums,
    metrics_from_sums,
    reporting_period,
)
from railtide.functions.numbers import clip_lower, finite_or_null, snap_to_zero
from railtide.operators.holdout import train_cutoff
from railtide.operators.lookback import lag_name
from railtide.operators.ordering import top_n_per_group
from railtide.operators.statistics import approximate_quantiles
from railtide.operators.versions import get_latest_forecasts, get_latest_readings
from railtide.schemas import STATION_HOUR_KEYS, STATION_KEYS, get_existing_columns
from railtide.scratch import materialize

HISTOGRAM_BINS = 50
ERROR_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def pair_forecasts(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Join the latest forecasts to the latest readings on station and hour.

    Rows with null ridership or without a finite prediction are dropped, and negative predictions are clipped to 0.
    """
    predicted = clip_lower(finite_or_null(col("predicted")), 0.0).alias("predicted")
    valid_forecasts_df = forecasts.select(
        "model", *STATION_HOUR_KEYS, predicted
    ).filter(col("predicted").isNotNull())
    actuals_df = readings.select(
        *STATION_HOUR_KEYS, col("ridership").cast("double")
    ).filter(col("ridership").isNotNull())
    joined_df = valid_forecasts_df.join(
        actuals_df.hint("merge"), list(STATION_HOUR_KEYS)
    )
    return joined_df.select("model", *STATION_HOUR_KEYS, "ridership", "predicted")


def join_forecast_feeds(
    forecast_log_df: DataFrame, station_feed_df: DataFrame
) -> DataFrame:
    """Deduplicate the raw feeds by version and join them with ``pair_forecasts``.

    Forecasts cover a small part of the history, so readings from other weeks are filtered out before deduplication.
    """
    week = week_start(col("ts")).alias("week")
    forecast_weeks_df = forecast_log_df.select(*STATION_KEYS, week).distinct()
    filtered_feed_df = station_feed_df.select("*", week).join(
        forecast_weeks_df, forecast_weeks_df.columns, "semi"
    )
    return pair_forecasts(
        get_latest_forecasts(forecast_log_df),
        get_latest_readings(filtered_feed_df, ["ridership"]),
    )


def with_error(predictions_df: DataFrame) -> DataFrame:
    """Add ``error``: actual minus predicted."""
    return predictions_df.withColumn("error", col("ridership") - col("predicted"))


def with_period(predictions_df: DataFrame) -> DataFrame:
    """Add ``period``: peak, off-peak, or null in the hour between them."""
    return predictions_df.withColumn("period", reporting_period(hour("ts")))


def score(predictions_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae`` and ``mape`` per group, without rounding."""
    return predictions_df.groupBy(*keys).agg(
        *error_metrics(col("ridership"), col("predicted"))
    )


def aggregate_errors(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error sums per group, which ``score_from_error_sums`` can roll up to metrics at any coarser grain."""
    sums = error_sums(col("ridership"), col("predicted"))
    return predictions_df.groupBy(*keys).agg(
        *[value.alias(name) for name, value in sums.items()]
    )


def score_from_error_sums(sums_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same metrics as ``score`` from the output of ``aggregate_errors``."""
    return sums_df.groupBy(*keys).agg(
        *metrics_from_sums({name: F.sum(name) for name in ERROR_SUMS})
    )


def score_by_segment(predictions_df: DataFrame, baseline_col: str) -> DataFrame:
    """Score each model overall, per line and per period in one pass, including the RMSE of ``baseline_col``."""
    segments = {
        "overall": lit("All"),
        "line": col("line"),
        "period": reporting_period(hour("ts")),
    }
    entries = array(
        *[
            struct(lit(name).alias("report"), item.alias("item"))
            for name, item in segments.items()
        ]
    )
    n, *metrics = error_metrics(col("ridership"), col("predicted"))
    baseline_rmse = sqrt(avg((col("ridership") - col(baseline_col)) ** 2)).alias(
        "baseline_rmse"
    )
    segmented_df = predictions_df.select("*", inline(entries)).filter(
        col("item").isNotNull()
    )
    return segmented_df.groupBy("model", "report", "item").agg(
        n, baseline_rmse, *metrics
    )


def rank_models(metrics_df: DataFrame) -> DataFrame:
    """Add ``rank`` to a table with one row per model, ordered by ascending MAPE (nulls last), then by name."""
    return metrics_df.withColumn(
        "rank", row_number().over(Window.orderBy(asc_nulls_last("mape"), "model"))
    )


def score_line_totals(predictions_df: DataFrame) -> DataFrame:
    """Per model and line, the accuracy of hourly totals; both totals cover the same stations."""
    totals_df = predictions_df.groupBy("model", "line", "ts").agg(
        *[F.sum(name).alias(name) for name in ("ridership", "predicted")]
    )
    return score(totals_df, ["model", "line"])


def worst_stations(predictions_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` stations with the highest MAPE for each model."""
    metrics_df = score(predictions_df, ["model", "station_id"]).filter(
        col("mape").isNotNull()
    )
    ranked_df = top_n_per_group(
        metrics_df, ["model"], [desc("mape"), asc("station_id")], top_n
    )
    return ranked_df.select("model", "station_id", "rank", *metrics_df.columns[2:])


def error_quantiles_by_hour(predictions_df: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th error percentiles per model and hour of day."""
    by_hour = with_error(predictions_df).groupBy("model", hour("ts").alias("hour"))
    return by_hour.agg(
        count("*").alias("n"), *approximate_quantiles(col("error"), ERROR_QUANTILES)
    )


def error_histogram(predictions_df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram over each model's error range, including empty bins.

    The last bin includes its upper edge. A model whose errors are all equal gets a single bin.
    """
    errors_df = materialize(
        with_error(predictions_df).groupBy("model", "error").count(), "errors"
    )
    min_max_df = errors_df.groupBy("model").agg(
        F.min("error").alias("low"), F.max("error").alias("high")
    )
    ranges_df = materialize(min_max_df, "error-ranges")
    low = col("low")
    error_range = col("high") - col("low")
    bin_index = col("bin")
    last_bin = when(error_range > 0, bins - 1).otherwise(0)
    assigned_bin = least(
        floor(try_divide(bins * (col("error") - low), error_range)), last_bin
    ).cast("int")
    counts_df = (
        errors_df.join(ranges_df, "model")
        .groupBy("model", assigned_bin.alias("bin"))
        .agg(F.sum("count").alias("n"))
    )
    return (
        ranges_df.withColumn("bin", explode(sequence(lit(0), last_bin)))
        .join(counts_df, ["model", "bin"], "left")
        .select(
            "model",
            "bin",
            snap_to_zero(low + bin_index * error_range / bins).alias("bin_start"),
            snap_to_zero(low + (bin_index + 1) * error_range / bins).alias("bin_end"),
            coalesce("n", lit(0)).alias("n"),
        )
    )


def build_forecast_overlay(predictions_df: DataFrame) -> DataFrame:
    """Union every model's predictions with the deduplicated hourly actuals into a long-format table of named series."""
    keys = get_existing_columns(predictions_df, STATION_HOUR_KEYS)
    actuals_df = predictions_df.groupBy(*keys).agg(F.max("ridership").alias("value"))
    model_series_df = predictions_df.select(
        *keys,
        lit(False).alias("is_actual"),
        col("model").alias("series"),
        col("predicted").alias("value"),
    )
    return model_series_df.unionByName(
        actuals_df.withColumns({"is_actual": lit(True), "series": lit("Actual")})
    )


def score_naive_forecasts(
    lagged_df: DataFrame,
    latest_ts: datetime | None,
    holdout_days: Sequence[int],
    lags: Sequence[int],
) -> DataFrame:
    """Score each ridership lag column as a forecast over each holdout period, in one pass."""
    results = [
        struct(
            lit(days).alias("test_days"),
            lit(lag).alias("lag_hours"),
            *error_metrics(col(f"_actual_{days}"), col(lag_name("ridership", lag))),
        )
        for days in holdout_days
        for lag in lags
    ]
    holdout_actuals = {
        f"_actual_{days}": when(
            col("ts") > train_cutoff(latest_ts, days), col("ridership")
        )
        for days in holdout_days
    }
    holdout_df = lagged_df.filter(
        col("ts") > train_cutoff(latest_ts, max(holdout_days))
    ).withColumns(holdout_actuals)
    return holdout_df.agg(array(*results).alias("results")).select(inline("results"))
