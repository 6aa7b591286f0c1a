"""Accuracy metrics and chart data for evaluating forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from railtide.operators.evaluation import (
    error_histogram,
    build_forecast_overlay,
    score,
    with_error,
    with_period,
)
from railtide.operators.patterns import filter_line
from railtide.operators.statistics import round_float_columns
from railtide.schemas import STATION_HOUR_KEYS, get_existing_columns


class ModelEvaluator:
    """Builds accuracy tables, rounded to one decimal for display, and the data for common forecast charts.

    Each method takes a DataFrame of scored rows. If it has a ``model`` column, results are reported per model.
    """

    save_metrics = staticmethod(save_metrics)

    @staticmethod
    def compute_metrics(scored_df: DataFrame) -> DataFrame:
        """Compute overall accuracy metrics."""
        return round_float_columns(
            score(scored_df, get_existing_columns(scored_df, ["model"]))
        )

    @staticmethod
    def per_line_metrics(scored_df: DataFrame, line_col: str = "line") -> DataFrame:
        """Compute accuracy metrics per line, sorted by line."""
        keys = [*get_existing_columns(scored_df, ["model"]), line_col]
        return round_float_columns(score(scored_df, keys)).orderBy(*keys)

    @staticmethod
    def peak_vs_offpeak(scored_df: DataFrame) -> DataFrame:
        """Compute accuracy metrics for peak and off-peak hours."""
        period_df = with_period(scored_df).filter(col("period").isNotNull())
        return round_float_columns(
            score(period_df, [*get_existing_columns(scored_df, ["model"]), "period"])
        )

    @staticmethod
    def forecast_vs_actual(scored_df: DataFrame, line: str | None = None) -> DataFrame:
        """Return actual and predicted values over time, optionally filtered to one line."""
        columns = get_existing_columns(
            scored_df, ["model", *STATION_HOUR_KEYS, "ridership", "predicted"]
        )
        return with_error(filter_line(scored_df, line).select(*columns))

    @staticmethod
    def model_comparison(scored_df: DataFrame) -> DataFrame:
        """Return every model's predictions and the actual values in long format."""
        return build_forecast_overlay(scored_df)

    @staticmethod
    def error_distribution(
        scored_df: DataFrame, model_name: str = "model"
    ) -> DataFrame:
        """Return the error histogram. ``model_name`` is used as the label if there is no ``model`` column."""
        return error_histogram(
            scored_df
            if "model" in scored_df.columns
            else scored_df.withColumn("model", lit(model_name))
        )
