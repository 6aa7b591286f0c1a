"""Hourly rail demand analytics on Spark: ridership ingestion and cleaning, reporting, forecasting and station clustering."""

from railtide.models import Forecaster
from railtide.models.clustering import StationClusterer
from railtide.models.evaluator import ModelEvaluator
from railtide.operators.features import (
    add_cyclical_features,
    add_date_parts,
    add_holiday_flags,
    add_lag_features,
    add_prayer_flags,
    add_rolling_features,
    add_temperature_features,
    add_weekend_flag,
    build_features,
    get_feature_names,
)
from railtide.operators.gaps import fill_gaps
from railtide.operators.holdout import split_by_date
from railtide.operators.holidays import holidays_between
from railtide.operators.patterns import filter_line, get_line_names
from railtide.operators.periods import join_periods
from railtide.operators.skew import SeriesSizes
from railtide.scratch import materialize
from railtide.session import build_session
from railtide.sources.loaders import load_line_data, load_ridership_data

__all__ = [
    "Forecaster",
    "ModelEvaluator",
    "SeriesSizes",
    "StationClusterer",
    "add_cyclical_features",
    "add_date_parts",
    "add_holiday_flags",
    "add_lag_features",
    "add_prayer_flags",
    "add_rolling_features",
    "add_temperature_features",
    "add_weekend_flag",
    "build_features",
    "build_session",
    "fill_gaps",
    "filter_line",
    "get_feature_names",
    "get_line_names",
    "holidays_between",
    "join_periods",
    "load_line_data",
    "load_ridership_data",
    "materialize",
    "split_by_date",
]
