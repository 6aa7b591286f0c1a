"""Forecasters and station clustering, fitted and applied on the executors."""

from railtide.models.base import Forecaster, NotEnoughData
from railtide.models.next_hour import NextHourForecaster
from railtide.models.trend import TrendForecaster

__all__ = [
    "Forecaster",
    "NextHourForecaster",
    "NotEnoughData",
    "TrendForecaster",
]
