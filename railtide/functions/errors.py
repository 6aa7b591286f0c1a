"""Forecast error metrics as aggregate expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, sqrt, try_divide, when

# Hours of the day by reporting period. Hour 6 is deliberately excluded from both.
PERIOD_HOURS = {
    "Peak (7-9, 16-18)": (7, 8, 9, 16, 17, 18),
    "Off-Peak": (0, 1, 2, 3, 4, 5, 10, 11, 12, 13, 14, 15, 19, 20, 21, 22, 23),
}

METRICS = ("rmse", "mae", "mape")
ERROR_SUMS = ("n", "squared_error", "absolute_error", "relative_error", "n_nonzero")


def reporting_period(hour: Column) -> Column:
    """Return the reporting period for an hour of the day, or null if it has none."""
    return coalesce(
        *[when(hour.isin(*hours), period) for period, hours in PERIOD_HOURS.items()]
    )


def error_sums(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return additive error aggregates over rows where both values are non-null, for rollup to a coarser grain."""
    error = actual - predicted
    relative_error = F.abs(try_divide(error, actual))
    sums = (
        count(error),
        F.sum(error * error),
        F.sum(F.abs(error)),
        F.sum(relative_error),
        count(relative_error),
    )
    return dict(zip(ERROR_SUMS, sums))


def metrics_from_sums(sums: Mapping[str, Column]) -> list[Column]:
    """Compute ``n``, ``rmse``, ``mae`` and ``mape``. MAPE is a percentage and excludes rows whose actual value is 0."""
    return [
        coalesce(sums["n"], lit(0)).alias("n"),
        sqrt(try_divide(sums["squared_error"], sums["n"])).alias("rmse"),
        try_divide(sums["absolute_error"], sums["n"]).alias("mae"),
        (100 * try_divide(sums["relative_error"], sums["n_nonzero"])).alias("mape"),
    ]


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``n``, ``rmse``, ``mae`` and ``mape`` aggregates for a prediction column."""
    return metrics_from_sums(error_sums(actual, predicted))
