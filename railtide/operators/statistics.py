"""Descriptive statistics with exact or approximate quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    percentile_approx,
    signum,
    sqrt,
    try_divide,
)

from railtide.operators.ordering import with_preceding_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Number of log-scale buckets per power of two, giving each bucket a relative width of about 0.1%.
_BUCKETS_PER_DOUBLING = 512

# The sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def _magnitude_bucket(value: Column) -> Column:
    return coalesce(
        floor(signum(value) * log2(1 + F.abs(value)) * _BUCKETS_PER_DOUBLING), lit(0)
    )


def _exact_quantile(quantile: float) -> Column:
    """Return an aggregate that linearly interpolates between the values on either side of rank ``quantile * (n - 1)``."""
    rank = f"{quantile}D * (_n - 1)"

    def value_at_rank(round_fn: str) -> str:
        return f"max(if({round_fn}({rank}) BETWEEN preceding AND preceding + _count - 1, _value, NULL))"

    lower = value_at_rank("floor")
    upper = value_at_rank("ceil")
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def describe(
    df: DataFrame, keys: Sequence[str] = (), column: str = "ridership"
) -> DataFrame:
    """Compute the count, mean, sample std, min, exact quartiles and max of a column's non-null values per group.

    Spark's exact ``percentile`` collects all of a group's values in one task. To avoid that, rows are first aggregated
    to counts per distinct value, and the quartiles are derived from a distributed cumulative sum of those counts.
    """
    return describe_counts(
        df.groupBy(*keys, column).agg(F.count(column).alias("_count")),
        keys,
        column,
        "_count",
    )


def describe_counts(
    counts: DataFrame, keys: Sequence[str], column: str, count_col: str
) -> DataFrame:
    """Compute ``describe`` from one row per group and distinct value, with its frequency in ``count_col``."""
    value, count = col("_value"), col("_count")
    histogram = counts.select(
        *keys,
        col(column).cast("double").alias("_value"),
        col(count_col).alias("_count"),
    )
    ranked = with_preceding_total(
        histogram,
        keys,
        ["_value"],
        _magnitude_bucket(value),
        count,
        {"_n": count, "_sum": count * value},
    )
    mean = try_divide("_sum", "_n")
    return ranked.groupBy(*keys).agg(
        coalesce(F.sum(count), lit(0)).alias("n"),
        F.max(mean).alias("mean"),
        sqrt(
            try_divide(F.sum(count * (value - mean) * (value - mean)), F.sum(count) - 1)
        ).alias("std"),
        F.min(value).alias("min"),
        *[
            _exact_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ],
        F.max(value).alias("max"),
    )


def approximate_quantiles(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one named aggregate per quantile, all estimated from a single mergeable sketch of bounded size."""
    estimates = percentile_approx(
        value.cast("double"), list(quantiles.values()), _SKETCH_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def round_float_columns(df: DataFrame, decimals: int = 1) -> DataFrame:
    """Round all double columns for display, using half-even rounding."""
    return df.withColumns(
        {name: bround(name, decimals) for name, dtype in df.dtypes if dtype == "double"}
    )
