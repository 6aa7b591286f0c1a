"""Compute the metrics for each dashboard as one long-format table of (report, item, value)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from railtide.functions.calendar import is_prayer_hour
from railtide.functions.climate import TEMPERATURE_BINS, temperature_bin
from railtide.functions.clock import DAY_NAMES
from railtide.functions.numbers import to_indicator, lookup_label, total
from railtide.operators import patterns
from railtide.operators.holdout import TEST_DAYS, label_split
from railtide.operators.statistics import describe_counts


def _unpivot_to_items(single_row_df: DataFrame) -> DataFrame:
    values_df = single_row_df.select(
        *[col(name).cast("double") for name in single_row_df.columns]
    )
    return values_df.unpivot([], single_row_df.columns, "item", "value")


def overview_summary(df: DataFrame) -> DataFrame:
    """Pre-aggregate the overview data in one pass: one row per ``ts``, plus one row per ``value`` with a null ``ts``."""
    return (
        df.filter(col("ts").isNotNull())
        .withColumn("value", col("ridership"))
        .groupingSets([["ts"], ["value"]], "ts", "value")
        .agg(
            count("*").alias("n_rows"),
            count("ridership").alias("n"),
            F.sum("ridership").alias("ridership"),
        )
    )


def compute_overview_metrics(
    summary_df: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Compute daily totals, hourly, weekday and monthly means, statistics and split sizes from a materialized summary."""
    by_time_df = summary_df.filter(col("ts").isNotNull())
    by_value_df = summary_df.filter(col("ts").isNull())
    mean = try_divide(F.sum("ridership"), F.sum("n"))
    split_sizes = [
        total(when(col("split") == name, col("n_rows"))).alias(name)
        for name in ("train", "test")
    ]
    reports = {
        "daily": patterns.daily_totals(by_time_df),
        "hourly": by_time_df.groupBy(F.hour("ts")).agg(mean),
        "weekday": by_time_df.groupBy(weekday("ts")).agg(mean),
        "monthly": by_time_df.groupBy(F.month("ts")).agg(mean),
        "stats": _unpivot_to_items(
            describe_counts(by_value_df, [], "value", "n").withColumnRenamed(
                "n", "count"
            )
        ),
        "split": _unpivot_to_items(
            label_split(by_time_df, test_days).agg(*split_sizes)
        ),
    }
    labelled_dfs = [
        report_df.toDF("item", "value").select(
            lit(name).alias("report"), col("item").cast("string"), "value"
        )
        for name, report_df in reports.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def seasonal_figures(df: DataFrame) -> DataFrame:
    """Compute ``n`` and ``mean_ridership`` for every seasonal pattern, per line and overall, in one pass.

    The Ramadan report is skipped if ``is_ramadan`` is missing. The temperature report includes empty bins and is
    skipped if ``temperature`` is missing.
    """
    hour, month = F.hour("ts"), F.month("ts")
    dimensions = {
        "hourly": hour.cast("string"),
        "weekday": lookup_label(DAY_NAMES, weekday("ts")),
        "monthly": month.cast("string"),
        "prayer": lookup_label(
            patterns.PRAYER_LABELS, to_indicator(is_prayer_hour(hour, month))
        ),
    }
    if "is_ramadan" in df.columns:
        dimensions["ramadan"] = concat(
            patterns.ramadan_period(col("is_ramadan")), lit(" "), hour.cast("string")
        )
    if "temperature" in df.columns:
        dimensions["temperature"] = temperature_bin(col("temperature"))
    aggregated_df = df.groupBy(
        "line", *[item.alias(name) for name, item in dimensions.items()]
    ).agg(count("ridership").alias("n"), F.sum("ridership").alias("passengers"))

    def build_entry(report: str, item: Column, n: Column, passengers: Column) -> Column:
        return struct(
            lit(report).alias("report"),
            item.alias("item"),
            n.alias("n"),
            passengers.alias("passengers"),
        )

    entries = [
        build_entry(name, col(name), col("n"), col("passengers")) for name in dimensions
    ]
    if "temperature" in dimensions:
        entries += [
            build_entry("temperature", lit(label), lit(0), lit(None))
            for label in TEMPERATURE_BINS
        ]
    unpivoted_df = aggregated_df.select("line", inline(array(*entries))).filter(
        col("item").isNotNull()
    )
    metrics = [
        F.sum("n").alias("n"),
        try_divide(F.sum("passengers"), F.sum("n")).alias("mean_ridership"),
    ]
    return patterns.aggregate_with_line_rollup(
        unpivoted_df, ["report", "item"], metrics
    )
