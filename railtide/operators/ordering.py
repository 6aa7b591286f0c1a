"""Row numbers and running totals computed without shuffling a whole group or table into a single partition.

Rows are split into ordered buckets. A running total is the sum of all earlier buckets, taken from
a summary table with one row per bucket, plus the running total within the row's own bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from railtide.functions.clock import week_start
from railtide.scratch import materialize

_BUCKET = "_bucket"


def with_preceding_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    weight: Column,
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``preceding``, the exclusive running sum of ``weight`` per group, and group totals for ``group_sums``.

    ``bucket`` must be non-decreasing when sorted by ``order_by``, and ``order_by`` must be unique within a group.
    Rows with a null key or bucket are dropped.
    """
    sum_exprs = dict(group_sums or {})
    bucket_keys = [*keys, _BUCKET]
    bucketed_df = df.withColumn(_BUCKET, bucket)
    group_window = Window.partitionBy(*keys).orderBy(_BUCKET)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(
            F.sum(weight).alias("_weight"),
            *[F.sum(value).alias(name) for name, value in sum_exprs.items()],
        )
        .select(
            *bucket_keys,
            (F.sum("_weight").over(group_window) - col("_weight")).alias("_earlier"),
            *[F.sum(name).over(unbounded_window).alias(name) for name in sum_exprs],
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.withColumn("_inside", F.sum(weight).over(running_window) - weight)
        .join(offsets_df.hint("merge"), bucket_keys)
        .select(
            *df.columns,
            (col("_earlier") + col("_inside")).alias("preceding"),
            *sum_exprs,
        )
    )


def with_series_position(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``position``, the 1-based row number by timestamp within each series, and the row count ``series_rows``."""
    unit_weight = lit(1)
    counted_df = with_preceding_total(
        df,
        keys,
        ["ts"],
        week_start(col("ts")),
        unit_weight,
        {"series_rows": unit_weight},
    )
    return counted_df.select(
        *df.columns, (col("preceding") + 1).alias("position"), "series_rows"
    )


def with_table_offset(
    df: DataFrame, order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``preceding``, the exclusive running sum of ``weight`` over the whole table sorted by ``order_by``.

    The buckets are Spark's range partitions. Their boundaries are sampled and can differ between
    evaluations, so the partition assignment is materialized before use.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    return with_preceding_total(
        partitioned_df, [], order_by, col("_range"), weight
    ).drop("_range")


def with_position_from_offsets(
    df: DataFrame, offsets_df: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Add ``position``, given one row per bucket in ``offsets_df`` with the number of rows ``preceding`` that bucket.

    Other columns of ``offsets_df`` are included in the result, and rows with no matching bucket are dropped.
    """
    bucket_row_number = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ts")
    )
    return (
        df.withColumn("position", bucket_row_number)
        .join(offsets_df.hint("merge"), list(bucket_keys))
        .withColumn("position", col("preceding") + col("position"))
        .drop("preceding")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``rank``.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)
