"""Size shuffle partitions by row count. Readings compress so well that sizing by bytes gives tasks too many rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_TASK = 20_000
_SLOTS = 16


def exceeds_task_capacity(rows: float) -> bool:
    """Return whether the row count exceeds the per-task limit."""
    return rows > ROWS_PER_TASK


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that fits each partition in memory and uses every core if there are enough rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / ROWS_PER_TASK), parallelism, 1)


@dataclass(frozen=True)
class KeyCounts:
    """A table's row count, its distinct ``groups``, and whether any single key exceeds task capacity."""

    rows: int
    groups: Collection
    has_hot_key: bool

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], group: Column | None = None
    ) -> KeyCounts:
        """Count rows per ``group`` and key hash bucket to detect hot keys. ``group`` must have low cardinality."""
        bucket_counts = (
            df.groupBy(
                lit(True) if group is None else group, pmod(xxhash64(*keys), _SLOTS)
            )
            .count()
            .collect()
        )
        totals = Counter()
        for group_key, _, count in bucket_counts:
            totals[group_key] += count
        has_hot_key = any(
            exceeds_task_capacity(count - totals[group_key] / _SLOTS)
            for group_key, _, count in bucket_counts
        )
        return cls(totals.total(), set(totals), has_hot_key)
