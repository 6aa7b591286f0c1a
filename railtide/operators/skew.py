"""Handle data skew by routing oversized series through a chunked plan and all others through the default plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct, xxhash64

from railtide.functions.clock import whole_hours

# Maximum rows of a single series per task: about four and a half years of hourly data.
MAX_SERIES_ROWS = 40_000

# Above this many oversized series, listing their keys is not worthwhile and every series is chunked.
_MAX_SKEWED_KEYS = 1000

Plan = Callable[[DataFrame], DataFrame]


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(struct(*keys))


def repartition_by_series(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by a hash of the series keys, added as ``_series``. Use only after checking series sizes.

    Windows that partition by ``_series`` ahead of the keys sort faster, as they avoid most string comparisons. If
    ``num_partitions`` is omitted, Spark sizes partitions by compressed bytes.
    """
    hashed_df = df.withColumn("_series", _hash_keys(keys))
    return (
        hashed_df.repartition(num_partitions, "_series")
        if num_partitions
        else hashed_df.repartition("_series")
    )


def series_size_bound(row_count: Column, first_ts: Column, last_ts: Column) -> Column:
    """Return an upper bound on series size: the greater of its row count and its hourly grid length."""
    return greatest(row_count, whole_hours(last_ts - first_ts) + 1)


@dataclass(frozen=True)
class SeriesSizes:
    """Key hashes of a table's oversized series. Reusable by any downstream step that only adds grid hours."""

    keys: Sequence[str]
    oversized: Sequence[int]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        size: Column | None = None,
        limit: int = MAX_SERIES_ROWS,
    ) -> SeriesSizes:
        """Find the series whose aggregate ``size`` (``series_size_bound`` by default) exceeds ``limit``.

        This eagerly runs a Spark job, but it reads only keys and timestamps and shuffles one row per series. In
        return, non-skewed series avoid the extra shuffles of chunking.
        """
        size = (
            series_size_bound(count("*"), F.min("ts"), F.max("ts"))
            if size is None
            else size
        )
        sizes = df.groupBy(_hash_keys(keys).alias("series")).agg(size.alias("size"))
        return cls(
            keys,
            [
                row.series
                for row in sizes.filter(col("size") > limit).take(_MAX_SKEWED_KEYS + 1)
            ],
        )

    @classmethod
    def of_spans(cls, spans: DataFrame, keys: Sequence[str]) -> SeriesSizes:
        """Find oversized series from materialized ``series_spans``, for callers that already compute them."""
        return cls.measure(
            spans,
            keys,
            F.max(series_size_bound(col("n_rows"), col("first_ts"), col("last_ts"))),
        )

    def of(self, keys: Sequence[str]) -> SeriesSizes:
        """Return these sizes, or raise a ValueError if they were measured for different series keys."""
        if list(keys) != list(self.keys):
            raise ValueError(
                f"the sizes are those of series by {list(self.keys)}, not by {list(keys)}"
            )
        return self

    def route(self, df: DataFrame, default_plan: Plan, chunked_plan: Plan) -> DataFrame:
        """Apply ``chunked_plan`` to oversized series and ``default_plan`` to the rest. The plans must be equivalent."""
        if not self.oversized:
            return default_plan(df)
        if len(self.oversized) > _MAX_SKEWED_KEYS:
            return chunked_plan(df)
        is_oversized = _hash_keys(self.keys).isin(self.oversized)
        return default_plan(df.filter(~is_oversized)).unionByName(
            chunked_plan(df.filter(is_oversized))
        )
