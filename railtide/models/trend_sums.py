"""Aggregate series of any length into Gram matrices, the sufficient statistics of the changepoint model.

No task has to hold a whole series. Each block of rows is reduced independently, then combined by tree aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    nullifzero,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from railtide.functions.calendar import Holidays, holiday_index
from railtide.functions.clock import to_epoch_micros
from railtide.functions.numbers import integer_divide
from railtide.models.trend_terms import compute_block_gram_matrices
from railtide.operators.ordering import with_series_position
from railtide.operators.versions import nullify_non_finite
from railtide.schemas import require_columns
from railtide.scratch import materialize
from railtide.session import repartition_for_fanout

NUM_CHANGEPOINT_CANDIDATES = 25
BLOCK_ROWS = 8192

_MERGE_FAN_IN = 32


def select_valid_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys, ``ts`` and ``ridership``, dropping rows where any of them is null or non-finite."""
    require_columns(df, [*keys, "ts", "ridership"], "the history of the trend")
    return nullify_non_finite(
        df.select(*keys, "ts", col("ridership").cast("double"))
    ).na.drop()


def in_blocks(
    df: DataFrame, keys: Sequence[str], holidays: Holidays, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Materialize the valid rows with ``at`` (epoch microseconds), a ``holiday`` index and a ``block`` number."""
    ts, row_index = col("ts"), col("position") - 1
    derived_cols = {
        "at": to_epoch_micros(ts),
        "holiday": holiday_index(ts, holidays),
        "block": integer_divide(row_index, block_rows),
    }
    return materialize(
        with_series_position(select_valid_rows(df, keys), keys).withColumns(
            derived_cols
        ),
        "trend-rows",
    )


def compute_series_stats(
    df: DataFrame, keys: Sequence[str], max_candidates: int = NUM_CHANGEPOINT_CANDIDATES
) -> DataFrame:
    """Compute ``_scale``, ``_average`` and ``_times`` (first, candidates, last) per series from ``in_blocks`` output."""
    is_candidate = _is_changepoint_candidate(
        col("position") - 1, col("series_rows"), max_candidates
    )
    candidate_times = sort_array(collect_list(when(is_candidate, col("at"))))
    stats_df = df.groupBy(*keys).agg(
        concat(array(F.min("at")), candidate_times, array(F.max("at"))).alias("_times"),
        coalesce(nullifzero(F.max(F.abs("ridership"))), lit(1.0)).alias("_scale"),
        avg("ridership").alias("_average"),
    )
    return materialize(stats_df, "trend-series")


def compute_gram_matrices(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], n_holidays: int
) -> DataFrame:
    """Compute the Gram matrix (``products``) of each series present in both inputs.

    ``df`` is the output of ``in_blocks``. ``stats_df`` may have been computed from earlier rows.
    """

    @arrow_udf("array<double>")
    def gram_matrix_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from compute_block_gram_matrices(n_holidays, batch)

    blocks_df = (
        repartition_for_fanout(df, *keys, "block")
        .groupBy(*keys, "block")
        .agg(
            sort_array(collect_list(struct("at", "holiday", "ridership"))).alias("rows")
        )
        .join(stats_df, list(keys))
        .withColumn("products", gram_matrix_udf(struct("rows", "_times", "_scale")))
    )
    return _tree_sum_blocks(
        blocks_df, keys, (df.agg(F.max("block")).first()[0] or 0) + 1
    )


def _is_changepoint_candidate(
    row_index: Column, n_rows: Column, max_candidates: int
) -> Column:
    """Return whether a zero-based row is one of up to ``max_candidates`` spaced evenly over the first 80% of a series."""
    last_index = integer_divide(4 * n_rows, 5) - 1
    n_candidates = least(last_index, lit(max_candidates))
    nearest = F.round(try_divide(row_index * n_candidates, last_index))
    return nearest.between(1, n_candidates) & (
        F.round(try_divide(nearest * last_index, n_candidates)) == row_index
    )


def _tree_sum_blocks(
    blocks_df: DataFrame, keys: Sequence[str], max_blocks: int
) -> DataFrame:
    """Sum ``products`` per series by tree aggregation, with bounded fan-in and a deterministic order."""
    sorted_products = sort_array(collect_list(struct("block", "products"))).products
    parts = col("parts")
    total = aggregate(
        F.slice(parts, 2, _MERGE_FAN_IN),
        parts[0],
        lambda acc, part: zip_with(acc, part, lambda x, y: x + y),
    )
    while max_blocks > 1:
        grouped = blocks_df.groupBy(
            *keys, integer_divide(col("block"), _MERGE_FAN_IN).alias("merged")
        )
        blocks_df = grouped.agg(sorted_products.alias("parts")).withColumns(
            {"block": col("merged"), "products": total}
        )
        max_blocks = math.ceil(max_blocks / _MERGE_FAN_IN)
    return blocks_df.select(*keys, "products")
