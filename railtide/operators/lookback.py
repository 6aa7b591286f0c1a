"""Columns computed from a fixed number of preceding rows in a series: lags, rolling statistics and histories.

A ``Lookback`` defines what to compute and how many preceding rows it reads. That lets a series of any length be
split into overlapping chunks that are computed independently, each starting with a copy of the rows just before it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lead,
    row_number,
    sequence,
)

from railtide.functions.clock import week_start
from railtide.functions.numbers import integer_divide
from railtide.operators.ordering import (
    with_position_from_offsets,
    with_series_position,
    with_table_offset,
)
from railtide.operators.series_arrays import ArrayStep, lags, moving_statistics
from railtide.operators.skew import MAX_SERIES_ROWS, SeriesSizes, repartition_by_series
from railtide.operators.versions import keys_not_null, deduplicate_by_version
from railtide.scratch import materialize

# With up to two weeks of overlap, a chunk stays under the 4,096 rows that a window buffers on the heap.
CHUNK_ROWS = 3360

# Spark re-aggregates a sliding frame for every row. Merging seven daily aggregates into a week is much cheaper.
_SUBFRAME_ROWS = 24


@dataclass(frozen=True)
class Lookback:
    """Columns that ``derive`` adds over an ordered window, reading at most ``rows`` preceding rows.

    The optional ``array_steps`` compute the same columns on the arrays of sorted series.
    """

    rows: int
    derive: Callable[[DataFrame, WindowSpec], DataFrame]
    array_steps: tuple[ArrayStep, ...] = ()

    def __add__(self, other: Lookback) -> Lookback:
        """Combine two lookbacks into a single pass. Neither may depend on the other's output columns."""
        return Lookback(
            max(self.rows, other.rows),
            lambda df, window: other.derive(self.derive(df, window), window),
            (
                self.array_steps + other.array_steps
                if self.array_steps and other.array_steps
                else ()
            ),
        )


def _require_positive(values: Sequence[int], label: str) -> None:
    if not values or min(values) < 1:
        raise ValueError(
            f"{label} must be positive numbers of rows, got {list(values)}"
        )


def lag_name(column: str, offset: int) -> str:
    """Return the output column name for ``column`` lagged by ``offset`` rows."""
    return f"{column}_lag_{offset}"


def rolling_names(column: str, size: int) -> tuple[str, str]:
    """Return the column names for the rolling mean and standard deviation of ``column`` over ``size`` rows."""
    return f"{column}_roll_mean_{size}", f"{column}_roll_std_{size}"


def lagged(column: str, offsets: Sequence[int]) -> Lookback:
    """Build a lookback that lags ``column`` by each of ``offsets`` rows, giving null where no such row exists."""
    _require_positive(offsets, "lags")

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                lag_name(column, offset): lag(column, offset).over(window)
                for offset in offsets
            }
        )

    offsets_by_name = {lag_name(column, offset): offset for offset in offsets}
    return Lookback(max(offsets), add_lags, (partial(lags, column, offsets_by_name),))


def _split_frame(size: int, end_offset: int) -> list[tuple[int, int]]:
    """Split a window frame into subframes, each given as (lag of its last row, length)."""
    length = max(_SUBFRAME_ROWS, math.isqrt(size))
    return [
        (end_offset + start, min(length, size - start))
        for start in range(0, size, length)
    ]


def _merge_moments(
    df: DataFrame, window: WindowSpec, frames: dict[str, list[tuple[int, int]]]
) -> DataFrame:
    """Add ``_sum_<frame>`` and ``_squares_<frame>`` (sum of squared deviations) by merging each frame's subframes.

    The total sum of squares is the within-subframe plus the between-subframe sum (Chan, Golub and LeVeque, 1979).
    The latter is computed relative to the latest subframe, which avoids catastrophic cancellation and gives 0 for
    constant values. A null in any subframe makes the frame null.
    """
    lag_cols: dict[str, Column] = {}

    def register_lag(name: str, offset: int) -> str:
        if offset == 0:
            return name
        lag_cols[f"{name}_back_{offset}"] = expr(f"lag({name}, {offset})").over(window)
        return f"{name}_back_{offset}"

    merged_cols = {}
    for frame, subframes in frames.items():
        lengths = [length for _, length in subframes]
        sum_cols = [
            register_lag(f"_sum_{length}", offset) for offset, length in subframes
        ]
        within_squares = [
            register_lag(f"_squares_{length}", offset)
            for offset, length in subframes
            if length > 1
        ]
        merged_cols[f"_sum_{frame}"] = expr(" + ".join(sum_cols))
        merged_cols[f"_squares_{frame}"] = expr(
            " + ".join([*within_squares, _between_group_squares_sql(sum_cols, lengths)])
        )
    return df.withColumns(lag_cols).withColumns(merged_cols).drop(*lag_cols)


def _between_group_squares_sql(sum_cols: Sequence[str], lengths: Sequence[int]) -> str:
    """Return SQL for the sum of squared deviations of subframe means from the frame mean, weighted by length."""
    if len(sum_cols) == 1:
        return "0D"
    full_length = lengths[0]
    deltas = []
    squared_deltas = []
    for sum_col, length in zip(sum_cols[1:], lengths[1:]):
        scaled_sum, weight = (
            (sum_col, "")
            if length == full_length
            else (
                f"{sum_col} * {full_length} / {length}",
                f"{length / full_length}D * ",
            )
        )
        delta = f"({scaled_sum} - {sum_cols[0]})"
        deltas.append(f"{weight}{delta}")
        squared_deltas.append(f"{weight}{delta} * {delta}")
    return f"({' + '.join(squared_deltas)}) / {full_length} - pow({' + '.join(deltas)}, 2) / {sum(lengths)}"


def rolling(
    column: str, sizes: Sequence[int], include_current: bool = True
) -> Lookback:
    """Build a lookback for the rolling mean and sample standard deviation of ``column`` over each of ``sizes`` rows.

    Results are null if the frame is incomplete or contains a null. The frame ends at the current row, or at the
    previous row if ``include_current`` is False.
    """
    _require_positive(sizes, "window sizes")
    end_offset = 0 if include_current else 1
    frames = {f"of_{size}": _split_frame(size, end_offset) for size in sizes}
    lengths = sorted({length for frame in frames.values() for _, length in frame} - {1})
    subframes = {
        str(length): [(offset, 1) for offset in range(length)] for length in lengths
    }

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        values_df = df.withColumn("_sum_1", col(column).cast("double"))
        moments_df = _merge_moments(
            _merge_moments(values_df, window, subframes), window, frames
        )
        stat_cols = {}
        for size in sizes:
            mean_col, stddev_col = rolling_names(column, size)
            stat_cols[mean_col] = col(f"_sum_of_{size}") / size
            stat_cols[stddev_col] = expr(
                f"sqrt(try_divide(_squares_of_{size}, {size - 1}))"
            )
        helper_cols = [
            f"_{moment}_{name}"
            for moment in ("sum", "squares")
            for name in ("1", *subframes, *frames)
        ]
        return moments_df.withColumns(stat_cols).drop(*helper_cols)

    frames_by_names = {
        rolling_names(column, size): frames[f"of_{size}"] for size in sizes
    }
    return Lookback(
        max(sizes) - 1 + end_offset,
        add_rolling_stats,
        (partial(moving_statistics, column, frames_by_names),),
    )


def preceding_values(column: str, length: int, output_col: str) -> Lookback:
    """Build a lookback that collects the non-null ``column`` values of the preceding ``length`` rows, oldest first."""
    _require_positive([length], "history lengths")

    def add_history(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            output_col, collect_list(column).over(window.rowsBetween(-length, -1))
        )

    return Lookback(length, add_history)


def explode_overlapping_chunks(
    position: Column, chunk_rows: int, overlap: int
) -> Column:
    """Explode a position into the chunks that read it: its own and any starting within ``overlap`` rows after it."""
    chunk_id = integer_divide(position, chunk_rows)
    return (
        explode(sequence(chunk_id, integer_divide(position + overlap, chunk_rows)))
        if overlap
        else chunk_id
    )


def apply_lookback_by_position(
    df: DataFrame, keys: Sequence[str], lookback: Lookback, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Apply a lookback to rows that are numbered consecutively in ``position`` within each group."""
    position = col("position")
    chunked_df = df.withColumn(
        "_chunk", explode_overlapping_chunks(position, chunk_rows, lookback.rows)
    )
    derived_df = lookback.derive(
        chunked_df, Window.partitionBy(*keys, "_chunk").orderBy(position)
    )
    return derived_df.filter(
        col("_chunk") == integer_divide(position, chunk_rows)
    ).drop("_chunk")


def apply_lookback_by_series(
    df: DataFrame,
    keys: Sequence[str],
    lookback: Lookback,
    *,
    version: str | None = None,
    numbered: bool = False,
    sizes: SeriesSizes | None = None,
    max_series_rows: int = MAX_SERIES_ROWS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply a lookback within each series in time order. Frames are row-based, so the series may have gaps.

    Rows with a null key or timestamp are dropped.

    Args:
        version: the column used to deduplicate rows by series and timestamp, keeping the highest value.
            It is dropped from the result.
        numbered: also add the columns of ``with_series_position``.
        sizes: precomputed series sizes, which save a pass over the data.
        max_series_rows: a series with more rows is split into chunks of ``chunk_rows``.
    """

    def apply_unchunked(series_df: DataFrame) -> DataFrame:
        series_df = repartition_by_series(series_df, keys)
        series_window = Window.partitionBy("_series", *keys).orderBy("ts")
        if version:
            is_superseded = (
                lead("ts")
                .over(series_window.orderBy("ts", version))
                .eqNullSafe(col("ts"))
            )
            series_df = (
                series_df.withColumn("_old", is_superseded)
                .filter(~col("_old"))
                .drop("_old", version)
            )
        unbounded_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position_cols = {
            "position": row_number().over(series_window).cast("long"),
            "series_rows": count("*").over(unbounded_window),
        }
        return lookback.derive(
            series_df.withColumns(position_cols), series_window
        ).drop("_series")

    def apply_chunked(series_df: DataFrame) -> DataFrame:
        if version:
            series_df = deduplicate_by_version(series_df, [*keys, "ts"], version)
        return apply_lookback_by_position(
            with_series_position(series_df, keys), keys, lookback, chunk_rows
        )

    valid_df = df.filter(keys_not_null([*keys, "ts"]))
    sizes = (
        sizes.of(keys)
        if sizes
        else SeriesSizes.measure(valid_df, keys, count("*"), max_series_rows)
    )
    derived_df = sizes.route(valid_df, apply_unchunked, apply_chunked)
    return derived_df if numbered else derived_df.drop("position", "series_rows")


def apply_lookback_globally(
    df: DataFrame, keys: Sequence[str], lookback: Lookback, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Apply a lookback to the table as one sequence, ordered by ``keys`` and timestamp, across series boundaries.

    The result includes ``position``, the 1-based row number in that sequence.
    """
    bucket_keys = [*keys, "_week"]
    bucketed_df = materialize(df.withColumn("_week", week_start(col("ts"))), "sequence")
    offsets_df = with_table_offset(
        bucketed_df.groupBy(*bucket_keys).agg(count("*").alias("_rows")),
        bucket_keys,
        col("_rows"),
    )
    return apply_lookback_by_position(
        with_position_from_offsets(bucketed_df, offsets_df, bucket_keys).drop(
            "_week", "_rows"
        ),
        [],
        lookback,
        chunk_rows,
    )
