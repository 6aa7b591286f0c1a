"""Resample time series to a gap-free hourly grid, filling missing values by interpolation or forward fill.

A series' grid starts at its first timestamp and steps by one hour. A normal-sized series needs one shuffle and one
sort to deduplicate by version, find neighbouring values and explode each row into the missing hours after it.
Every window copies whole rows, so arrays are used instead when several columns are filled and a lookback follows.

An oversized series is first deduplicated by timestamp and then split into blocks of a fixed number of hours.
A summary table with one row per block supplies the nearest non-null values outside each block. Blocks are also
keyed by the offset within the hour, so off-grid rows, however many, land in blocks that never join to a grid.

Both window-based plans use these helper columns, in which hours are epoch hours:

    _at, _offset            a row's hour, and its offset within that hour
    _previous, _next        the hours of the neighbouring rows in the block
    _from, _to              the first and last grid hour of the block
    _hour                   the grid hour being filled
    _at_X                   the row's hour if column X is not null
    _before_X, _after_X     the nearest non-null values of X in the block; _before_at_X and so on are their hours
    _earlier_X, _later_X    the nearest non-null values of X outside the block
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    min_by,
    sequence,
    when,
)

from railtide.functions.clock import (
    from_epoch_hours,
    to_epoch_hours,
    hours_interval,
    offset_within_hour,
    whole_hours,
)
from railtide.functions.numbers import integer_divide
from railtide.operators.lookback import CHUNK_ROWS, Lookback, explode_overlapping_chunks
from railtide.operators.series_arrays import fill_series
from railtide.operators.sizing import estimate_num_partitions
from railtide.operators.skew import MAX_SERIES_ROWS, SeriesSizes, repartition_by_series
from railtide.operators.versions import keys_not_null, latest_versions
from railtide.session import repartition_for_fanout

_BOUNDARY_COLUMNS = ("earlier_at", "earlier", "later_at", "later")

_DUPLICATE_TIMESTAMP_ERROR = (
    "a series has two rows for the same time; name a version column to choose one"
)

# Types that Arrow represents and compares the same way as Spark.
_PLAIN_TYPES = {
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
    "timestamp_ntz",
}

# Explode a row into its own hour and the gap after it. A block's first row also covers the gap before it.
_EXPLODE_HOURS_SQL = f"""
    explode(sequence(
        if(_previous IS NULL, _from, _at),
        if(_next = _at,
           raise_error('{_DUPLICATE_TIMESTAMP_ERROR}'),
           coalesce(_next - 1, _to))))
"""


def series_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' hourly grid bounds, ``first_ts`` and ``last_ts``, and its row count, ``n_rows``.

    Duplicates and corrections do not change the grid, so it can be computed directly from a raw feed.
    """
    span_hours = whole_hours(F.max("ts") - F.min("ts"))
    return (
        df.filter(keys_not_null([*keys, "ts"]))
        .groupBy(*keys)
        .agg(
            F.min("ts").alias("first_ts"),
            (F.min("ts") + hours_interval(span_hours)).alias("last_ts"),
            count("*").alias("n_rows"),
        )
    )


@dataclass(frozen=True)
class _BlockLayout:
    """Block partitioning of a series: each block owns ``size`` hours and also reads the preceding ``overlap`` hours."""

    keys: Sequence[str]
    size: int
    overlap: int = 0

    @property
    def id(self) -> list[str]:
        return [*self.keys, "_offset", "_block"]

    @property
    def start(self) -> Column:
        return col("_block") * self.size

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every block that reads it, and repartition by block."""
        ts = col("ts")
        epoch_hours_df = df.withColumns(
            {"_at": to_epoch_hours(ts), "_offset": offset_within_hour(ts)}
        ).drop("ts")
        return repartition_for_fanout(
            epoch_hours_df.withColumn(
                "_block",
                explode_overlapping_chunks(col("_at"), self.size, self.overlap),
            ),
            *self.id,
        )

    def of_grids(self, spans_df: DataFrame) -> DataFrame:
        """Return one row per block of each series' grid, with its hour bounds ``_from`` and ``_to``."""
        first_hour = to_epoch_hours(col("first_ts"))
        last_hour = to_epoch_hours(col("last_ts"))
        block_numbers = sequence(
            integer_divide(first_hour, self.size), integer_divide(last_hour, self.size)
        )
        return spans_df.withColumn("_block", explode(block_numbers)).select(
            *self.keys,
            offset_within_hour(col("first_ts")).alias("_offset"),
            "_block",
            greatest(first_hour, self.start - self.overlap).alias("_from"),
            least(last_hour, self.start + (self.size - 1)).alias("_to"),
        )


def _non_null_hour_sql(name: str, condition: str = "true") -> str:
    return f"if(`{name}` IS NOT NULL AND {condition}, _at, NULL)"


def _previous_known_sql(name: str) -> tuple[str, str]:
    """Return SQL for the hour and value of the last non-null observation at or before a grid hour.

    Checks the source row first, then its block, then earlier blocks.
    """
    return (
        f"coalesce(if(_at <= _hour, `_at_{name}`, NULL), `_before_at_{name}`, `_earlier_at_{name}`)",
        f"coalesce(if(_at <= _hour, `{name}`, NULL), `_before_{name}`, `_earlier_{name}`)",
    )


def _next_known_sql(name: str) -> tuple[str, str]:
    """Return SQL for the hour and value of the first non-null observation after a grid hour."""
    return (
        f"coalesce(if(_at > _hour, `_at_{name}`, NULL), `_after_at_{name}`, `_later_at_{name}`)",
        f"coalesce(if(_at > _hour, `{name}`, NULL), `_after_{name}`, `_later_{name}`)",
    )


def _interpolation_sql(name: str) -> str:
    (left_hour, left), (right_hour, right) = _previous_known_sql(name), _next_known_sql(
        name
    )
    interpolated = f"{left} + ({right} - {left}) * (_hour - {left_hour}) / ({right_hour} - {left_hour})"
    return f"coalesce(if(_at = _hour, `{name}`, NULL), {interpolated}, {left})"


@dataclass(frozen=True)
class _GapFiller:
    """Execution strategies for ``fill_gaps`` and their shared steps."""

    keys: Sequence[str]
    interpolate: Sequence[str]
    carry: Sequence[str]
    version: str | None
    lookback: Lookback | None
    block_hours: int

    @property
    def columns(self) -> list[str]:
        return [*self.carry, *self.interpolate]

    def whole(self, df: DataFrame) -> DataFrame:
        """Fill each series in one task, using Arrow arrays if faster and the types allow it, else window functions."""
        windowed_df = self._in_windows(df)
        dtypes = dict(df.dtypes)
        is_arrow_compatible = (
            dtypes.get("ts") == "timestamp_ntz"
            and {*map(dtypes.get, [*self.keys, *self.carry])} <= _PLAIN_TYPES
        )
        if not (
            self.keys
            and len(self.columns) > 1
            and self.lookback
            and self.lookback.array_steps
            and is_arrow_compatible
        ):
            return windowed_df
        sort_cols = [
            "_series",
            *self.keys,
            "ts",
            *([self.version] if self.version else []),
        ]
        partitioned_df = repartition_by_series(
            df, self.keys, estimate_num_partitions(df.sparkSession, df.count())
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).select(
            *self.keys, "ts", *self.columns
        )
        duplicate_error = None if self.version else _DUPLICATE_TIMESTAMP_ERROR
        fill_batches = partial(
            fill_series,
            self.keys,
            self.interpolate,
            self.carry,
            duplicate_error,
            self.lookback.array_steps,
        )
        return sorted_df.mapInArrow(fill_batches, windowed_df.schema)

    def _in_windows(self, df: DataFrame) -> DataFrame:
        """Fill gaps with window functions, treating each series as a single block with null boundary values."""
        series_window = Window.partitionBy("_series", *self.keys)
        ordered_window = series_window.orderBy(
            "ts", *([self.version] if self.version else [])
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_superseded = (
            col("_next_ts").eqNullSafe(col("ts")) if self.version else lit(False)
        )
        on_grid_df = (
            repartition_by_series(df, self.keys)
            .withColumns(
                {
                    "_at": to_epoch_hours(col("ts")),
                    "_offset": offset_within_hour(col("ts")),
                }
            )
            .select(
                "*",
                lead("ts").over(ordered_window).alias("_next_ts"),
                min_by("_offset", "ts").over(unbounded_window).alias("_grid_offset"),
                F.max("ts").over(unbounded_window).alias("_last_ts"),
            )
            .filter((col("_offset") == col("_grid_offset")) & ~is_superseded)
        )
        neighbours_df = self._with_neighbours(
            on_grid_df, series_window.orderBy("ts")
        ).withColumn(
            "_to",
            when(
                col("_next").isNull(), to_epoch_hours(col("_last_ts") - col("_offset"))
            ),
        )
        boundary_cols = [
            f"NULL AS `_{side}_{name}`"
            for side in _BOUNDARY_COLUMNS
            for name in self.columns
        ]
        return self._emit(
            neighbours_df.selectExpr("*", "_at AS _from", *boundary_cols), ["_series"]
        ).drop("_series")

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Fill each block independently, including the overlap needed by its lookback."""
        layout = _BlockLayout(
            self.keys, self.block_hours, self.lookback.rows if self.lookback else 0
        )
        latest_df = (
            latest_versions(df, [*self.keys, "ts"], self.version, self.columns)
            if self.version
            else df
        )
        partitioned_df = layout.place(latest_df)
        grid_blocks_df = self._with_known_outside(
            layout.of_grids(series_spans(df, self.keys)), partitioned_df, layout
        )
        neighbours_df = self._with_neighbours(
            partitioned_df, Window.partitionBy(*layout.id).orderBy("_at")
        )
        filled_df = self._emit(
            grid_blocks_df.join(neighbours_df.hint("merge"), layout.id, "left"),
            ["_offset", "_block"],
        )
        return filled_df.filter(to_epoch_hours(col("ts")) >= layout.start).drop(
            "_offset", "_block"
        )

    def _with_known_outside(
        self, grid_blocks_df: DataFrame, partitioned_df: DataFrame, layout: _BlockLayout
    ) -> DataFrame:
        """Add each column's nearest non-null value, and its hour, before and after the range that each block reads."""
        before_next_block = f"_at < (_block + 1) * {layout.size} - {layout.overlap}"
        after_previous_block = f"_at >= _block * {layout.size}"
        sides = [
            ("earlier", "max", "lag", before_next_block),
            ("later", "min", "lead", after_previous_block),
        ]
        series_window = Window.partitionBy(*self.keys).orderBy("_block")
        boundary_aggs, boundary_cols = [], []
        for name in self.columns:
            for side, agg_func, window_func, condition in sides:
                hour_col = f"_{side}_at_{name}"
                value_col = f"_{side}_{name}"
                non_null_hour = _non_null_hour_sql(name, condition)
                boundary_aggs += [
                    f"{agg_func}({non_null_hour}) AS `{hour_col}`",
                    f"{agg_func}_by(`{name}`, {non_null_hour}) AS `{value_col}`",
                ]
                for column in (hour_col, value_col):
                    boundary_cols.append(
                        expr(f"{window_func}(`{column}`) IGNORE NULLS")
                        .over(series_window)
                        .alias(column)
                    )
        summary_df = partitioned_df.groupBy(*layout.id).agg(*map(expr, boundary_aggs))
        return grid_blocks_df.join(summary_df.hint("merge"), layout.id, "left").select(
            *layout.id, "_from", "_to", *boundary_cols
        )

    def _with_neighbours(self, df: DataFrame, block_window: WindowSpec) -> DataFrame:
        """Add the adjacent rows' hours and, per column, the nearest non-null values in the block and their hours.

        ``lead ... IGNORE NULLS`` looks ahead in one pass, whereas an unbounded following frame would take
        quadratic time and a descending window would need a second sort.
        """
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        neighbour_cols = {
            "_previous": last("_at").over(preceding_window),
            "_next": lead("_at").over(block_window),
        }
        for name in self.columns:
            for suffix, source in ((f"at_{name}", f"_at_{name}"), (name, name)):
                neighbour_cols[f"_before_{suffix}"] = expr(
                    f"last(`{source}`) IGNORE NULLS"
                ).over(preceding_window)
                neighbour_cols[f"_after_{suffix}"] = expr(
                    f"lead(`{source}`) IGNORE NULLS"
                ).over(block_window)
        non_null_hours = [
            f"{_non_null_hour_sql(name)} AS `_at_{name}`" for name in self.columns
        ]
        return df.selectExpr("*", *non_null_hours).withColumns(neighbour_cols)

    def _emit(self, neighbours_df: DataFrame, block_keys: Sequence[str]) -> DataFrame:
        """Explode rows into grid hours, fill values from the neighbour columns and apply any lookback."""
        all_non_null = " AND ".join(
            f"`{name}` IS NOT NULL" for name in self.interpolate
        )
        ts = from_epoch_hours(col("_hour"), col("_offset"))
        filled_df = (
            neighbours_df.withColumn("_hour", expr(_EXPLODE_HOURS_SQL))
            .withColumn("ts", ts)
            .selectExpr(
                *[f"`{name}`" for name in (*block_keys, *self.keys, "ts")],
                *[f"{_previous_known_sql(name)[1]} AS `{name}`" for name in self.carry],
                *[
                    f"{_interpolation_sql(name)} AS `{name}`"
                    for name in self.interpolate
                ],
                "NOT _at <=> _hour AS is_added",
                f"_at <=> _hour AND {all_non_null} AS is_measured",
            )
        )
        block_window = Window.partitionBy(*block_keys, *self.keys).orderBy("ts")
        return (
            self.lookback.derive(filled_df, block_window)
            if self.lookback
            else filled_df
        )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    interpolate: Sequence[str],
    carry: Sequence[str] = (),
    *,
    version: str | None = None,
    lookback: Lookback | None = None,
    sizes: SeriesSizes | None = None,
    max_series_rows: int = MAX_SERIES_ROWS,
    block_hours: int = CHUNK_ROWS,
) -> DataFrame:
    """Resample each series to one row per hour, from its first ``ts`` to its last, and fill missing values.

    Rows with a null key or off the hourly grid are dropped. Non-null values are preserved. Besides the keys,
    ``ts`` and the filled columns, the result has ``is_added`` (no input row had this timestamp) and ``is_measured``
    (an input row had this timestamp and no nulls in the ``interpolate`` columns).

    Args:
        interpolate: numeric columns to interpolate linearly in time. Trailing nulls are forward-filled;
            leading nulls stay null.
        carry: columns of any type to forward-fill.
        version: the column used to deduplicate rows by series and timestamp, keeping the highest value.
            If omitted, duplicates raise an error.
        lookback: columns to derive from the filled series in the same tasks, which saves a shuffle.
        sizes: precomputed series sizes, which save a pass over the data.
        max_series_rows: a series with more rows or grid hours is split into blocks of ``block_hours``.
    """
    if not interpolate:
        raise ValueError("name at least one column to interpolate")
    row_key = [*keys, "ts"]
    numeric_cols = [col(name).cast("double") for name in interpolate]
    valid_df = df.filter(keys_not_null(row_key)).select(
        *row_key, *([version] if version else []), *carry, *numeric_cols
    )
    sizes = (
        sizes.of(keys)
        if sizes
        else SeriesSizes.measure(valid_df, keys, limit=max_series_rows)
    )
    filler = _GapFiller(keys, interpolate, carry, version, lookback, block_hours)
    return sizes.route(valid_df, filler.whole, filler.in_blocks)
