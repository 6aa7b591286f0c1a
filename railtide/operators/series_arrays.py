"""Vectorized gap filling, lags and rolling statistics over sorted series. This code runs on the executors.

Each step uses the same order of floating-point operations as its window-function equivalent, so results are identical.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railtide.functions.clock import MICROS_PER_HOUR
from railtide.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes the columns of consecutive series and each row's zero-based position in its series; returns derived columns.
ArrayStep = Callable[[Mapping[str, pa.Array], np.ndarray], dict[str, pa.Array]]

# Short series are batched together up to roughly this many grid hours.
_BATCH_GRID_HOURS = 10_000


def lags(
    column: str,
    offsets: Mapping[str, int],
    columns: Mapping[str, pa.Array],
    place: np.ndarray,
) -> dict:
    """Return ``column`` lagged by each row offset in ``offsets``, keyed by output column name."""
    row_idx = np.arange(len(place))
    return {
        name: columns[column].take(pa.array(row_idx - lag, mask=place < lag))
        for name, lag in offsets.items()
    }


def _merged(
    moments: Mapping[int, tuple], blocks: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge block moments into a window frame's sum and sum of squared deviations. Undefined for incomplete frames."""
    sums = [np.roll(moments[length][0], lag) for lag, length in blocks]
    within_ss = sum(
        np.roll(moments[length][1], lag) for lag, length in blocks if length > 1
    )
    block_size = blocks[0][1]
    delta_sum = np.zeros_like(sums[0])
    delta_ss = np.zeros_like(sums[0])
    for block_sum, (_, length) in zip(sums[1:], blocks[1:]):
        delta = (
            block_sum if length == block_size else block_sum * block_size / length
        ) - sums[0]
        weighted_delta = delta if length == block_size else length / block_size * delta
        delta_sum += weighted_delta
        delta_ss += weighted_delta * delta
    return sum(sums), within_ss + delta_ss / block_size - delta_sum * delta_sum / sum(
        length for _, length in blocks
    )


def moving_statistics(
    column: str,
    frames: Mapping[tuple[str, str], Sequence[tuple[int, int]]],
    columns: Mapping[str, pa.Array],
    place: np.ndarray,
) -> dict:
    """Compute the rolling mean and sample standard deviation of ``column`` for each window frame.

    ``frames`` is keyed by the two output column names. Results are null if the frame is incomplete or contains a null.
    """
    values = columns[column].cast(pa.float64(), safe=False)
    statistics = {}
    moments = {1: (values.fill_null(0.0).to_numpy(), None)}
    for length in {length for blocks in frames.values() for _, length in blocks} - {1}:
        moments[length] = _merged(moments, [(lag, 1) for lag in range(length)])
    row_idx = np.arange(len(place))
    valid_run_length = row_idx - np.maximum.accumulate(
        np.where(values.is_null(), row_idx, row_idx - place - 1)
    )
    for (mean_col, std_col), blocks in frames.items():
        frame_lag = blocks[0][0]
        frame_size = sum(length for _, length in blocks)
        is_incomplete = (place < frame_lag) | (
            np.roll(valid_run_length, frame_lag) < frame_size
        )
        total, sum_sq_dev = _merged(moments, blocks)
        statistics[mean_col] = pa.array(total / frame_size, mask=is_incomplete)
        statistics[std_col] = pa.array(
            np.sqrt(sum_sq_dev / max(frame_size - 1, 1)),
            mask=is_incomplete | (frame_size == 1),
        )
    return statistics


def _find_series_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each series, followed by the total row count."""
    key_changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    return np.flatnonzero(np.r_[True, np.logical_or.reduce(key_changes), True])


def _timestamps_and_grid_sizes(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's timestamp in microseconds and each series' grid size in hours."""
    ts = batch["ts"].cast(pa.int64()).to_numpy()
    return ts, (ts[offsets[1:] - 1] - ts[offsets[:-1]]) // MICROS_PER_HOUR + 1


def _rebatch_by_series(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input on series boundaries, exceeding the target grid size by at most one series."""
    pending = []
    for batch in filter(len, batches):
        (combined,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        starts = _find_series_offsets(combined, keys)[:-1]
        _, grid_sizes = _timestamps_and_grid_sizes(combined, starts)
        _, split_idx = np.unique(
            (grid_sizes.cumsum() - grid_sizes) // _BATCH_GRID_HOURS, return_index=True
        )
        yield from (
            combined[start:end]
            for start, end in pairwise([*starts[split_idx], starts[-1]])
        )
        pending = [combined[starts[-1] :]]
    yield from pending


def _find_known_neighbours(
    at: np.ndarray, series: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each grid hour, return the index into ``at`` of the last known value at or before it.

    Also return masks for whether that value and the next known one belong to the hour's series.
    """
    left = np.bincount(at, minlength=len(series)).cumsum() - 1
    known_series = np.r_[series[at], -1]
    return left, known_series[left] == series, known_series[left + 1] == series


def _interpolate(known: pa.Array, at: np.ndarray, series: np.ndarray) -> pa.Array:
    (left, has_left, has_right), values = (
        _find_known_neighbours(at, series),
        np.r_[known.to_numpy(), 0.0],
    )
    is_interior_gap = has_left & has_right
    is_interior_gap[at] = False
    filled = values[left]
    gap_idx = np.flatnonzero(is_interior_gap)
    prev = left[is_interior_gap]
    filled[gap_idx] += (
        (values[prev + 1] - values[prev])
        * (gap_idx - at[prev])
        / (at[prev + 1] - at[prev])
    )
    return pa.array(filled, mask=~has_left)


def _forward_fill(known: pa.Array, at: np.ndarray, series: np.ndarray) -> pa.Array:
    left, has_left, _ = _find_known_neighbours(at, series)
    return known.take(pa.array(left, mask=~has_left))


def fill_series(
    keys: Sequence[str],
    interpolate: Sequence[str],
    carry: Sequence[str],
    repeat_error: str | None,
    steps: Sequence[ArrayStep],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Gap-fill series sorted by keys, timestamp and version, then apply ``steps``.

    Duplicate grid hours keep the last row, or raise a ValueError with the message ``repeat_error`` if it is set.
    """
    for batch in _rebatch_by_series(batches, keys):
        offsets = _find_series_offsets(batch, keys)
        (ts, grid_sizes), starts, row_counts = (
            _timestamps_and_grid_sizes(batch, offsets),
            offsets[:-1],
            np.diff(offsets),
        )
        series_ids, grid_starts = (
            np.repeat(np.arange(len(grid_sizes)), grid_sizes),
            grid_sizes.cumsum() - grid_sizes,
        )
        positions = np.arange(len(series_ids)) - grid_starts[series_ids]

        elapsed_hours, remainder = np.divmod(
            ts - np.repeat(ts[starts], row_counts), MICROS_PER_HOUR
        )
        grid_idx = np.where(
            remainder == 0, elapsed_hours + np.repeat(grid_starts, row_counts), -1
        )
        keep_mask = (grid_idx >= 0) & (grid_idx != np.r_[grid_idx[1:], -1])
        if repeat_error and keep_mask.sum() < (grid_idx >= 0).sum():
            raise ValueError(repeat_error)

        columns = {key: batch[key].take(starts[series_ids]) for key in keys}
        columns["ts"] = pa.array(
            ts[starts][series_ids] + positions * MICROS_PER_HOUR, batch["ts"].type
        )
        valid_masks = {
            name: keep_mask & np.asarray(batch[name].is_valid())
            for name in (*carry, *interpolate)
        }
        for name, valid_mask in valid_masks.items():
            fill_fn = _forward_fill if name in carry else _interpolate
            columns[name] = fill_fn(
                batch[name].filter(valid_mask), grid_idx[valid_mask], series_ids
            )
        measured_mask = np.logical_and.reduce(
            [valid_masks[name] for name in interpolate]
        )
        columns["is_added"] = pa.array(
            np.bincount(grid_idx[keep_mask], minlength=len(series_ids)) == 0
        )
        columns["is_measured"] = pa.array(
            np.bincount(grid_idx[measured_mask], minlength=len(series_ids)) > 0
        )
        for step in steps:
            columns |= step(columns, positions)
        yield pa.record_batch(columns)
