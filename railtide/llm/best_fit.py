"""Bulk-synchronous best-fit bin packing of variable-length pieces into fixed-capacity sequences.

Each superstep range-partitions and sorts the pending pieces together with the gaps (free space in open sequences) by
descending size. Scanning that order with a stack, where gaps push and pieces pop, would assign each piece the smallest
free gap that fits. The stack is never built: its height at any row is derived from the row counts of the preceding
ranges, and a piece matches the gap last pushed at its height. Pieces that compete for the same gap are therefore
resolved by rank, and all matches are computed in parallel. The gaps are then updated, and unmatched rows carry over to
the next superstep.

A gap gets one slot for each time the largest pending piece that fits it can be placed there, so even very small pieces
need few supersteps. Only row counts per range and size are collected to the driver: at most twice the capacity plus
the number of ranges.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from railtide.llm.frames import source_partition_id, materialize_with_row_key
from railtide.scratch import materialize
from railtide.session import create_literal_df

_EVENT_COLUMNS = ("size", "is_gap", "tie", "id")
_RUN_KEY_COLUMNS = ("range", "size", "is_gap")
_RUN_SCHEMA = "range long, size long, is_gap boolean, first long, step long, height long, lowest long"


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces into sequences and return each piece's ``id``, ``sequence_id`` and ``offset``.

    Each piece must have a unique ``id`` and a ``size`` from 1 to ``capacity``. Pieces of equal size are ordered by
    ``tie``, then ``id``, so the result is independent of partitioning. Sequences are numbered consecutively from 0 and
    filled contiguously from offset 0.
    """
    spark = pieces.sparkSession
    events = pieces.withColumn("is_gap", lit(False)).select(*_EVENT_COLUMNS)
    placements = [
        create_literal_df(spark, [], "id long, sequence_id long, offset long")
    ]
    num_sequences = 0
    while True:
        sorted_events = materialize_with_row_key(
            events.orderBy(desc("size"), desc("is_gap"), "tie", "id"), "packing-order"
        )
        sorted_events = sorted_events.withColumn("range", source_partition_id())
        runs = (
            sorted_events.groupBy(*_RUN_KEY_COLUMNS)
            .agg(count("*").alias("rows"), F.min("row_key").alias("first"))
            .toPandas()
        )
        if runs.is_gap.all():
            break

        # Represent new sequences as full-capacity gaps in a range that sorts before all others.
        num_new = _min_sequences_needed(runs, capacity)
        new_run_key = {"range": -1, "size": capacity, "is_gap": True}
        new_gaps = spark.range(num_sequences, num_sequences + num_new).withColumns(
            {name: lit(value) for name, value in new_run_key.items()}
            | {"tie": lit(0), "row_key": col("id") - (num_sequences + num_new)}
        )
        run_heights = _compute_stack_heights(
            pd.concat(
                [
                    pd.DataFrame([new_run_key | {"rows": num_new, "first": -num_new}]),
                    runs,
                ]
            ),
            capacity,
        )
        heights_df = broadcast(
            create_literal_df(spark, run_heights.to_dict("records"), _RUN_SCHEMA)
        )
        matches, events = _match_pieces_to_gaps(
            sorted_events.unionByName(new_gaps).join(
                heights_df, list(_RUN_KEY_COLUMNS)
            ),
            capacity,
        )
        placements.append(matches)
        num_sequences += num_new
        if (run_heights.height + run_heights.rows * run_heights.step).min() >= 0:
            break
    return reduce(DataFrame.union, placements)


def _min_sequences_needed(runs: pd.DataFrame, capacity: int) -> int:
    """Return the number of sequences to open in this superstep, a lower bound for any packing of the pending pieces."""
    sizes = np.arange(capacity + 1)
    piece_counts, gap_counts = (
        _size_histogram(subset, capacity)
        for subset in (runs[~runs.is_gap], runs[runs.is_gap])
    )
    pieces_at_least = _reverse_cumsum(piece_counts)
    gaps_at_least = _reverse_cumsum(gap_counts)
    # Pieces over half the capacity cannot share a sequence with each other. Place them first so that smaller pieces
    # try the resulting gaps before any others.
    if num_large_pieces := pieces_at_least[capacity // 2 + 1]:
        return int(num_large_pieces)
    volume_bound = -(
        -_reverse_cumsum((piece_counts - gap_counts) * sizes).max() // capacity
    )
    excess_by_size = {
        size: pieces_at_least[size] - gaps_at_least[size::size].sum()
        for size in sizes[piece_counts > 0]
    }
    count_bounds = (
        -(-excess // (capacity // size)) for size, excess in excess_by_size.items()
    )
    return int(max(0, volume_bound, *count_bounds))


def _compute_stack_heights(runs: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Add each run's per-row change in stack height (``step``), starting ``height`` and ``lowest`` height.

    ``lowest`` is the minimum stack height after the run for gaps, and before the run for pieces. In both cases, only
    rows above that height are matched.
    """
    runs = runs.sort_values("first")
    sizes = np.arange(capacity + 1)
    largest_fitting = np.maximum.accumulate(
        sizes * (_size_histogram(runs[~runs.is_gap], capacity) > 0)
    )
    slots = np.floor_divide(
        sizes, largest_fitting, out=np.zeros_like(sizes), where=largest_fitting > 0
    )
    step = np.where(runs.is_gap, slots[runs["size"]], -1)
    heights = np.concatenate([[0], np.cumsum(runs.rows * step)])
    prefix_min = np.minimum.accumulate(heights)[:-1]
    suffix_min = np.minimum.accumulate(heights[::-1])[::-1][1:]
    return runs.assign(
        step=step,
        height=heights[:-1],
        lowest=np.where(runs.is_gap, suffix_min, prefix_min),
    )


def _match_pieces_to_gaps(
    events: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return one superstep's placements and the remaining pieces and gaps. Gaps too small for any piece are dropped."""
    height_before = col("height") + (col("row_key") - col("first")) * col("step")
    bottom = least(height_before, height_before + col("step"))
    top = greatest(height_before, height_before + col("step"))
    active_events = events.where(col("step") != 0)
    has_match = top > col("lowest")

    levels = sequence(greatest(bottom, "lowest") + 1, top)
    last_pushed_gap = lag(struct("id", "size")).over(
        Window.partitionBy("level").orderBy("row_key")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("row_key")
    matches = materialize(
        active_events.where(has_match)
        .select("id", "size", "is_gap", "row_key", explode(levels).alias("level"))
        .withColumn("gap", last_pushed_gap)
        .where(~col("is_gap"))
        .withColumn("sequence_id", col("gap.id"))
        .select(
            "id",
            "size",
            "sequence_id",
            (col("gap.size") - F.sum("size").over(sequence_window)).alias("left"),
            lead("id").over(sequence_window).isNull().alias("is_last"),
        ),
        "placements",
    )
    open_sequences = matches.where(col("is_last") & (col("left") > 0))
    updated_gaps = open_sequences.select(
        col("left").alias("size"), lit(True).alias("is_gap"), lit(0), "sequence_id"
    )
    offset = capacity - col("left") - col("size")
    remaining = (
        active_events.where(~has_match).select(*_EVENT_COLUMNS).union(updated_gaps)
    )
    return matches.select("id", "sequence_id", offset.alias("offset")), remaining


def _size_histogram(runs: pd.DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    np.add.at(counts, runs["size"].to_numpy(), runs.rows.to_numpy())
    return counts


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]
