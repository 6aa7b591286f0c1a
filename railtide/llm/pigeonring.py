"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of ``distance + 1`` segments. If two fingerprints are within the distance, there is a
start segment from which every chain of consecutive segments stays within its proportional share of that distance: a
chain of n segments differs in fewer than n bits. The shuffle key enforces this for the first segments of the chain, the
rest are filtered within each bucket, and only candidate pairs that pass every filter get the full Hamming check.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from railtide.llm.arrays import chunk_slices, flatten_lists
from railtide.llm.components import merge_sets
from railtide.llm.frames import broadcast_if_small
from railtide.scratch import materialize

FINGERPRINT_BITS = 64
MAX_DISTANCE = 7
BLOCK_ROWS = 512

# Above this many blocks, tiling a bucket replicates its rows more than rekeying it with a longer chain would.
_MAX_BLOCKS = 4
_TARGET_BUCKET_ROWS = 16
_ROWS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class Ring:
    """The segment layout and error budgets for a given Hamming distance."""

    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance <= MAX_DISTANCE:
            raise ValueError(f"the bit distance must be between 0 and {MAX_DISTANCE}")

    @property
    def segments(self) -> int:
        return self.distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.distance // self.segments

    def halves(self, start: int, length: int) -> list[int]:
        """Return the bit mask of each half segment in a chain."""
        num_halves = 2 * self.segments
        indices = (half % num_halves for half in range(2 * start, 2 * (start + length)))
        return [
            (1 << (FINGERPRINT_BITS * (half + 1) // num_halves))
            - (1 << (FINGERPRINT_BITS * half // num_halves))
            for half in indices
        ]

    def key_masks(self, start: int, length: int) -> Iterator[int]:
        """Yield key masks such that any pair within budget up to ``length`` segments matches on at least one."""
        halves = self.halves(start, length)
        for excluded in combinations(range(len(halves)), self.budget(length)):
            if all(
                num_errors <= self.budget(half // 2 + 1)
                for num_errors, half in enumerate(excluded, 1)
            ):
                yield sum(
                    mask for half, mask in enumerate(halves) if half not in excluded
                )

    def tables(self, length: int) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` of each hash table that keys fingerprints by a chain of ``length`` segments."""
        return [
            (start, mask)
            for start in range(self.segments)
            for mask in self.key_masks(start, length)
        ]

    def parents(self, length: int) -> list[int]:
        """Return, for each of ``tables``, the index of a table one segment shorter whose buckets it subdivides."""
        parent_tables = self.tables(length - 1)
        return [
            next(
                index
                for index, (parent_start, parent_mask) in enumerate(parent_tables)
                if parent_start == start and parent_mask & mask == parent_mask
            )
            for start, mask in self.tables(length)
        ]

    def key_length(self, num_rows: int) -> int:
        """Return the shortest chain length of two or more whose keys rarely collide for unrelated fingerprints."""
        for length in range(2, self.segments):
            if (
                num_rows
                <= _TARGET_BUCKET_ROWS << next(self.key_masks(0, length)).bit_count()
            ):
                return length
        return self.segments


def build_similarity_edges(
    fingerprints: DataFrame,
    distance: int,
    key_length: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` that have the same connected components as all pairs within ``distance``.

    ``fingerprints`` must be materialized, with distinct values in ``fingerprint``. Tasks emit spanning forests rather
    than all pairs. To handle skew, a bucket much larger than ``block_rows`` is rekeyed with progressively longer
    chains. Buckets still over that size are split into blocks, and each pair of blocks is compared as a separate tile.
    Neither this nor ``key_length`` affects the connected components.
    """
    ring = Ring(distance)

    def build_spanning_forests(length: int, tiled: DataFrame) -> DataFrame:
        starts = np.array([start for start, _ in ring.tables(length)])
        return (
            tiled.repartition("table", "key", "tile")
            .groupBy("table", "key", "tile")
            .agg(collect_list("fingerprint").alias("members"))
            .filter(size("members") > 1)
            .select("table", "members")
            .mapInArrow(
                partial(_find_tile_edges, ring=ring, starts=starts), "a long, b long"
            )
        )

    tiles_by_length = _tiles_by_chain_length(
        fingerprints,
        ring,
        key_length or ring.key_length(fingerprints.count()),
        block_rows,
    )
    return reduce(
        DataFrame.union,
        (build_spanning_forests(length, tiled) for length, tiled in tiles_by_length),
    )


def _tiles_by_chain_length(
    df: DataFrame, ring: Ring, length: int, block_rows: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each required chain length with the rows to compare at that length, keyed and assigned to tiles."""
    df = df.select("fingerprint", lit(0).alias("table"))
    parents = [0] * len(ring.tables(length))
    is_oversized = col("blocks") > _MAX_BLOCKS
    while True:
        keyed = _with_bucket_keys(df, ring.tables(length), parents)
        bucket_sizes = keyed.groupBy("table", "key").agg(
            ceil(F.count("*") / block_rows).alias("blocks")
        )
        large_buckets = materialize(
            bucket_sizes.filter(col("blocks") > 1), "crowded-buckets"
        )
        with_block_counts = keyed.join(
            broadcast_if_small(large_buckets), ["table", "key"], "left"
        ).fillna({"blocks": 1})
        if length == ring.segments or large_buckets.filter(is_oversized).isEmpty():
            yield length, _with_tiles(with_block_counts)
            return
        yield length, _with_tiles(with_block_counts.filter(~is_oversized))
        df = materialize(
            with_block_counts.filter(is_oversized).select("fingerprint", "table"),
            "overfull-buckets",
        )
        length += 1
        parents = ring.parents(length)


def _with_bucket_keys(
    df: DataFrame, tables: list[tuple[int, int]], parents: list[int]
) -> DataFrame:
    """Explode each row into one row per child of its current ``table``, with the bucket ``key`` for that child."""
    children = [[] for _ in range(max(parents) + 1)]
    for index, ((_, mask), parent) in enumerate(zip(tables, parents)):
        children[parent].append(
            {"table": index, "mask": int(np.uint64(mask).view(np.int64))}
        )
    lookup = from_json(
        lit(json.dumps(children)), "array<array<struct<table: int, mask: long>>>"
    )
    with_masks = df.select("fingerprint", inline(get(lookup, "table")))
    return with_masks.select(
        "fingerprint", "table", col("fingerprint").bitwiseAND(col("mask")).alias("key")
    )


def _with_tiles(df: DataFrame) -> DataFrame:
    """Add ``tile``. In a bucket with several ``blocks``, replicate each row once per other block to compare against."""
    num_blocks = col("blocks")
    other_block = col("other")
    own_block = pmod(xxhash64("fingerprint"), num_blocks)
    return (
        df.withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .filter((own_block != other_block) | (num_blocks == 1))
        .select(
            "fingerprint",
            "table",
            "key",
            (
                least(own_block, other_block) * num_blocks
                + greatest(own_block, other_block)
            ).alias("tile"),
        )
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], ring: Ring, starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(
            batch["members"].value_lengths().to_numpy(), _ROWS_PER_CHUNK
        ):
            members, offsets = flatten_lists(batch["members"][chunk])
            yield _spanning_forest(
                members, offsets, starts[batch["table"][chunk].to_numpy()], ring
            )


def _spanning_forest(
    members: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ring: Ring
) -> pa.RecordBatch:
    """Return a spanning forest of matching pairs, comparing members at increasing offsets in all tiles at once."""
    chain_masks = {
        length: np.array(
            [sum(ring.halves(start, length)) for start in range(ring.segments)],
            np.uint64,
        )
        for length in range(2, ring.segments)
    }
    tile_sizes = np.diff(offsets)
    tile_end = np.repeat(offsets[1:], tile_sizes)
    chain_start = np.repeat(starts, tile_sizes)
    nodes, node_index = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(nodes))
    active = np.arange(len(members))
    for step in count(1):
        active = active[active + step < tile_end[active]]
        if not len(active):
            break
        candidates = active
        diff_bits = bits[active] ^ bits[active + step]
        for length, masks in chain_masks.items():
            within_budget = np.bitwise_count(
                diff_bits & masks[chain_start[candidates]]
            ) <= ring.budget(length)
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= ring.distance]
        roots = merge_sets(roots, node_index[candidates], node_index[candidates + step])
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
