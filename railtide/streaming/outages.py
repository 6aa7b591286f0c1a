"""Track the gaps in each station's feed, and close them as late readings arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    getbit,
    inline,
    lead,
    lit,
    shiftleft,
    shiftright,
)

from railtide.functions.clock import (
    from_epoch_hours,
    to_epoch_hours,
    hours_interval,
    timestamp_ntz_literal,
    offset_within_hour,
    whole_hours,
)
from railtide.operators.versions import keys_not_null
from railtide.schemas import STATION_HOUR_KEYS, STATION_KEYS
from railtide.scratch import CacheFn
from railtide.streaming.base import SPARSE_PART_DAYS, STATION_FEED, LiveJob

# Sentinel ``next_seen`` for a series' latest interval; the column is part of the key, so it cannot be null.
_OPEN_INTERVAL_END = datetime.max

_HOURS_PER_BITMAP = 48


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's (first_seen, last_seen) intervals that overlap or are at most an hour apart."""
    window = Window.partitionBy(*keys).orderBy("first_seen", "last_seen")
    prev_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_gap", col("first_seen") > prev_max_end + hours_interval(1)
        )
        .withColumn("stretch", count_if("follows_gap").over(window))
        .groupBy(*keys, "stretch")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("stretch")
    )


def build_contiguous_intervals(readings: DataFrame) -> DataFrame:
    """Aggregate readings into contiguous intervals of up to two days each; adjacent intervals are not yet merged.

    Readings are combined map-side into hourly bitmaps before the shuffle. Intervals that start in the same clock
    hour are then merged, which bounds the size of a series however many off-hour timestamps it has.
    """
    hour = to_epoch_hours(col("ts"))
    bitmap = col("seen")
    bit_index = (hour % _HOURS_PER_BITMAP).cast("int")
    bitmaps = (
        readings.filter(keys_not_null(STATION_HOUR_KEYS))
        .groupBy(
            (hour - bit_index).alias("base"),
            *STATION_KEYS,
            offset_within_hour(col("ts")).alias("offset"),
        )
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
                "seen"
            )
        )
    )

    def find_run_boundaries(shifted_bitmap: Column) -> Column:
        boundary_mask = bitmap.bitwiseAND(bitwise_not(shifted_bitmap))
        return F.filter(
            lit(list(range(_HOURS_PER_BITMAP))),
            lambda bit: getbit(boundary_mask, bit) == 1,
        )

    runs = arrays_zip(
        find_run_boundaries(shiftleft(bitmap, 1)),
        find_run_boundaries(shiftright(bitmap, 1)),
    )
    start_ts, end_ts = (
        from_epoch_hours(col("base") + col(bound), col("offset"))
        for bound in ("first", "last")
    )
    return (
        bitmaps.select("*", inline(runs).alias("first", "last"))
        .groupBy(col("base") + col("first"), *STATION_KEYS)
        .agg(F.min(start_ts).alias("first_seen"), F.max(end_ts).alias("last_seen"))
        .select(*STATION_KEYS, "first_seen", "last_seen")
    )


class OutageTracker(LiveJob):
    """Tracks gaps of more than an hour between a station's readings.

    Raw readings are not stored. The table has one row per contiguous interval, with the time at which the feed
    resumed after it. Late readings shorten, split or remove these gaps.
    """

    feeds = (STATION_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        timestamp_fields = (
            "next_seen timestamp_ntz, first_seen timestamp_ntz, last_seen timestamp_ntz"
        )
        keys = [*STATION_KEYS, "next_seen"]
        self.gaps = self._table(
            "gaps",
            f"line string, station_id string, {timestamp_fields}",
            keys,
            time="next_seen",
            part_days=SPARSE_PART_DAYS,
        )

    def _update(self, batch: DataFrame, cache: CacheFn) -> None:
        new_intervals = cache(build_contiguous_intervals(batch))
        updated_stations = new_intervals.groupBy(*STATION_KEYS).agg(
            F.min("first_seen").alias("earliest")
        )
        first_day = new_intervals.agg(F.min("first_seen").cast("date")).first()[0]
        # Skip gaps that ended before a series' earliest new reading, since they cannot change.
        existing_intervals = self.gaps.read(
            among=updated_stations,
            where=col("next_seen") >= col("earliest"),
            since=first_day,
        )
        merged_intervals = _merge_intervals(
            new_intervals.unionByName(existing_intervals.drop("next_seen")),
            STATION_KEYS,
        )
        next_start = lead("first_seen").over(
            Window.partitionBy(*STATION_KEYS).orderBy("first_seen")
        )
        self.gaps.replace(
            existing_intervals,
            merged_intervals.withColumn(
                "next_seen",
                coalesce(next_start, timestamp_ntz_literal(_OPEN_INTERVAL_END)),
            ),
        )

    def result(self) -> DataFrame:
        exclusive_duration = (
            col("next_seen") - col("last_seen") - expr("INTERVAL 1 MICROSECOND")
        )
        ended_gaps = self.gaps.read().filter(
            col("next_seen") < timestamp_ntz_literal(_OPEN_INTERVAL_END)
        )
        return ended_gaps.select(
            *STATION_KEYS,
            "last_seen",
            "next_seen",
            whole_hours(exclusive_duration).alias("missing_hours"),
        )
