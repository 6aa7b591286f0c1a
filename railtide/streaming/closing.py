"""Append-mode streaming jobs that emit each final result once, after its allowed lateness has elapsed.

Pending results stay in Spark's state store until the watermark passes them. The watermark follows the maximum
``received_at`` seen so far, so results do not depend on processing time or micro-batch boundaries. Spark's file
sink commits each batch exactly once, even across restarts.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from railtide.functions.clock import (
    HOURS_PER_DAY,
    from_epoch_micros,
    hours_interval,
    timestamp_ntz_literal,
    to_epoch_micros,
    offset_within_hour,
)
from railtide.functions.numbers import total
from railtide.operators.versions import keys_not_null
from railtide.schemas import STATION_HOUR_KEYS, STATION_HOURS_SCHEMA, STATION_KEYS
from railtide.streaming.base import STATION_FEED, StreamJob
from railtide.streaming.totals import ALLOWED_LATENESS_HOURS

# Spark's watermark starts at epoch zero. This local time maps to that instant, regardless of the session time zone.
_EVENT_TIME_EPOCH = datetime(1900, 1, 1)


def to_event_micros(ts: Column) -> Column:
    """Convert a local timestamp to microseconds since ``_EVENT_TIME_EPOCH``, the origin of the watermark."""
    return to_epoch_micros(ts) - to_epoch_micros(
        timestamp_ntz_literal(_EVENT_TIME_EPOCH)
    )


def from_event_micros(micros: Column) -> Column:
    """Convert event-time microseconds to a local timestamp; the inverse of ``to_event_micros``."""
    return from_epoch_micros(
        micros + to_epoch_micros(timestamp_ntz_literal(_EVENT_TIME_EPOCH))
    )


class WatermarkedJob(StreamJob):
    """Appends final rows to ``<folder>/results`` and late readings to ``<folder>/late``.

    Files may arrive in any order, as long as each reading arrives before its result is finalized. Rows with a null key
    column are excluded from the output but still advance the watermark.
    """

    feeds = (STATION_FEED,)
    result_schema: ClassVar[str]
    # Watermark delay: how far the maximum ``received_at`` must be past an event before it is finalized.
    waiting_hours: ClassVar[int]

    @abstractmethod
    def _is_in_time(self) -> Column:
        """Return a predicate for whether a reading arrived on time, based only on its own timestamps."""

    @abstractmethod
    def _results(self, readings: DataFrame) -> DataFrame:
        """Build the stream of final rows from on-time readings watermarked on ``event_time``."""

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.result_schema).parquet(
            f"{self.folder}/results"
        )

    def late_rows(self) -> DataFrame:
        """Return the late readings, including duplicate deliveries."""
        return self.spark.read.schema(STATION_HOURS_SCHEMA).parquet(
            f"{self.folder}/late"
        )

    def end_feed(self, input_dir: str) -> None:
        """Write a null-key sentinel row that advances the watermark, so the next run finalizes all pending results."""
        feed_dir = f"{input_dir}/{STATION_FEED.name}"
        flush_time = F.max(greatest("ts", "received_at")) + hours_interval(
            self.waiting_hours + 2 * HOURS_PER_DAY
        )
        sentinel_df = (
            self.spark.read.schema(STATION_HOURS_SCHEMA)
            .parquet(feed_dir)
            .agg(flush_time.alias("received_at"))
        )
        STATION_FEED.deliver(sentinel_df, feed_dir)

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        has_keys = keys_not_null(STATION_HOUR_KEYS)
        received_at = col("received_at")
        reading_time = when(
            has_keys & self._is_in_time(),
            timestamp_micros(to_event_micros(least("ts", received_at))),
        )
        # Each on-time reading emits an event at its reading time, and every row emits one at its arrival time. Arrival
        # events only advance the watermark; the null-safe comparison stops Spark from filtering them out before they do.
        event_times = array_compact(
            array_distinct(
                array("own_time", timestamp_micros(to_event_micros(received_at)))
            )
        )
        readings = (
            stream.withColumn("own_time", reading_time)
            .withColumn("event_time", explode(event_times))
            .withWatermark("event_time", f"{self.waiting_hours} hours 1 millisecond")
            .filter(col("event_time").eqNullSafe(col("own_time")))
        )
        outputs = {
            "results": self._results(readings),
            "late": stream.filter(has_keys & ~self._is_in_time()),
        }
        return [
            df.writeStream.format("parquet").options(
                path=f"{self.folder}/{name}",
                checkpointLocation=f"{self.folder}/progress/{name}",
            )
            for name, df in outputs.items()
        ]


class ClosedDays(WatermarkedJob):
    """Emits totals per line and day once the maximum ``received_at`` is 24 hours past the end of that day.

    A reading is on time if it is received between the start of its day and that cutoff. Only its latest on-time version
    is summed. State is keyed by station, day and offset within the hour, so each entry has at most 24 timestamps.
    """

    result_schema = "line string, day date, n_readings bigint, ridership double"
    waiting_hours = ALLOWED_LATENESS_HOURS - HOURS_PER_DAY

    def _is_in_time(self) -> Column:
        day_start = col("ts").cast("date").cast("timestamp_ntz")
        return col("received_at").between(
            day_start, day_start + hours_interval(ALLOWED_LATENESS_HOURS)
        )

    def _results(self, readings: DataFrame) -> DataFrame:
        day = from_event_micros(unix_micros("window.start")).cast("date")
        versions = sort_array(collect_set(struct("ts", "reading_id", "ridership")))
        latest_versions = F.filter(
            "versions",
            lambda version, i: ~version.ts.eqNullSafe(get("versions", i + 1).ts),
        )
        offset = offset_within_hour(col("ts")).alias("offset")
        # Spark sorts by the grouping keys to collect the versions, which is much faster with their hash as the first key.
        key_hash = xxhash64(*STATION_KEYS, col("ts").cast("date")).alias("digest")
        return (
            readings.groupBy(
                key_hash, window("event_time", "1 day"), *STATION_KEYS, offset
            )
            .agg(versions.alias("versions"))
            .select("window", "line", inline(latest_versions))
            .groupBy("window", "line")
            .agg(count("*").alias("n_readings"), total("ridership").alias("ridership"))
            .select("line", day.alias("day"), "n_readings", "ridership")
        )
