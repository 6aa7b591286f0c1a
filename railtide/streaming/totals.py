"""Streaming aggregation of the station feed into hourly and daily line totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from railtide.functions.clock import hours_interval
from railtide.functions.numbers import total
from railtide.operators.rollup import line_totals
from railtide.operators.versions import keys_not_null
from railtide.schemas import (
    LINE_HOUR_KEYS,
    STATION_COUNTS_SCHEMA,
    STATION_HOUR_KEYS,
    STATION_HOURS_SCHEMA,
)
from railtide.scratch import CacheFn
from railtide.sources.keyed_table import distinct_days
from railtide.streaming.base import SPARSE_PART_DAYS, STATION_FEED, LiveJob

# A reading is late if it is received more than this many hours after the start of its day.
ALLOWED_LATENESS_HOURS = 48


class HourlyLineTotals(LiveJob):
    """Maintains totals per line and hour. A correction replaces the previous version's contribution."""

    feeds = (STATION_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self._table(
            "readings",
            f"{STATION_COUNTS_SCHEMA}, temperature double",
            STATION_HOUR_KEYS,
            version=["reading_id"],
            time="ts",
        )
        self.totals = self._table(
            "totals",
            "line string, ts timestamp_ntz, n_stations bigint, ridership double, avg_temperature double",
            LINE_HOUR_KEYS,
            time="ts",
        )

    def _update(self, batch: DataFrame, cache: CacheFn) -> None:
        self.readings.upsert(batch)
        updated_keys = cache(
            batch.filter(keys_not_null(STATION_HOUR_KEYS))
            .select(*LINE_HOUR_KEYS)
            .distinct()
        )
        # A line's stations are stored together, so aggregating before the join shuffles far fewer rows.
        totals = line_totals(self.readings.read(distinct_days(updated_keys)))
        self.totals.upsert(totals.join(updated_keys, list(LINE_HOUR_KEYS), "semi"))

    def result(self) -> DataFrame:
        return self.totals.read()


class DailyLineTotals(LiveJob):
    """Maintains totals per line and day. Late readings go to the ``late`` table and contribute only to ``n_late``.

    Lateness is based on each row's ``received_at``, so it does not depend on processing time.
    """

    feeds = (STATION_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self._table(
            "readings",
            STATION_COUNTS_SCHEMA,
            STATION_HOUR_KEYS,
            version=["reading_id"],
            time="ts",
        )
        self.late = self._table(
            "late",
            STATION_HOURS_SCHEMA,
            [*LINE_HOUR_KEYS, "reading_id"],
            time="ts",
            part_days=SPARSE_PART_DAYS,
        )
        self.totals = self._table(
            "totals",
            "line string, day date, n_readings bigint, ridership double, n_late bigint",
            ["line", "day"],
            time="day",
            part_days=SPARSE_PART_DAYS,
        )

    def _update(self, batch: DataFrame, cache: CacheFn) -> None:
        day = col("ts").cast("date")
        valid_df = batch.filter(keys_not_null(STATION_HOUR_KEYS))
        is_late = col("received_at") > day.cast("timestamp_ntz") + hours_interval(
            ALLOWED_LATENESS_HOURS
        )
        self.readings.upsert(valid_df.filter(~is_late))
        self.late.upsert(valid_df.filter(is_late).distinct())

        updated_keys = cache(valid_df.select("line", day.alias("day")).distinct())
        days = distinct_days(updated_keys, "day")
        on_time_df = self.readings.read(days).select(
            *LINE_HOUR_KEYS, "ridership", lit(False).alias("late")
        )
        late_df = self.late.read(days).select(*LINE_HOUR_KEYS, lit(True).alias("late"))
        self.totals.upsert(
            on_time_df.unionByName(late_df, allowMissingColumns=True)
            .groupBy("line", day.alias("day"))
            .agg(
                count_if(~col("late")).alias("n_readings"),
                total("ridership").alias("ridership"),
                count_if("late").alias("n_late"),
            )
            .join(updated_keys, ["line", "day"], "semi")
        )

    def result(self) -> DataFrame:
        return self.totals.read()
