"""Monitor forecast accuracy while forecasts and counts arrive on two streams, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtide.operators.evaluation import pair_forecasts, score
from railtide.operators.versions import keys_not_null
from railtide.schemas import (
    FORECAST_HOUR_KEYS,
    FORECAST_LOG_SCHEMA,
    STATION_COUNTS_SCHEMA,
    STATION_HOUR_KEYS,
    STATION_KEYS,
)
from railtide.scratch import CacheFn
from railtide.sources.keyed_table import distinct_days
from railtide.streaming.base import (
    FORECAST_FEED,
    SPARSE_PART_DAYS,
    STATION_FEED,
    LiveJob,
)


class AccuracyMonitor(LiveJob):
    """Maintains metrics per model, line and day. A row is deleted when it has no forecast-actual pairs left."""

    feeds = (FORECAST_FEED, STATION_FEED)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.forecasts = self._table(
            "forecasts",
            FORECAST_LOG_SCHEMA,
            FORECAST_HOUR_KEYS,
            version=["forecast_id"],
            time="ts",
        )
        self.readings = self._table(
            "readings",
            STATION_COUNTS_SCHEMA,
            STATION_HOUR_KEYS,
            version=["reading_id"],
            time="ts",
        )
        self.metrics = self._table(
            "metrics",
            "model string, line string, day date, n bigint, rmse double, mae double, mape double",
            ["model", "line", "day"],
            time="day",
            part_days=SPARSE_PART_DAYS,
        )

    def _update(self, batch: DataFrame, cache: CacheFn) -> None:
        self.forecasts.upsert(batch.filter(col("forecast_id").isNotNull()))
        self.readings.upsert(batch.filter(col("reading_id").isNotNull()))

        day = col("ts").cast("date").alias("day")
        affected_keys = cache(
            batch.filter(keys_not_null(STATION_HOUR_KEYS))
            .select("line", day)
            .distinct()
        )
        days = distinct_days(affected_keys, "day")
        forecasts = self.forecasts.read(days, affected_keys)
        forecast_keys = cache(forecasts.select(*STATION_KEYS, day).distinct())
        pairs = pair_forecasts(
            forecasts,
            self.readings.read(
                distinct_days(forecast_keys, "day"), forecast_keys, few=True
            ),
        )
        self.metrics.replace(
            self.metrics.read(days, affected_keys),
            score(pairs.select("*", day), self.metrics.keys),
        )

    def result(self) -> DataFrame:
        return self.metrics.read()
