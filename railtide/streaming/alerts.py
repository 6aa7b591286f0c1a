"""Anomaly alerts for station readings that deviate sharply from the same time of day over the previous 28 days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming.state import GroupStateTimeout

from railtide.functions.clock import MICROS_PER_HOUR, hours_interval
from railtide.schemas import STATION_HOUR_KEYS, STATION_HOUR_KEYS_DDL, STATION_KEYS
from railtide.streaming.closing import (
    WatermarkedJob,
    to_event_micros,
    from_event_micros,
)
from railtide.streaming.norms import ALERT_SCHEMA, STATE_SCHEMA, track


class DemandAlerts(WatermarkedJob):
    """Emits a ``surge`` or ``drop`` for readings over three standard deviations from the mean of 14 to 28 prior days.

    Each hour accepts new versions for 48 hours and is then evaluated once. State is keyed by station and offset within
    the hour. Each key has at most one entry per hour, so any number of off-the-hour readings from a single station is
    spread across many tasks.
    """

    result_schema = f"{STATION_HOUR_KEYS_DDL}, ridership double, n_history int, usual double, spread double, kind string"
    waiting_hours = 48

    def _is_in_time(self) -> Column:
        return col("received_at") <= col("ts") + hours_interval(self.waiting_hours)

    def _results(self, readings: DataFrame) -> DataFrame:
        event_micros = to_event_micros(col("ts"))
        ridership = col("ridership").cast("double")
        alert_kind = when(col("ridership") > col("usual"), "surge").otherwise("drop")
        return (
            readings.select(
                *STATION_KEYS,
                event_micros.alias("at"),
                "reading_id",
                ridership,
                "event_time",
            )
            .withColumn("offset", col("at") % MICROS_PER_HOUR)
            .groupBy(*STATION_KEYS, "offset")
            .applyInPandasWithState(
                track,
                ALERT_SCHEMA,
                STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumns({"ts": from_event_micros(col("at")), "kind": alert_kind})
            .select(
                *STATION_HOUR_KEYS, "ridership", "n_history", "usual", "spread", "kind"
            )
        )
