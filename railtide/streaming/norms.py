"""Stateful anomaly detection on a station's hourly readings. This code runs inside Spark tasks.

Timestamps are in microseconds and use the same epoch as the watermark.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

from railtide.functions.clock import HOURS_PER_DAY, MICROS_PER_HOUR
from railtide.session import register_pickle_by_value

register_pickle_by_value(__name__)

HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 14
Z_SCORE_THRESHOLD = 3

MICROS_PER_DAY = HOURS_PER_DAY * MICROS_PER_HOUR

# The watermark up to which alerts were emitted, and the latest version of each retained reading. Null counts are NaN.
STATE_SCHEMA = (
    "closed long, times array<long>, versions array<long>, counts array<double>"
)
ALERT_SCHEMA = "line string, station_id string, at long, ridership double, n_history int, usual double, spread double"

_ALERT_COLUMNS = [column.split()[0] for column in ALERT_SCHEMA.split(",")]
_HISTORY_MICROS = HISTORY_DAYS * MICROS_PER_DAY


def detect_anomalies(
    readings: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, float, int, float, float]]:
    """Yield z-score outliers in sorted (timestamp, count) pairs, with the trailing window's size, mean and stddev.

    The comparison uses integer arithmetic, so a count exactly at the threshold never raises an alert.
    """
    history, total, sum_squares = deque(), 0, 0
    for ts, count in readings:
        while history and history[0][0] < ts - _HISTORY_MICROS:
            _, expired_count = history.popleft()
            total = total - expired_count
            sum_squares = sum_squares - expired_count**2
        n = len(history)
        scaled_variance = n * sum_squares - total**2
        if (
            n >= MIN_HISTORY_DAYS
            and (n * count - total) ** 2 * (n - 1)
            > Z_SCORE_THRESHOLD**2 * n * scaled_variance
        ):
            yield ts, float(count), n, total / n, math.sqrt(
                scaled_variance / (n * (n - 1))
            )
        history.append((ts, count))
        total = total + count
        sum_squares = sum_squares + count**2


def track(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert readings into state, emit alerts for those the watermark has just finalized, and evict expired ones."""
    prev_watermark, timestamps, *values = state.get if state.exists else (0, [], [], [])
    latest_by_ts = dict(zip(timestamps, zip(*values)))
    for batch in batches:
        for ts, version, count in zip(
            *(batch[name].tolist() for name in ("at", "reading_id", "ridership"))
        ):
            if ts > prev_watermark and (
                ts not in latest_by_ts or version > latest_by_ts[ts][0]
            ):
                latest_by_ts[ts] = version, count

    watermark = state.getCurrentWatermarkMs() * 1000
    readings = [(ts, *latest_by_ts[ts]) for ts in sorted(latest_by_ts)]
    by_time_of_day = defaultdict(list)
    for ts, _, count in readings:
        if ts <= watermark and not math.isnan(count):
            by_time_of_day[ts % MICROS_PER_DAY].append((ts, int(count)))
    pending_series = (
        series for series in by_time_of_day.values() if series[-1][0] > prev_watermark
    )
    if alerts := [
        (*key[:2], *alert)
        for series in pending_series
        for alert in detect_anomalies(series)
        if alert[0] > prev_watermark
    ]:
        yield pd.DataFrame(alerts, columns=_ALERT_COLUMNS)

    if retained := [
        reading for reading in readings if reading[0] > watermark - _HISTORY_MICROS
    ]:
        state.update((watermark, *map(list, zip(*retained))))
        # Even without new data, time out when the next reading is finalized, or else when all state has expired.
        timeout_ts = next(
            (ts for ts, *_ in retained if ts > watermark),
            retained[-1][0] + _HISTORY_MICROS,
        )
        state.setTimeoutTimestamp((timeout_ts - 1) // 1000)
    else:
        state.remove()
