"""Arithmetic on local timestamps (``timestamp_ntz``), independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    datediff,
    dayofyear,
    expr,
    hour,
    lit,
    month,
    trunc,
    weekday,
    weekofyear,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
MICROS_PER_HOUR = 3_600_000_000

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

DATE_PARTS = {
    "hour": hour,
    "day_of_week": weekday,
    "month": month,
    "day_of_year": dayofyear,
    "week_of_year": weekofyear,
}


def hours_interval(num_hours: Column | int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return expr("INTERVAL 1 HOUR") * num_hours


def timestamp_ntz_literal(dt: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal; a plain ``lit`` would attach a time zone."""
    return lit(dt.isoformat() if dt else None).cast("timestamp_ntz")


def _epoch() -> Column:
    """Return this module's epoch: midnight on a Monday before any data, so offsets are never negative."""
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def whole_hours(interval: Column) -> Column:
    """Return the number of complete hours in a non-negative interval."""
    return interval.cast("interval hour").cast("long")


def to_epoch_hours(ts: Column) -> Column:
    """Return the number of complete hours from the epoch (0001-01-01, not the Unix epoch) to ``ts``."""
    return whole_hours(ts - _epoch())


def offset_within_hour(ts: Column) -> Column:
    """Return the interval since the start of the hour. Timestamps with equal offsets share an hourly grid."""
    elapsed = ts - _epoch()
    return elapsed - elapsed.cast("interval hour")


def from_epoch_hours(epoch_hours: Column, offset: Column) -> Column:
    """Rebuild a timestamp from its ``to_epoch_hours`` and ``offset_within_hour`` values."""
    return _epoch() + (hours_interval(epoch_hours) + offset)


def to_epoch_micros(ts: Column) -> Column:
    """Return ``ts`` as microseconds since the same epoch as ``to_epoch_hours``."""
    return call_function("div", ts - _epoch(), expr("INTERVAL 1 MICROSECOND"))


def from_epoch_micros(epoch_micros: Column) -> Column:
    """Rebuild a timestamp from its ``to_epoch_micros`` value."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * epoch_micros


def date_ordinal(ts: Column) -> Column:
    """Return the date ordinal of ``ts``, matching Python's ``date.toordinal``."""
    return datediff(ts.cast("date"), _epoch().cast("date")) + 1


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before ``ts``."""
    return date_sub(ts.cast("date"), weekday(ts))


def month_start(ts: Column) -> Column:
    """Return the first day of the month containing ``ts``."""
    return trunc(ts.cast("date"), "month")
