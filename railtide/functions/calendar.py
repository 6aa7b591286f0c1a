"""Service calendar expressions for weekends, prayer hours, holidays, Ramadan, Hajj and school terms.

There are two holiday calendars. Forecast features use the *observed* calendar, which covers only the listed
years. The planning calendar must cover any year, so it falls back to default dates.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    getbit,
    lit,
    make_date,
    weekday,
    when,
)

from railtide.functions.clock import date_ordinal
from railtide.functions.numbers import lookup

# Thursday and Friday (Monday = 0).
WEEKEND_DAYS = (3, 4)

# The hour of each daily prayer, January to December.
PRAYER_HOURS = {
    "fajr": (5, 5, 5, 4, 4, 3, 4, 4, 4, 5, 5, 5),
    "dhuhr": (12, 12, 12, 12, 12, 12, 12, 12, 12, 12, 12, 12),
    "asr": (15, 15, 15, 15, 15, 16, 16, 15, 15, 15, 15, 15),
    "maghrib": (17, 18, 18, 18, 19, 19, 19, 18, 18, 17, 17, 17),
    "isha": (19, 19, 19, 20, 20, 21, 21, 20, 20, 19, 19, 19),
}

# Fixed dates as MM-dd: two public holidays, and the first and last day of the school vacation.
FOUNDING_DAY = "02-22"
NATIONAL_DAY = "09-23"
SCHOOL_VACATION = ("06-21", "08-31")

# Periods whose dates vary by year, as (start, end) in MM-dd. A period ends at 00:00 on its end date.
DEFAULT_YEAR_KEY = None
PLANNED_EID_FITR = {2025: ("03-30", "04-01"), DEFAULT_YEAR_KEY: ("04-10", "04-12")}
PLANNED_EID_ADHA = {2025: ("06-06", "06-10"), DEFAULT_YEAR_KEY: ("06-16", "06-20")}
RAMADAN = {
    2024: ("03-11", "04-09"),
    2025: ("02-28", "03-30"),
    DEFAULT_YEAR_KEY: ("03-01", "03-30"),
}
HAJJ = {
    2024: ("06-07", "06-19"),
    2025: ("05-27", "06-08"),
    DEFAULT_YEAR_KEY: ("06-01", "06-15"),
}

Periods = Mapping[int | None, tuple[str, str]]

# Maps each holiday name to either an MM-dd string (that full day, every year) or a list of periods running from 00:00
# on the start date to 00:00 on the end date. A period with a single date covers that full day.
Holidays = Mapping[str, str | Sequence[Sequence[str]]]

# The observed calendar.
HOLIDAYS: Holidays = {
    "founding_day": FOUNDING_DAY,
    "national_day": NATIONAL_DAY,
    "eid_fitr": [
        ("2023-04-21", "2023-04-23"),
        ("2024-04-10", "2024-04-12"),
        ("2025-03-30", "2025-04-01"),
    ],
    "eid_adha": [
        ("2023-06-28", "2023-07-02"),
        ("2024-06-16", "2024-06-20"),
        ("2025-06-06", "2025-06-10"),
    ],
}
OBSERVED_HOLIDAYS = tuple(f"is_{name}" for name in HOLIDAYS)


def _month_day_code(ts: Column) -> Column:
    return F.month(ts) * 100 + dayofmonth(ts)


def _parse_month_day_code(month_day: str) -> int:
    return int(month_day.replace("-", ""))


def _midnight_timestamp(year: Column, month_day: str) -> Column:
    month, day = divmod(_parse_month_day_code(month_day), 100)
    return make_date(year, lit(month), lit(day)).cast("timestamp_ntz")


def in_period(ts: Column, periods: Periods) -> Column:
    """Return whether ``ts`` is within the period for its year, inclusive of the start and end midnights."""

    def is_within(year: Column, bounds: tuple[str, str]) -> Column:
        return ts.between(
            _midnight_timestamp(year, bounds[0]), _midnight_timestamp(year, bounds[1])
        )

    year = F.year(ts)
    explicit_years = [key for key in periods if key is not DEFAULT_YEAR_KEY]
    conditions = [is_within(lit(key), periods[key]) for key in explicit_years]
    if DEFAULT_YEAR_KEY in periods:
        conditions.append(
            ~year.isin(explicit_years) & is_within(year, periods[DEFAULT_YEAR_KEY])
        )
    return reduce(operator.or_, conditions)


def is_weekend(
    day_of_week: Column, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> Column:
    """Return whether a day of the week (Monday = 0) is a weekend day."""
    return day_of_week.isin(*weekend_days)


def prayer_flags(hour: Column, month: Column) -> dict[str, Column]:
    """Return a boolean column per prayer, true if it falls in the given hour and month."""
    return {
        name: hour == lookup(hours_by_month, month - 1)
        for name, hours_by_month in PRAYER_HOURS.items()
    }


def is_prayer_hour(hour: Column, month: Column) -> Column:
    """Return whether any prayer falls in the given hour, using a per-month bitmask of prayer hours."""
    masks = [
        sum(1 << prayer_hour for prayer_hour in set(month_hours))
        for month_hours in zip(*PRAYER_HOURS.values())
    ]
    return getbit(lookup(masks, month - 1).cast("int"), hour) == 1


def _in_day_ranges(ts: Column, periods: Sequence[Sequence[int]]) -> Column:
    """Return whether ``ts`` is in any range of date ordinals, using two set lookups regardless of calendar size."""
    day = date_ordinal(ts)
    is_midnight = ts == ts.cast("date").cast("timestamp_ntz")
    full_days = [
        ordinal
        for period in periods
        for ordinal in (range(*period) if len(period) > 1 else period)
    ]
    end_days = [
        period[1] for period in periods if len(period) > 1 and period[0] <= period[1]
    ]
    return day.isin(full_days) | (day.isin(end_days) & is_midnight)


def holiday_flags(ts: Column, holidays: Holidays) -> dict[str, Column]:
    """Return a boolean column per holiday, true if ``ts`` falls on it."""

    def matches_dates(dates: str | Sequence[Sequence[str]]) -> Column:
        if isinstance(dates, str):
            return _month_day_code(ts) == _parse_month_day_code(dates)
        return _in_day_ranges(
            ts,
            [
                [date.fromisoformat(day).toordinal() for day in period]
                for period in dates
            ],
        )

    return {name: matches_dates(dates) for name, dates in holidays.items()}


def holiday_index(ts: Column, holidays: Holidays) -> Column:
    """Return the 1-based index of the first holiday that ``ts`` falls on, or 0 if there is none."""
    flags = holiday_flags(ts, holidays).values()
    return coalesce(
        *[when(flag, index) for index, flag in enumerate(flags, start=1)], lit(0)
    )


def is_observed_holiday(ts: Column) -> Column:
    """Return whether ``ts`` falls on any holiday in the observed calendar."""
    return reduce(operator.or_, holiday_flags(ts, HOLIDAYS).values())


def planning_calendar(ts: Column) -> dict[str, Column]:
    """Return the calendar flags used for demand planning, keyed by column name. Valid for any date."""
    month_day_code = _month_day_code(ts)
    is_eid = in_period(ts, PLANNED_EID_FITR) | in_period(ts, PLANNED_EID_ADHA)
    return {
        "is_weekend": is_weekend(weekday(ts)),
        "is_ramadan": in_period(ts, RAMADAN),
        "is_hajj": in_period(ts, HAJJ),
        "is_eid": is_eid,
        "is_holiday": is_eid
        | month_day_code.isin(
            _parse_month_day_code(FOUNDING_DAY), _parse_month_day_code(NATIONAL_DAY)
        ),
        "is_school": ~month_day_code.between(
            *map(_parse_month_day_code, SCHOOL_VACATION)
        ),
    }
