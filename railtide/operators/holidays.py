"""Compute public holidays for any year, and convert a holiday table to a calendar for features and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_date,
    sequence,
    struct,
    transform,
    when,
)

from railtide.functions.calendar import HOLIDAYS, Holidays
from railtide.schemas import require_columns
from railtide.session import create_literal_df

# The mean length of the lunar year, and the Hijri year whose Eids fell in 2024.
LUNAR_YEAR_DAYS = 354.367
ANCHOR_YEAR, ANCHOR_CYCLE = 2024, 1445

MAX_CALENDAR_ROWS = 100_000


def holiday_periods(year_ranges_df: DataFrame) -> DataFrame:
    """Return the name, ``cycle``, first and last day of each holiday starting from ``first_year`` to ``last_year``.

    ``cycle`` is the Gregorian year for fixed-date holidays and the Hijri year for Eids, which can occur twice in a
    Gregorian year. Eids use observed dates where available. The rest are extrapolated from 2024 by whole mean lunar
    years, which is within a day or two of the moon sighting. A null year produces no rows.
    """
    valid_ranges_df = year_ranges_df.filter(col("first_year") <= col("last_year"))
    occurrence_arrays = [
        (
            _fixed_date_occurrences(name, dates)
            if isinstance(dates, str)
            else _lunar_occurrences(name, dates)
        )
        for name, dates in HOLIDAYS.items()
    ]
    occurrences_df = valid_ranges_df.select(
        "first_year", "last_year", inline(concat(*occurrence_arrays))
    )
    starts_in_range = F.year("first_day").between(col("first_year"), col("last_year"))
    return occurrences_df.filter(starts_in_range).drop("first_year", "last_year")


def holidays_between(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Return the ``holiday_periods`` for an inclusive range of years."""
    year_ranges = [{"first_year": first_year, "last_year": last_year}]
    return holiday_periods(
        create_literal_df(spark, year_ranges, "first_year int, last_year int")
    )


def holiday_periods_covering(
    df: DataFrame, years_ahead: int = 0, including: int | None = None
) -> DataFrame:
    """Return the ``holiday_periods`` from the first year of ``ts`` to ``years_ahead`` years after its last.

    If ``including`` is given, the range is extended to cover that year.
    """
    first_year = F.year(F.min("ts"))
    last_year = F.year(F.max("ts")) + years_ahead
    included_year = lit(including)
    year_bounds = least(first_year, included_year).alias("first_year"), greatest(
        last_year, included_year
    ).alias("last_year")
    return holiday_periods(df.agg(*year_bounds))


def as_calendar(holidays: Holidays | DataFrame) -> Holidays:
    """Collect a table of ``holiday``, ``first_day`` and ``last_day`` into a calendar; return a calendar unchanged.

    A single-day holiday covers the whole day. A multi-day one ends at 00:00 on its last day, like the observed Eids.
    Public holidays keep their ``HOLIDAYS`` order, and others follow sorted by name. Rows with nulls are ignored.
    """
    if not isinstance(holidays, DataFrame):
        return holidays
    require_columns(
        holidays, ("holiday", "first_day", "last_day"), "the table of holidays"
    )
    date_cols = [
        col(name).cast("date").cast("string") for name in ("first_day", "last_day")
    ]
    rows = (
        holidays.select("holiday", *date_cols)
        .na.drop()
        .distinct()
        .take(MAX_CALENDAR_ROWS + 1)
    )
    if len(rows) > MAX_CALENDAR_ROWS:
        raise ValueError(
            f"a calendar holds at most {MAX_CALENDAR_ROWS} holidays; use join_periods for larger tables"
        )
    calendar = {name: [] for name in HOLIDAYS}
    for name, first_day, last_day in sorted(rows):
        calendar.setdefault(name, []).append(
            [first_day] if first_day == last_day else [first_day, last_day]
        )
    return calendar


def _holiday_struct(
    name: str, cycle: Column, first_day: Column, extra_days: int
) -> Column:
    date_cols = first_day.alias("first_day"), date_add(first_day, extra_days).alias(
        "last_day"
    )
    return struct(lit(name).alias("holiday"), cycle.alias("cycle"), *date_cols)


def _fixed_date_occurrences(name: str, month_day: str) -> Column:
    month, day = (lit(int(part)) for part in month_day.split("-"))
    years = sequence("first_year", "last_year")
    return transform(
        years, lambda year: _holiday_struct(name, year, make_date(year, month, day), 0)
    )


def _lunar_occurrences(name: str, periods: list[tuple[str, str]]) -> Column:
    observed_periods = [tuple(map(date.fromisoformat, period)) for period in periods]
    anchor_start, anchor_end = next(
        period for period in observed_periods if period[0].year == ANCHOR_YEAR
    )

    def get_cycle_before(year: Column) -> Column:
        days_since_anchor = datediff(make_date(year, lit(1), lit(1)), lit(anchor_start))
        return ANCHOR_CYCLE + floor(days_since_anchor / LUNAR_YEAR_DAYS).cast("int")

    def get_first_day(cycle: Column) -> Column:
        cycle_offset = cycle - ANCHOR_CYCLE
        observed_starts = [
            when(
                cycle_offset == round((day - anchor_start).days / LUNAR_YEAR_DAYS),
                lit(day),
            )
            for day, _ in observed_periods
        ]
        return coalesce(
            *observed_starts,
            date_add(
                lit(anchor_start), F.round(cycle_offset * LUNAR_YEAR_DAYS).cast("int")
            ),
        )

    cycles = sequence(
        get_cycle_before(col("first_year")), get_cycle_before(col("last_year") + 1) + 1
    )
    return transform(
        cycles,
        lambda cycle: _holiday_struct(
            name, cycle, get_first_day(cycle), (anchor_end - anchor_start).days
        ),
    )
