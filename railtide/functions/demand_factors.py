"""Demand planning model: multipliers that scale a base rate by hour, station type, calendar and heat."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from railtide.functions.calendar import PRAYER_HOURS
from railtide.functions.climate import MONTHLY_NORMAL_TEMPERATURES
from railtide.functions.clock import HOURS_PER_DAY
from railtide.functions.numbers import lookup

# Fraction of the base rate in each hour of the day, 0 to 23.
HOUR_FACTORS = (
    0.10,
    0.05,
    0.03,
    0.02,
    0.03,
    0.15,
    0.40,
    0.80,
    1.00,
    0.85,
    0.65,
    0.60,
    0.55,
    0.60,
    0.65,
    0.70,
    0.90,
    1.00,
    0.85,
    0.65,
    0.50,
    0.40,
    0.30,
    0.18,
)

# Daily demand profiles, each as (default factor, {override factor: hours}).
STATION_TYPE_PROFILES = {
    "interchange": (1.8, {}),
    "business": (0.5, {1.6: (7, 8, 9, 16, 17, 18), 1.2: (10, 11, 12, 13, 14, 15)}),
    "airport": (0.7, {1.5: (5, 6, 7, 14, 15, 22, 23), 1.0: (8, 9, 10, 11, 12, 13)}),
}
DEFAULT_STATION_PROFILE = (
    0.7,
    {1.3: (6, 7, 8), 1.4: (16, 17, 18), 0.2: (22, 23, 0, 1, 2, 3, 4)},
)
RAMADAN_PROFILE = (0.8, {1.6: (21, 22, 23, 0, 1), 0.4: (5, 6, 7, 8, 9, 10)})

# Factors for weekends (by station type), prayer hours and calendar periods.
WEEKEND_FACTORS = {"business": 0.35, "residential": 1.1}
DEFAULT_WEEKEND_FACTOR = 0.7
PRAYER_FACTORS = {"fajr": 0.85, "dhuhr": 0.75, "asr": 0.75, "maghrib": 0.8, "isha": 0.8}
HAJJ_FACTOR = 0.85
HOLIDAY_FACTOR = 0.5
SCHOOL_VACATION_FACTOR = 0.8

# Factors by monthly normal temperature: at or above each heat threshold, and at or below the cool threshold.
HEAT_FACTORS = {30: 1.05, 35: 1.15, 40: 1.25}
COOL_UP_TO, COOL_FACTOR = 18, 0.9


def _factor_by_hour(
    profile: tuple[float, Mapping[float, Iterable[int]]], hour: Column
) -> Column:
    default, overrides = profile
    factors = {
        hour_of_day: factor
        for factor, hours in overrides.items()
        for hour_of_day in hours
    }
    return lookup(
        [factors.get(hour_of_day, default) for hour_of_day in range(HOURS_PER_DAY)],
        hour,
    )


def _factor_by_station_type(
    station_type: Column, factors: Mapping[str, Column | float], default: Column | float
) -> Column:
    return coalesce(
        *[when(station_type == name, value) for name, value in factors.items()],
        lit(default),
    )


def _factor_if(condition: Column, factor: Column | float) -> Column:
    return when(condition, factor).otherwise(1.0)


def _month_hour_factors() -> list[float]:
    """Precompute the product of the heat and prayer factors per (month, hour), so each row needs only one lookup."""
    lookup_table = []
    for month, normal_temp in enumerate(MONTHLY_NORMAL_TEMPERATURES):
        applicable_factors = [
            factor
            for threshold, factor in HEAT_FACTORS.items()
            if normal_temp >= threshold
        ]
        heat_factor = max(
            applicable_factors,
            default=COOL_FACTOR if normal_temp <= COOL_UP_TO else 1.0,
        )
        prayer_factor_by_hour = {
            hours[month]: PRAYER_FACTORS[name] for name, hours in PRAYER_HOURS.items()
        }
        lookup_table += [
            heat_factor * prayer_factor_by_hour.get(hour, 1.0)
            for hour in range(HOURS_PER_DAY)
        ]
    return lookup_table


def baseline_factor(station_type: Column, hour: Column, is_weekend: Column) -> Column:
    """Return a station's base rate multiplier for an hour of a regular workday or weekend day."""
    profile_factors = {
        name: _factor_by_hour(profile, hour)
        for name, profile in STATION_TYPE_PROFILES.items()
    }
    return (
        lookup(HOUR_FACTORS, hour)
        * _factor_by_station_type(
            station_type,
            profile_factors,
            _factor_by_hour(DEFAULT_STATION_PROFILE, hour),
        )
        * _factor_if(
            is_weekend,
            _factor_by_station_type(
                station_type, WEEKEND_FACTORS, DEFAULT_WEEKEND_FACTOR
            ),
        )
    )


def calendar_factor(
    hour: Column, month: Column, calendar_flags: Mapping[str, Column]
) -> Column:
    """Return the combined multiplier for prayer, heat and ``planning_calendar`` periods, shared by all stations."""
    return (
        lookup(_month_hour_factors(), (month - 1) * HOURS_PER_DAY + hour)
        * _factor_if(
            calendar_flags["is_ramadan"], _factor_by_hour(RAMADAN_PROFILE, hour)
        )
        * _factor_if(calendar_flags["is_hajj"], HAJJ_FACTOR)
        * _factor_if(calendar_flags["is_holiday"], HOLIDAY_FACTOR)
        * _factor_if(~calendar_flags["is_school"], SCHOOL_VACATION_FACTOR)
    )
