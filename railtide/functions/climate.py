"""Monthly temperature normals, the extreme heat threshold and temperature bins for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from railtide.functions.numbers import lookup

# Normal temperature in degrees Celsius, January to December.
MONTHLY_NORMAL_TEMPERATURES = (15, 18, 22, 28, 34, 39, 42, 42, 38, 32, 24, 17)

EXTREME_HEAT_THRESHOLD = 40

# Reporting bins in degrees Celsius; the lower bound is exclusive and the upper bound inclusive.
TEMPERATURE_BINS = {
    "<20C": (0, 20),
    "20-30C": (20, 30),
    "30-35C": (30, 35),
    "35-40C": (35, 40),
    "40C+": (40, 50),
}

# Thresholds are compared to six decimal places, so that an interpolated 39.99999999999999 counts as 40.
_TOLERANCE = 0.5e-6


def normal_temperature(month: Column) -> Column:
    """Return the normal temperature for a month (January = 1)."""
    return lookup(MONTHLY_NORMAL_TEMPERATURES, month - 1)


def is_extreme_heat(temperature: Column) -> Column:
    """Return whether the temperature is at or above the extreme heat threshold."""
    return temperature >= EXTREME_HEAT_THRESHOLD - _TOLERANCE


def temperature_bin(temperature: Column) -> Column:
    """Return the label of the bin containing the temperature, or null if it is out of range."""
    return coalesce(
        *[
            when(
                (temperature >= low + _TOLERANCE) & (temperature < high + _TOLERANCE),
                label,
            )
            for label, (low, high) in TEMPERATURE_BINS.items()
        ]
    )
