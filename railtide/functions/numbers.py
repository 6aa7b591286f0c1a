"""Numeric helpers shared by the other expression modules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, get, lit, when

ZERO_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def total(value: Column | str) -> Column:
    """Return the aggregate sum of the non-null values as a double, or 0 if there are none."""
    return coalesce(F.sum(value).cast("double"), lit(0.0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division of a non-negative number."""
    return call_function("div", dividend, lit(divisor))


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def doubles(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single JVM call, regardless of length."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def lookup(values: Iterable[float], index: Column) -> Column:
    """Return the element of ``values`` at a zero-based index as a double, or null if out of bounds."""
    return get(doubles(values), index)


def lookup_label(labels: Sequence[str], index: Column) -> Column:
    """Return the label at a zero-based index, or null if out of bounds."""
    return get(lit(list(labels)), index)
