"""Rounding and rate helpers with half-to-even rounding on the scaled value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int) -> Column:
    """rint(value * 10^places) / 10^places, the way NumPy rounds doubles.

    Spark's round() rounds half up on the decimal value, which differs on
    cases such as 6.25 -> 6.2.
    """
    scale = float(10 ** places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def rate_per_1k(count: Column, population: Column, places: int = 2) -> Column:
    """count / population * 1000 rounded half to even; 0.0 when population is 0 or unknown."""
    raw = count.cast("double") / population.cast("double") * F.lit(1000.0)
    ok = population.isNotNull() & (population != 0)
    return F.when(ok, round_half_even(raw, places)).otherwise(F.lit(0.0))


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """part / whole * 100 rounded half to even; null when whole is 0."""
    raw = part.cast("double") / whole.cast("double") * F.lit(100.0)
    return F.when(whole.isNotNull() & (whole != 0), round_half_even(raw, places))
