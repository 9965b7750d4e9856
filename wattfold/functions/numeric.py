"""Arithmetic that is explicit about NaN, zero divisors and floating-point noise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Far above the rounding error of a mean of doubles, far below anything a sensor resolves.
RELATIVE_TOLERANCE = 1e-12


def nan_to_null(value: Column | str) -> Column:
    """Null in place of NaN, so that aggregates skip the value."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite(value: Column) -> Column:
    """Null in place of NaN and the infinities."""
    return F.when(F.abs(value) < math.inf, value)


def at_least(value: Column, threshold: Column | float) -> Column:
    """`value >= threshold` as decimal arithmetic would decide it.

    As doubles, the mean of 0.85 and 0.95 falls just short of 0.9, and whether a longer mean does
    depends on the order of its rows.
    """
    return value >= threshold - RELATIVE_TOLERANCE


def is_outside_range(value: Column, low: float, high: float) -> Column:
    """Whether `value` is beyond the closed range. NaN is; null stays null.

    Rounding errors are relative, so a bound of zero is exact.
    """
    low = low - abs(low) * RELATIVE_TOLERANCE
    high = high + abs(high) * RELATIVE_TOLERANCE
    # NaN compares as greatest, but Parquet statistics omit it and would skip its rows.
    return F.isnan(value) | (value < low) | (value > high)


def differs_beyond_tolerance(least: Column, greatest: Column) -> Column:
    """Whether the extremes of a series are further apart than rounding explains."""
    return (
        greatest - least
        > F.greatest(F.abs(least), F.abs(greatest)) * RELATIVE_TOLERANCE
    )
