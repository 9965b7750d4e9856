"""Column expressions for grid strain, cooling degrees and supply voltage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattfold import settings
from wattfold.functions.numeric import at_least


def strain_ratio(
    load: Column | str = "load_mw", capacity: Column | str = "capacity_mw"
) -> Column:
    """Return load divided by capacity, or null if capacity is zero or null."""
    return F.try_divide(load, capacity)


def classify_strain(
    ratio: Column,
    elevated: float = settings.ELEVATED_RATIO,
    critical: float = settings.CRITICAL_RATIO,
) -> Column:
    """Map a strain ratio to a level. Thresholds are inclusive; NaN is critical, null is normal."""
    return (
        F.when(at_least(ratio, critical), settings.CRITICAL)
        .when(at_least(ratio, elevated), settings.ELEVATED)
        .otherwise(settings.NORMAL)
    )


def cooling_degrees(
    temp_c: Column, threshold_c: float = settings.COOLING_THRESHOLD_C
) -> Column:
    """Return the degrees above the cooling threshold, or null if the temperature is null."""
    return F.when(temp_c <= threshold_c, 0.0).otherwise(temp_c - threshold_c)


def is_abnormal_voltage(voltage_v: Column) -> Column:
    """Return whether the voltage is outside the normal range, or null if it is missing."""
    return ~voltage_v.between(*settings.NORMAL_VOLTAGE_RANGE)
