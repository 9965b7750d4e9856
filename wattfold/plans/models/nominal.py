"""Scoring of readings, grid rows and event rates against fixed nominal models."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold import settings
from wattfold.functions.electrical import cooling_degrees, is_abnormal_voltage
from wattfold.functions.numeric import nan_to_null
from wattfold.functions.temporal import exact_seconds_between, hour_of_day
from wattfold.operators.frames import lookup_join
from wattfold.plans.meters.outages import (
    METER_KEYS,
    filter_events_by_type,
    pair_outages,
)
from wattfold.plans.weather.hourly import (
    CITY_HOUR_KEYS,
    truncate_to_hour,
    hourly_city_temps,
)
from wattfold.sources.inputs import read_input, read_inputs
from wattfold.sources.schemas import READING_COLUMN_NAMES

_SPIKE_TOLERANCE_KW = 1e-9


def score_meter_load(
    telemetry: DataFrame,
    weather: DataFrame,
    default_temp_c: float = settings.DEFAULT_TEMP_C,
) -> DataFrame:
    """Score each reading against the expected power for its hourly temperature and flag anomalies.

    A spike is a reading above the maximum household base load plus the maximum cooling load.
    """
    power = F.col("power_kw")
    degrees = cooling_degrees(F.col("temp_c"))
    expected_kw = settings.MEAN_BASE_KW + settings.MEAN_COOLING_KW_PER_C * degrees
    max_expected_kw = settings.MAX_BASE_KW + settings.MAX_COOLING_KW_PER_C * degrees
    readings = telemetry.select(*READING_COLUMN_NAMES, truncate_to_hour())
    return (
        lookup_join(readings, hourly_city_temps(weather), CITY_HOUR_KEYS, "left")
        .fillna({"temp_c": default_temp_c})
        .select(
            *READING_COLUMN_NAMES,
            "temp_c",
            expected_kw.alias("expected_kw"),
            F.round(power - expected_kw, 6).alias("residual_kw"),
            (power - max_expected_kw > _SPIKE_TOLERANCE_KW).alias("is_spike"),
            is_abnormal_voltage(F.col("voltage_v")).alias("is_voltage_abnormal"),
        )
    )


def score_grid_baseline(grid: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute each grid row's residuals from the nominal daily curves at its hour in `time_zone`."""
    hour = hour_of_day(F.from_utc_timestamp("ts", time_zone))
    daily_cycle = F.cos(2 * math.pi * (hour - settings.NOMINAL_PEAK_HOUR) / 24)
    nominal_load = (
        settings.NOMINAL_MEAN_LOAD_MW + settings.NOMINAL_LOAD_SWING_MW * daily_cycle
    )
    sunrise, sunset = settings.NOMINAL_DAYLIGHT_HOURS
    solar_factor = F.sin(math.pi * (hour - sunrise) / (sunset - sunrise))
    is_daytime = (hour > sunrise) & (hour < sunset)
    nominal_solar = F.when(
        is_daytime, settings.NOMINAL_SOLAR_PEAK_MW * solar_factor
    ).otherwise(0.0)
    return grid.select(
        "ts",
        "region",
        nominal_load.alias("expected_load_mw"),
        nominal_solar.alias("expected_solar_mw"),
        (nan_to_null("load_mw") - nominal_load).alias("load_residual_mw"),
        (nan_to_null("solar_mw") - nominal_solar).alias("solar_residual_mw"),
        (nan_to_null("wind_mw") - settings.NOMINAL_WIND_MW).alias("wind_residual_mw"),
    )


def lifecycle_rates(
    telemetry: DataFrame,
    events: DataFrame,
    interval_seconds: float = settings.REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute each meter's outages and faults per reading, and recoveries per offline interval.

    Each `*_factor` column is the observed rate divided by the nominal rate.
    """
    reading_counts = telemetry.groupBy(METER_KEYS).agg(F.count("*").alias("readings"))
    fault_counts = (
        filter_events_by_type(events, settings.FAULT)
        .groupBy(METER_KEYS)
        .agg(F.count_distinct("ts").alias("faults"))
    )
    offline_seconds = F.sum(exact_seconds_between("offline_ts", "recovered_ts")).cast(
        "double"
    )
    outage_stats = (
        pair_outages(events)
        .groupBy(METER_KEYS)
        .agg(
            F.count("*").alias("outages"),
            (F.count("recovered_ts") * interval_seconds / offline_seconds).alias(
                "recovery_rate"
            ),
        )
    )
    rates = {
        "offline": (
            F.col("outages") / F.col("readings"),
            settings.NOMINAL_OFFLINE_RATE,
        ),
        "fault": (F.col("faults") / F.col("readings"), settings.NOMINAL_FAULT_RATE),
        "recovery": (F.col("recovery_rate"), settings.NOMINAL_RECOVERY_RATE),
    }
    return (
        reading_counts.join(outage_stats, METER_KEYS, "left")
        .join(fault_counts, METER_KEYS, "left")
        .fillna(0, ["outages", "faults"])
        .select(
            "meter_id",
            "readings",
            "outages",
            "faults",
            *(rate.alias(f"{name}_rate") for name, (rate, _) in rates.items()),
            *(
                (rate / nominal).alias(f"{name}_factor")
                for name, (rate, nominal) in rates.items()
            ),
        )
    )


def run_score_meter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading against the household load model."""
    return score_meter_load(*read_inputs(spark, data_dir, "meter_telemetry", "weather"))


def run_score_grid_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every grid row against the nominal load, solar and wind curves."""
    return score_grid_baseline(read_input(spark, data_dir, "grid_conditions"))


def run_lifecycle_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's outage, fault and recovery rates with the nominal rates."""
    return lifecycle_rates(
        *read_inputs(spark, data_dir, "meter_telemetry", "meter_events")
    )
