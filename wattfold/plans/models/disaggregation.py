"""Disaggregation of each meter's power into base load, cooling and appliance spikes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import cooling_degrees
from wattfold.operators.frames import lookup_join
from wattfold.plans.weather.hourly import (
    CITY_HOUR_KEYS,
    truncate_to_hour,
    hourly_city_temps,
)
from wattfold.settings import DEFAULT_TEMP_C, MEAN_COOLING_KW_PER_C
from wattfold.sources.inputs import read_inputs

# An oven or dryer adds 2 kW or more, while air conditioning fluctuates by about 1 kW on a hot day.
SPIKE_KW = 1.5
LEVEL_STEP_KW = 0.25
# Weight of the nominal slope prior, equivalent to this many readings one degree from a meter's mean.
PRIOR_WEIGHT = 25.0


def disaggregate_meter_load(
    telemetry: DataFrame, weather: DataFrame, min_spike_kw: float = SPIKE_KW
) -> DataFrame:
    """Decompose each meter's mean power into `base_kw` + `cooling_kw` + `spike_kw`.

    A spike is a reading at least `min_spike_kw` above the hourly median. Its excess over the hour's
    other readings is attributed to appliances. The remaining steady load is regressed on cooling
    degrees, shrinking toward the nominal slope when temperature varies little. Base load is the
    remainder and is negative only for meters that export power. `shiftable_share` is cooling plus
    spikes as a fraction of total power.
    """
    # Hours with no city temperature are excluded from the fit and split using the all-city mean.
    fallback_temps = weather.groupBy(truncate_to_hour()).agg(
        F.avg("temperature_c").alias("overall_c")
    )
    imputed_temp_c = F.coalesce("temp_c", "overall_c", F.lit(DEFAULT_TEMP_C))
    hourly_stats = lookup_join(
        _hourly_spike_stats(telemetry, min_spike_kw), fallback_temps, ["hour"], "left"
    )
    x = cooling_degrees(F.col("temp_c"))
    y = F.col("steady_kw")
    reading_count = F.col("readings")
    fit_weight = F.when(x.isNotNull(), reading_count)

    def weighted_mean(value: Column) -> Column:
        return F.sum(reading_count * value) / F.sum(reading_count)

    def comoment(a: Column, b: Column) -> Column:
        mean_correction = (
            F.sum(fit_weight * a) * F.sum(fit_weight * b) / F.sum(fit_weight)
        )
        return F.zeroifnull(F.sum(fit_weight * a * b) - mean_correction)

    prior = PRIOR_WEIGHT * MEAN_COOLING_KW_PER_C
    slope = (comoment(x, y) + prior) / (comoment(x, x) + PRIOR_WEIGHT)
    meter_stats = (
        lookup_join(hourly_stats, hourly_city_temps(weather), CITY_HOUR_KEYS, "left")
        .groupBy("meter_id")
        .agg(
            F.sum(reading_count).alias("readings"),
            F.sum("spikes").alias("spikes"),
            F.greatest(slope, F.lit(0.0)).alias("cooling_kw_per_c"),
            weighted_mean(F.col("power_kw")).alias("avg_power_kw"),
            weighted_mean(y).alias("steady_kw"),
            weighted_mean(cooling_degrees(imputed_temp_c)).alias("degrees"),
        )
    )
    power = F.col("avg_power_kw")
    cooling = F.least(
        F.col("cooling_kw_per_c") * F.col("degrees"), F.greatest(y, F.lit(0.0))
    )
    return meter_stats.withColumns(
        {
            "base_kw": y - cooling,
            "cooling_kw": cooling,
            "spike_kw": power - y,
            "shiftable_share": F.when(y > 0, 1 - (y - cooling) / power),
        }
    ).drop("steady_kw", "degrees")


def _hourly_spike_stats(telemetry: DataFrame, min_spike_kw: float) -> DataFrame:
    """Count readings and spikes, and average power with and without spikes, per meter, city and hour.

    Readings are pre-aggregated map-side into coarse power bins, so only the bins are shuffled.
    """
    keys = ["meter_id", *CITY_HOUR_KEYS]
    power_bin = F.rint(F.col("power_kw") / LEVEL_STEP_KW)
    histogram = telemetry.groupBy(
        "meter_id", "city", truncate_to_hour(), power_bin.alias("level")
    ).agg(F.count("*").alias("readings"), F.sum("power_kw").alias("power_sum"))
    bin_mean_kw = F.col("power_sum") / F.col("readings")
    median = F.percentile(bin_mean_kw, 0.5, F.col("readings")).alias("median_kw")
    is_steady = bin_mean_kw - F.col("median_kw") < min_spike_kw
    steady_count = F.sum(F.when(is_steady, F.col("readings")))
    return (
        histogram.join(histogram.groupBy(keys).agg(median), keys)
        .groupBy(keys)
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("readings") - steady_count).alias("spikes"),
            (F.sum("power_sum") / F.sum("readings")).alias("power_kw"),
            (F.sum(F.when(is_steady, F.col("power_sum"))) / steady_count).alias(
                "steady_kw"
            ),
        )
    )


def run_disaggregate_meter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's base, cooling and spike load, and its shiftable share of demand."""
    return disaggregate_meter_load(
        *read_inputs(spark, data_dir, "meter_telemetry", "weather")
    )
