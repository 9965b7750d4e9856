"""Regional load and strain forecasts, backtested on the last day of data.

Each region has its own linear model with an hour-of-day baseline, a cooling-degree coefficient and
a weekend offset. The model is solved in closed form using window functions over the hourly series,
so all regions are fitted at once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import classify_strain, cooling_degrees
from wattfold.functions.temporal import (
    hour_of_day,
    seconds_between,
    add_seconds,
    time_bucket,
    utc_day,
)
from wattfold.operators.frames import union_by_name, time_range
from wattfold.operators.series import (
    bucket_means,
    time_spine,
    lag_by_time,
    series_window,
)
from wattfold.plans.grid.strain import region_strain
from wattfold.plans.weather.hourly import (
    REGION_HOUR_KEYS,
    truncate_to_hour,
    hourly_region_weather,
)
from wattfold.settings import BUCKET_SECONDS, DAY, HOUR
from wattfold.sources.inputs import read_inputs

MIN_TRAINING_HOURS = 48
# Keeps a coefficient at zero when its feature never varies in training, e.g. a week with no hot days.
RIDGE_PENALTY = 1.0
# The mean residual of the last training hours is added to the forecast with exponential decay.
FORWARD_FILL_HOURS = 6
DECAY_HOURS = 12
# Strain predictions are based on the median of this many buckets, for robustness to a single outlier.
ANCHOR_BUCKETS = 5
_SATURDAY = 5


def last_day_start(grid: DataFrame) -> Column:
    """Return the start of the last UTC day with grid data."""
    _, max_ts = time_range(grid)
    return time_bucket(max_ts, DAY)


def expected_load(
    history: DataFrame,
    weather: DataFrame,
    cities: DataFrame,
    first_hour: Column,
    last_hour: Column,
) -> DataFrame:
    """Predict `expected_mw` for each region in `history`, hourly from `first_hour` to `last_hour`.

    `training_hours` is the number of hours used to fit the region's model. Hours with no weather
    data are imputed with the mean cooling degrees for that hour of day.
    """
    # Take the median of each hour's buckets to resist occasional zero or extreme loads.
    hourly_load = (
        bucket_means(history.filter(~F.isnan("load_mw")), ["region"], ["load_mw"])
        .groupBy("region", truncate_to_hour())
        .agg(F.median("load_mw").alias("load_mw"))
    )
    forecast_spine = time_spine(
        hourly_load.select("region").distinct(), first_hour, last_hour, "hour", HOUR
    )
    series = union_by_name(hourly_load, forecast_spine).join(
        hourly_region_weather(weather, cities), REGION_HOUR_KEYS, "left"
    )

    load = F.col("load_mw")
    region_window = series_window("region")
    hours_ahead = F.col("hours_ahead")
    training_end = F.max(F.when(load.isNotNull(), F.col("hour"))).over(region_window)
    recent_residual = F.avg(
        F.when(hours_ahead > -FORWARD_FILL_HOURS, load - F.col("fitted_mw"))
    ).over(region_window)
    bias_correction = recent_residual * F.exp(
        -F.greatest(hours_ahead, F.lit(0)) / DECAY_HOURS
    )
    return (
        _with_fitted_load(series.repartition("region"))
        .withColumn("hours_ahead", seconds_between(training_end, "hour") / HOUR)
        .withColumn("expected_mw", F.col("fitted_mw") + bias_correction)
        .withColumn("training_hours", F.count(load).over(region_window))
        .filter(load.isNull())
        .select(*REGION_HOUR_KEYS, "expected_mw", "training_hours")
    )


def _with_fitted_load(series: DataFrame) -> DataFrame:
    """Add `fitted_mw` to every hour using a ridge regression trained on hours with non-null load."""
    load = F.col("load_mw")
    is_training_row = F.isnotnull("load_mw")
    region_window = series_window("region")
    hour_of_day_window = series_window("region", hour_of_day("hour"))

    def seasonal_mean(value: Column) -> Column:
        return F.avg(F.when(is_training_row, value)).over(hour_of_day_window)

    def deseasonalize(value: Column) -> Column:
        return F.zeroifnull(value - seasonal_mean(value))

    def dot(a: Column, b: Column) -> Column:
        return F.sum(F.when(is_training_row, a * b)).over(region_window)

    # After removing the daily profile, solve the 2x2 normal equations for heat and weekend effects.
    heat = F.col("heat")
    weekend = F.col("weekend")
    y = load - F.col("usual_mw")
    hh = dot(heat, heat) + RIDGE_PENALTY
    hw = dot(heat, weekend)
    ww = dot(weekend, weekend) + RIDGE_PENALTY
    hy, wy = dot(heat, y), dot(weekend, y)
    effects = ((hy * ww - wy * hw) * heat + (wy * hh - hy * hw) * weekend) / (
        hh * ww - hw * hw
    )
    return series.withColumns(
        {
            "usual_mw": seasonal_mean(load),
            "heat": deseasonalize(cooling_degrees(F.col("temperature_c"))),
            "weekend": deseasonalize(
                (F.weekday(utc_day("hour")) >= _SATURDAY).cast("double")
            ),
        }
    ).withColumn(
        "fitted_mw", F.coalesce("usual_mw", F.avg(load).over(region_window)) + effects
    )


def forecast_load(grid: DataFrame, weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Forecast each region's hourly load for the last day, training on the preceding days.

    The output includes the actual load and, as a naive baseline, the previous day's load.
    """
    test_start, ts = last_day_start(grid), F.col("ts")
    history = grid.filter(ts < test_start)
    forecast = expected_load(
        history, weather, cities, test_start, add_seconds(test_start, DAY - HOUR)
    )
    is_test_day = ts >= test_start
    observed_load = (
        grid.filter((ts >= add_seconds(test_start, -DAY)) & ~F.isnan("load_mw"))
        .withColumn(
            "on_last_day", F.when(is_test_day, ts).otherwise(add_seconds(ts, DAY))
        )
        .groupBy("region", truncate_to_hour("on_last_day"))
        .agg(
            F.avg(F.when(is_test_day, F.col("load_mw"))).alias("actual_mw"),
            F.avg(F.when(~is_test_day, F.col("load_mw"))).alias("previous_day_mw"),
        )
    )
    return (
        forecast.filter(F.col("training_hours") >= MIN_TRAINING_HOURS)
        .select(*REGION_HOUR_KEYS, F.col("expected_mw").alias("forecast_mw"))
        .join(observed_load, REGION_HOUR_KEYS, "left")
    )


def predict_strain_level(
    grid: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Predict each region's strain level one hour ahead for every bucket of the last day.

    The strain observed as of prediction time is scaled by the forecast change in load. Regions
    with less than a day of training data fall back to a persistence forecast.
    """
    test_start, ts = last_day_start(grid), F.col("ts")
    history = grid.filter(ts < add_seconds(test_start, -HOUR))
    forecast = expected_load(
        history,
        weather,
        cities,
        add_seconds(test_start, -3 * HOUR),
        add_seconds(test_start, DAY),
    )

    # Treat hourly values as hour midpoints and interpolate linearly between them for each bucket.
    load_delta = F.lead("expected_mw").over(
        series_window("region").orderBy("hour")
    ) - F.col("expected_mw")
    segments = forecast.filter(F.col("training_hours") >= DAY // HOUR).withColumn(
        "rise_mw", load_delta
    )
    shifted_ts = add_seconds("bucket", -(HOUR - BUCKET_SECONDS) / 2)
    interpolated_mw = (
        F.col("expected_mw")
        + F.col("rise_mw") * seconds_between("hour", shifted_ts) / HOUR
    )

    lookback_window = (
        series_window("region")
        .orderBy(F.unix_seconds("bucket"))
        .rangeBetween(-HOUR - (ANCHOR_BUCKETS - 1) * BUCKET_SECONDS, -HOUR)
    )
    median_ratio_per_mw = F.percentile_approx("ratio_per_mw", 0.5).over(lookback_window)
    return (
        region_strain(grid.filter(ts >= add_seconds(test_start, -2 * HOUR)))
        .withColumn("hour", time_bucket(shifted_ts, HOUR))
        .join(segments, REGION_HOUR_KEYS, "left")
        .withColumn("ratio_per_mw", F.try_divide("strain_ratio", interpolated_mw))
        .withColumn("predicted", median_ratio_per_mw * interpolated_mw)
        .withColumn("earlier", lag_by_time("strain_ratio", ["region"], "bucket", HOUR))
        .filter((F.col("bucket") >= test_start) & F.isnotnull("earlier"))
        .select(
            "region",
            "bucket",
            classify_strain(F.coalesce("predicted", "earlier")).alias(
                "predicted_level"
            ),
            classify_strain(F.col("strain_ratio")).alias("actual_level"),
            classify_strain(F.col("earlier")).alias("earlier_level"),
        )
    )


def run_forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's day-ahead load forecast for the last day, with actuals."""
    return forecast_load(
        *read_inputs(spark, data_dir, "grid_conditions", "weather", "cities")
    )


def run_predict_strain_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's hour-ahead strain level predictions for the last day, with actuals."""
    return predict_strain_level(
        *read_inputs(spark, data_dir, "grid_conditions", "weather", "cities")
    )
