"""Test jobs with no SQL equivalent against exact values, synthetic ground truth or holdout data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_duckdb,
    assert_rows,
    at,
    make_df,
    append_input_file,
    collect_sorted_rows,
)
from wattfold.plans.meters import sketches
from wattfold.plans.meters.incidents import run_outage_incidents
from wattfold.plans.models.disaggregation import disaggregate_meter_load
from wattfold.plans.models.forecasting import forecast_load, predict_strain_level
from wattfold.plans.models.load_shapes import run_cluster_load_shapes
from wattfold.plans.weather.neighbours import fill_weather_from_neighbours
from wattfold.sources.inputs import read_input, read_inputs

GRID_AND_WEATHER = ("grid_conditions", "weather", "cities")


@pytest.fixture(scope="module")
def fleet(spark, odd_dir):
    """Return edge-case readings plus enough synthetic meters to exceed every sketch's capacity."""
    row_id = F.col("id")
    meter_id = F.when(row_id % 3 == 0, "hot").when(row_id % 31 == 0, "warm")
    synthetic_df = spark.range(90_000).select(
        F.timestamp_seconds(row_id * 2).alias("ts"),
        meter_id.otherwise((row_id % 40_000).cast("string")).alias("meter_id"),
        F.when(row_id % 7 == 0, "Small").otherwise("Large").alias("city"),
        (F.hash(row_id) / 1e9).alias("power_kw"),
    )
    readings_df = synthetic_df.union(
        read_input(spark, str(odd_dir), "meter_telemetry").select(synthetic_df.columns)
    )
    return readings_df, [
        (ts.date(), *rest) for ts, *rest in collect_sorted_rows(readings_df)
    ]


def test_approx_active_meters_is_within_five_percent(fleet):
    readings_df, rows = fleet
    groups = defaultdict(list)
    for day, meter, city, _ in rows:
        for key in ("city_day", city, day), ("city", city, None), ("day", None, day):
            groups[key].append(meter)
        groups["total", None, None].append(meter)
    estimates = sketches.approx_active_meters(readings_df).collect()
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        assert row.readings == len(groups[row[:3]])
        assert row.active_meters == pytest.approx(len(set(groups[row[:3]])), rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_error(fleet):
    readings_df, rows = fleet
    groups = defaultdict(list)
    for day, _, city, power in rows:
        groups[city, day].append(power)
    estimates = sketches.approx_power_quantiles(readings_df).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        powers = np.sort(groups[row.city, row.day])
        assert row.readings == len(powers)
        for name, quantile in sketches.POWER_QUANTILES.items():
            ranks = np.flatnonzero(powers == row[name]) + 1
            assert min(abs(ranks - quantile * len(powers))) <= 0.005 * len(powers) + 1


def test_heavy_hitters_are_detected_and_counted_within_tolerance(fleet):
    readings_df, rows = fleet
    counts = Counter(row[:2] for row in rows)
    daily_totals = Counter(row[0] for row in rows)
    heavy_hitters = {
        row[:2]: row
        for row in sketches.approx_heavy_hitter_meters(readings_df).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.02 * daily_totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert (
            row.day_readings == daily_totals[row.day]
            and counts[key] >= 0.01 * daily_totals[row.day]
        )
        assert abs(row.readings - counts[key]) <= 0.005 * daily_totals[row.day]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_outperform_baselines_on_holdout_day(spark, data_root, scale):
    inputs = read_inputs(spark, str(data_root / scale), *GRID_AND_WEATHER)
    forecasts = forecast_load(*inputs).dropna().collect()
    total_abs_error = sum(abs(row.forecast_mw - row.actual_mw) for row in forecasts)
    assert total_abs_error < 0.9 * sum(
        abs(row.previous_day_mw - row.actual_mw) for row in forecasts
    )

    predictions = predict_strain_level(*inputs).collect()
    misclassified_count = sum(
        row.predicted_level != row.actual_level for row in predictions
    )
    assert misclassified_count < 0.9 * sum(
        row.earlier_level != row.actual_level for row in predictions
    )


def test_forecasts_cover_expected_holdout_rows(spark, data_root, odd_dir):
    for data_dir in (data_root / "sf0.01", odd_dir):
        inputs = read_inputs(spark, str(data_dir), *GRID_AND_WEATHER)
        assert_matches_duckdb(
            forecast_load(*inputs).drop("forecast_mw"), data_dir, "last_day_loads"
        )
        levels_df = predict_strain_level(*inputs).drop("predicted_level")
        assert_matches_duckdb(levels_df, data_dir, "last_day_levels")


def test_forecasts_do_not_leak_future_data(spark, data_root):
    grid_df, *other_inputs = read_inputs(
        spark, str(data_root / "sf0.01"), *GRID_AND_WEATHER
    )

    def halve_load_from(start_ts):
        is_from_start = F.col("ts") >= F.lit(start_ts).cast("timestamp")
        return grid_df.withColumn(
            "load_mw", F.col("load_mw") * F.when(is_from_start, 0.5).otherwise(1)
        )

    def get_load_forecasts(df):
        return forecast_load(df, *other_inputs).select("region", "hour", "forecast_mw")

    def get_strain_predictions(df, end_ts):
        predictions_df = predict_strain_level(df, *other_inputs).filter(
            f"bucket < timestamp '{end_ts}'"
        )
        return predictions_df.drop("actual_level")

    assert_rows(
        get_load_forecasts(halve_load_from("2025-11-04 00:00:00Z")),
        get_load_forecasts(grid_df),
    )
    for start_ts, end_ts in (("03 23:30", "04 00:30"), ("04 20:00", "04 21:00")):
        start_ts, end_ts = f"2025-11-{start_ts}:00Z", f"2025-11-{end_ts}:00Z"
        assert_rows(
            get_strain_predictions(halve_load_from(start_ts), end_ts),
            get_strain_predictions(grid_df, end_ts),
        )


def test_forecast_handles_missing_weather_and_missing_hours(spark):
    rows = [(at(days=day), "mornings only", 100.0) for day in range(49)]
    rows += [(at(hours=hour), "long gone", 0.0) for hour in range(48)]
    rows += [
        (at(hours=hour), "too short", 5.0 if hour else math.nan) for hour in range(48)
    ]
    inputs = (
        make_df(spark, "grid_conditions", rows),
        make_df(spark, "weather"),
        make_df(spark, "cities"),
    )
    forecast_counts = Counter(
        collect_sorted_rows(forecast_load(*inputs), "region", "forecast_mw")
    )
    assert forecast_counts == {("mornings only", 100.0): 24, ("long gone", 0.0): 24}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_load_shape_clustering_converges_to_compact_clusters(
    spark, store, data_root, scale
):
    result_df = run_cluster_load_shapes(spark, str(data_root / scale), store.root)
    assert_matches_duckdb(
        result_df.select("region", "day"), data_root / scale, "complete_days"
    )
    shapes, clusters, distances = map(
        np.array, zip(*result_df.drop("region", "day").collect())
    )
    assert shapes.shape[1] == 24 and np.allclose(shapes.mean(axis=1), 1)

    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    stored_centroids = collect_sorted_rows(
        store.mart("typical_load_shapes").read(), "cluster", "shape"
    )
    assert np.allclose([shape for _, shape in stored_centroids], centroids)
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(shapes)), clusters])
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.99
    assert np.sum(distances**2) <= 0.35 * np.sum((shapes - shapes.mean(axis=0)) ** 2)


def test_disaggregation_recovers_synthetic_load_components(spark):
    rng = random.Random(1)
    temps = [20.0, 24.0, 27.0, 31.0, 35.0, 38.0]
    readings, expected_by_meter = [], {}
    households = {"M1": (0.5, 0.25, 0.05), "M2": (1.0, 0.4, 0), "M3": (2, 0, 0.1)}
    for meter, (base, slope, spike_probability) in households.items():
        components = []
        for step in range(720 * len(temps)):
            cooling = max(temps[step // 720] - 24, 0) * slope * rng.uniform(0.8, 1.2)
            components.append(
                (base, cooling, rng.uniform(2, 5) * (rng.random() < spike_probability))
            )
            readings.append(
                (
                    at(5 * step),
                    meter,
                    "Austin",
                    sum(components[-1]) + rng.gauss(0, 0.05),
                )
            )
        expected_by_meter[meter] = np.mean(components, axis=0)
    weather_df = make_df(
        spark, "weather", [(at(hours=h), "Austin", t) for h, t in enumerate(temps)]
    )
    result = disaggregate_meter_load(
        make_df(spark, "meter_telemetry", readings), weather_df
    ).collect()
    assert len(result) == len(expected_by_meter)
    for row in result:
        actual = [row.base_kw, row.cooling_kw, row.spike_kw]
        assert np.allclose(actual, expected_by_meter[row.meter_id], atol=0.03)


def test_load_components_sum_to_mean_power_on_edge_cases(spark, odd_dir):
    telemetry_df, weather_df = read_inputs(
        spark, str(odd_dir), "meter_telemetry", "weather"
    )
    components_df = disaggregate_meter_load(telemetry_df, weather_df)
    assert_rows(
        components_df.selectExpr(
            "meter_id", "readings", "base_kw + cooling_kw + spike_kw"
        ),
        telemetry_df.groupBy("meter_id").agg(F.count("*"), F.avg("power_kw")),
    )
    invalid_condition = (
        "cooling_kw < 0 or spike_kw < 0 or shiftable_share not between 0 and 1"
    )
    assert components_df.filter(invalid_condition).isEmpty()


def random_cities(rng, count):
    def random_coordinate(min_degrees):
        return round(rng.uniform(min_degrees, min_degrees + 3), 1)

    return [
        (f"City {n}", rng.choice("AAB"), random_coordinate(29), random_coordinate(-99))
        for n in range(count)
    ]


def test_deep_tree_neighbour_search_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)
    cities = random_cities(rng, 150)
    append_input_file(tmp_path, "cities", cities)
    for hour, coverage in enumerate((0.02, 0.2, 0.9)):
        observed_cities = (city for city, *_ in cities if rng.random() < coverage)
        temps = [
            (at(hours=hour), city, rng.uniform(20, 30)) for city in observed_cities
        ]
        append_input_file(tmp_path, "weather", temps)
    inputs = read_inputs(spark, str(tmp_path), "weather", "cities")
    filled_df = fill_weather_from_neighbours(*inputs, fan_out=3)
    assert_matches_duckdb(filled_df, tmp_path, "fill_weather_from_neighbours")


def test_moving_storm_incidents_match_pairwise_linking(spark, tmp_path):
    rng = random.Random(3)
    cities = random_cities(rng, 60)
    meters = [(f"M{n:04d}", rng.choice(cities)) for n in range(300)]
    append_input_file(tmp_path, "cities", cities)
    append_input_file(
        tmp_path,
        "meter_telemetry",
        [(at(), meter, city[0], 1.0) for meter, city in meters],
    )
    outages = [
        (at(10 * round((city[3] + 99) * 60 + rng.gauss(0, 9))), meter)
        for meter, city in meters
    ]
    append_input_file(
        tmp_path, "meter_events", [(*outage, "offline") for outage in outages]
    )
    incidents_df = run_outage_incidents(spark, str(tmp_path))
    assert_matches_duckdb(incidents_df, tmp_path, "outage_incidents")
    assert incidents_df.agg(F.max("incident_cities")).first()[0] >= 5


def test_incident_links_spatial_cells_through_their_last_cities(spark, tmp_path):
    # Two city pairs on the equator. Across pairs, only the inner cities are within linking distance.
    cities = {
        "far west": (0, 0.01),
        "west": (10, 0.2),
        "far east": (20, 0.66),
        "east": (30, 0.62),
    }
    append_input_file(
        tmp_path,
        "cities",
        [(city, "A", 0.01, lon) for city, (_, lon) in cities.items()],
    )
    append_input_file(
        tmp_path, "meter_telemetry", [(at(), city, city, 1.0) for city in cities]
    )
    append_input_file(
        tmp_path,
        "meter_events",
        [(at(s), city, "offline") for city, (s, _) in cities.items()],
    )
    incidents_df = run_outage_incidents(spark, str(tmp_path))
    assert (
        collect_sorted_rows(incidents_df, "first_meter_id", "incident_cities")
        == [("far west", 4)] * 4
    )
