"""End-to-end job tests on small edge-case inputs with hand-computed expected results."""

import json
import math
from datetime import date

import pytest

from tests.support import assert_rows, at, append_input_file
from tests.test_sql_twins import JOBS
from wattfold.sources.schemas import INPUT_COLUMNS

DAY = date(2024, 7, 1)
CITIES = [("Austin", "MAIN", 30.0, -97.0)]


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job: str, **tables: list[tuple]):
        for name in INPUT_COLUMNS:
            append_input_file(
                tmp_path, name, {"cities": CITIES, **tables}.get(name, ())
            )
        return JOBS[job](spark, str(tmp_path))

    return run_job


def make_grid_strain_rows(*ratios: float) -> list[tuple]:
    """Build one grid row per strain ratio, in consecutive 5-minute buckets."""
    return [
        (at(300 * i), "MAIN", ratio * 1000, 1000.0) for i, ratio in enumerate(ratios)
    ]


def test_grid_baseline_at_peak_trough_and_sunset(result):
    grid = [
        (at(hours=7, seconds=59), "MAIN", 68_500.0, None, 6_000.0, None),
        (at(hours=-5), "MAIN", math.nan, None, None, 7.0),
        (at(hours=3), "MAIN", 60_000.0, None, 5_000.0, 4_100.0),
        (at(hours=10), "MAIN", 53_000.0, None, None, 0.0),
    ]
    assert_rows(
        result("score_grid_baseline", grid_conditions=grid).drop("ts", "region"),
        [
            (68_000, 2493.959207435, 500, None, 0),
            (38_000, 0, None, 7, None),
            (60_500, 4_000, -500, 100, -1_000),
            (63_606.601717798, 0, -10_606.601717798, 0, None),
        ],
    )


def test_lifecycle_rates_count_distinct_timestamps_and_closed_outages(result):
    offsets = {
        "offline": (0, 0, 10, 50),
        "online": (0, 30),
        "fault": (5, 5),
        "FAULT": (6,),
    }
    rates_df = result(
        "lifecycle_rates",
        meter_telemetry=[(at(), "M1", "Austin", 1.0)] * 10
        + [(at(), "M2", "Austin", 1.0)],
        meter_events=[
            (at(s), "M1", kind) for kind, seconds in offsets.items() for s in seconds
        ],
    )
    no_events_row = ("M2", 1, 0, 0, 0, 0, None, 0, 0, None)
    assert_rows(rates_df, [("M1", 10, 3, 1, 0.3, 0.1, 0.2, 600, 500, 4), no_events_row])


def test_ingest_delay_of_exactly_one_hour_is_not_late(result):
    ingest_times = {0: at(3600), -0.5: at(3600), 9000: at(3601), 1: None}
    weather = [
        (at(s), "Austin", None, None, None, ts) for s, ts in ingest_times.items()
    ]
    assert_rows(
        result("ingest_counts", weather=weather),
        [
            ("weather", at(3600), 3, 2, 1, 3600.5, at(9000)),
            ("weather", None, 1, 0, 0, None, at(1)),
        ],
    )


def test_duplicate_check_counts_null_voltage_as_variant_and_ignores_ingest_time(result):
    readings = [(at(), "M1", "Austin", 1.0, volts) for volts in (None, None, 240.0)]
    readings += [
        (at(5), "M1", "Austin", 1.0, None, at(ingest_offset))
        for ingest_offset in (6, 7)
    ]
    readings += [(at(5.000001), "M1", "Austin", 1.0), (at(), "m1", "Austin", 1.0)]
    duplicates_df = result("check_duplicate_readings", meter_telemetry=readings)
    assert_rows(duplicates_df, [("M1", at(), 3, 2), ("M1", at(5), 2, 1)])


def test_weather_coverage_excludes_null_temperatures(result):
    coverage_df = result(
        "check_weather_coverage",
        meter_telemetry=[(at(s), "M1", "Austin", 1.0) for s in (0, 3600, 3600, 7200)]
        + [(at(), "M2", "austin", 1.0)],
        weather=[(at(3599), "Austin", 30.0), (at(3600), "Austin", None)],
    )
    unknown_city_row = ("austin", False, 1, 1, 1, at(), at())
    assert_rows(
        coverage_df, [("Austin", True, 3, 2, 3, at(3600), at(7200)), unknown_city_row]
    )


def test_reconciliation_uses_latest_pull_with_valid_value(result):
    stored_loads = {0: 100.0005, 300: 100.0, 600: math.nan, 901: 100.0}
    mismatches_df = result(
        "reconcile_load_feed",
        grid_pulls=[(2, "MAIN", at(hours=1)), (1, "MAIN", at(hours=2))],
        load_feed=[(2, at(s), 100.0) for s in (0, 300, 600, 900)]
        + [(1, at(599), 100.002), (1, at(600), math.nan)],
        grid_conditions=[(at(s), "MAIN", load) for s, load in stored_loads.items()],
    )
    assert_rows(
        mismatches_df.drop("region"),
        [
            (at(300), 1, 100.002, 100, "revised"),
            (at(600), 2, 100, None, "not_a_number"),
            (at(900), 2, 100, None, "missing"),
        ],
    )


def test_downsampling_bucket_end_is_exclusive(result):
    values = [
        (0, -3.0, 230.0),
        (299.999999, 6.0, None),
        (0, 6.0, 250.0),
        (300, 1.0, None),
    ]
    readings = [(at(s), "M1", "Austin", *measures) for s, *measures in values]
    assert_rows(
        result("downsample_telemetry", meter_telemetry=readings).drop(
            "meter_id", "city"
        ),
        [(at(), 3, 3, -3, 6, 240, 230, 250), (at(300), 1, 1, 1, 1, None, None, None)],
    )


def test_absent_strain_level_has_zero_share(result):
    shares_df = result(
        "strain_level_shares",
        grid_conditions=make_grid_strain_rows(0.75, 0.899, 0.8, 0.9, math.nan),
    )
    expected = [("NORMAL", 0, 0), ("ELEVATED", 3, 0.75), ("CRITICAL", 1, 0.25)]
    assert_rows(shares_df, [("MAIN", DAY, *row) for row in expected])


def test_sweep_thresholds_are_inclusive(result):
    sweep_df = result(
        "strain_threshold_sweep",
        grid_conditions=make_grid_strain_rows(0.7, 0.8, 0.85, 0.95),
    )
    normal = {70: 0, 75: 0.25, 80: 0.25}
    critical = {85: 0.5, 90: 0.25, 95: 0.25}
    expected = [
        (
            "MAIN",
            low,
            high,
            4,
            normal[low],
            1 - normal[low] - critical[high],
            critical[high],
        )
        for low in normal
        for high in critical
    ]
    assert_rows(sweep_df, expected)


FUEL_CSV = (
    "Gas,Time,Wind Status,Wind,Storage,Solar\n"
    "60,2024-07-01 10:00:00Z,ok,NaN,-10,\n"
    "100,2024-07-01 10:05:00Z,ok,30,-10,\n"
    "999,soon,ok,ERR,0,1\n"
)


def test_fuel_shares_skip_missing_cells_and_keep_negative_output(result):
    shares_df = result(
        "fuel_mix_shares",
        grid_pulls=[(1, "MAIN", at()), (2, "MAIN", at())],
        fuel_feed=[
            (1, FUEL_CSV),
            (2, "Time,Gas\n2024-07-01 10:00:00Z,0\n"),
            (3, FUEL_CSV),
        ],
    )
    expected = [
        (1, 1, "Gas", 80, 0.8),
        (1, 4, "Wind", 30, 0.3),
        (1, 5, "Storage", -10, -0.1),
    ]
    assert_rows(shares_df.drop("region"), [*expected, (2, 2, "Gas", 0, None)])


def test_fuel_file_check_reports_first_numeric_columns(result):
    files_df = result(
        "check_fuel_files", fuel_feed=[(1, FUEL_CSV), (2, "Time,Gas\r\n")]
    )
    assert_rows(files_df, [(1, 2, 1, "Wind", "Solar"), (2, 0, 0, None, None)])


def test_response_fetched_on_the_hour_counts_as_observation(result):
    def make_response(temp_c: float | None) -> str:
        hourly = {"time": ["2024-07-01T10:00"], "temperature_2m": [temp_c]}
        return json.dumps(
            {"hourly": hourly | {"relative_humidity_2m": [1], "wind_speed_10m": [1]}}
        )

    fetches = {0: 30.0, 60: None, -1: 33.0, -21_599: 26.0, -21_600: 28.0}
    payloads = [
        (i, "Austin", at(s), 200, make_response(c))
        for i, (s, c) in enumerate(fetches.items())
    ]
    errors_df = result("weather_forecast_error", weather_payloads=payloads)
    assert_rows(errors_df, [(0, 2, -0.5, 3.5, math.sqrt(12.5)), (6, 1, -2, 2, 2)])


def test_temperature_bands_floor_positive_and_negative_values(result):
    temps = {0: 35.0, 1: 37.7, 2: 34.9, 3: -18.0, 4: None}
    curve_df = result(
        "demand_temperature_curve",
        weather=[(at(hours=hour), "Austin", temp_c) for hour, temp_c in temps.items()],
        meter_telemetry=[
            (at(hours=hour), "M1", "Austin", 3.0 * hour) for hour in (0, *temps)
        ],
    )
    assert_rows(curve_df.drop("city"), [(95, 2, 3, 1), (90, 1, 1, 6), (-5, 1, 1, 9)])


def test_fleet_demand_sums_per_meter_means(result):
    samples = [(0, "M1", 1.0), (5, "M1", 3.0), (299, "M2", 5.0), (300, "M1", 4.0)]
    readings = [(at(s), meter, "Austin", kw) for s, meter, kw in samples]
    readings += [(at(), "M3", "Waco", 9.0)]
    demand_df = result(
        "fleet_demand_and_strain",
        meter_telemetry=readings,
        grid_conditions=make_grid_strain_rows(0.9),
    )
    expected = [(at(), 2, 7, 0.9, "CRITICAL"), (at(300), 1, 4, None, "NORMAL")]
    assert_rows(demand_df.drop("region"), expected)


def test_top_meters_breaks_ties_by_lowest_id(result):
    readings = [(at(), f"M{n:02}", "Austin", 7.2) for n in range(12)]
    readings += [(at(1), "M11", "Austin", 7.2), (at(300), "M10", "Austin", 99.0)]
    grid = make_grid_strain_rows(0.75, 0.749)
    top_df = result(
        "top_meters_under_strain", meter_telemetry=readings, grid_conditions=grid
    )
    tied_rows = [(n + 2, f"M{n:02}", 1, 0.01) for n in range(9)]
    assert_rows(top_df.drop("region"), [(1, "M11", 2, 0.02), *tied_rows])


def test_coincident_peak_is_earliest_maximum_per_local_day(result):
    # In Chicago, the day ends at 05:00 UTC.
    loads = {0: (90.0, 5.0), 1: (60.0, 40.0), 18.75: (50.0, 50.0), 19: (10.0, math.nan)}
    grid = [
        (at(hours=h), region, mw)
        for h, pair in loads.items()
        for region, mw in zip("AB", pair)
    ]
    assert_rows(
        result("coincident_peaks", grid_conditions=grid),
        [
            (DAY, "A", at(hours=1), 100, 60, 0.6),
            (DAY, "B", at(hours=1), 100, 40, 0.4),
            (date(2024, 7, 2), "A", at(hours=19), 10, 10, 1),
        ],
    )


def test_canonical_spelling_is_chosen_by_frequency_then_sort_order(result):
    names = [("m1", "Austin"), ("m1", "Austin "), ("M1", "Dallas")]
    variants_df = result(
        "check_name_variants", meter_telemetry=[(at(), *pair, 1.0) for pair in names]
    )
    assert_rows(
        variants_df, [("meter_id", "M1", 1, "m1"), ("city", "Austin ", 1, "Austin")]
    )
