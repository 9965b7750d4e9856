"""Test the marts and their data quality checks against hand-computed results."""

import math

import pytest

from tests.odd_tables import MIDNIGHT, generate_edge_case_rows
from tests.support import (
    assert_matches_duckdb,
    assert_rows,
    at,
    make_df,
    append_input_file,
    collect_sorted_rows,
    stopping_at_commit,
)
from wattfold.plans.ingest.history import run_init_raw_store
from wattfold.plans.ingest.weather import run_upsert_weather_revisions
from wattfold.plans.marts.demand_weather import (
    fct_demand_weather,
    run_fct_demand_weather,
)
from wattfold.plans.marts.grid_strain import fct_grid_strain
from wattfold.plans.marts.incremental import (
    IncrementalDemandWeather,
    IncrementalGridStrain,
    IncrementalMeterHealth,
    run_merge_meter_health,
)
from wattfold.plans.marts.meter_health import fct_meter_health
from wattfold.plans.quality import checks
from wattfold.plans.staging import stg_grid_conditions
from wattfold.plans.weather.latest import city_temps
from wattfold.sources.inputs import read_input
from wattfold.sources.landing import city_dimension
from wattfold.sources.schemas import TELEMETRY, enforce_schema
from wattfold.sources.table import ProgressMarker


@pytest.fixture
def weather(spark):
    temps = [
        (0, "Austin", 30.0),
        (1, "Austin", 34.0),
        (0, "Dallas", 32.0),
        (1, "Dallas", None),
    ]
    return make_df(spark, "weather", [(at(hours=hour), *rest) for hour, *rest in temps])


@pytest.fixture
def grid(spark):
    rows = [
        (at(minutes=0), "MAIN", 750.0, 1000.0),
        (at(minutes=5), "MAIN", 900.0, 1000.0),
        (at(minutes=10), "MAIN", 500.0, 1000.0),
        (at(minutes=14, seconds=59), "WEST", 100.0, 100.0),
        (at(minutes=15), "MAIN", 800.0, 0.0),
        (at(minutes=35), "MAIN", 749.0, 1000.0),
        (at(minutes=65), "MAIN", 1600.0, 1000.0),
        (at(minutes=70), "MAIN", 1500.0, 1000.0),
    ]
    return make_df(spark, "grid_conditions", rows)


@pytest.fixture
def meters(spark):
    readings = {
        "healthy": [0, 5, 10],
        "closed": [0, 5, 30, 35],
        "open": [0, 10, 20],
        "overlap": [0, 25, 100],
        "tie": [0, 5],
        "fraction": [0, 2.5],
    }
    events = {
        "closed": [(5, "fault"), (10, "offline"), (30, "online")],
        "open": [(10, "offline")],
        "overlap": [(10, "offline"), (10, "offline"), (20, "offline"), (30, "online")],
        "tie": [(10, "offline"), (10, "online"), (70, "online")],
        "unheard": [(10, "offline"), (20, "online")],
    }
    reading_rows = [
        (at(s), meter, "Austin", 1.0) for meter in readings for s in readings[meter]
    ]
    event_rows = [
        (at(s), meter, event_type)
        for meter in events
        for s, event_type in events[meter]
    ]
    return make_df(spark, "meter_telemetry", reading_rows), make_df(
        spark, "meter_events", event_rows
    )


def test_grid_strain_averages_regions_and_uses_forward_asof_temperature(grid, weather):
    expected = [
        (at(minutes=0), 750, 0.75, "ELEVATED", 31),
        (at(minutes=5), 900, 0.9, "CRITICAL", 34),
        (at(minutes=10), 300, 0.75, "ELEVATED", 34),
        (at(minutes=15), 800, None, "NORMAL", 34),
        (at(minutes=35), 749, 0.749, "NORMAL", 34),
        (at(minutes=65), 1600, 1.6, "CRITICAL", None),
        (at(minutes=70), 1500, 1.5, "CRITICAL", None),
    ]
    assert_rows(fct_grid_strain(grid, weather), expected)
    high_threshold_df = fct_grid_strain(grid, weather, elevated=1.0, critical=1.6)
    assert collect_sorted_rows(
        high_threshold_df.filter("strain_level = 'ELEVATED'"), "strain_ratio"
    ) == [(1.5,)]


def test_grid_check_bounds_are_inclusive(grid):
    out_of_range_df = checks.check_range(
        stg_grid_conditions(grid), "strain_ratio", 0, 1.5
    )
    assert collect_sorted_rows(out_of_range_df, "ts") == [(at(minutes=65),)]
    assert_rows(
        checks.check_no_gaps(grid, ["region"]),
        [(at(minutes=65), "MAIN", at(minutes=35))],
    )


def test_range_check_finds_nan_that_file_statistics_omit(spark, tmp_path):
    append_input_file(tmp_path, "load_feed", [(1, at(), 1.0), (2, at(), math.nan)])
    loads_df = read_input(spark, str(tmp_path), "load_feed")
    assert collect_sorted_rows(
        checks.check_range(loads_df, "load_mw", 0, 2), "pull_id"
    ) == [(2,)]


def test_nulls_fail_only_the_not_null_check(spark):
    values_df = make_df(
        spark, "value string", [("a",), ("a",), ("A",), (None,), (None,)]
    )
    assert checks.check_not_null(values_df, "value").count() == 2
    assert_rows(checks.check_unique(values_df, "value"), [("a", 2)])
    assert_rows(checks.check_accepted_values(values_df, "value", ["a"]), [("A", 1)])


def test_demand_weather_keeps_hours_without_temperature(spark, weather):
    readings = [
        (at(0), "M1", "Austin", 1.0),
        (at(3599), "M2", "Austin", 3.0),
        (at(3600), "M3", "Dallas", 2.0),
        (at(1800), "M4", "Houston", 4.0),
    ]
    assert_rows(
        fct_demand_weather(make_df(spark, "meter_telemetry", readings), weather),
        [
            (at(), "Austin", "2024-07-01 10:00:00+00|Austin", 2, 30),
            (at(3600), "Dallas", "2024-07-01 11:00:00+00|Dallas", 2, None),
            (at(), "Houston", "2024-07-01 10:00:00+00|Houston", 4, None),
        ],
    )


def test_meter_health_counts_full_duration_of_closed_outages(meters):
    assert_rows(
        fct_meter_health(*meters).drop("last_seen"),
        [
            ("healthy", 3, 0, 0, 3, 1),
            ("closed", 4, 1, 20, 4, 1),
            ("open", 3, 0, 0, 5, 0.6),
            ("overlap", 3, 2, 30, 15, 0.2),
            ("tie", 2, 1, 60, 1, 2),
            ("fraction", 2, 0, 0, 1.5, 4 / 3),
        ],
    )
    longer_interval_df = fct_meter_health(*meters, interval_seconds=10).filter(
        "meter_id = 'healthy'"
    )
    assert longer_interval_df.first().expected_readings == 2


def test_offline_reading_is_reported_once_per_enclosing_outage(meters):
    violations = collect_sorted_rows(
        checks.check_no_offline_telemetry(*meters), "meter_id", "ts"
    )
    assert violations == [("open", at(20)), ("overlap", at(25)), ("overlap", at(25))]


def test_city_temps_does_not_fall_back_to_older_temperature(spark, weather):
    temps = dict(
        collect_sorted_rows(
            city_temps(city_dimension(spark), weather), "city", "temp_c"
        )
    )
    assert temps == {
        "Austin": 34,
        "Dallas": 30,
        "Houston": 30,
        "Midland": 30,
        "San Antonio": 30,
    }


def test_each_run_overwrites_stored_mart(spark, store, tmp_path):
    append_input_file(tmp_path, "weather")
    for power in (1.0, 3.0):
        append_input_file(tmp_path, "meter_telemetry", [(at(), "M1", "Austin", power)])
        run_fct_demand_weather(spark, str(tmp_path), store.root)
    assert collect_sorted_rows(
        store.mart("fct_demand_weather").read(), "avg_power_kw"
    ) == [(2.0,)]


@pytest.mark.parametrize(
    "kind", [IncrementalGridStrain, IncrementalDemandWeather, IncrementalMeterHealth]
)
def test_interrupted_merges_of_out_of_order_rows_match_full_rebuild(
    store, tmp_path, kind
):
    for batch_index, commits in enumerate([(2, 2, 3), (2,), (3,)]):
        for name in kind.inputs:
            append_input_file(
                tmp_path, name, generate_edge_case_rows(name)[batch_index::3]
            )
        for commit in commits:
            with stopping_at_commit(commit):
                kind(store).catch_up(str(tmp_path))
    mart = kind(store)
    mart.catch_up(str(tmp_path))
    assert_matches_duckdb(mart.read(), tmp_path, mart.mart.name)

    version = mart.table.version()
    mart.catch_up(str(tmp_path))
    assert mart.table.version() == version

    for name in kind.inputs:
        min(tmp_path.glob(f"{name}.parquet/*")).unlink()
    with stopping_at_commit(3):
        kind(store).catch_up(str(tmp_path))
    mart.catch_up(str(tmp_path))
    assert_matches_duckdb(mart.read(), tmp_path, mart.mart.name)


def test_merge_from_store_handles_backdated_rows_revisions_and_compaction(
    spark, store, odd_dir
):
    run_init_raw_store(spark, str(odd_dir), store.root)
    mart = IncrementalDemandWeather(store)
    telemetry_table = store.raw(TELEMETRY)
    mart.catch_up(store.root)
    run_upsert_weather_revisions(spark, str(odd_dir), store.root)
    for ingested_at in (None, at(days=-9)):
        late_df = make_df(
            spark,
            "meter_telemetry",
            [(MIDNIGHT, "M1", "Austin", 5.0, None, ingested_at)],
        )
        telemetry_table.append(enforce_schema(late_df, TELEMETRY))
        telemetry_table.compact()
    version = mart.table.version().number
    mart.catch_up(store.root)
    assert_rows(mart.read(), run_fct_demand_weather(spark, store.root))
    assert mart.table.changes_since(version)[1].count() <= 2

    mart.catch_up(str(odd_dir))
    assert_matches_duckdb(mart.read(), odd_dir, mart.mart.name)


def test_range_check_flags_tiny_negative_ratio_but_not_negative_zero(spark):
    grid_df = make_df(
        spark, "grid_conditions", [(at(), "MAIN", load, 5e4) for load in (-1e-8, -0.0)]
    )
    out_of_range_df = checks.check_range(
        stg_grid_conditions(grid_df), "strain_ratio", 0.0, 1.5
    )
    assert collect_sorted_rows(out_of_range_df, "load_mw") == [(-1e-8,)]


def test_merge_skips_unaffected_partitions_and_retains_early_arriving_weather(
    spark, store, weather
):
    def make_readings(ts):
        return make_df(spark, "meter_telemetry", [(ts, "M1", "Austin", 1.0)])

    mart = IncrementalDemandWeather(store)
    mart.merge(make_readings(at(days=-1)), weather, ProgressMarker("loader", 1))
    old_files = mart.table.read(["2024-06-30"]).inputFiles()
    mart.merge(
        make_readings(at()), make_df(spark, "weather"), ProgressMarker("loader", 2)
    )
    assert mart.table.read(["2024-06-30"]).inputFiles() == old_files
    outcomes = collect_sorted_rows(mart.read_with_outcome(), "avg_temp_c", "outcome")
    assert outcomes == [(None, "kept"), (30, "inserted")]


@pytest.mark.parametrize(
    ("stored_at", "outcome"), [(None, "kept"), (MIDNIGHT, "inserted")]
)
def test_merge_outcome_when_all_rows_are_old_or_all_are_new(
    spark, tmp_path, stored_at, outcome
):
    append_input_file(
        tmp_path, "meter_telemetry", [(at(), "M1", "Austin", 1.0, None, stored_at)]
    )
    append_input_file(tmp_path, "meter_events")
    assert collect_sorted_rows(
        run_merge_meter_health(spark, str(tmp_path)), "outcome"
    ) == [(outcome,)]


def test_late_recovery_shortens_outage_without_rewriting_inactive_meters(spark, store):
    def make_events(*rows):
        return make_df(
            spark,
            "meter_events",
            [(at(seconds), "M1", event_type) for seconds, event_type in rows],
        )

    readings = [(at(days=-1), "silent", "Austin", 1.0), (at(), "M1", "Austin", 1.0)]
    mart = IncrementalMeterHealth(store)
    outage_df = make_events((0, "offline"), (90, "online"))
    mart.merge(
        make_df(spark, "meter_telemetry", readings),
        outage_df,
        ProgressMarker("loader", 1),
    )
    old_files = mart.table.read(["2024-06-30"]).inputFiles()
    mart.merge(
        make_df(spark, "meter_telemetry"),
        make_events((20, "online")),
        ProgressMarker("loader", 2),
    )
    assert mart.table.read(["2024-06-30"]).inputFiles() == old_files != []
    result = collect_sorted_rows(
        mart.read_with_outcome(), "meter_id", "total_offline_seconds", "outcome"
    )
    assert result == [("M1", 20, "updated"), ("silent", 0, "kept")]
