"""Boundary-case tests for the analyses, with hand-computed expected results."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import assert_rows, at, make_df, collect_sorted_rows
from wattfold.plans.grid import capacity, load, strain
from wattfold.plans.grid.weather_effects import (
    strain_drivers,
    temperature_adjusted_strain,
)
from wattfold.plans.meters import availability
from wattfold.plans.meters.energy import meter_energy_daily
from wattfold.plans.meters.fleet import fleet_status
from wattfold.plans.meters.locations import meter_city_history
from wattfold.plans.meters.reliability import reliability_indices
from wattfold.plans.meters.voltage import voltage_excursions
from wattfold.plans.models.cooling import fit_cooling_response
from wattfold.plans.models.nominal import score_meter_load
from wattfold.plans.quality.audits import check_event_sequence
from wattfold.sources.landing import city_dimension

JULY_1 = date(2024, 7, 1)


@pytest.fixture
def grid(spark):
    """Return a factory for grid data: one load per 5-minute bucket (None omits it), capacity 100."""

    def make_grid_df(*loads, step=300):
        rows = [(at(step * n), "MAIN", mw, 100, 0, 0) for n, mw in enumerate(loads)]
        return make_df(
            spark, "grid_conditions", [row for row in rows if row[2] is not None]
        )

    return make_grid_df


@pytest.fixture
def events(spark):
    def make_events_df(**events_by_meter):
        rows = [
            (at(seconds), meter_id, event_type)
            for meter_id in events_by_meter
            for seconds, event_type in events_by_meter[meter_id]
        ]
        return make_df(spark, "meter_events", rows)

    return make_events_df


@pytest.fixture
def readings(spark):
    """Return a factory for meter A's telemetry, taking (seconds, city, power, voltage) tuples."""
    return lambda *rows: make_df(
        spark, "meter_telemetry", [(at(s), "A", *rest) for s, *rest in rows]
    )


@pytest.fixture
def hourly_temps(spark):
    def make_weather_df(*temps):
        return make_df(
            spark,
            "weather",
            [(at(hours=n), "Austin", temp_c) for n, temp_c in enumerate(temps)],
        )

    return make_weather_df


def test_strain_episode_ends_at_low_or_missing_bucket(grid):
    assert_rows(
        strain.strain_episodes(grid(75, 95, 95, 74, 80, None, 80, math.nan)).drop(
            "region"
        ),
        [
            (at(0), at(900), 3, 2, 0.95, at(300)),
            (at(1200), at(1500), 1, 0, 0.8, at(1200)),
            (at(1800), at(2100), 1, 0, 0.8, at(1800)),
        ],
    )


def test_interpolates_gaps_up_to_twenty_minutes(grid):
    filled_df = load.fill_grid_gaps(
        grid(10, None, math.nan, None, 50, None, None, None, None, 0)
    )
    loads = [mw for _, mw in collect_sorted_rows(filled_df, "bucket", "load_mw")]
    assert loads == [10, 20, 30, 40, 50, None, None, None, None, 0]


def test_dst_fall_back_day_has_300_buckets(spark):
    local_midnight = datetime(2025, 11, 2, 5, tzinfo=UTC)
    rows = [
        (local_midnight + timedelta(minutes=5 * n), "MAIN", 12, 20, 2, 1)
        for n in range(301)
    ]
    summary_df = load.daily_grid_summary(make_df(spark, "grid_conditions", rows)).drop(
        "region"
    )
    assert collect_sorted_rows(summary_df)[0] == (
        date(2025, 11, 2),
        300,
        300,
        12,
        local_midnight,
        8,
        0.25,
    )


def test_ramp_requires_bucket_exactly_one_hour_earlier(grid):
    ramps_df = load.net_load_ramps(grid(10, 30, None, 90, 80, 100, step=3600))
    expected = [(1, at(hours=1), 20), (2, at(hours=5), 20), (3, at(hours=4), -10)]
    assert collect_sorted_rows(ramps_df, "ramp_rank", "bucket", "ramp_mw") == expected


def test_storage_is_sized_for_worst_case_dispatch(grid):
    requirements_df = capacity.storage_requirements(grid(102, 102, 102, 90, 114, 999))
    assert_rows(requirements_df, [("MAIN", 2, 24, 3, 5)])


def test_capacity_estimate_misses_critical_buckets(grid):
    error_df = capacity.capacity_estimate_error(grid(80, 100))
    assert_rows(error_df, [("MAIN", JULY_1, 115, 100, 0.15, 1)])


def test_adjusted_strain_is_constant_when_strain_is_linear_in_temperature(
    spark, grid, hourly_temps
):
    inputs = (
        grid(60, 70, 90, 99, step=3600),
        hourly_temps(24, 29, 39),
        city_dimension(spark),
    )
    adjusted_df = temperature_adjusted_strain(*inputs).select(
        "strain_per_c", "adjusted_ratio"
    )
    assert_rows(adjusted_df, [(0.02, 0.6)] * 3 + [(0.02, None)])
    factors = {row[1]: row[2:] for row in collect_sorted_rows(strain_drivers(*inputs))}
    assert factors["temperature_c"] == pytest.approx((3, 1, 0.02))
    assert (factors["wind_mw"], factors["humidity_pct"]) == (
        (4, None, None),
        (0, None, None),
    )


def test_power_is_forward_filled_over_short_gaps_only(readings):
    rows = [
        (0, "Austin", 2.0),
        (0, "Austin", 4.0),
        (15, "Austin", -7.2),
        (30.5, "Austin", 0.0),
    ]
    for copies in (1, 2):
        energy_df = meter_energy_daily(readings(*rows * copies))
        assert_rows(energy_df, [("A", JULY_1, 25, 3 * 15 / 3600, 0.01)])


def test_returning_to_previous_city_starts_new_period(readings):
    rows = [
        (0, "Dallas"),
        (5, "Dallas"),
        (5, "Austin"),
        (9e5, "Austin"),
        (1e6, "Dallas"),
    ]
    assert_rows(
        meter_city_history(readings(*rows)).drop("meter_id"),
        [
            (1, "Dallas", at(0), at(5)),
            (2, "Austin", at(5), at(1e6)),
            (3, "Dallas", at(1e6), None),
        ],
    )


def test_timestamp_tie_orders_online_before_offline(readings, events):
    events_df = events(
        A=[(0, "online"), (0, "offline"), (9, "fault")], B=[(1, "reboot")]
    )
    status = collect_sorted_rows(
        fleet_status(readings(), events_df), "state", "state_ts", "last_fault_ts"
    )
    assert status == [("offline", at(0), at(9)), ("online", None, None)]
    assert_rows(check_event_sequence(events_df), [("A", at(0), "online", None)])


def test_overlapping_and_open_outages_are_not_double_counted(events):
    events_df = events(A=[(0, "offline"), (60, "offline")], B=[(38.5 * 3600, "fault")])
    daily_downtime = collect_sorted_rows(
        availability.meter_availability(events_df), "day", "offline_seconds"
    )
    assert [seconds for _, seconds in daily_downtime] == [14 * 3600, 86400, 1800]


def test_offline_count_is_forward_filled_over_days_without_events(events):
    events_df = events(
        A=[(0, "offline"), (1, "offline"), (3 * 86400, "online")], B=[(300, "offline")]
    )
    counts = collect_sorted_rows(
        availability.offline_meters_over_time(events_df), "bucket", "offline_meters"
    )
    assert [count for _, count in counts] == [1] + [2] * (3 * 288 - 1) + [1]


def test_recovery_curve_treats_open_outage_as_censored(events):
    events_df = events(
        A=[(0, "offline"), (9.5, "online")],
        B=[(0, "offline"), (1e5, "online")],
        C=[(0, "offline"), (3e5, "online")],
        D=[(1e5, "offline")],
    )
    expected = [(10, 4, 1, 0.75), (100_000, 3, 1, 0.5), (300_000, 1, 1, 0)]
    assert_rows(availability.outage_recovery_curve(events_df), expected)


def test_reporting_rate_excludes_downtime_and_outages(readings, events):
    readings_df = readings(
        *((seconds, "Austin") for seconds in (0, 5, 5, 30, 631, 636))
    )
    events_df = events(
        A=[(10, "offline"), (20, "offline"), (30, "online"), (700, "offline")]
    )
    assert_rows(
        availability.meter_health_without_downtime(readings_df, events_df),
        [("A", 5, 2, 601, 20, 5, 1)],
    )


def test_five_minute_outage_counts_as_momentary(spark, readings, events):
    events_df = events(
        A=[(0, "offline"), (300, "online"), (400, "offline"), (1000, "online")]
    )
    indices_df = reliability_indices(
        events_df, readings((0, "Austin")), city_dimension(spark)
    )
    assert_rows(indices_df, [("MAIN", 1, 0, 1, 1, 10, 10)])


@pytest.mark.parametrize(
    ("fault", "has_fault"), [(-6, False), (-5, True), (30, True), (31, False)]
)
def test_normal_reading_does_not_split_voltage_sag(readings, events, fault, has_fault):
    voltages = {0: 230, 5: 240, 15: 200, 30: 235.4, 46: 230, 50: 250, 55: 250}
    readings_df = readings(
        *((seconds, "Austin", 1, v) for seconds, v in voltages.items())
    )
    excursions_df = voltage_excursions(readings_df, events(A=[(fault, "fault")]))
    assert_rows(excursions_df, [("A", "sag", at(0), at(30), 3, 200, has_fault)])


def test_cooling_regression_weights_readings_equally(readings, hourly_temps):
    readings_df = readings(
        (0, "Austin", 0), (5, "Austin", 2), (10, "Austin", 1), (3600, "Austin", 5)
    )
    fit_df = fit_cooling_response(readings_df, hourly_temps(20, 32))
    assert_rows(fit_df, [("Austin", 4, 1, 0.5, 12 / 14)])


def test_spike_must_exceed_max_nominal_load(readings, hourly_temps):
    scores_df = score_meter_load(
        readings((0, "Dallas", 3.55), (5, "Dallas", 3.551)), hourly_temps(20)
    )
    expected = [(30, 2.77, 0.78, False), (30, 2.77, 0.781, True)]
    assert_rows(
        scores_df.select("temp_c", "expected_kw", "residual_kw", "is_spike"), expected
    )
