import math

import pytest

from tests.support import (
    assert_matches_duckdb,
    assert_rows,
    at,
    make_df,
    collect_sorted_rows,
    stopping_at_commit,
    write_files,
)
from tests.test_sources import RAGGED_WEATHER_JSON
from wattfold.cli import main
from wattfold.plans.ingest.backlog import append_telemetry, run_append_telemetry
from wattfold.plans.ingest.grid import backfill_grid, ingest_grid, run_backfill_grid
from wattfold.plans.ingest.history import (
    ConstraintError,
    load_history,
    run_init_raw_store,
)
from wattfold.plans.ingest.landed import ingest_landed_files
from wattfold.plans.ingest.load import INGEST_LOG, offer_rows
from wattfold.plans.ingest.uploads import ingest_grid_uploads
from wattfold.plans.ingest.weather import (
    revised_weather,
    run_ingest_weather,
    run_upsert_weather_revisions,
)
from wattfold.plans.meters.energy import downsample_telemetry
from wattfold.plans.meters.retention import TelemetryArchive
from wattfold.sources.inputs import read_input
from wattfold.sources.landing import city_dimension
from wattfold.sources.schemas import GRID, RAW_TABLES, TELEMETRY, WEATHER
from wattfold.sources.table import ProgressMarker
from wattfold.sources.weather_payloads import run_check_weather_payloads


def test_history_load_preserves_rows_and_is_idempotent(spark, store, odd_dir):
    for _ in range(2):
        run_init_raw_store(spark, str(odd_dir), store.root)
    for table in RAW_TABLES:
        input_df = read_input(spark, str(odd_dir), table.name)
        assert_rows(store.raw(table).read().select(input_df.columns), input_df)


@pytest.mark.parametrize(
    ("weather", "message"),
    [
        ([(at(), None)], "weather: null in a required column"),
        ([(at(), "Austin", 1.0), (at(), "Austin", 2.0)], "weather: repeated key"),
    ],
)
def test_constraint_violation_aborts_entire_history_load(
    spark, store, weather, message
):
    grid_df = make_df(spark, "grid_conditions", [(at(), "MAIN", 1.0)])
    with pytest.raises(ConstraintError, match=message):
        load_history(
            store, {GRID: grid_df, WEATHER: make_df(spark, "weather", weather)}
        )
    assert not store.raw(GRID).exists() and not store.raw(WEATHER).exists()


def test_history_load_rejects_already_ingested_key(spark, store):
    weather_df = make_df(spark, "weather", [(at(), "Austin", 1.0)])
    store.raw(WEATHER).insert_if_absent(weather_df, WEATHER.key)
    with pytest.raises(ConstraintError, match="repeated key"):
        load_history(store, {WEATHER: weather_df})


@pytest.fixture
def pull(spark):
    load_by_minute = {0: 100.0, 2: 200.0, 10: 120.0, 60: 110.0, 65: 130.0, 70: 400.0}
    fuel_csv = "Time,Wind,Solar\n2024-07-01 10:00:00Z,10,1\n2024-07-01 11:05:00Z,20,2\n"
    return (
        make_df(spark, "grid_pulls", [(1, "MAIN", at(hours=2))]),
        make_df(
            spark,
            "load_feed",
            [(1, at(minutes=m), load) for m, load in load_by_minute.items()],
        ),
        make_df(spark, "fuel_feed", [(1, fuel_csv)]),
    )


def test_grid_ingest_derives_capacity_from_full_pull_and_quarantines_empty_bins(
    store, pull
):
    for expected_added in (3, 0):
        counts_df = ingest_grid(store, *pull, hours=1).counts()
        assert collect_sorted_rows(
            counts_df, "rows_offered", "rows_added", "rows_after"
        ) == [(3, expected_added, 3)]
        assert store.quarantine("grid_bins").read().count() == 10
    assert_rows(
        store.raw(GRID).read().filter("ingested_at is not null").drop("ingested_at"),
        [
            (at(minutes=10), "MAIN", 120, 460, None, None),
            (at(minutes=60), "MAIN", 110, 460, None, None),
            (at(minutes=65), "MAIN", 130, 460, 20, 2),
        ],
    )


def test_grid_ingest_does_not_overwrite_stored_nan(spark, store, pull):
    load_history(
        store, {GRID: make_df(spark, "grid_conditions", [(at(), "MAIN", math.nan)])}
    )
    result_df = ingest_grid(store, *pull, hours=None).resulting_table()
    expected = [(110.0, True), (120.0, True), (130.0, True), (math.nan, False)]
    assert_rows(result_df.select("load_mw", "is_new"), expected)


def test_backfill_applies_custom_time_zone_and_headroom(pull):
    # In American Samoa, the local day ends at 11:00 UTC.
    history_df = backfill_grid(*pull, zone="Pacific/Pago_Pago", headroom=2)
    assert [mw for _, mw in collect_sorted_rows(history_df, "ts", "capacity_mw")] == [
        300,
        300,
        800,
        800,
        800,
    ]


def test_backfill_rerun_overwrites_previous_output(spark, store, odd_dir):
    for _ in range(2):
        run_backfill_grid(spark, str(odd_dir), store.root)
    assert_matches_duckdb(store.mart("grid_history").read(), odd_dir, "backfill_grid")


def test_weather_ingest_quarantines_whole_payloads_and_logs_per_city(
    spark, store, odd_dir
):
    added_df = run_ingest_weather(spark, str(odd_dir), store.root).filter("is_new")
    assert (
        run_ingest_weather(spark, str(odd_dir), store.root).filter("is_new").isEmpty()
    )

    log_df = store.mart(INGEST_LOG).read().filter("rows_added > 0")
    assert_rows(log_df.select("entity", "rows_added"), added_df.groupBy("city").count())
    statuses_df = run_check_weather_payloads(spark, str(odd_dir))
    rejected_df = statuses_df.filter("status not in ('ok', 'ragged')")
    payloads_df = read_input(spark, str(odd_dir), "weather_payloads")
    expected_df = payloads_df.join(
        rejected_df.select("payload_id", "status"), "payload_id"
    )
    assert_rows(store.quarantine("weather_payloads").read(), expected_df)


def test_weather_revision_upsert_is_idempotent(spark, store, odd_dir):
    first_run_df = run_upsert_weather_revisions(spark, str(odd_dir), store.root)
    version = revised_weather(store).version()
    second_run_df = run_upsert_weather_revisions(spark, str(odd_dir), store.root)
    assert (
        revised_weather(store).version() == version and not store.raw(WEATHER).exists()
    )
    assert set(collect_sorted_rows(first_run_df, "outcome")) == {
        ("inserted",),
        ("updated",),
        ("kept",),
    }
    assert set(collect_sorted_rows(second_run_df, "outcome")) == {("kept",)}


def test_duplicate_and_empty_uploads_insert_no_rows(spark, store, odd_dir):
    uploads_df = read_input(spark, str(odd_dir), "grid_uploads")
    outcomes_df = ingest_grid_uploads(store, uploads_df)
    version = store.raw(GRID).version()
    assert (
        ingest_grid_uploads(store, uploads_df).filter("outcome = 'inserted'").isEmpty()
    )
    assert ingest_grid_uploads(store, make_df(spark, "grid_uploads")).isEmpty()
    assert store.raw(GRID).version() == version

    inserted_df = outcomes_df.filter("outcome = 'inserted'").drop(
        "upload_id", "outcome"
    )
    assert_rows(store.raw(GRID).read().drop("ingested_at"), inserted_df)
    rejected_df = outcomes_df.filter("outcome = 'rejected'").select("upload_id")
    assert_rows(
        store.quarantine("grid_uploads").read().select("upload_id"), rejected_df
    )


def test_backlog_append_is_atomic(spark, store, odd_dir):
    messages_df = read_input(spark, str(odd_dir), "meter_messages")
    table = store.raw(TELEMETRY)
    with stopping_at_commit(2):
        append_telemetry(store, messages_df)
    assert table.read().isEmpty()

    accepted_count = append_telemetry(
        store, messages_df, ProgressMarker("backlog", 1)
    ).count()
    append_telemetry(store, messages_df, ProgressMarker("backlog", 1))
    append_telemetry(store, make_df(spark, "meter_messages"))
    assert table.read().count() == accepted_count > 0
    append_telemetry(store, messages_df)
    assert table.read().count() == 2 * accepted_count
    rejected_count = store.quarantine("telemetry_backlog").read().count()
    assert (
        accepted_count + rejected_count
        == messages_df.filter("topic = 'telemetry'").count()
    )


def test_named_backlog_append_is_idempotent(spark, store, odd_dir):
    first_run_df, second_run_df = (
        run_append_telemetry(spark, str(odd_dir), store.root, "june") for _ in range(2)
    )
    assert set(collect_sorted_rows(second_run_df, "rows_added")) == {(0,)}
    assert collect_sorted_rows(
        second_run_df, "day", "rows_after"
    ) == collect_sorted_rows(first_run_df, "day", "rows_after")


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_ingest_log_counts_rows_exactly_once_after_interrupted_load(
    spark, store, commit
):
    incoming_df = make_df(
        spark, "weather", [(at(), "Austin"), (at(1), "Austin"), (at(), "Dallas")]
    )
    with stopping_at_commit(commit):
        offer_rows(store, WEATHER, incoming_df, ())
    for _ in range(2):
        offer_rows(store, WEATHER, incoming_df, ())
    totals_df = store.mart(INGEST_LOG).read().groupBy("entity").sum("rows_added")
    assert_rows(totals_df, [("Austin", 2), ("Dallas", 1)])


def test_landing_files_are_ingested_as_they_arrive(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    sample_ts = "2024-07-01 05:00:00-05:00"
    files = {
        "load/1_20240701T110000Z_MAIN.csv": f"Time,Load\n{sample_ts},100\n,5\n",
        "weather/7_20240701T110000Z_200_Austin.json": RAGGED_WEATHER_JSON,
        "notes.txt": "not a feed",
    }
    write_files(landing_dir, files)
    main(["refresh", "--store", store.root, "--landing", str(landing_dir)])
    write_files(
        landing_dir, {"fuel/1_20240701T110000Z_MAIN.csv": f"Time,Wind\n{sample_ts},7\n"}
    )
    assert_rows(
        ingest_landed_files(store, str(landing_dir), city_dimension(spark)).drop(
            "fetched_at"
        ),
        [("grid", 1, "MAIN", 1, 1, 100), ("weather", 7, "Austin", 2, 0, None)],
    )
    assert store.raw(WEATHER).read().count() == 2
    for name in ("load_lines", "landed_files"):
        assert store.quarantine(name).read().count() == 1


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_interrupted_archival_loses_no_data_and_includes_late_readings(
    spark, store, commit
):
    initial_rows = [(at(s), "M1", "Austin", float(s), 240.0 + s) for s in (0, 5, 10)]
    late_rows = [
        (at(1), "M1", "Austin", 9.0, None),
        (at(days=-3), "M1", "Austin", 1.0, None),
    ]
    raw_table = store.mart("readings", TELEMETRY.layout)
    raw_table.append(make_df(spark, "meter_telemetry", initial_rows))
    with stopping_at_commit(commit):
        TelemetryArchive(store, raw_table).retire(at(10))
    raw_table.append(make_df(spark, "meter_telemetry", late_rows))
    archive = TelemetryArchive(store, raw_table)
    for _ in range(2):
        archive.retire(at(10))
    expected_df = downsample_telemetry(
        make_df(spark, "meter_telemetry", initial_rows[:2] + late_rows)
    )
    assert_rows(archive.table.read().select(expected_df.columns), expected_df)
    assert collect_sorted_rows(raw_table.read(), "ts") == [(at(10),)]
