"""Test that streaming results are independent of input order, batching and interruptions."""

import os
import random

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_duckdb,
    assert_rows,
    at,
    append_input_file,
    collect_sorted_rows,
    stopping_at_commit,
)
from tests.test_sql_twins import JOBS, REFERENCE_QUERIES
from wattfold.plans.meters.outages import pair_outages
from wattfold.sources.inputs import read_input, stream_input
from wattfold.sources.meter_messages import accepted_rows, decode_messages
from wattfold.sources.schemas import EVENTS, TELEMETRY
from wattfold.streaming.alerts import run_stream_strain_alerts
from wattfold.streaming.consumer import consume_meter_messages
from wattfold.streaming.meter_state import MeterStateStream, OutageStream
from wattfold.streaming.readings import LatestTempStream, newest_weather
from wattfold.streaming.runner import AVAILABLE_NOW_TRIGGER, processing_time_trigger
from wattfold.streaming.silences import run_stream_silent_meters
from wattfold.streaming.views import register_live_views

STREAMED_INPUTS = {
    "stream_telemetry": ["meter_messages"],
    "stream_meter_events": ["meter_messages"],
    "stream_with_latest_temp": ["meter_telemetry"],
    "stream_distinct_readings": ["meter_telemetry"],
    "stream_demand_weather": ["meter_telemetry"],
    "stream_silent_meters": ["meter_telemetry"],
    "stream_grid_strain": ["grid_conditions"],
    "stream_strain_alerts": ["grid_conditions"],
    "stream_outages": ["meter_events"],
    "stream_meter_state": ["meter_telemetry", "meter_events"],
    "stream_meter_health": ["meter_telemetry", "meter_events"],
    "stream_fault_voltage": ["meter_telemetry", "meter_events"],
}
NUM_BATCHES = 4


def test_every_streaming_job_is_covered():
    assert set(STREAMED_INPUTS) == {name for name in JOBS if name.startswith("stream_")}


def make_micro_batch(table_name: str, batch_index: int, lateness: float) -> list[tuple]:
    """Return one micro-batch after delaying each row by up to `lateness` times the row count."""
    rows = sorted(generate_edge_case_rows(table_name), key=lambda row: row[0])
    rng = random.Random(table_name)
    arrival_order = sorted(
        range(len(rows)), key=lambda i: i + rng.uniform(0, lateness * len(rows))
    )
    batch_size = len(rows) // NUM_BATCHES + 1
    return [
        rows[i]
        for i in arrival_order[
            batch_index * batch_size : (batch_index + 1) * batch_size
        ]
    ]


@pytest.mark.parametrize("job", STREAMED_INPUTS)
def test_stream_handles_late_rows_and_interruptions_between_commits(
    spark, store, tmp_path, job
):
    append_input_file(tmp_path, "weather", generate_edge_case_rows("weather"))
    for batch_index, commit_number in enumerate((2, 1, 2, 3)):
        for table_name in STREAMED_INPUTS[job]:
            append_input_file(
                tmp_path,
                table_name,
                make_micro_batch(table_name, batch_index, lateness=0.2),
            )
        with stopping_at_commit(commit_number):
            JOBS[job](spark, str(tmp_path), store.root)
        assert_matches_duckdb(
            JOBS[job](spark, str(tmp_path), store.root),
            tmp_path,
            REFERENCE_QUERIES[job],
        )


@pytest.mark.parametrize("job", STREAMED_INPUTS)
def test_stream_handles_out_of_order_rows_and_batch_replay(spark, store, tmp_path, job):
    append_input_file(tmp_path, "weather", generate_edge_case_rows("weather"))
    for batch_index in range(NUM_BATCHES):
        for table_name in STREAMED_INPUTS[job]:
            append_input_file(
                tmp_path,
                table_name,
                make_micro_batch(table_name, batch_index, lateness=100),
            )
        JOBS[job](spark, str(tmp_path), store.root)
    # Delete the last batch's commit file so Spark treats the batch as incomplete and replays it.
    for commit_file in tmp_path.glob(
        f"store/checkpoints/*/commits/*{NUM_BATCHES - 1}*"
    ):
        commit_file.unlink()
    assert_matches_duckdb(
        JOBS[job](spark, str(tmp_path), store.root), tmp_path, REFERENCE_QUERIES[job]
    )


@pytest.mark.parametrize("job", STREAMED_INPUTS)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, job):
    for table_name in ("weather", *STREAMED_INPUTS[job]):
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert JOBS[job](spark, str(tmp_path)).collect() == []


def test_stream_rejects_missing_input_and_store_as_source(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table meter_events"):
        JOBS["stream_outages"](spark, str(tmp_path / "nowhere"))
    store.raw(EVENTS).create()
    with pytest.raises(ValueError, match="is a store"):
        JOBS["stream_outages"](spark, store.root)


def test_two_consumers_sharing_a_table_write_each_message_once(spark, store, tmp_path):
    def consume_readings():
        return JOBS["stream_telemetry"](spark, str(tmp_path), store.root)

    def consume_all():
        messages_df = stream_input(spark, str(tmp_path), "meter_messages")
        consume_meter_messages(store, messages_df, trigger=AVAILABLE_NOW_TRIGGER)

    for batch_index, consumers in enumerate(
        [(consume_readings, consume_all), (consume_all,)]
    ):
        append_input_file(
            tmp_path,
            "meter_messages",
            generate_edge_case_rows("meter_messages")[batch_index::2],
        )
        for consume in consumers:
            consume()
    assert_matches_duckdb(stored_df := consume_readings(), tmp_path, "stream_telemetry")
    readings_per_batch = dict(
        collect_sorted_rows(
            store.mart("telemetry_messages_batches").read(), "batch_id", "readings"
        )
    )
    assert (
        list(readings_per_batch) == [0, 1]
        and sum(readings_per_batch.values()) == stored_df.count()
    )


@pytest.mark.parametrize(
    ("job", "row_at"),
    [
        ("stream_outages", lambda ts, key, n: (ts, key, ("offline", "online")[n % 2])),
        ("stream_silent_meters", lambda ts, key, n: (ts, key, "Austin", 1.0)),
        ("stream_meter_health", lambda ts, key, n: (ts, key, "Austin", 1.0)),
        (
            "stream_strain_alerts",
            lambda ts, key, n: (ts, key, 50.0 + 45 * (n % 2), 100.0),
        ),
    ],
)
def test_late_row_writes_corrections_only_for_affected_rows(
    spark, store, tmp_path, job, row_at
):
    table_name = STREAMED_INPUTS[job][0]
    append_input_file(tmp_path, "meter_events")
    append_input_file(
        tmp_path,
        table_name,
        [row_at(at(days=n), f"K{key}", n) for key in range(50) for n in range(6)],
    )
    JOBS[job](spark, str(tmp_path), store.root)
    versions = {table: table.version().number for table in store.tables()}
    append_input_file(tmp_path, table_name, [row_at(at(hours=1), "K7", 1)])
    assert_matches_duckdb(
        JOBS[job](spark, str(tmp_path), store.root), tmp_path, REFERENCE_QUERIES[job]
    )
    assert (
        0
        < sum(
            table.changes_since(version)[1].count()
            for table, version in versions.items()
        )
        <= 5
    )

    for table in store.tables():
        table.compact()
    assert_matches_duckdb(
        JOBS[job](spark, str(tmp_path), store.root), tmp_path, REFERENCE_QUERIES[job]
    )


def test_latest_weather_is_merged_without_rereading_old_files(spark, store, tmp_path):
    append_input_file(
        tmp_path, "weather", [(at(5), "Austin", 20.0), (at(5), "Dallas", 21.0)]
    )
    newest_weather(store, str(tmp_path))
    (old_file,) = tmp_path.glob("weather.parquet/*")
    # Corrupt the file while preserving its size and mtime, so that rereading it would fail.
    file_stat = old_file.stat()
    old_file.write_bytes(bytes(file_stat.st_size))
    os.utime(old_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    append_input_file(
        tmp_path, "weather", [(at(9), "Austin", 25.0), (at(0), "Dallas", 99.0)]
    )
    latest_df = newest_weather(store, str(tmp_path))
    assert collect_sorted_rows(latest_df, "city", "temperature_c") == [
        ("Austin", 25),
        ("Dallas", 21),
    ]


def test_consumer_keeps_running_and_accounts_for_every_message(spark, store, tmp_path):
    messages = generate_edge_case_rows("meter_messages")
    reports = []
    append_input_file(tmp_path, "meter_messages", messages[:150])
    stream_df = stream_input(spark, str(tmp_path), "meter_messages")
    query = consume_meter_messages(
        store, stream_df, trigger=processing_time_trigger(0.1), report=reports.append
    )
    try:
        query.processAllAvailable()
        append_input_file(tmp_path, "meter_messages", messages[150:])
        query.processAllAvailable()
    finally:
        query.stop()

    assert [r.readings + r.events + r.refused for r in reports] == [
        150,
        len(messages) - 150,
    ]
    ingested_df = store.raw(TELEMETRY).read().filter("ingested_at is not null")
    assert ingested_df.count() == sum(report.readings for report in reports)
    assert store.raw(EVENTS).read().count() == sum(report.events for report in reports)
    rejected_df = store.quarantine("meter_messages").read()
    assert set(collect_sorted_rows(rejected_df.drop("reason"))) <= set(messages)
    assert_matches_duckdb(
        rejected_df.drop("received_at", "payload"), tmp_path, "check_meter_messages"
    )


def test_stream_consumes_decoded_messages_directly(spark, store, odd_dir):
    def read_events(reader):
        return accepted_rows(
            decode_messages(reader(spark, str(odd_dir), "meter_messages")), "events"
        )

    job = OutageStream(store)
    job.start(read_events(stream_input), AVAILABLE_NOW_TRIGGER)
    assert not job.read().isEmpty()
    assert_rows(job.read(), pair_outages(read_events(read_input)))


def test_each_batch_uses_latest_available_weather(spark, store, tmp_path):
    def append_inputs(seconds, temp_c):
        append_input_file(tmp_path, "weather", [(at(seconds), "Austin", temp_c)])
        append_input_file(
            tmp_path, "meter_telemetry", [(at(seconds), "M1", "Austin", 1.0)]
        )

    append_inputs(0, 20.0)
    job = LatestTempStream(store)
    readings_df = stream_input(spark, str(tmp_path), "meter_telemetry")
    query = job.start(
        readings_df,
        lambda: read_input(spark, str(tmp_path), "weather"),
        processing_time_trigger(0.1),
    )
    try:
        query.processAllAvailable()
        append_inputs(5, 25.0)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), "ts", "temp_c") == [(at(0), 20), (at(5), 25)]


def test_recovery_closes_outage_without_rewriting_old_partitions(
    spark, store, tmp_path
):
    def process_events(*events):
        append_input_file(tmp_path, "meter_events", events)
        job = OutageStream(store)
        job.start(
            stream_input(spark, str(tmp_path), "meter_events"), AVAILABLE_NOW_TRIGGER
        )
        return job, job.log.table.read(["2024-07-01"]).inputFiles()

    _, files_before = process_events(
        (at(0), "M1", "offline"), (at(5), "M1", "online"), (at(9), "M1", "offline")
    )
    job, files_after = process_events((at(9, days=30), "M1", "online"))
    assert files_before == files_after != []
    assert collect_sorted_rows(job.read(), "offline_seconds") == [(5,), (30 * 86400,)]


def test_late_file_with_old_mtime_is_processed(spark, store, tmp_path):
    append_input_file(tmp_path, "meter_events", [(at(0), "M1", "offline")])
    JOBS["stream_outages"](spark, str(tmp_path), store.root)
    processed_files = set(tmp_path.glob("meter_events.parquet/*"))
    append_input_file(tmp_path, "meter_events", [(at(5), "M1", "online")])
    (late_file,) = set(tmp_path.glob("meter_events.parquet/*")) - processed_files
    os.utime(late_file, (at().timestamp(), at().timestamp()))
    outages_df = JOBS["stream_outages"](spark, str(tmp_path), store.root)
    assert collect_sorted_rows(outages_df, "offline_seconds") == [(5,)]


def test_late_event_corrects_recent_partitions_and_rewrites_only_old_ones(
    spark, store, tmp_path
):
    append_input_file(
        tmp_path,
        "meter_telemetry",
        [(at(days=day), "M1", "Austin", 1.0) for day in range(5)],
    )
    for events in ([], [(at(hours=1), "M1", "offline")]):
        append_input_file(tmp_path, "meter_events", events)
        JOBS["stream_meter_state"](spark, str(tmp_path), store.root)

    job = MeterStateStream(store)
    assert job.corrections.days() == ["2024-07-03", "2024-07-04", "2024-07-05"]
    assert collect_sorted_rows(job.readings.changes_since(1)[1], "ts") == [
        (at(days=1),)
    ]
    register_live_views(store)
    flags = collect_sorted_rows(spark.table("flagged_readings"), "ts", "while_offline")
    assert flags == [(at(days=day), day > 0) for day in range(5)]


def test_late_reading_closes_reporting_gap(spark, store, tmp_path):
    def append_and_get_gaps(*seconds):
        append_input_file(
            tmp_path, "meter_telemetry", [(at(s), "M1", "Austin", 1.0) for s in seconds]
        )
        return run_stream_silent_meters(spark, str(tmp_path), store.root)

    assert_rows(append_and_get_gaps(0, 120), [("M1", at(0), at(120), 120)])
    assert_rows(append_and_get_gaps(60), [])
    assert_rows(append_and_get_gaps(-200_000), [("M1", at(-200_000), at(0), 200_000)])


def test_late_row_updates_alert_timestamp(spark, store, tmp_path):
    def append_and_get_alerts(*rows):
        append_input_file(
            tmp_path,
            "grid_conditions",
            [(at(days=d), "MAIN", load, 100.0) for d, load in rows],
        )
        alerts_df = run_stream_strain_alerts(spark, str(tmp_path), store.root)
        return collect_sorted_rows(
            alerts_df, "bucket", "previous_level", "strain_level"
        )

    first_alert = (at(), "NORMAL", "ELEVATED")
    assert append_and_get_alerts((0, 80.0), (9, 95.0)) == [
        first_alert,
        (at(days=9), "ELEVATED", "CRITICAL"),
    ]
    assert append_and_get_alerts((5, 95.0)) == [
        first_alert,
        (at(days=5), "ELEVATED", "CRITICAL"),
    ]
