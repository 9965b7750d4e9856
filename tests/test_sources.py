"""Test the feed readers. The malformed payloads in this module are synthetic."""

import json

import pytest

from tests.support import assert_rows, at, make_df, collect_sorted_rows, write_files
from wattfold.plans.ingest.uploads import decode_uploads
from wattfold.sources import landing
from wattfold.sources.fuel_feed import read_fuel_feed, unreadable_fuel_lines
from wattfold.sources.meter_messages import decode_messages
from wattfold.sources.schemas import GRID, enforce_schema, has_missing_required_values
from wattfold.sources.weather_payloads import check_weather_payloads, parse_weather

RAGGED_WEATHER_JSON = json.dumps(
    {
        "hourly": {
            "time": ["2024-07-01T10:00", "2024-07-01T11:00-05:00", "never"],
            "temperature_2m": [30.5, None, 33.0],
            "relative_humidity_2m": [40, 41],
            "wind_speed_10m": [5.0, 6.0, 7.0],
        }
    }
)


def test_ragged_weather_is_truncated_to_shortest_array(spark):
    payloads_df = make_df(
        spark, "weather_payloads", [(1, "Austin", at(), 200, RAGGED_WEATHER_JSON)]
    )
    cities_df = landing.city_dimension(spark)
    hourly_df = parse_weather(payloads_df, cities_df).drop(
        "payload_id", "fetched_at", "city"
    )
    assert_rows(hourly_df, [(1, at(), 30.5, 40, 5), (2, at(hours=1), None, 41, 6)])
    assert_rows(
        check_weather_payloads(payloads_df, cities_df), [(1, "Austin", "ragged", 2)]
    )


def test_fuel_columns_are_inferred_from_valid_lines_only(spark):
    body = (
        "Wind Status,WIND_MW,Solar,Time\r\n"
        "ok,10,ERR,2024-07-01 05:00:00-05:00\r\n"
        "ok,ERR,2,pending\r\n"
        "ok,ERR\r\n"
        "ok,NaN,3,2024-07-01 05:05:00-05:00\r\n"
    )
    feed_df = make_df(spark, "fuel_feed", [(1, body)])
    assert_rows(
        read_fuel_feed(feed_df),
        [
            (1, 2, at(), "WIND_MW", 10, None, None),
            (1, 5, at(300), "WIND_MW", None, None, None),
        ],
    )
    assert_rows(
        unreadable_fuel_lines(feed_df),
        [
            (1, 3, "ok,ERR,2,pending", "unreadable_time"),
            (1, 4, "ok,ERR", "wrong_cell_count"),
        ],
    )


def test_readings_are_typed_and_rounded_half_to_even(spark):
    reading = {
        "ts": "2024-07-01T10:00:00Z",
        "city": "",
        "power_kw": 1.0005,
        "voltage_v": 240.35,
    }
    payloads = [json.dumps({**reading, "meter_id": meter_id}) for meter_id in (7, "7")]
    payloads += [payloads[0] + "}", payloads[0].replace("1.0005", '"1.0"')]
    rows = [
        (message_id, "telemetry", at(), payload)
        for message_id, payload in enumerate(payloads)
    ]
    decoded_df = decode_messages(make_df(spark, "meter_messages", rows))
    assert collect_sorted_rows(
        decoded_df, "message_id", "meter_id", "power_kw", "voltage_v", "reason"
    ) == [
        (0, "M0007", 1.0, 240.4, None),
        (1, "7", 1.0, 240.4, None),
        (2, None, None, None, "malformed"),
        (3, "M0007", None, 240.4, "missing_power_kw"),
    ]


def test_omitted_columns_get_defaults_and_explicit_nulls_do_not(spark):
    defaulted_df = enforce_schema(
        make_df(spark, "load_mw int, ts timestamp", [(5, at())]), GRID
    )
    assert collect_sorted_rows(defaulted_df.drop("ingested_at")) == [
        (at(), "MAIN", 5.0, None, None, None)
    ]
    assert defaulted_df.first().ingested_at is not None
    explicit_null_df = enforce_schema(
        make_df(spark, "grid_conditions", [(at(), None, 5.0)]), GRID
    )
    assert explicit_null_df.filter(has_missing_required_values(GRID)).count() == 1


@pytest.mark.parametrize(
    "form",
    [
        '%s,"x":1',
        '%s,"closed":true} junk',
        '1,"object":%s',
        "%s,{}",
        '%s,{"_token":""}]}',
        "[%s]",
    ],
)
def test_json_object_with_surrounding_content_is_malformed(spark, form):
    payload = form % RAGGED_WEATHER_JSON
    message_df = decode_messages(
        make_df(spark, "meter_messages", [(1, "events", at(), payload)])
    )
    upload_df = decode_uploads(make_df(spark, "grid_uploads", [(1, at(), payload)]))
    payloads_df = make_df(
        spark, "weather_payloads", [(1, "Austin", at(), 200, payload)]
    )
    status_df = check_weather_payloads(payloads_df, landing.city_dimension(spark))
    assert (
        message_df.first().reason
        == upload_df.first().reason
        == status_df.first().status
        == "malformed"
    )


def test_landing_zone_reads_files_as_input_tables(spark, tmp_path):
    files = {
        "load/4_20240701T100000.5Z_A_B.csv": "Load,Time\n100,2024-07-01 05:00-05:00\nhigh,soon\n",
        "fuel/4_20240701T100001Z_A_B.csv": "Time,Wind\n2024-07-01 05:00:00-05:00,7\n",
        "weather/1_20240701T100000Z_200_San+Antonio.json": RAGGED_WEATHER_JSON,
        "weather/2_20240701T100000Z__Do%C3%B1a%2FAna.json": RAGGED_WEATHER_JSON,
        "weather/3_20241301T100000Z_200_Dallas.json": RAGGED_WEATHER_JSON,
        "weather/_unfinished.json": RAGGED_WEATHER_JSON,
    }
    write_files(tmp_path, files)
    landing_zone = landing.LandingZone(spark, str(tmp_path))
    assert_rows(landing_zone.pulls(), [(4, "A_B", at(0.5))])
    assert_rows(landing_zone.load_feed(), [(4, at(), 100)])
    assert_rows(
        landing_zone.unreadable_load_lines(), [(4, 3, "high,soon", "unreadable_time")]
    )
    assert collect_sorted_rows(
        read_fuel_feed(landing_zone.fuel_feed()), "pull_id", "ts", "wind_mw"
    ) == [(4, at(), 7)]
    expected = [
        (1, "San Antonio", at(), 200, RAGGED_WEATHER_JSON),
        (2, "Doña/Ana", at(), None, RAGGED_WEATHER_JSON),
    ]
    assert_rows(landing_zone.weather_payloads(), expected)
    assert collect_sorted_rows(landing_zone.misnamed_files(), "reason") == [
        ("unreadable_name",)
    ]
