import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df
from wattfold.functions.electrical import (
    classify_strain,
    cooling_degrees,
    is_abnormal_voltage,
)
from wattfold.functions.geo import great_circle_km, position_km
from wattfold.functions.identifiers import meter_id, surrogate_key
from wattfold.functions.numeric import finite, nan_to_null, is_outside_range
from wattfold.functions.temporal import (
    hour_of_day,
    local_day,
    parse_instant,
    parse_utc,
    seconds_between,
    time_bucket,
    utc_day,
)


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, *values):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()

    return evaluate


def test_time_bucket_has_inclusive_start_and_handles_pre_epoch_timestamps(apply):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    buckets = apply(
        time_bucket, "timestamp", at(299.999999), at(300), pre_epoch_ts, None
    )
    assert buckets == [at(0), at(300), datetime(1969, 12, 31, 23, 55, tzinfo=UTC), None]


def test_utc_day_and_hour_of_day_ignore_session_time_zone(apply):
    assert apply(utc_day, "timestamp", at(hours=14)) == [date(2024, 7, 2)]
    assert apply(hour_of_day, "timestamp", at(minutes=30, seconds=59)) == [10.5]


def test_local_day_has_25_hours_when_dst_ends(apply):
    hours = [at(days=124, hours=hour) for hour in range(72)]
    days = apply(lambda ts: local_day(ts, "America/Chicago"), "timestamp", *hours)
    assert days.count(date(2024, 11, 3)) == 25


def test_seconds_between_preserves_fractional_seconds(apply):
    assert apply(lambda ts: seconds_between(F.lit(at()), ts), "timestamp", at(2.5)) == [
        2.5
    ]


@pytest.mark.parametrize(
    ("text", "instant", "wall_time"),
    [
        ("2024-07-01T10:00", at(), at()),
        ("2024-07-01T10:00Z", at(), at()),
        ("2024-07-01T10:00:07", at(7), at(7)),
        ("2024-07-01T10:00-05:00", at(hours=5), at()),
        ("2024-07-01 10:00:01.25+0130", at(1.25, minutes=-90), at(1.25)),
    ],
)
def test_parse_instant_applies_offset_and_parse_utc_ignores_it(
    apply, text, instant, wall_time
):
    assert apply(parse_instant, "string", text) == [instant]
    assert apply(parse_utc, "string", text) == [wall_time]


@pytest.mark.parametrize("parse", [parse_instant, parse_utc])
def test_invalid_timestamps_parse_to_null(apply, parse):
    invalid_values = [
        None,
        "",
        "2024",
        "10:00",
        "2024-07-01",
        "2024-02-30T10:00",
        "2024-07-01T10:00\n",
    ]
    assert apply(parse, "string", *invalid_values) == [None] * len(invalid_values)


def test_meter_id_is_zero_padded_without_truncation(apply):
    assert apply(meter_id, "bigint", 7, 12345, None) == ["M0007", "M12345", None]


def test_surrogate_key(apply):
    keys = apply(
        lambda city: surrogate_key(F.lit(at(hours=-1)), city), "string", "Austin", None
    )
    assert keys == ["2024-07-01 09:00:00+00|Austin", None]


def test_strain_thresholds_are_inclusive_despite_floating_point_error(apply):
    levels = apply(
        classify_strain, "double", 0.7499999, 0.75, (0.85 + 0.95) / 2, math.nan, None
    )
    assert levels == ["NORMAL", "ELEVATED", "CRITICAL", "CRITICAL", "NORMAL"]


def test_numeric_functions_handle_nan_infinity_and_null(apply):
    values = (1.5, math.nan, -math.inf, None)
    assert apply(nan_to_null, "double", *values) == [1.5, None, -math.inf, None]
    assert apply(finite, "double", *values) == [1.5, None, None, None]
    assert apply(lambda x: is_outside_range(x, 0, 1.5), "double", *values) == [
        False,
        True,
        True,
        None,
    ]


def test_temperature_and_voltage_functions_propagate_nulls(apply):
    assert apply(cooling_degrees, "double", 20.0, 26.5, None) == [0, 2.5, None]
    assert apply(is_abnormal_voltage, "double", 235.5, 244.6, None) == [
        False,
        True,
        None,
    ]


def test_great_circle_distance_across_date_line(apply):
    def distance_from_reference(lon):
        return great_circle_km(
            position_km(F.lit(0), F.lit(179.5)), position_km(F.lit(0), lon)
        )

    assert apply(distance_from_reference, "double", -179.5) == [
        pytest.approx(6371 * math.pi / 180)
    ]
