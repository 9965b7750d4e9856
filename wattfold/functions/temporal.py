"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattfold.settings import BUCKET_SECONDS, DAY, MINUTE

MICROS_PER_SECOND = 1_000_000

# Regex components of an ISO 8601 date-time.
_DATETIME_PREFIX_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r"(:\d\d(\.\d+)?)"
_OFFSET_PATTERN = r"(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)"
_DATETIME_PREFIX_LENGTH = len("2025-11-02T13:00")


def time_slot(ts: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-long interval containing `ts`, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / seconds)


def slot_start(slot: Column, seconds: int) -> Column:
    """Return the start timestamp of the interval with the given `time_slot` index."""
    return F.timestamp_seconds(slot * seconds)


def time_bucket(ts: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Truncate `ts` to the start of its UTC-aligned bucket."""
    return slot_start(time_slot(ts, seconds), seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(time_slot(ts, DAY).cast("int"))


def local_day(ts: Column | str, zone: str) -> Column:
    """Return the date of `ts` in `zone`. A local day may have 23 or 25 hours due to DST."""
    return utc_day(F.from_utc_timestamp(ts, zone))


def hour_of_day(ts: Column | str) -> Column:
    """Return the fractional UTC hour of `ts`, truncated to the minute."""
    return F.pmod(time_slot(ts, MINUTE), DAY // MINUTE) / 60


def add_seconds(ts: Column | str, seconds: float) -> Column:
    """Add a fixed duration to `ts` with microsecond precision."""
    return F.timestamp_micros(F.unix_micros(ts) + round(seconds * MICROS_PER_SECOND))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return integer microseconds from `start` to `end`, which sum exactly in any order."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `seconds_between` as a decimal, as sums of overlapping spans can overflow a bigint."""
    return micros_between(start, end).cast("decimal(19,0)") * F.expr("0.000001")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date-time using its offset (UTC by default). Return null if invalid."""
    has_offset = F.substr(text, F.lit(_DATETIME_PREFIX_LENGTH + 1)).rlike("[Z+-]")
    zoned_text = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    is_complete = text.rlike(
        rf"\A{_DATETIME_PREFIX_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"
    )
    return (
        F.when(is_complete, text)
        .otherwise(_normalize_timestamp_string(text, zoned_text))
        .try_cast("timestamp")
    )


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 date-time as UTC, ignoring any offset."""
    zoned_text = F.concat(
        F.regexp_replace(text, rf"{_OFFSET_PATTERN}\z", ""), F.lit("Z")
    )
    fast_path = F.when(
        text.rlike(rf"\A{_DATETIME_PREFIX_PATTERN}\z"), F.concat(text, F.lit(":00Z"))
    )
    return fast_path.otherwise(_normalize_timestamp_string(text, zoned_text)).try_cast(
        "timestamp"
    )


def _normalize_timestamp_string(text: Column, zoned_text: Column) -> Column:
    """Add seconds to `zoned_text` if missing. Return null if `text` has an unsupported format.

    Spark's timestamp cast accepts a bare year or time, but requires seconds before an offset.
    """
    has_seconds = F.substring(text, _DATETIME_PREFIX_LENGTH + 1, 1) == ":"
    seconds = F.when(has_seconds, "").otherwise(":00")
    is_date_time = text.rlike(
        rf"\A{_DATETIME_PREFIX_PATTERN}{_SECONDS_PATTERN}?{_OFFSET_PATTERN}?\z"
    )
    return F.when(
        is_date_time, F.overlay(zoned_text, seconds, _DATETIME_PREFIX_LENGTH + 1, 0)
    )
