"""Parse and validate weather API responses: JSON with a time array and one array per measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numeric import finite
from wattfold.functions.temporal import parse_utc
from wattfold.operators.frames import lookup_join, with_computed_once
from wattfold.sources.inputs import read_inputs
from wattfold.sources.json_text import with_json_object

# Maps each weather table column to its array field in the response's `hourly` object.
MEASURE_API_FIELDS = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "wind_speed_kmh": "wind_speed_10m",
}
# Sort keys that order the versions of a (city, hour) record from earliest to latest.
VERSION_ORDER = ("fetched_at", "payload_id", "position")
HTTP_OK = 200


def validate_payloads(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a validation `status` and, for usable payloads, an `hours` array of (ts, measures).

    Arrays are zipped and truncated to the shortest. `status` is the first match among `http_error`,
    `unknown_city`, `malformed`, `missing_array`, `bad_time` and `ragged`, otherwise `ok`. Only
    `ragged` and `ok` are usable. The API is queried in UTC, so offsets are dropped, not applied.
    """
    # Parse measures as strings so that one non-numeric value does not null out the whole array.
    fields_ddl = ", ".join(
        f"{field} array<string>" for field in ("time", *MEASURE_API_FIELDS.values())
    )
    hourly = F.col("answer.hourly")
    lengths = [
        F.array_size(hourly[field]) for field in ("time", *MEASURE_API_FIELDS.values())
    ]
    parsed = with_computed_once(
        with_json_object(payloads, "body", f"hourly struct<{fields_ddl}>", "answer"),
        is_malformed=F.isnull("answer"),
        lengths=F.array(*lengths),
        ts=F.transform(F.slice(hourly["time"], 1, F.least(*lengths)), parse_utc),
        **{name: hourly[field] for name, field in MEASURE_API_FIELDS.items()},
    )
    status = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(F.isnull("is_known"), "unknown_city")
        .when(F.col("is_malformed"), "malformed")
        .when(F.exists("lengths", F.isnull), "missing_array")
        .when(F.exists("ts", F.isnull), "bad_time")
        .when(F.array_min("lengths") < F.array_max("lengths"), "ragged")
        .otherwise("ok")
    )
    zipped = F.slice(F.arrays_zip("ts", *MEASURE_API_FIELDS), 1, F.array_size("ts"))
    hours = F.when(F.col("status").isin("ok", "ragged"), zipped)
    known_cities = cities.select("city", F.lit(True).alias("is_known"))
    validated = lookup_join(parsed, known_cities, ["city"], "left").withColumn(
        "status", status
    )
    return with_computed_once(validated, hours=hours).select(
        *payloads.columns, "status", "hours"
    )


def check_weather_payloads(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each payload's validation status and number of usable hourly rows."""
    usable_rows = F.zeroifnull(F.array_size("hours")).cast("long").alias("usable_rows")
    return validate_payloads(payloads, cities).select(
        "payload_id", "city", "status", usable_rows
    )


def get_rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return the payloads rejected by `validate_payloads`, with all input columns and a `reason`."""
    return (
        validated.filter(F.isnull("hours"))
        .drop("hours")
        .withColumnRenamed("status", "reason")
    )


def explode_hourly_versions(validated: DataFrame) -> DataFrame:
    """Explode the `hours` array from `validate_payloads` into rows with a 1-based `position`."""
    return validated.select("*", F.posexplode("hours").alias("index", "hour")).select(
        "payload_id",
        (F.col("index") + 1).alias("position"),
        "fetched_at",
        "hour.ts",
        "city",
        *(
            finite(F.col("hour")[name].try_cast("double")).alias(name)
            for name in MEASURE_API_FIELDS
        ),
    )


def parse_weather(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per usable payload and array position, keeping all versions of each hour."""
    return explode_hourly_versions(validate_payloads(payloads, cities))


def run_parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input weather responses and return all versions of each hourly record."""
    return parse_weather(*read_inputs(spark, data_dir, "weather_payloads", "cities"))


def run_check_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and usable row count of each input weather response."""
    return check_weather_payloads(
        *read_inputs(spark, data_dir, "weather_payloads", "cities")
    )
