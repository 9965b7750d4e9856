"""Parse and validate JSON meter messages from the telemetry and lifecycle event topics.

All transformations are row-level, so they work on both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.identifiers import meter_id
from wattfold.functions.numeric import finite
from wattfold.functions.temporal import parse_instant
from wattfold.operators.frames import with_computed_once
from wattfold.sources.inputs import read_input
from wattfold.sources.json_text import with_json_object
from wattfold.sources.schemas import EVENTS, TELEMETRY, enforce_schema

TELEMETRY_TOPIC = "telemetry"
EVENTS_TOPIC = "events"
TOPIC_TABLES = {TELEMETRY_TOPIC: TELEMETRY, EVENTS_TOPIC: EVENTS}

POWER_DECIMALS = 3
VOLTAGE_DECIMALS = 1

_PAYLOAD_SCHEMA = (
    "ts string, meter_id variant, city string, power_kw double, voltage_v double,"
    " event_type string, detail string"
)


def conform_telemetry(payload: Column) -> dict[str, Column]:
    """Return telemetry columns rounded to meter precision, formatting integer IDs like `M0007`."""
    raw_meter_id = payload["meter_id"].cast("string")
    is_integer_id = F.schema_of_variant(payload["meter_id"]) == "BIGINT"
    return {
        "ts": parse_instant(payload["ts"]),
        "meter_id": F.when(is_integer_id, meter_id(raw_meter_id)).otherwise(
            raw_meter_id
        ),
        "city": payload["city"],
        "power_kw": F.bround(finite(payload["power_kw"]), POWER_DECIMALS),
        "voltage_v": F.bround(finite(payload["voltage_v"]), VOLTAGE_DECIMALS),
    }


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into typed columns and add a rejection `reason`, null for valid messages.

    The raw `payload` is retained only for rejected messages.
    """
    payload = F.col("sent")
    fields = {
        **conform_telemetry(payload),
        "event_type": payload["event_type"],
        "detail": payload["detail"],
    }
    parsed = with_json_object(messages, "payload", _PAYLOAD_SCHEMA, "sent")
    typed = with_computed_once(parsed, is_malformed=payload.isNull(), **fields)
    is_reading = F.col("topic").eqNullSafe(TELEMETRY_TOPIC)
    is_event = F.col("topic").eqNullSafe(EVENTS_TOPIC)
    reason = (
        F.when(~(is_reading | is_event), "unknown_topic")
        .when(F.col("is_malformed"), "malformed")
        .when(F.isnull("ts"), "missing_ts")
        .when(F.isnull("meter_id"), "missing_meter_id")
        .when(is_reading & F.isnull("city"), "missing_city")
        .when(is_reading & F.isnull("power_kw"), "missing_power_kw")
        .when(is_event & F.isnull("event_type"), "missing_event_type")
    )
    decoded = typed.select(*messages.columns, *fields, reason.alias("reason"))
    return decoded.withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )


def accepted_rows(decoded: DataFrame, topic: str) -> DataFrame:
    """Return a topic's valid messages in its raw table schema, with an ingestion timestamp."""
    accepted = decoded.filter((F.col("topic") == topic) & F.isnull("reason"))
    return enforce_schema(accepted, TOPIC_TABLES[topic])


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their original payload and rejection `reason`."""
    rejected = decoded.filter(F.isnotnull("reason"))
    return rejected.select("message_id", "topic", "received_at", "payload", "reason")


def run_check_meter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input messages and return the invalid ones with their first rejection reason."""
    decoded = decode_messages(read_input(spark, data_dir, "meter_messages"))
    return rejected_messages(decoded).select("message_id", "topic", "reason")
