"""Schema definitions for the raw tables and their input datasets."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattfold.settings import DEFAULT_REGION
from wattfold.sources.table import TableLayout

INPUT_COLUMNS = {
    "grid_conditions": (
        "ts timestamp not null, region string not null, load_mw double not null,"
        " capacity_mw double, wind_mw double, solar_mw double, ingested_at timestamp"
    ),
    "weather": (
        "ts timestamp not null, city string not null, temperature_c double,"
        " humidity_pct double, wind_speed_kmh double, ingested_at timestamp"
    ),
    "meter_telemetry": (
        "ts timestamp not null, meter_id string not null, city string not null,"
        " power_kw double not null, voltage_v double, ingested_at timestamp"
    ),
    "meter_events": (
        "ts timestamp not null, meter_id string not null, event_type string not null,"
        " detail string, ingested_at timestamp"
    ),
    "cities": (
        "city string not null, region string not null, lat double not null, lon double not null"
    ),
    "grid_pulls": "pull_id bigint not null, region string not null, fetched_at timestamp not null",
    "load_feed": "pull_id bigint not null, ts timestamp, load_mw double",
    "fuel_feed": "pull_id bigint not null, body string not null",
    "weather_payloads": (
        "payload_id bigint not null, city string not null, fetched_at timestamp not null,"
        " http_status int, body string"
    ),
    "meter_messages": (
        "message_id bigint not null, topic string not null, received_at timestamp not null,"
        " payload string"
    ),
    "grid_uploads": "upload_id bigint not null, received_at timestamp not null, payload string",
}

# Meter reading schema, excluding the metadata columns added during ingestion.
READING_SCHEMA = (
    "ts timestamp, meter_id string, city string, power_kw double, voltage_v double"
)
READING_COLUMN_NAMES = [column.split()[0] for column in READING_SCHEMA.split(",")]


@cache
def input_schema(name: str) -> StructType:
    """Return the schema of the named input table."""
    return StructType.fromDDL(INPUT_COLUMNS[name])


@dataclass(frozen=True)
class RawTable:
    """Definition of a table in the raw layer.

    `entity` is the name of the entity ID column. Keyed tables are unique on (ts, entity). Unkeyed
    tables are append-only logs from the meter stream: duplicates are allowed, and `message_id`
    identifies each row's source message.
    """

    name: str
    entity: str
    keyed: bool

    @property
    def key(self) -> list[str]:
        return ["ts", self.entity] if self.keyed else []

    @property
    def layout(self) -> TableLayout:
        return TableLayout(
            day_of="ts", order_by=(self.entity,), newest_first=not self.keyed
        )

    @property
    def schema(self) -> StructType:
        base_schema = StructType([*input_schema(self.name)])
        return base_schema if self.keyed else base_schema.add("message_id", "long")

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


GRID = RawTable("grid_conditions", "region", keyed=True)
WEATHER = RawTable("weather", "city", keyed=True)
TELEMETRY = RawTable("meter_telemetry", "meter_id", keyed=False)
EVENTS = RawTable("meter_events", "meter_id", keyed=False)
RAW_TABLES = (GRID, WEATHER, TELEMETRY, EVENTS)


def enforce_schema(df: DataFrame, table: RawTable) -> DataFrame:
    """Select and cast columns to match the table schema exactly.

    If missing from `df`, `region` defaults to `DEFAULT_REGION`, `ingested_at` to the current
    timestamp and any other column to null. Nulls in existing columns are preserved; use
    `has_missing_required_values` to find rows that violate a NOT NULL constraint.
    """
    defaults = {"region": F.lit(DEFAULT_REGION), "ingested_at": F.current_timestamp()}
    exprs = {**defaults, **{name: F.col(name) for name in df.columns}}
    return df.select(
        *(
            exprs.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema
        )
    )


def has_missing_required_values(table: RawTable) -> Column:
    """Return a predicate that is true when any required column is null."""
    return F.expr(" or ".join(f"{name} is null" for name in table.required))
