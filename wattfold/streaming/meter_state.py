"""Streaming jobs that derive outages and meter state from meter events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.operators.frames import lookup_join, time_range
from wattfold.plans.meters.outage_log import OutageLog
from wattfold.plans.meters.outages import (
    METER_KEYS,
    METER_TS_KEYS,
    flag_offline_readings,
    get_status_events,
)
from wattfold.session import cached
from wattfold.sources.inputs import stream_input
from wattfold.sources.schemas import READING_COLUMN_NAMES, READING_SCHEMA, TELEMETRY
from wattfold.sources.store import Store
from wattfold.sources.table import ProgressMarker, get_earliest_partition
from wattfold.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_meter_streams,
    start_stream,
)

# Most late events arrive within two days.
OPEN_DAYS = 3

_STATE_COLUMNS = "while_offline boolean, state_ts timestamp"


class OutageStream:
    """Maintain a table of open and closed outages from the event stream."""

    name = "outages"

    def __init__(self, store: Store):
        self.store = store
        self.log = OutageLog(store, self.name)

    def start(
        self, events: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the stream."""
        stream = events.select("ts", "meter_id", "event_type")
        return start_stream(self.store, self.name, stream, self.log.add, trigger)

    def read(self) -> DataFrame:
        """Return the outages as of the latest micro-batch."""
        return self.log.outages()


class MeterStateStream:
    """Flag each reading with whether its meter was offline at the reading's timestamp.

    Readings are flagged and stored on arrival. When a late event changes the state of stored
    readings, only the affected keys are upserted into a corrections table that `read` applies
    (merge-on-read). Rewriting days of telemetry for each late event would be too slow. Once a
    partition is older than the latest `open_days`, its corrections are compacted into the readings.
    """

    name = "flagged_readings"

    def __init__(self, store: Store, open_days: int = OPEN_DAYS):
        self.store = store
        self.open_days = open_days
        self.log = OutageLog(store, f"{self.name}_switches")
        layout = TELEMETRY.layout
        self.readings = store.state(
            self.name, layout, f"{READING_SCHEMA}, {_STATE_COLUMNS}"
        )
        self.corrections = store.state(
            f"{self.name}_corrections",
            layout,
            f"meter_id string, ts timestamp, {_STATE_COLUMNS}",
        )

    def start(
        self, readings: DataFrame, events: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the stream."""
        stream = readings.select(READING_COLUMN_NAMES)
        return start_meter_streams(
            self.store, self.name, stream, events, self._write, trigger
        )

    def read(self) -> DataFrame:
        """Return all stored readings with pending state corrections applied."""
        return _apply_state_corrections(self.readings.read(), self.corrections.read())

    def _write(
        self, readings: DataFrame, events: DataFrame, marker: ProgressMarker
    ) -> None:
        self.log.add(events, marker)
        if self.readings.exists():
            self._correct_stored(get_status_events(events))
        if first_day := get_earliest_partition(readings):
            flagged = flag_offline_readings(readings, self.log.switches_from(first_day))
            self.readings.append(flagged, marker)
        self._settle_old_days()

    def _settle_old_days(self) -> None:
        if days := set(self.corrections.days()) - set(
            self.readings.days()[-self.open_days :]
        ):
            self.readings.rewrite(
                days,
                lambda df: _apply_state_corrections(df, self.corrections.read(days)),
            )
            self.corrections.rewrite(days, lambda df: df.filter(F.lit(False)))

    def _correct_stored(self, status_events: DataFrame) -> None:
        first_day = get_earliest_partition(status_events)
        if not first_day:
            return
        min_ts, _ = time_range(status_events)
        stored = self.readings.read(self.readings.days(since=first_day)).filter(
            F.col("ts") >= min_ts
        )
        first_events = status_events.groupBy(METER_KEYS).agg(
            F.min("ts").alias("switched_at")
        )
        candidates = lookup_join(stored, first_events, METER_KEYS).filter(
            F.col("ts") >= F.col("switched_at")
        )
        reading_keys = candidates.select(METER_TS_KEYS)
        states = flag_offline_readings(reading_keys, self.log.switches_from(first_day))
        new_states = status_events.select("meter_id", F.col("ts").alias("state_ts"))
        updates = lookup_join(states, new_states, ["meter_id", "state_ts"], "left_semi")
        with cached(updates.distinct()) as corrections:
            self.corrections.upsert(corrections, METER_TS_KEYS)


def _apply_state_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    state = F.struct("while_offline", "state_ts")
    corrected_states = corrections.select(*METER_TS_KEYS, state.alias("corrected"))
    return (
        lookup_join(readings, corrected_states, METER_TS_KEYS, "left")
        .withColumn("state", F.coalesce("corrected", state))
        .select(*READING_COLUMN_NAMES, "state.*")
    )


def run_stream_outages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available events and return the open and closed outages."""
    job = OutageStream(Store.open(spark, store_dir))
    job.start(stream_input(spark, data_dir, "meter_events"), AVAILABLE_NOW_TRIGGER)
    return job.read()


def run_stream_meter_state(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and events and return the readings with their meter state."""
    job = MeterStateStream(Store.open(spark, store_dir))
    readings = stream_input(spark, data_dir, "meter_telemetry")
    job.start(
        readings, stream_input(spark, data_dir, "meter_events"), AVAILABLE_NOW_TRIGGER
    )
    return job.read()
