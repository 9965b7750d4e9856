"""Incremental marts that merge new and late-arriving rows without a full rebuild."""

from abc import ABC, abstractmethod
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import union_by_name
from wattfold.plans.marts.definition import Mart
from wattfold.plans.marts.demand_weather import (
    DEMAND_WEATHER,
    hourly_city_demand,
    hourly_temp_totals,
)
from wattfold.plans.marts.grid_strain import GRID_STRAIN, statewide_temp, strain_buckets
from wattfold.plans.marts.meter_health import METER_HEALTH, aggregate_meter_readings
from wattfold.plans.meters.outage_log import OutageLog
from wattfold.plans.meters.outages import offline_durations, extract_outages
from wattfold.session import cached, create_summary_df
from wattfold.sources.arrivals import ArrivalTracker
from wattfold.sources.ledger import StateTable
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, ProgressMarker

# The `run_merge_*` jobs use rows ingested before this cutoff for a mart's initial build.
FIRST_BUILD_UNTIL = datetime(2025, 11, 3, tzinfo=UTC)

_STARTED = "started_batch"
_MERGED = "merged_batch"
_LOG_VERSION_KEY = "outage_log_version"


class IncrementalMart(ABC):
    """A mart that persists partial aggregates with its measures so new rows can be merged in.

    A merge reads only new input rows and writes only the affected keys. Keys that have weather or
    outage data but no facts yet are also stored, but are filtered out on read until their first
    fact arrives.
    """

    mart: Mart
    layout: TableLayout
    inputs: tuple[str, str]

    def __init__(self, store: Store, name: str | None = None):
        self.store = store
        self.name = name or f"live_{self.mart.name}"
        self.ledger = StateTable(store, self.name, self.layout)
        self.table = self.ledger.table

    @abstractmethod
    def merge(
        self, facts: DataFrame, enrichment: DataFrame, marker: ProgressMarker
    ) -> None:
        """Merge new rows from the mart's two inputs, unless `marker` has already been applied."""

    def catch_up(
        self, data_dir: str, first_build_until: datetime = FIRST_BUILD_UNTIL
    ) -> None:
        """Merge rows added to a data directory or store since the last call, regardless of timestamp.

        The first call builds the mart from rows whose `ingested_at` is null or before
        `first_build_until`, then merges the rest. If previously merged rows have changed, the mart
        is rebuilt.
        """
        tracker = ArrivalTracker(self.store, self.name, data_dir, self.inputs)
        for batch in tracker.after(self.table.position(_MERGED)):
            input_dfs, start_marker = batch.frames, ProgressMarker(
                _STARTED, batch.number
            )
            if batch.number == 0:
                is_new = F.coalesce(
                    F.col("ingested_at") >= first_build_until, F.lit(False)
                )
                self.merge(*(df.filter(~is_new) for df in input_dfs), start_marker)
                input_dfs = [df.filter(is_new) for df in input_dfs]
            elif batch.starts_over:
                self._clear(start_marker)
            self.merge(*input_dfs, ProgressMarker(_MERGED, batch.number))

    def read(self) -> DataFrame:
        """Return the current contents of the mart."""
        return self.read_with_outcome().drop("outcome")

    def read_with_outcome(self, since_version: int = 1) -> DataFrame:
        """Return the mart with each row labeled `inserted`, `updated` or `kept` after `since_version`.

        Each merge is identified by its table version, and the initial build is version 1.
        """
        if not self.table.exists():
            return create_summary_df(
                self.store.spark, [], f"{self.mart.columns}, outcome string"
            )
        outcome = (
            F.when(F.col("inserted_in") > since_version, "inserted")
            .when(F.col("updated_in") > since_version, "updated")
            .otherwise("kept")
        )
        with_facts = self.ledger.read().filter(F.isnotnull(self.mart.fact_count))
        return with_facts.select(
            *self.mart.keys, *self.mart.measures(), outcome.alias("outcome")
        )

    def _clear(self, marker: ProgressMarker) -> None:
        self.ledger.clear(marker)

    def _days_holding(self, keys: DataFrame) -> set[str]:
        return self.table.days_touched(keys)

    def _add(
        self,
        partial_aggs: DataFrame,
        marker: ProgressMarker,
        *extra_markers: ProgressMarker,
    ) -> None:
        if self.table.has_applied(marker):
            return
        next_version = F.lit(self.table.version().number + 1).cast("long")
        version_cols = {
            "inserted_in": F.when(F.isnotnull(self.mart.fact_count), next_version),
            "updated_in": next_version,
        }
        version_aggs = F.min("inserted_in").alias("inserted_in"), F.max(
            "updated_in"
        ).alias("updated_in")
        updates = partial_aggs.withColumns(version_cols)

        def merge_updates(existing: DataFrame) -> DataFrame:
            return self.mart.fold(existing, updates, also=version_aggs).withColumns(
                self.mart.measures()
            )

        with cached(updates):
            keys = updates.select(*self.mart.keys)
            self.ledger.revise(
                keys, self._days_holding(updates), merge_updates, marker, *extra_markers
            )


class IncrementalGridStrain(IncrementalMart):
    """Incrementally maintains `fct_grid_strain` from grid and weather rows."""

    mart = GRID_STRAIN
    layout = TableLayout(day_of="bucket")
    inputs = ("grid_conditions", "weather")

    def merge(
        self, facts: DataFrame, enrichment: DataFrame, marker: ProgressMarker
    ) -> None:
        self._add(
            union_by_name(strain_buckets(facts), statewide_temp(enrichment)), marker
        )


class IncrementalDemandWeather(IncrementalMart):
    """Incrementally maintains `fct_demand_weather` from meter readings and weather rows."""

    mart = DEMAND_WEATHER
    layout = DEMAND_WEATHER.layout
    inputs = ("meter_telemetry", "weather")

    def merge(
        self, facts: DataFrame, enrichment: DataFrame, marker: ProgressMarker
    ) -> None:
        self._add(
            union_by_name(hourly_city_demand(facts), hourly_temp_totals(enrichment)),
            marker,
        )


class IncrementalMeterHealth(IncrementalMart):
    """Incrementally maintains `fct_meter_health` from meter readings and events.

    A late-arriving event can shorten outages that were already counted, so potentially affected
    outages are retracted from the aggregates and re-added with their revised values. Meters are
    partitioned by last-seen day, so compaction does not rewrite inactive meters.
    """

    mart = METER_HEALTH
    layout = TableLayout(day_of="last_seen", order_by=("meter_id",))
    inputs = ("meter_telemetry", "meter_events")

    def __init__(self, store: Store, name: str | None = None):
        super().__init__(store, name)
        self.log = OutageLog(store, f"{self.name}_outages")

    def merge(
        self, facts: DataFrame, enrichment: DataFrame, marker: ProgressMarker
    ) -> None:
        self.log.add(enrichment, marker)
        log_marker = ProgressMarker(_LOG_VERSION_KEY, self.log.table.version().number)
        event_meter_ids = enrichment.select("meter_id").distinct()
        self._add(
            union_by_name(
                aggregate_meter_readings(facts), event_meter_ids, self._outage_changes()
            ),
            marker,
            log_marker,
        )

    def _outage_changes(self) -> DataFrame:
        """Return per-meter deltas in outage totals since the last merged outage log version."""
        changes = self.log.changes_since(self.table.position(_LOG_VERSION_KEY) or 0)
        retracted, revised = (offline_durations(extract_outages(df)) for df in changes)
        total_cols = ("closed_outages", "closed_seconds")
        return (
            union_by_name(
                revised,
                retracted.withColumns({name: -F.col(name) for name in total_cols}),
            )
            .groupBy("meter_id")
            .agg(*(F.sum(name).alias(name) for name in total_cols))
            .filter("closed_outages != 0 or closed_seconds != 0")
        )

    def _clear(self, marker: ProgressMarker) -> None:
        if not self.table.has_applied(marker):
            self.log.clear(marker)
            self.ledger.clear(
                marker,
                ProgressMarker(_LOG_VERSION_KEY, self.log.table.version().number),
            )

    def _days_holding(self, keys: DataFrame) -> set[str]:
        return set(self.table.days())


def run_merge_grid_strain(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_build_until: datetime = FIRST_BUILD_UNTIL,
) -> DataFrame:
    """Merge newly ingested rows into the strain mart and return it with each row's outcome."""
    mart = IncrementalGridStrain(Store.open(spark, store_dir))
    mart.catch_up(data_dir, first_build_until)
    return mart.read_with_outcome()


def run_merge_demand_weather(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_build_until: datetime = FIRST_BUILD_UNTIL,
) -> DataFrame:
    """Merge newly ingested rows into the demand mart and return it with each row's outcome."""
    mart = IncrementalDemandWeather(Store.open(spark, store_dir))
    mart.catch_up(data_dir, first_build_until)
    return mart.read_with_outcome()


def run_merge_meter_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_build_until: datetime = FIRST_BUILD_UNTIL,
) -> DataFrame:
    """Merge newly ingested rows into the meter health mart and return it with each row's outcome."""
    mart = IncrementalMeterHealth(Store.open(spark, store_dir))
    mart.catch_up(data_dir, first_build_until)
    return mart.read_with_outcome()
