"""Ingest landed weather API payloads into the weather table."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.ranking import last_per_key
from wattfold.plans.ingest.history import HISTORY_LOADED, open_store_with_history
from wattfold.plans.ingest.load import Load, offer_rows
from wattfold.session import execute_concurrently, truncate_lineage
from wattfold.sources.inputs import read_input, read_inputs
from wattfold.sources.schemas import WEATHER
from wattfold.sources.store import Store
from wattfold.sources.table import Table
from wattfold.sources.weather_payloads import (
    VERSION_ORDER,
    explode_hourly_versions,
    validate_payloads,
    get_rejected_payloads,
)

Result = TypeVar("Result")

WEATHER_INPUTS = ("weather_payloads", "cities")


def revised_weather(store: Store) -> Table:
    """Return the copy of the weather table used for revisions, since raw rows are immutable."""
    return store.mart("revised_weather", WEATHER.layout, WEATHER.schema.toDDL())


def _write_with_quarantine(
    store: Store,
    payloads: DataFrame,
    cities: DataFrame,
    write_fn: Callable[[DataFrame], Result],
) -> Result:
    """Parse payloads once, pass hourly rows to `write_fn` and quarantine invalid payloads in full."""
    body_if_rejected = F.when(F.isnull("hours"), F.col("body"))
    validated = truncate_lineage(
        validate_payloads(payloads, cities).withColumn("body", body_if_rejected)
    )
    result, _ = execute_concurrently(
        store.spark,
        lambda: write_fn(explode_hourly_versions(validated)),
        lambda: store.set_aside(
            "weather_payloads", get_rejected_payloads(validated), ["payload_id"]
        ),
    )
    return result


def ingest_weather(store: Store, payloads: DataFrame, cities: DataFrame) -> Load:
    """Insert missing hourly rows into the weather table, using the earliest payload for each key."""
    insert_fn = partial(offer_rows, store, WEATHER, order_by=VERSION_ORDER)
    return _write_with_quarantine(store, payloads, cities, insert_fn)


def upsert_weather_revisions(
    store: Store, payloads: DataFrame, cities: DataFrame
) -> DataFrame:
    """Upsert hourly rows from newer payloads into `revised_weather`, so observations replace forecasts.

    Returns the changed keys with an `outcome` of `inserted` or `updated`. Changed rows use their
    payload's fetch time as `ingested_at`, which makes reruns idempotent.
    """
    upsert_fn = partial(_upsert_revisions, revised_weather(store))
    return _write_with_quarantine(store, payloads, cities, upsert_fn)


def _upsert_revisions(table: Table, versions: DataFrame) -> DataFrame:
    existing = table.read(table.days_touched(versions)).select(
        *WEATHER.key,
        F.col("ingested_at").alias("stored_at"),
        F.lit("updated").alias("outcome")
    )
    changes = truncate_lineage(
        last_per_key(versions, WEATHER.key, VERSION_ORDER)
        .join(existing, WEATHER.key, "left")
        .filter(F.isnull("stored_at") | (F.col("fetched_at") > F.col("stored_at")))
        .withColumnRenamed("fetched_at", "ingested_at")
        .fillna({"outcome": "inserted"})
    )
    if not changes.isEmpty():
        table.upsert(changes, WEATHER.key)
    return changes.select(*WEATHER.key, "outcome")


def run_ingest_weather(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest landed payloads and return the full weather table, with inserted rows flagged `is_new`."""
    store = open_store_with_history(spark, data_dir, store_dir, WEATHER)
    load_result = ingest_weather(store, *read_inputs(spark, data_dir, *WEATHER_INPUTS))
    return load_result.resulting_table()


def run_upsert_weather_revisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert landed payloads into a copy of the weather table and return it with per-row outcomes."""
    store = Store.open(spark, store_dir)
    table = revised_weather(store)
    table.append(read_input(spark, data_dir, WEATHER.name), HISTORY_LOADED)
    changed_keys = upsert_weather_revisions(
        store, *read_inputs(spark, data_dir, *WEATHER_INPUTS)
    )
    return (
        table.read()
        .withColumnRenamed("ingested_at", "known_at")
        .join(changed_keys, WEATHER.key, "left")
        .fillna({"outcome": "kept"})
    )
