"""The standard build: four staging views, three marts and their data quality checks."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattfold.plans import staging
from wattfold.plans.build.gate import Build, Model
from wattfold.plans.marts.demand_weather import DEMAND_WEATHER, fct_demand_weather
from wattfold.plans.marts.grid_strain import GRID_STRAIN, fct_grid_strain
from wattfold.plans.marts.meter_health import METER_HEALTH, fct_meter_health
from wattfold.plans.meters.outages import pair_outages
from wattfold.plans.quality.suite import quality_report, standard_checks
from wattfold.session import execute_concurrently, truncate_lineage
from wattfold.settings import REPORTING_INTERVAL_SECONDS
from wattfold.sources.inputs import read_history
from wattfold.sources.store import Store

STAGING_VIEWS = (
    Model("stg_grid_conditions", ("grid_conditions",), staging.stg_grid_conditions),
    Model("stg_weather", ("weather",), staging.stg_weather),
    Model("stg_meter_telemetry", ("meter_telemetry",), staging.stg_meter_telemetry),
    Model("stg_meter_events", ("meter_events",), staging.stg_meter_events),
)


def standard_marts(
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
    outages: DataFrame | None = None,
) -> tuple[Model, ...]:
    """Return the three mart models for meters that report every `interval_seconds`.

    Pass `outages`, the materialized `pair_outages` of the staged events, to avoid recomputing it.
    """
    if not interval_seconds > 0:
        raise ValueError("the reporting interval must be positive")
    meter_health = partial(
        fct_meter_health, interval_seconds=interval_seconds, outages=outages
    )
    return tuple(
        Model(mart.name, dependencies, transform, mart.layout)
        for mart, dependencies, transform in (
            (GRID_STRAIN, ("stg_grid_conditions", "stg_weather"), fct_grid_strain),
            (
                DEMAND_WEATHER,
                ("stg_meter_telemetry", "stg_weather"),
                fct_demand_weather,
            ),
            (METER_HEALTH, ("stg_meter_telemetry", "stg_meter_events"), meter_health),
        )
    )


def build_marts(
    store: Store,
    raw: Mapping[str, DataFrame] | None = None,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
    outages: DataFrame | None = None,
) -> Build:
    """Validate the raw tables (read from `store` by default) and publish the marts that pass.

    If `outages` is not provided, it is computed once from the events and shared by checks and marts.
    """
    raw = raw or store.scan_raw()
    outages = outages or truncate_lineage(
        pair_outages(staging.stg_meter_events(raw["meter_events"]))
    )
    models = STAGING_VIEWS + standard_marts(interval_seconds, outages)
    return Build(store, raw, models, standard_checks(outages)).run()


def staging_views(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the four staging views over the raw tables, keyed by name."""
    return {view.name: view.apply(raw) for view in STAGING_VIEWS}


def register_views(store: Store) -> None:
    """Register the store's staging views and published tables as temp views in this session."""
    tables = {name: store.mart(name).read() for name in store.mart_names()}
    for name, df in (staging_views(store.scan_raw()) | tables).items():
        df.createOrReplaceTempView(name)


def build_quality_report(
    spark: SparkSession, raw: Mapping[str, DataFrame]
) -> DataFrame:
    """Run all standard checks and return the report without blocking or publishing anything."""
    views = staging_views(raw)
    checks = standard_checks()

    def materialize_mart(mart: Model) -> tuple[str, DataFrame]:
        return mart.name, truncate_lineage(mart.apply(views))

    view_report, *marts = execute_concurrently(
        spark,
        partial(
            quality_report, [check for check in checks if check.model in views], views
        ),
        *(partial(materialize_mart, mart) for mart in standard_marts()),
    )
    mart_report = quality_report(
        [check for check in checks if check.model not in views], dict(marts)
    )
    return view_report.unionByName(mart_report)


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of all 23 checks on the staging views and marts."""
    return build_quality_report(spark, read_history(spark, data_dir))


def run_build_marts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Build the marts with quality checks and return the publish status of each."""
    store = Store.open(spark, store_dir)
    raw = read_history(spark, data_dir)
    return build_marts(store, raw, interval_seconds).outcomes()
