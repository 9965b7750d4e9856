"""User-defined SQL models and checks, built with the same quality gate as the marts.

A project is a directory of Spark SQL files, each named after its model or check:

    views/      models exposed as views
    tables/     models materialized and published as tables
    checks/     queries that return violations and block the build if there are any
    warnings/   like checks, but violations are only reported

Queries reference their inputs in braces, as in `FROM {fct_demand_weather}`, which is Spark's syntax
for passing DataFrames into SQL. These references determine the build order, and a check targets the
first one. Escape a literal brace by doubling it, and use `:name` for a named parameter.
`time_bucket(INTERVAL 5 MINUTES, ts)` is available as a SQL function.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from string import Formatter
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from wattfold import settings
from wattfold.plans.build.gate import Build, Model
from wattfold.plans.build.marts import STAGING_VIEWS, standard_marts
from wattfold.plans.quality.suite import (
    ERROR,
    WARN,
    Check,
    expect_no_violations,
    standard_checks,
)
from wattfold.sources.inputs import read_history
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout

STARTER_PROJECT = files(__package__) / "starter_project"
DEFAULT_PARAMETERS = {
    "interval_seconds": settings.REPORTING_INTERVAL_SECONDS,
    "cooling_threshold_c": settings.COOLING_THRESHOLD_C,
}

_TIME_BUCKET_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width INTERVAL DAY TO SECOND, ts TIMESTAMP)
    RETURNS TIMESTAMP
    RETURN timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), CAST(width AS BIGINT)))
"""


@dataclass(frozen=True)
class Project:
    """Models and checks to add to the standard build."""

    models: tuple[Model, ...] = ()
    checks: tuple[Check, ...] = ()

    @classmethod
    def load(
        cls, project_dir: Traversable | str, parameters: Mapping[str, Any] | None = None
    ) -> Self:
        """Load a project from a directory. `parameters` extend and override the defaults."""
        root = Path(project_dir) if isinstance(project_dir, str) else project_dir
        sql_args = {**DEFAULT_PARAMETERS, **(parameters or {})}
        models = (
            Model(name, refs, query, layout)
            for subdir, layout in (("views", None), ("tables", TableLayout()))
            for name, refs, query in _load_sql_queries(root / subdir, sql_args)
        )
        checks = (
            expect_no_violations(refs[0], name, query, severity, also_reads=refs[1:])
            for subdir, severity in (("checks", ERROR), ("warnings", WARN))
            for name, refs, query in _load_sql_queries(root / subdir, sql_args)
        )
        project = cls(tuple(models), tuple(checks))
        if not (project.models or project.checks):
            raise FileNotFoundError(f"no SQL models or checks in {project_dir}")
        return project


def _load_sql_queries(
    sql_dir: Traversable, sql_args: dict[str, Any]
) -> Iterator[tuple[str, tuple[str, ...], Callable[..., DataFrame]]]:
    entries = (
        sorted(sql_dir.iterdir(), key=lambda entry: entry.name)
        if sql_dir.is_dir()
        else ()
    )
    for entry in (entry for entry in entries if entry.name.endswith(".sql")):
        sql = entry.read_text(encoding="utf-8")
        refs = tuple(
            dict.fromkeys(name for _, name, _, _ in Formatter().parse(sql) if name)
        )
        if not refs:
            raise ValueError(f"{entry.name} names no model in braces")

        def run_query(
            *inputs: DataFrame, sql: str = sql, refs: tuple[str, ...] = refs
        ) -> DataFrame:
            return inputs[0].sparkSession.sql(
                sql, args=sql_args, **dict(zip(refs, inputs))
            )

        yield entry.name.removesuffix(".sql"), refs, run_query


def build_project(
    store: Store,
    project: Project,
    raw: Mapping[str, DataFrame] | None = None,
    interval_seconds: float = settings.REPORTING_INTERVAL_SECONDS,
) -> Build:
    """Run the standard build together with a project, using the store's raw tables by default."""
    store.spark.sql(_TIME_BUCKET_SQL)
    models = STAGING_VIEWS + standard_marts(interval_seconds) + project.models
    checks = [*standard_checks(), *project.checks]
    return Build(store, raw or store.scan_raw(), models, checks).run()


def run_user_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    project_dir: str | None = None,
    interval_seconds: float = settings.REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Build a SQL project (the starter project by default) and return each table's status."""
    project = Project.load(
        project_dir or STARTER_PROJECT, {"interval_seconds": interval_seconds}
    )
    store = Store.open(spark, store_dir)
    raw = read_history(spark, data_dir)
    build = build_project(store, project, raw, interval_seconds)
    return build.outcomes().withColumnRenamed("mart", "model")
