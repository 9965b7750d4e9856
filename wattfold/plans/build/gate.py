"""Write-audit-publish builds that expose tables to readers only after their checks pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.frames import union_by_name
from wattfold.plans.quality.suite import FAIL, Check, quality_report
from wattfold.session import execute_concurrently, create_summary_df
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, StagedWrite

CHECK_RESULTS = "check_results"
_RESULT_COLUMNS = (
    "model string, check_name string, severity string, failures bigint, status string"
)


@dataclass(frozen=True)
class Model:
    """A `transform` of the sources or models in `reads`: a table if `layout` is set, else a view."""

    name: str
    reads: tuple[str, ...]
    transform: Callable[..., DataFrame]
    layout: TableLayout | None = None

    def apply(self, frames: Mapping[str, DataFrame]) -> DataFrame:
        """Apply the transform to its inputs, looked up by name in `frames`."""
        return self.transform(*(frames[name] for name in self.reads))


class Build:
    """A single build of `models` from `sources`.

    A failed error-level check blocks its target table, every table that depends on all of the
    check's inputs, and everything downstream of those. Tables are staged, validated and published
    last, so a blocked, failed or interrupted build leaves the previous versions in place. Views
    are registered for SQL regardless of check results so that failing rows can be inspected.
    """

    def __init__(
        self,
        store: Store,
        sources: Mapping[str, DataFrame],
        models: Sequence[Model],
        checks: Sequence[Check],
    ):
        names = [*sources, *(model.name for model in models)]
        checks_by_name = {(check.model, check.name): check for check in checks}
        if len(set(names)) < len(names) or len(checks_by_name) < len(checks):
            raise ValueError("models, and the checks of a model, need distinct names")
        if unknown := {
            name for step in (*models, *checks) for name in step.reads
        } - set(names):
            raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
        self.store = store
        self.frames = dict(sources)
        self._models = {model.name: model for model in models}
        self._checks = checks_by_name
        self._results: dict[Check, tuple] = {}
        self._staged: dict[str, StagedWrite] = {}
        self._lineage = {name: {name} for name in sources}

    def run(self) -> "Build":
        """Build and validate in dependency order, record results, then publish passing models."""
        sorter = TopologicalSorter(
            {name: model.reads for name, model in self._models.items()}
        )
        sorter.prepare()
        while ready := sorter.get_ready():
            self._compute(
                [self._models[name] for name in ready if name in self._models]
            )
            self._run_due_checks()
            sorter.done(*ready)

        results_df = self.check_results().withColumn(
            "checked_at", F.current_timestamp()
        )
        self.store.mart(CHECK_RESULTS, TableLayout(day_of="checked_at")).append(
            results_df
        )
        for name, model in self._models.items():
            self._publish(name, model)
        return self

    def blocked_by(self, name: str) -> list[str]:
        """Return the sorted names of the failed checks that block publishing a model."""
        lineage = self._lineage[name]
        staged_tables = lineage & self._staged.keys()
        failed_checks = (
            check for check, result in self._results.items() if result[-1] == FAIL
        )
        return sorted(
            {
                c.name
                for c in failed_checks
                if c.model in staged_tables or lineage >= set(c.reads)
            }
        )

    def check_results(self) -> DataFrame:
        """Return this build's `quality_report`. Checks on unbuilt models are marked `skipped`."""
        rows = (
            self._results.get(
                check, (check.model, check.name, check.severity, None, "skipped")
            )
            for check in self._checks.values()
        )
        return create_summary_df(self.store.spark, rows, _RESULT_COLUMNS)

    def outcomes(self) -> DataFrame:
        """Return one (mart, status, blocked_by, row_count) row per table."""
        outcome_dfs = []
        for name in (name for name, model in self._models.items() if model.layout):
            if blocking_checks := self.blocked_by(name):
                row = (name, "blocked", ",".join(blocking_checks), None)
                schema = (
                    "mart string, status string, blocked_by string, row_count bigint"
                )
                outcome_dfs.append(create_summary_df(self.store.spark, [row], schema))
            else:
                outcome_dfs.append(
                    self.frames[name].select(
                        F.lit(name).alias("mart"),
                        F.lit("published").alias("status"),
                        F.lit(None).cast("string").alias("blocked_by"),
                        F.count("*").alias("row_count"),
                    )
                )
        return union_by_name(*outcome_dfs)

    def _compute(self, models: Sequence[Model]) -> None:
        write_tasks = {}
        for model in models:
            self._lineage[model.name] = {model.name}.union(
                *map(self._lineage.get, model.reads)
            )
            is_blocked_table = model.layout and self.blocked_by(model.name)
            if is_blocked_table or not self.frames.keys() >= set(model.reads):
                continue
            df = model.apply(self.frames)
            if model.layout:
                write_tasks[model.name] = partial(
                    self.store.mart(model.name, model.layout).stage, df
                )
            else:
                self.frames[model.name] = df
        for name, staged in zip(
            write_tasks, execute_concurrently(self.store.spark, *write_tasks.values())
        ):
            self._staged[name] = staged
            self.frames[name] = staged.rows

    def _run_due_checks(self) -> None:
        pending = (
            check for check in self._checks.values() if check not in self._results
        )
        if ready_checks := [
            check for check in pending if self.frames.keys() >= set(check.reads)
        ]:
            for result in quality_report(ready_checks, self.frames).collect():
                self._results[self._checks[result.model, result.check_name]] = tuple(
                    result
                )

    def _publish(self, name: str, model: Model) -> None:
        if not model.layout:
            if name in self.frames:
                self.frames[name].createOrReplaceTempView(name)
            return
        table = self.store.mart(name, model.layout)
        if not self.blocked_by(name):
            table.replace(self._staged[name])
        if table.exists():
            table.read().createOrReplaceTempView(name)
