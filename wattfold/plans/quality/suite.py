"""Named data quality checks for models, with batched failure counting."""

import operator
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.numeric import is_outside_range
from wattfold.operators.frames import union_by_name
from wattfold.plans.meters.outages import count_readings_during_outages, pair_outages
from wattfold.plans.quality.checks import check_no_gaps, check_unique
from wattfold.settings import EVENT_TYPES, VALID_RATIO_RANGE, STRAIN_LEVELS

ERROR, WARN = "error", "warn"
PASS, FAIL = "pass", "fail"
NO_OFFLINE_TELEMETRY = "no_offline_telemetry"


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check on `model`. Errors block downstream models; warnings are only reported.

    `failures` is an aggregate expression over the model's rows or, if `violations` is set, over the
    result of calling it with the model and the `also_reads` models. `bad_row` is the failure
    predicate for row-level checks, which allows failing rows to be quarantined.
    """

    model: str
    name: str
    failures: Column
    severity: str = ERROR
    bad_row: Column | None = None
    violations: Callable[..., DataFrame] | None = None
    also_reads: tuple[str, ...] = ()

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model, *self.also_reads)


def expect_no_rows_where(
    model: str, name: str, predicate: Column, severity: str = ERROR
) -> Check:
    """Build a check that counts one failure per row matching `predicate`."""
    return Check(model, name, F.count_if(predicate), severity, predicate)


def expect_no_violations(
    model: str,
    name: str,
    find_violations: Callable[..., DataFrame],
    severity: str = ERROR,
    also_reads: tuple[str, ...] = (),
) -> Check:
    """Build a check that counts one failure per row returned by `find_violations`."""
    return Check(
        model,
        name,
        F.count("*"),
        severity,
        violations=find_violations,
        also_reads=also_reads,
    )


def expect_not_null(model: str, *columns: str) -> list[Check]:
    """Build a check for each column that counts one failure per null value."""
    return [
        expect_no_rows_where(model, f"not_null_{column}", F.isnull(column))
        for column in columns
    ]


def unique(model: str, column: str) -> Check:
    """Build a check that counts one failure per duplicated value."""
    return expect_no_violations(
        model, f"unique_{column}", lambda df: check_unique(df, column)
    )


def expect_accepted_values(model: str, column: str, values: Collection[str]) -> Check:
    """Build a check that counts one failure per distinct value not in `values`."""
    is_invalid = ~F.col(column).isin(*values)
    failures = F.count_distinct(F.when(is_invalid, F.col(column)))
    return Check(model, f"accepted_{column}", failures, bad_row=is_invalid)


def standard_checks(outages: DataFrame | None = None) -> list[Check]:
    """Return the 23 checks for the four staging views and three marts.

    Pass `outages`, the materialized `pair_outages` of the staged events, to avoid recomputing it.
    """

    def count_offline_readings(telemetry: DataFrame, events: DataFrame) -> DataFrame:
        return count_readings_during_outages(telemetry, outages or pair_outages(events))

    return [
        *expect_not_null("stg_grid_conditions", "ts", "region"),
        expect_no_rows_where(
            "stg_grid_conditions",
            "strain_ratio_bounds",
            is_outside_range(F.col("strain_ratio"), *VALID_RATIO_RANGE),
        ),
        expect_no_violations(
            "stg_grid_conditions",
            "no_grid_gaps",
            lambda df: check_no_gaps(df, ["region"]),
            WARN,
        ),
        *expect_not_null("stg_weather", "ts", "city"),
        *expect_not_null("stg_meter_telemetry", "ts", "meter_id"),
        Check(
            "stg_meter_telemetry",
            NO_OFFLINE_TELEMETRY,
            # Count (reading, outage) pairs without materializing them.
            failures=F.zeroifnull(F.sum(F.col("covers") * F.col("n_points"))),
            violations=count_offline_readings,
            also_reads=("stg_meter_events",),
        ),
        *expect_not_null("stg_meter_events", "ts", "meter_id", "event_type"),
        expect_accepted_values("stg_meter_events", "event_type", EVENT_TYPES),
        *expect_not_null("fct_grid_strain", "bucket", "strain_level"),
        unique("fct_grid_strain", "bucket"),
        expect_accepted_values("fct_grid_strain", "strain_level", STRAIN_LEVELS),
        *expect_not_null("fct_demand_weather", "hour", "city", "demand_weather_id"),
        unique("fct_demand_weather", "demand_weather_id"),
        *expect_not_null("fct_meter_health", "meter_id"),
        unique("fct_meter_health", "meter_id"),
    ]


def quality_report(
    checks: Iterable[Check], models: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row (model, check_name, severity, failures, status) per check.

    Checks that aggregate directly over the same model share a single scan.
    """
    failure_counts = []
    checks_by_model = defaultdict(list)
    for check in checks:
        if check.violations:
            violations = check.violations(*(models[name] for name in check.reads))
            failure_counts.append(_count_failures(violations, [check]))
        else:
            checks_by_model[check.model].append(check)
    failure_counts += [
        _count_failures(_filter_candidate_rows(models[model], group), group)
        for model, group in checks_by_model.items()
    ]
    status = (
        F.when(F.col("failures") == 0, PASS)
        .when(F.col("severity") == WARN, WARN)
        .otherwise(FAIL)
    )
    return union_by_name(*failure_counts).withColumn("status", status)


def _filter_candidate_rows(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Filter to rows that could fail `checks`, so predicate pushdown can skip files without nulls."""
    if any(check.bad_row is None for check in checks):
        return df
    return df.filter(reduce(operator.or_, (check.bad_row for check in checks)))


def _count_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    results = (
        F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            check.failures.alias("failures"),
        )
        for check in checks
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
