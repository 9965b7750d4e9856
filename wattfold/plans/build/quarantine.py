"""A build that quarantines invalid rows so that a few bad records do not block an entire mart."""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import count_rows_per_frame, union_by_name
from wattfold.operators.membership import bloom_anti_join
from wattfold.plans.build.gate import Model
from wattfold.plans.build.marts import STAGING_VIEWS, build_marts
from wattfold.plans.meters.outages import (
    METER_TS_KEYS,
    readings_during_outages,
    pair_outages,
)
from wattfold.plans.quality.suite import (
    ERROR,
    NO_OFFLINE_TELEMETRY,
    Check,
    standard_checks,
)
from wattfold.session import execute_concurrently, truncate_lineage
from wattfold.settings import REPORTING_INTERVAL_SECONDS
from wattfold.sources.inputs import read_history
from wattfold.sources.schemas import EVENTS, TELEMETRY
from wattfold.sources.store import Store


def _apply_row_checks(
    raw: DataFrame, view: Model, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Apply row-level checks and return the valid staged rows and invalid rows with a `reason`."""
    failure_predicates = {
        check.name: check.bad_row
        for check in checks
        if check.model == view.name
        and check.severity == ERROR
        and check.bad_row is not None
    }
    reason = F.coalesce(
        *(F.when(predicate, name) for name, predicate in failure_predicates.items())
    )
    df = view.transform(raw).withColumn("reason", reason)
    # Filter on the predicates rather than `reason` so that pushdown can skip files without nulls.
    return df.filter(F.isnull("reason")), df.filter(
        reduce(operator.or_, failure_predicates.values())
    )


def split_raw_rows(
    raw: Mapping[str, DataFrame], checks: Sequence[Check]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Split staged rows into those passing all error-level checks and invalid rows with a `reason`.

    Also returns the materialized outages, derived from valid events and used to validate readings.
    """
    splits = {
        name: _apply_row_checks(raw[name], view, checks)
        for view in STAGING_VIEWS
        for name in view.reads
    }
    valid = {name: valid_df for name, (valid_df, _) in splits.items()}
    invalid = {name: invalid_df for name, (_, invalid_df) in splits.items()}
    outages = truncate_lineage(pair_outages(valid[EVENTS.name]))

    # Materialize only the invalid readings, not the whole table. An anti join excludes them on read.
    readings = valid[TELEMETRY.name]
    offline_df = truncate_lineage(
        readings_during_outages(readings, outages).drop("covers")
    )
    valid[TELEMETRY.name] = bloom_anti_join(readings, offline_df, METER_TS_KEYS)
    offline_df = offline_df.withColumn("reason", F.lit(NO_OFFLINE_TELEMETRY))
    return (
        valid,
        invalid | {TELEMETRY.name: union_by_name(invalid[TELEMETRY.name], offline_df)},
        outages,
    )


def build_marts_with_quarantine(
    store: Store,
    raw: Mapping[str, DataFrame],
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Quarantine the rows that fail error-level checks and build the marts from the rest.

    The raw tables are not modified, and valid rows still go through the quality gate. Returns
    (table_name, rows_kept, rows_quarantined) for each input and mart.
    """
    valid, invalid, outages = split_raw_rows(raw, standard_checks())
    build, *quarantined_dfs = execute_concurrently(
        store.spark,
        partial(build_marts, store, valid, interval_seconds, outages),
        *(partial(store.quarantine(name).replace, df) for name, df in invalid.items()),
    )
    input_counts = [
        count_rows_per_frame(rows=raw[name], rows_quarantined=df).select(
            F.lit(name).alias("table_name"),
            (F.col("rows") - F.col("rows_quarantined")).alias("rows_kept"),
            "rows_quarantined",
        )
        for name, df in zip(invalid, quarantined_dfs)
    ]
    mart_counts = build.outcomes().select(
        F.col("mart").alias("table_name"),
        F.col("row_count").alias("rows_kept"),
        F.lit(0).alias("rows_quarantined"),
    )
    return union_by_name(*input_counts, mart_counts)


def run_build_marts_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Publish all three marts from valid rows and return the valid and quarantined row counts."""
    store = Store.open(spark, store_dir)
    raw = read_history(spark, data_dir)
    return build_marts_with_quarantine(store, raw, interval_seconds)
