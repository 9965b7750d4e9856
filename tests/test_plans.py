"""Test physical plan properties that affect scalability, such as pushdown, shuffles and skew."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, append_input_file, sql_settings
from wattfold.functions.geo import bounding_box
from wattfold.operators import membership
from wattfold.operators.frames import lookup_join
from wattfold.operators.intervals import cover_counts
from wattfold.operators.ordered import aggregate_by_timestamp, running, totals_as_of
from wattfold.plans.build.end_to_end import run_refresh_and_build
from wattfold.plans.build.quarantine import split_raw_rows
from wattfold.plans.grid.load import run_trailing_hours
from wattfold.plans.marts.demand_weather import fct_demand_weather
from wattfold.plans.marts.grid_strain import fct_grid_strain
from wattfold.plans.marts.meter_health import fct_meter_health
from wattfold.plans.meters.fleet import run_top_meters_under_strain
from wattfold.plans.meters.incidents import find_candidate_locations
from wattfold.plans.quality.checks import run_check_offline_telemetry
from wattfold.plans.quality.suite import standard_checks
from wattfold.session import truncate_lineage
from wattfold.sources.fuel_feed import run_read_fuel_feed
from wattfold.sources.inputs import read_history, read_inputs
from wattfold.sources.meter_messages import run_check_meter_messages
from wattfold.sources.weather_payloads import run_parse_weather

MARTS = {
    fct_grid_strain: ("grid_conditions", "weather"),
    fct_demand_weather: ("meter_telemetry", "weather"),
    fct_meter_health: ("meter_telemetry", "meter_events"),
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("mart", MARTS)
def test_marts_use_equi_joins_pruned_scans_and_no_python_udfs(
    spark, odd_dir, plan_of, mart
):
    plan = plan_of(mart(*read_inputs(spark, str(odd_dir), *MARTS[mart])))
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)
    assert not re.search("ingested_at|voltage_v|humidity_pct|detail", plan)
    assert "partial_count" in plan


def test_event_type_filter_is_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(
        fct_meter_health(*read_inputs(spark, str(odd_dir), *MARTS[fct_meter_health]))
    )
    assert re.search(r"PushedFilters: .*In\(event_type", plan)


def sum_plan_metric(df, metric_name: str, class_prefix: str = "") -> int:
    """Execute `df` and sum a metric over plan nodes whose class name starts with `class_prefix`."""

    def sum_subtree(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        child_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            metric.get().value()
            if metric.isDefined() and name.startswith(class_prefix)
            else 0
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df) -> int:
    """Execute `df` and return the number of shuffle records written."""
    return sum_plan_metric(df, "shuffleRecordsWritten")


def count_scanned_rows(df) -> int:
    """Execute `df` and return the number of rows read by file scans."""
    return sum_plan_metric(df, "numOutputRows", "FileSourceScan")


def test_offline_check_avoids_shuffling_most_readings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    (readings_df,) = read_inputs(spark, data_dir, "meter_telemetry")
    assert (
        0
        < count_shuffled_rows(run_check_offline_telemetry(spark, data_dir))
        < 0.4 * readings_df.count()
    )


def test_cover_counts_avoids_shuffling_interior_points_of_open_interval(spark):
    epoch_seconds = int(at().timestamp()) + F.col("id")
    points_df = (
        spark.range(90_000)
        .select(F.lit("a"), F.timestamp_seconds(epoch_seconds))
        .toDF("key", "ts")
    )
    spans_df = make_df(
        spark, "key string, first_ts timestamp, last_ts timestamp", [("a", at(), None)]
    )
    total_df = cover_counts(points_df, spans_df, ["key"], "first_ts", "last_ts").agg(
        F.sum("n_points")
    )
    assert 0 < count_shuffled_rows(total_df) < 1_000
    assert total_df.first()[0] == 89_999


def test_bloom_anti_join_result_scans_once_without_repeating_exact_join(
    spark, odd_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_KEYS", 0)
    (readings_df,) = read_inputs(spark, str(odd_dir), "meter_telemetry")
    excluded_df = truncate_lineage(readings_df.filter("power_kw > 1"))
    plan = plan_of(
        membership.bloom_anti_join(readings_df, excluded_df, ["meter_id", "ts"])
    )
    assert plan.count("meter_telemetry.parquet") == 1
    assert "LeftAnti" not in plan


def test_rejected_row_scan_skips_files_without_nulls(spark, tmp_path):
    append_input_file(tmp_path, "grid_conditions")
    append_input_file(tmp_path, "meter_events")
    for table_name in ("weather", "meter_telemetry"):
        append_input_file(
            tmp_path, table_name, [(at(second), "A") for second in range(100)]
        )
        append_input_file(tmp_path, table_name, [(None, "A"), (at(), None)])
    rejected_dfs = split_raw_rows(
        read_history(spark, str(tmp_path)), standard_checks()
    )[1]
    for table_name in ("weather", "meter_telemetry"):
        assert (
            count_scanned_rows(rejected_dfs[table_name])
            == rejected_dfs[table_name].count()
            == 2
        )


def test_refresh_report_scans_each_stored_row_once(spark, store, odd_dir):
    report_df = run_refresh_and_build(spark, str(odd_dir), store.root)
    assert count_scanned_rows(report_df) == report_df.agg(F.sum("row_count")).first()[0]


def test_trailing_hours_pushes_down_time_filter_and_avoids_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(run_trailing_hours(spark, str(odd_dir)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts", plan)
    assert "hashpartitioning" not in plan


def test_top_meters_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "10, Partial" in plan_of(run_top_meters_under_strain(spark, str(odd_dir)))


@pytest.mark.parametrize(
    ("job", "parser"),
    [
        (run_check_meter_messages, "from_json("),
        (run_parse_weather, "from_json("),
        (run_read_fuel_feed, "split(replace(body"),
    ],
)
def test_payloads_are_parsed_once(spark, odd_dir, plan_of, job, parser):
    assert plan_of(job(spark, str(odd_dir))).count(parser) == 1


def make_skewed_df(spark, hot_key_ts):
    """Build 30,000 rows, assigning a third of them to hot key 0 with timestamp `hot_key_ts`."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(0, 30_000, numPartitions=30).select(
        F.when(is_hot, 0).otherwise(F.col("id") % 500).alias("key"),
        F.when(is_hot, hot_key_ts).otherwise(F.timestamp_seconds("id")).alias("ts"),
    )


def largest_task_share(df) -> float:
    settings = {"adaptive.coalescePartitions.enabled": "false"}
    with sql_settings(df.sparkSession, settings):
        sizes = [
            size
            for _, size in df.groupBy(F.spark_partition_id())
            .agg(F.count("n"))
            .collect()
        ]
    return max(sizes) / sum(sizes)


def test_hot_key_is_distributed_across_tasks(spark):
    skewed_df = make_skewed_df(spark, F.timestamp_seconds(F.col("id") * 10))
    assert (
        largest_task_share(running(skewed_df, ["key"], {"n": (F.sum, F.lit(1))})) < 0.2
    )


def test_dense_timestamps_are_distributed_across_tasks(spark):
    df = spark.range(20_000).select(
        F.lit(0).alias("key"), F.timestamp_millis("id").alias("ts")
    )
    agg_specs = {"n": (F.sum, F.lit(1))}
    assert (
        largest_task_share(running(df, ["key"], agg_specs, points_per_task=1_000))
        < 0.25
    )
    assert (
        largest_task_share(aggregate_by_timestamp(df, ["key"], agg_specs, 1_000)) < 0.25
    )


def test_candidate_locations_are_pruned_by_bounding_box_distance(spark):
    # Two collinear groups of 100 cities spaced 100 m apart, with a 49.95 km gap between groups.
    x = F.col("id") / 10 + F.when(F.col("id") >= 100, 49.85).otherwise(0)
    position = F.struct(
        x.alias("x"), F.lit(0.0).alias("y"), F.lit(0.0).alias("z")
    ).alias("position")
    locations_df = (
        spark.range(200)
        .select(F.col("id") >= 100, F.struct(position))
        .toDF("patch", "spot")
    )
    boxes_df = locations_df.groupBy("patch").agg(
        bounding_box(F.col("spot.position")).alias("box")
    )
    pair_df = boxes_df.agg(
        F.min(F.struct("*")).alias("a"), F.max(F.struct("*")).alias("b")
    )
    assert find_candidate_locations(pair_df, locations_df, 50.0).count() == 1


def test_heavily_duplicated_rows_are_distributed_across_tasks(spark):
    old_changes = [(key, at(days=-30_000)) for key in range(500)]
    changes_df = make_df(spark, "key bigint, ts timestamp", old_changes)
    agg_specs = {"n": (F.sum, F.lit(1))}
    counts_df = totals_as_of(
        make_skewed_df(spark, F.lit(at())), changes_df, ["key"], agg_specs, 100
    )
    assert largest_task_share(counts_df) < 0.25


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, plan_of):
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_df = make_skewed_df(spark, F.timestamp_seconds("id"))
    with sql_settings(spark, settings):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        joined_df.collect()
        assert "SortMergeJoin(skew=true)" in plan_of(joined_df)
