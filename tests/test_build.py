from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_duckdb,
    assert_rows,
    at,
    make_df,
    append_input_file,
    collect_sorted_rows,
    stopping_at_commit,
)
from wattfold.cli import main
from wattfold.plans.build.end_to_end import refresh_and_build, run_refresh_and_build
from wattfold.plans.build.gate import CHECK_RESULTS, Build, Model
from wattfold.plans.build.marts import build_marts, build_quality_report
from wattfold.plans.build.measured_interval import measure_interval
from wattfold.plans.build.quarantine import build_marts_with_quarantine
from wattfold.plans.build.user_models import STARTER_PROJECT, Project, build_project
from wattfold.plans.ingest.load import INGEST_LOG
from wattfold.plans.marts.incremental import run_merge_meter_health
from wattfold.plans.marts.meter_health import fct_meter_health, run_fct_meter_health
from wattfold.plans.meters import outages
from wattfold.plans.quality.suite import quality_report, standard_checks, unique
from wattfold.sources.folder import Folder
from wattfold.sources.schemas import EVENTS, INPUT_COLUMNS, enforce_schema
from wattfold.sources.store import Store
from wattfold.sources.table import FOLDERS_PER_TIER, TableLayout

CLEAN_INPUTS = {
    # The one-hour gap between these rows triggers a warning, not a failure.
    "grid_conditions": [
        (at(), "MAIN", 800.0, 1000.0),
        (at(hours=1), "MAIN", 950.0, 1000.0),
    ],
    "weather": [(at(), "Austin", 30.0)],
    "meter_telemetry": [(at(0), "M1", "Austin", 1.0), (at(30), "M1", "Austin", 3.0)],
    "meter_events": [(at(10), "M1", "offline"), (at(30), "M1", "online")],
}


@pytest.fixture
def raw(spark):
    def make_raw_tables(**extra_rows):
        return {
            name: make_df(spark, name, CLEAN_INPUTS[name] + extra_rows.get(name, []))
            for name in CLEAN_INPUTS
        }

    return make_raw_tables


def test_marts_are_published_and_queryable_despite_warning(spark, store, raw):
    assert collect_sorted_rows(build_marts(store, raw()).outcomes()) == [
        ("fct_demand_weather", "published", None, 1),
        ("fct_grid_strain", "published", None, 2),
        ("fct_meter_health", "published", None, 1),
    ]
    results_df = store.mart(CHECK_RESULTS).read()
    assert_rows(results_df.groupBy("status").count(), [("pass", 22), ("warn", 1)])
    query = "SELECT strain_level FROM fct_grid_strain JOIN stg_weather ON bucket = ts"
    assert collect_sorted_rows(spark.sql(query)) == [("ELEVATED",)]


def test_blocked_mart_keeps_previous_rows(spark, store, raw):
    build_marts(store, raw())
    dirty_tables = raw(
        grid_conditions=[(at(300), "MAIN", -1.0, 1000.0)],
        meter_telemetry=[(at(20), "M1", "Dallas", 1.0)],
    )
    assert collect_sorted_rows(build_marts(store, dirty_tables).outcomes()) == [
        ("fct_demand_weather", "published", None, 2),
        ("fct_grid_strain", "blocked", "strain_ratio_bounds", None),
        ("fct_meter_health", "blocked", "no_offline_telemetry", None),
    ]
    assert spark.table("fct_grid_strain").count() == 2
    assert store.mart("fct_meter_health").read().first().readings_count == 2


def test_interrupted_build_does_not_publish_partial_results(store, raw):
    build_marts(store, raw())
    with stopping_at_commit(2):
        build_marts(store, raw(grid_conditions=[(at(300), "MAIN", 1.0, 1000.0)]))
    assert store.mart("fct_grid_strain").read().count() == 2


def test_failed_check_blocks_table_and_downstream_models(spark, store):
    models = [
        Model("downstream", ("doubled",), lambda df: df.distinct(), TableLayout()),
        Model("doubled", ("numbers",), lambda df: df.union(df), TableLayout()),
    ]
    checks = [unique("doubled", "id"), unique("downstream", "id")]
    build = Build(store, {"numbers": spark.range(3)}, models, checks).run()
    assert (
        collect_sorted_rows(build.outcomes(), "status", "blocked_by")
        == [("blocked", "unique_id")] * 2
    )
    assert collect_sorted_rows(build.check_results(), "failures", "status") == [
        (None, "skipped"),
        (3, "fail"),
    ]
    assert store.mart_names() == [CHECK_RESULTS]
    with pytest.raises(ValueError, match="unknown models: numbers"):
        Build(store, {}, models, checks)


def test_every_staging_check_detects_invalid_rows(spark, raw):
    dirty_tables = raw(
        grid_conditions=[(None, None, 2000.0, 1000.0)],
        weather=[(None, None)],
        meter_telemetry=[(None, None, None, 1.0), (at(20), "M1", "Austin", 1.0)],
        meter_events=[
            (None, None, None),
            (at(), "M1", "reboot"),
            (at(), "M2", "reboot"),
        ],
    )
    report_df = build_quality_report(spark, dirty_tables).filter("model like 'stg%'")
    assert collect_sorted_rows(report_df, "failures") == [(1,)] * 13


def test_every_mart_check_detects_invalid_rows(spark):
    checks = [check for check in standard_checks() if check.model.startswith("fct")]
    columns = (
        "bucket",
        "strain_level",
        "hour",
        "city",
        "demand_weather_id",
        "meter_id",
    )
    values_df = make_df(spark, "value string", [("odd",), ("odd",), (None,)])
    invalid_df = values_df.withColumns({name: F.col("value") for name in columns})
    report_df = quality_report(checks, {check.model: invalid_df for check in checks})
    assert collect_sorted_rows(report_df, "failures", "status") == [(1, "fail")] * 10


def test_quarantined_rows_record_failed_check(store, raw):
    dirty_tables = raw(
        grid_conditions=[(at(300), "MAIN", -1.0, 1000.0)],
        weather=[(at(), None, 99.0)],
        meter_telemetry=[(at(20), "M1", "Austin", 50.0)] * 2,
        meter_events=[(at(15), "M1", "offline"), (at(), "M1", "reboot")],
    )
    build_marts_with_quarantine(store, dirty_tables)
    assert {
        name: collect_sorted_rows(store.quarantine(name).read(), "reason")
        for name in CLEAN_INPUTS
    } == {
        "grid_conditions": [("strain_ratio_bounds",)],
        "weather": [("not_null_city",)],
        "meter_telemetry": [("no_offline_telemetry",)] * 2,
        "meter_events": [("accepted_event_type",)],
    }
    assert store.mart(CHECK_RESULTS).read().filter("status = 'fail'").isEmpty()
    assert collect_sorted_rows(
        store.mart("fct_demand_weather").read(), "avg_power_kw"
    ) == [(2.0,)]


def test_quarantine_reports_first_failed_check_and_allows_null_ratio(store, raw):
    dirty_tables = raw(
        grid_conditions=[
            (at(300), "MAIN", 1.0, 0.0),
            (at(600), "MAIN", 1.0),
            (None, None, 1.0),
        ],
        meter_telemetry=[(None, None, "Austin", 1.0), (at(20), None, "Austin", 1.0)]
        * 2,
        meter_events=[(at(), "M1", None), (at(), None, "reboot"), (at(), "M1", "")],
    )
    assert collect_sorted_rows(
        build_marts_with_quarantine(store, dirty_tables).filter("rows_quarantined > 0")
    ) == [
        ("grid_conditions", 4, 1),
        ("meter_events", 2, 3),
        ("meter_telemetry", 2, 4),
    ]
    assert {
        name: collect_sorted_rows(store.quarantine(name).read(), "reason")
        for name in CLEAN_INPUTS
    } == {
        "grid_conditions": [("not_null_ts",)],
        "weather": [],
        "meter_telemetry": [("not_null_meter_id",)] * 2 + [("not_null_ts",)] * 2,
        "meter_events": [
            ("accepted_event_type",),
            ("not_null_event_type",),
            ("not_null_meter_id",),
        ],
    }


@pytest.mark.parametrize("build", [build_marts, build_marts_with_quarantine])
def test_build_pairs_outages_only_once(store, raw, build):
    # Duplicate, overlapping and open outages.
    tables = raw(
        meter_events=[(at(second), "M1", "offline") for second in (10, 15, 15, 30)]
    )
    with mock.patch.object(
        outages, "with_recovery", wraps=outages.with_recovery
    ) as with_recovery_spy:
        build(store, tables)
    assert with_recovery_spy.call_count == 1
    expected_df = fct_meter_health(tables["meter_telemetry"], tables["meter_events"])
    assert_rows(store.mart("fct_meter_health").read(), expected_df)


def test_shared_outages_match_standalone_checks_on_nulls_and_duplicates(
    spark, store, raw
):
    dirty_tables = raw(
        meter_telemetry=[(at(20), None, "Austin", 1.0), (at(20), "M1", "Austin", 1.0)]
        * 2,
        meter_events=[(at(5), None, "offline"), (None, "M1", "offline")] * 2,
    )
    reports = build_marts(store, dirty_tables).check_results(), build_quality_report(
        spark, dirty_tables
    )
    assert_rows(*(report_df.filter("model like 'stg%'") for report_df in reports))


def test_starter_project_publishes_all_marts(spark, store, raw):
    build = build_project(
        store, Project.load(STARTER_PROJECT, {"cooling_threshold_c": 20}), raw()
    )
    assert set(collect_sorted_rows(build.outcomes(), "status")) == {("published",)}
    assert_rows(
        spark.table("daily_city_demand"), [("Austin", at(hours=-10), 1, 2.0, 10.0)]
    )
    assert_rows(spark.table("daily_strained_minutes"), [(at(hours=-10), 5, 5)])


def test_failed_user_check_blocks_marts_and_user_models(store, raw, tmp_path):
    files = {
        "checks/not_too_hot.sql": "SELECT * FROM {stg_weather} WHERE temperature_c > :limit",
        "warnings/any_meter.sql": "SELECT * FROM {meters}",
        "tables/meters.sql": "SELECT meter_id FROM {fct_meter_health}",
        "tables/levels.sql": "SELECT strain_level FROM {recent_strain}",
        "views/recent_strain.sql": "SELECT * FROM {fct_grid_strain}",
    }
    for name, sql in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(sql)
    build = build_project(store, Project.load(str(tmp_path), {"limit": 25}), raw())
    assert dict(collect_sorted_rows(build.outcomes(), "mart", "blocked_by")) == {
        "fct_demand_weather": "not_too_hot",
        "fct_grid_strain": "not_too_hot",
        "levels": "not_too_hot",
        "fct_meter_health": None,
        "meters": None,
    }


def test_repeatedly_interrupted_run_matches_uninterrupted_run(spark, store, odd_dir):
    baseline_store = Store.open(spark)
    run_refresh_and_build(spark, str(odd_dir), baseline_store.root)
    for commit in (3, 4, 2, 3, 4):
        with stopping_at_commit(commit):
            run_refresh_and_build(spark, str(odd_dir), store.root)
    run_refresh_and_build(spark, str(odd_dir), store.root)

    for name, expected_df in baseline_store.scan_raw().items():
        assert_rows(
            store.scan_raw()[name].drop("ingested_at"), expected_df.drop("ingested_at")
        )
    quarantine_names = Folder(spark, f"{baseline_store.root}/quarantine").matching("*")
    assert quarantine_names == [
        "fuel_lines",
        "grid_bins",
        "meter_messages",
        "weather_payloads",
    ]
    for name in quarantine_names:
        assert_rows(
            store.quarantine(name).read(), baseline_store.quarantine(name).read()
        )
    assert_rows(
        store.mart("fct_demand_weather").read(),
        baseline_store.mart("fct_demand_weather").read(),
    )
    logs = (
        table_store.mart(INGEST_LOG).read() for table_store in (store, baseline_store)
    )
    assert_rows(
        *(log_df.groupBy("table_name", "entity").sum("rows_added") for log_df in logs)
    )


def test_rows_compacted_during_refresh_are_not_counted_as_added(spark, store, tmp_path):
    events_table = store.raw(EVENTS)
    data_dir = tmp_path / "data"
    fault_df = enforce_schema(
        make_df(spark, "meter_events", [(at(), "M1", "fault")]), EVENTS
    )
    for _ in range(FOLDERS_PER_TIER):
        events_table.append(fault_df)
    for name in INPUT_COLUMNS:
        append_input_file(data_dir, name)
    # Synthetic messages: a duplicate of the stored event and one with a null payload.
    payload = '{"ts": "2024-07-01T10:00:00Z", "meter_id": "M1", "event_type": "fault"}'
    append_input_file(
        data_dir,
        "meter_messages",
        [(1, "events", at(), payload), (2, "events", at(), None)],
    )

    report_df = refresh_and_build(store, str(data_dir)).filter("status = 'loaded'")
    assert len(events_table.version().folders) == 2
    assert collect_sorted_rows(report_df, "table_name", "rows_added", "row_count") == [
        ("grid_conditions", 0, 0),
        ("meter_events", 1, FOLDERS_PER_TIER + 1),
        ("meter_telemetry", 0, 0),
        ("weather", 0, 0),
    ]


def test_reporting_rate_is_one_with_matching_longer_interval(spark, store, raw):
    readings = [(at(15 * n), "M2", "Austin", 1.0) for n in range(5)]
    tables = raw() | {"meter_telemetry": make_df(spark, "meter_telemetry", readings)}
    assert measure_interval(make_df(spark, "meter_telemetry", readings * 3)) == 15
    for build in (build_marts, build_marts_with_quarantine):
        build(store, tables, interval_seconds=15)
        assert collect_sorted_rows(
            store.mart("fct_meter_health").read(), "reporting_rate"
        ) == [(1,)]


def test_cli_end_to_end_from_empty_store(spark, store, odd_dir, tmp_path, capsys):
    store_args = ["--store", store.root]
    data_args = ["--data", str(odd_dir)]
    main(["init", *store_args])
    main(["build", *store_args])
    main(["init", *store_args, *data_args])
    main(["run", "city_temps", "--data", store.root, "--output", f"{tmp_path}/temps"])
    assert_matches_duckdb(
        spark.read.parquet(f"{tmp_path}/temps"), odd_dir, "city_temps"
    )
    main(["refresh", *store_args, *data_args, "--hours", "1"])
    main(["consume", *store_args, *data_args, "--once"])
    main(["compact", *store_args])
    with pytest.raises(SystemExit, match="blocked"):
        main(["build", *store_args])
    capsys.readouterr()
    main(
        [
            "sql",
            *store_args,
            "SELECT check_name FROM check_results WHERE status = 'fail'",
        ]
    )
    assert "accepted_event_type" in capsys.readouterr().out

    main(["run", "pair_outages", *data_args, "--output", f"{tmp_path}/outages"])
    assert_matches_duckdb(
        spark.read.parquet(f"{tmp_path}/outages"), odd_dir, "pair_outages"
    )
    with pytest.raises(FileNotFoundError, match="no table fuel_feed"):
        main(["run", "read_fuel_feed", "--data", store.root])


def test_incremental_merge_includes_rows_written_by_consumer(spark, store, odd_dir):
    cli_args = ["--store", store.root, "--data", str(odd_dir)]
    main(["init", *cli_args])
    run_merge_meter_health(spark, store.root, store.root)
    main(["consume", *cli_args, "--once"])
    merged_df = run_merge_meter_health(spark, store.root, store.root)
    assert_rows(merged_df.drop("outcome"), run_fct_meter_health(spark, store.root))
