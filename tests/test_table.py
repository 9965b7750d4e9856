from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import at, make_df, collect_sorted_rows, sql_settings
from wattfold.session import truncate_lineage, new_scratch_path, short_lived_steps
from wattfold.sources.table import (
    UNDATED_PARTITION,
    ConcurrentWriteError,
    TableLayout,
    ProgressMarker,
    Table,
)

TABLE_SCHEMA = "ts timestamp, city string, value bigint"
KEY_COLUMNS = ["ts", "city"]


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "a table"),
        TableLayout("ts", ("city",), True),
        TABLE_SCHEMA,
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, TABLE_SCHEMA, values)


def test_append_keeps_duplicates_and_skips_empty_batches(table, rows):
    for _ in range(2):
        table.append(rows((at(), "A", 1)))
    version = table.version()
    table.append(rows())
    assert table.version() == version
    assert collect_sorted_rows(table.read()) == [(at(), "A", 1)] * 2


def test_read_requires_only_table_path(spark, table, rows):
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()
    table.create()
    assert Table(spark, table.path).read().dtypes == rows().dtypes
    for i in range(5):
        table.append(rows((at(), "A", i)))
    assert Table(spark, table.path).read_between(at(), at(1)).count() == 5


def test_append_with_progress_marker_is_idempotent_per_writer(table, rows):
    for marker in (
        ProgressMarker("a", 0),
        ProgressMarker("a", 0),
        ProgressMarker("b", 0),
        ProgressMarker("a", 1),
        ProgressMarker("a", 0),
    ):
        table.append(rows((at(), *marker)), marker)
    assert collect_sorted_rows(table.read(), "city", "value") == [
        ("a", 0),
        ("a", 1),
        ("b", 0),
    ]


def test_concurrent_appends_from_same_writer_conflict(spark, table, rows, monkeypatch):
    original_stage = table.stage
    append_args = (rows((at(), "A", 1)), ProgressMarker("a", 0))

    def stage_with_concurrent_append(df):
        Table(spark, table.path, table.layout).append(*append_args)
        return original_stage(df)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(*append_args)
    assert table.read().count() == 1


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((at(), "A", 1)))
    value = F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("broken"))
    failing_df = (
        spark.range(100).select(F.lit(at()), F.lit("B"), value).toDF(*rows().columns)
    )
    for write in (table.append, table.replace):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
    assert collect_sorted_rows(table.read()) == [(at(), "A", 1)]


def test_replace_preserves_snapshot_isolation(table, rows):
    snapshot_df = table.replace(rows((at(), "A", 1)))
    staged = table.stage(rows((at(days=1), "B", 2)))
    assert collect_sorted_rows(table.read()) == [(at(), "A", 1)]
    table.replace(staged)
    assert collect_sorted_rows(table.read()) == [(at(days=1), "B", 2)]
    assert collect_sorted_rows(snapshot_df) == [(at(), "A", 1)]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "utc_day=2024-07-01"
    ]


def test_read_between_prunes_day_partitions(table, rows):
    table.append(rows((None, "A", 9), *((at(days=day), "A", day) for day in range(4))))
    assert table.days(since="2024-07-04") == ["2024-07-04", UNDATED_PARTITION]
    range_df = table.read_between(at(days=1), at(days=2, hours=14))
    assert collect_sorted_rows(range_df, "value") == [(1,), (2,)]
    assert len(range_df.inputFiles()) == 2


def test_files_are_sorted_by_entity_then_descending_timestamp(table, rows):
    table.append(rows((at(1), "B", 3), (at(1), "A", 2), (at(2), "A", 1)))
    (file,) = Path(table.path).rglob("*.parquet")
    assert pq.read_table(file)["value"].to_pylist() == [1, 2, 3]


def test_clustering_colocates_entities_and_splits_hot_keys(spark, table):
    is_hot_key = F.col("id") % 3 == 0
    readings_df = spark.range(0, 24_000, numPartitions=24).select(
        F.timestamp_seconds(F.when(is_hot_key, 0).otherwise(F.col("id"))).alias("ts"),
        F.when(is_hot_key, "flood")
        .otherwise((F.col("id") % 100).cast("string"))
        .alias("city"),
        F.lit(1).cast("long").alias("value"),
    )
    with sql_settings(spark, {"adaptive.coalescePartitions.enabled": "false"}):
        staged_df = table.stage(readings_df, clustered=True).rows.select(
            "city", "_metadata.file_name"
        )
    assert staged_df.groupBy("file_name").count().agg(F.max("count")).first()[0] < 6_000
    assert staged_df.distinct().count() < 110


@pytest.mark.parametrize("probe", [(), ("ts",)])
def test_insert_if_absent_keeps_first_row_across_and_within_batches(
    spark, table, rows, probe
):
    table.append(rows((at(), "A", 30), (at(), None, 1)))
    incoming = [
        (at(), "A", 99, 1),
        (at(60), "A", 32, 2),
        (at(60), "A", 31, 3),
        (at(), None, 2, 4),
    ]
    batch_df = make_df(spark, f"{TABLE_SCHEMA}, arrival int", incoming)
    assert collect_sorted_rows(
        table.insert_if_absent(batch_df, KEY_COLUMNS, ["arrival"], probe)
    ) == [(at(60), "A", 32)]
    version = table.version()
    assert table.insert_if_absent(batch_df, KEY_COLUMNS, ["arrival"], probe).isEmpty()
    assert table.version() == version
    assert collect_sorted_rows(table.read(), "value") == [(1,), (30,), (32,)]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.append(rows((at(), "A", 1), (at(days=1), "A", 2), (at(days=1), "B", 3)))
    unaffected_files = table.read(["2024-07-01"]).inputFiles()
    table.upsert(rows((at(days=1), "A", None), (at(days=2), "A", 4)), KEY_COLUMNS)
    assert collect_sorted_rows(table.read(), "value") == [(None,), (1,), (3,), (4,)]
    assert table.read(["2024-07-01"]).inputFiles() == unaffected_files
    removed_df, added_df = table.changes_since(1)
    assert (removed_df.count(), added_df.count()) == (2, 3)


def test_rewrite_fails_on_concurrent_append(spark, table, rows):
    table.append(rows((at(), "A", 1)))

    def transform_with_concurrent_append(existing_df):
        Table(spark, table.path, table.layout).append(rows((at(), "B", 2)))
        return existing_df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(table.days(), transform_with_concurrent_append)
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,)]


def test_compaction_preserves_concurrently_appended_rows(
    spark, table, rows, monkeypatch
):
    for i in range(3):
        table.append(rows((at(), "A", i)))
    original_stage = table.stage

    def stage_with_concurrent_append(df, **options):
        Table(spark, table.path, table.layout).append(rows((at(), "B", 3)))
        return original_stage(df, **options)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_append)
    assert table.compact() == ["2024-07-01"]
    assert len(table.read().inputFiles()) == 2
    assert collect_sorted_rows(table.read(), "value") == [(0,), (1,), (2,), (3,)]


def test_insert_conflicts_with_concurrent_append_but_not_compaction(
    spark, table, rows, monkeypatch
):
    for i in range(2):
        table.append(rows((at(i), "A", i)))
    other_writer = Table(spark, table.path)
    original_stage = table.stage
    concurrent_writes = iter(
        [other_writer.compact, lambda: other_writer.append(rows((at(3), "A", 99)))]
    )

    def stage_with_concurrent_write(df):
        next(concurrent_writes)()
        return original_stage(df)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_write)
    table.insert_if_absent(rows((at(2), "A", 2)), KEY_COLUMNS)
    with pytest.raises(ConcurrentWriteError):
        table.insert_if_absent(rows((at(3), "A", 3)), KEY_COLUMNS)
    assert collect_sorted_rows(table.read(), "value") == [(0,), (1,), (2,), (99,)]


def test_folder_list_is_bounded_and_old_versions_can_expire(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr("wattfold.sources.table.FOLDERS_PER_TIER", 3)
    for i in range(20):
        table.append(rows((at(), "A", i)))
        assert len(table.version().folders) <= 6
    latest_version = table.version().number
    assert table.read_folders(table.appended_between(1, latest_version)).count() == 19

    for file in table.superseded_versions():
        Path(file).unlink()
    reopened = Table(spark, table.path)
    assert collect_sorted_rows(reopened.read(), "value") == [(i,) for i in range(20)]
    assert reopened.appended_between(1, latest_version) is None


def test_truncate_lineage_writes_to_shared_scratch_dir(spark):
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    assert all(
        str(scratch_dir) in file
        for file in truncate_lineage(spark.range(3)).inputFiles()
    )


def test_short_lived_steps_deletes_only_checkpoints_created_in_scope(spark):
    outer_df = truncate_lineage(spark.range(3))
    with short_lived_steps(spark):
        files = truncate_lineage(outer_df).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_scratch_path(cluster_session, "step").startswith(
        "hdfs:///shared/wattfold/step-"
    )
