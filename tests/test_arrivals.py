"""Tests for distinguishing new files in a data directory from those already ingested."""

from unittest import mock

import pyarrow.parquet as pq

from tests.support import arrow_table, at, append_input_file, collect_sorted_rows
from wattfold.sources.arrivals import ArrivalTracker


def test_collects_only_new_file_paths(spark, store, tmp_path):
    for hour in range(12):
        append_input_file(tmp_path, "weather", [(at(hours=hour), "Austin")])
    tracker = ArrivalTracker(store, "job", str(tmp_path), ["weather"])
    (first_batch,) = tracker.after(None)
    append_input_file(tmp_path, "weather", [(at(), "Dallas")])
    df_class = type(spark.range(0))
    original_collect = df_class.collect
    collected_rows = []

    def collect_spy(df):
        rows = original_collect(df)
        collected_rows.extend(rows)
        return rows

    with mock.patch.object(df_class, "collect", collect_spy):
        (second_batch,) = tracker.after(first_batch.number)
        assert list(tracker.after(second_batch.number)) == []
    assert not second_batch.starts_over and collect_sorted_rows(
        second_batch.frames[0], "city"
    ) == [("Dallas",)]
    assert len(collected_rows) == 1


def test_modified_or_deleted_file_triggers_full_refresh(store, tmp_path):
    for hour in range(2):
        append_input_file(tmp_path, "weather", [(at(hours=hour), "Austin")])
    tracker = ArrivalTracker(store, "job", str(tmp_path), ["weather"])
    (first_batch,) = tracker.after(None)
    file_path = min(tmp_path.glob("weather.parquet/*"))
    pq.write_table(arrow_table("weather", [(at(), "San Antonio")]), file_path)
    (batch_after_update,) = tracker.after(first_batch.number)
    assert batch_after_update.starts_over
    assert collect_sorted_rows(batch_after_update.frames[0], "city") == [
        ("Austin",),
        ("San Antonio",),
    ]
    file_path.unlink()
    (batch_after_delete,) = tracker.after(batch_after_update.number)
    assert batch_after_delete.starts_over and collect_sorted_rows(
        batch_after_delete.frames[0], "city"
    ) == [("Austin",)]
