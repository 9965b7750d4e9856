"""Compare each job that can be expressed in SQL with its DuckDB reference query."""

import pytest

from tests.support import assert_matches_duckdb
from wattfold.jobs import all_jobs
from wattfold.sql_twins import twin_files

JOBS = all_jobs()
# These streaming jobs produce the same final rows as a batch job, so they share its query.
SHARED_REFERENCE_QUERIES = {
    "stream_grid_strain": "fct_grid_strain",
    "stream_demand_weather": "fct_demand_weather",
    "stream_meter_health": "fct_meter_health",
    "stream_outages": "pair_outages",
}
REFERENCE_QUERIES = {
    name: name for name in JOBS if name in twin_files()
} | SHARED_REFERENCE_QUERIES


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query_on_sample_data(spark, data_root, job):
    data_dir = data_root / "sf0.01"
    assert_matches_duckdb(
        JOBS[job](spark, str(data_dir)), data_dir, REFERENCE_QUERIES[job]
    )


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query_on_edge_cases(spark, odd_dir, job):
    assert_matches_duckdb(
        JOBS[job](spark, str(odd_dir)), odd_dir, REFERENCE_QUERIES[job]
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, job):
    result_df = JOBS[job](spark, str(empty_dir))
    if job in REFERENCE_QUERIES:
        assert_matches_duckdb(result_df, empty_dir, REFERENCE_QUERIES[job])
    elif job == "user_models":
        assert {(row.status, row.row_count) for row in result_df.collect()} == {
            ("published", 0)
        }
    else:
        assert result_df.collect() == []
