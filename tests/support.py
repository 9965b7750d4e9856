"""Test helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattfold.sources.schemas import INPUT_COLUMNS
from wattfold.sources.table import Table
from wattfold.sql_twins import build_equivalent_sql

T0 = datetime(2024, 7, 1, 10, tzinfo=UTC)


def at(
    seconds: float = 0, minutes: float = 0, hours: float = 0, days: float = 0
) -> datetime:
    """Return the timestamp at the given offset from 2024-07-01 10:00 UTC."""
    return T0 + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def arrow_table(name_or_ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table for an input table name or DDL schema, padding short rows with nulls."""
    ddl = INPUT_COLUMNS.get(name_or_ddl, name_or_ddl).replace(" not null", "")
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, name_or_ddl: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name_or_ddl, rows))


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence] = ()
) -> None:
    """Append one Parquet file to an input table in `data_dir`."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(arrow_table(table_name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_files(base_dir: Path, contents_by_path: dict[str, str]) -> None:
    for path, text in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_text(text)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.{name}")


@contextmanager
def stopping_at_commit(number: int) -> Iterator[list[str]]:
    """Simulate a job crash by failing the `number`th table commit and all later ones.

    Yields the table paths of the attempted commits and suppresses the injected failure.
    """
    attempted_paths = []
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args, **kwargs) -> None:
        attempted_paths.append(table.path)
        if len(attempted_paths) >= number:
            raise InterruptedError("stopped by the test")
        original_commit(table, *args, **kwargs)

    with mock.patch.object(Table, "_commit", commit_or_fail):
        try:
            yield attempted_paths
        except (InterruptedError, StreamingQueryException) as error:
            if "stopped by the test" not in str(error):
                raise


def query_duckdb(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in (data_dir / f"{name}.parquet" for name in INPUT_COLUMNS):
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return conn.sql(sql).to_arrow_table()


def assert_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(rows, key=_sort_key)
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"


def assert_matches_duckdb(
    result_df: DataFrame, data_dir: Path, query_name: str
) -> None:
    """Assert that the column names, types and rows match the DuckDB query `query_name`."""
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, build_equivalent_sql(query_name))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _values_equal(a, b) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return a == b or (len(a) == len(b) and all(map(_values_equal, a, b)))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list[tuple]:
    def value_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, value)

    return [value_key(value) for value in row]
