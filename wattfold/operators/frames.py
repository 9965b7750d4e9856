"""Helpers for reshaping and combining DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_per_frame(*group_cols: str, **dfs: DataFrame) -> DataFrame:
    """Return one row count column per named DataFrame, optionally grouped by `group_cols`."""
    tagged = (
        df.select(*group_cols, F.lit(True).alias(name)) for name, df in dfs.items()
    )
    return (
        union_by_name(*tagged)
        .groupBy(*group_cols)
        .agg(*(F.count(name).alias(name) for name in dfs))
    )


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    The optimizer inlines a projected expression into every filter and lambda that uses it, which
    would parse a document once per field. A generator acts as an optimization barrier.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_row", row).select("*", F.inline(F.array("_row"))).drop("_row")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int")))
    return df.withColumn(count_col, copies).drop(count_col)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `facts` to a lookup table with one row per key.

    Spark broadcasts the lookup if its measured size is small. Otherwise AQE splits skewed
    partitions, but only when both sides read directly from a shuffle, which a lookup just
    aggregated by `keys` does not. Adding a hash of the keys to the join key forces that shuffle.
    """
    key_hash = F.hash(*keys)
    return (
        facts.withColumn("_route", key_hash)
        .join(lookup.withColumn("_route", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def time_range(df: DataFrame, ts_col: str = "ts") -> tuple[Column, Column]:
    """Return the minimum and maximum timestamps in `df`, or nulls if it is empty.

    Both are literals, so a filter using them is pushed down to another table's scan to skip files.
    """
    bounds = df.agg(F.unix_micros(F.min(ts_col)), F.unix_micros(F.max(ts_col))).first()
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds
    )
    return min_ts, max_ts
