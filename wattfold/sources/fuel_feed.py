"""Parsing of fuel-mix CSV files, whose headers vary from file to file.

Spark's CSV reader applies one schema to all files, so each file is held in a single row and its
columns are resolved with array functions before it is exploded into lines. This avoids a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numeric import finite
from wattfold.functions.temporal import parse_instant
from wattfold.operators.frames import with_computed_once
from wattfold.sources.inputs import read_input

FUEL_LINE_KEYS = ["pull_id", "line_no"]
TIME_COLUMN = "Time"
RENEWABLES = ("wind", "solar")


def is_numeric(cell: Column) -> Column:
    """Check whether a cell is a number, NaN or empty."""
    return cell.rlike(r"\A([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)?\z")


def parse_megawatts(cell: Column) -> Column:
    """Parse a numeric cell as a double, returning null if it is NaN or empty."""
    return finite(cell.try_cast("double"))


def split_fuel_files(fuel_feed: DataFrame) -> DataFrame:
    """Split each file into its `header` cells and raw data `lines`."""
    raw_lines = F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n")
    data_line_count = F.size("texts") - F.when(
        F.col("body").endswith("\n"), 2
    ).otherwise(1)
    return with_computed_once(
        fuel_feed.withColumn("texts", raw_lines),
        header=F.split(F.col("texts")[0], ","),
        lines=F.slice("texts", 2, data_line_count),
    ).select("pull_id", "header", "lines")


def fuel_lines(files: DataFrame) -> DataFrame:
    """Explode `split_fuel_files` output into lines, with `line_no`, `line`, `cells` and `ts`.

    `ts` is null for invalid lines: those with an unparseable timestamp or the wrong cell count.
    """
    lines = files.select("*", F.posexplode("lines").alias("index", "line")).withColumns(
        {"line_no": F.col("index") + 2, "cells": F.split("line", ",")}
    )
    return with_computed_once(
        lines.drop("lines", "index"), ts=_parse_line_timestamp(F.col("cells"))
    )


def _parse_line_timestamp(cells: Column) -> Column:
    raw_ts = F.get(cells, F.array_position("header", TIME_COLUMN).cast("int") - 1)
    return F.when(F.size(cells) == F.size("header"), parse_instant(raw_ts))


def resolve_fuel_columns(files: DataFrame) -> DataFrame:
    """Add `wind_index` and `solar_index`: the first numeric column whose name contains the fuel.

    A column is numeric if its cells are numeric on all valid lines. The index is null if no column
    matches.
    """

    def is_numeric_column(index: Column) -> Column:
        def is_numeric_or_rejected(line: Column) -> Column:
            cells = F.split(line, ",")
            return (
                is_numeric(F.get(cells, index)) | _parse_line_timestamp(cells).isNull()
            )

        return F.forall("lines", is_numeric_or_rejected)

    def find_column_index(fuel: str) -> Column:
        matches = F.transform(
            "header",
            lambda name, index: F.lower(name).contains(fuel) & is_numeric_column(index),
        )
        return F.nullifzero(F.array_position(matches, True)).cast("int") - 1

    return with_computed_once(
        files, **{f"{fuel}_index": find_column_index(fuel) for fuel in RENEWABLES}
    )


def _column_name(fuel: str) -> Column:
    return F.get("header", f"{fuel}_index").alias(f"{fuel}_column")


def parse_fuel_feed(fuel_feed: DataFrame) -> DataFrame:
    """Parse each line into the columns of both `read_fuel_feed` and `unreadable_fuel_lines`."""
    measure_cols = []
    for fuel in RENEWABLES:
        output_mw = parse_megawatts(F.get("cells", f"{fuel}_index"))
        measure_cols += [_column_name(fuel), output_mw.alias(f"{fuel}_mw")]
    lines = fuel_lines(resolve_fuel_columns(split_fuel_files(fuel_feed)))
    return lines.select(*FUEL_LINE_KEYS, "ts", *measure_cols, *_rejection_columns())


def read_fuel_feed(fuel_feed: DataFrame) -> DataFrame:
    """Return the wind and solar output of each valid line, with the source column names."""
    return parse_fuel_feed(fuel_feed).filter(F.isnotnull("ts")).drop("line", "reason")


def unreadable_fuel_lines(fuel_feed: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `read_fuel_feed`, each with a `reason`."""
    return (
        fuel_lines(split_fuel_files(fuel_feed))
        .filter(F.isnull("ts"))
        .select(*FUEL_LINE_KEYS, *_rejection_columns())
    )


def _rejection_columns() -> tuple[Column, Column]:
    """Build the `line` and `reason` columns for rejected lines. Both are null for valid lines."""
    cell_count_matches = F.size("cells") == F.size("header")
    is_rejected = F.isnull("ts")
    reason = F.when(cell_count_matches, "unreadable_time").otherwise("wrong_cell_count")
    line = F.when(is_rejected, F.col("line"))
    return line.alias("line"), F.when(is_rejected, reason).alias("reason")


def check_fuel_files(fuel_feed: DataFrame) -> DataFrame:
    """Report each file's valid and dropped line counts and its resolved wind and solar columns."""
    timestamps = F.transform(
        F.transform("lines", lambda line: F.split(line, ",")), _parse_line_timestamp
    )
    valid_count = F.size(F.filter(timestamps, F.isnotnull)).cast("long")
    files = with_computed_once(
        resolve_fuel_columns(split_fuel_files(fuel_feed)), usable_lines=valid_count
    )
    dropped_count = (F.size("lines") - F.col("usable_lines")).alias("dropped_lines")
    return files.select(
        "pull_id", "usable_lines", dropped_count, *map(_column_name, RENEWABLES)
    )


def run_read_fuel_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read wind and solar output from the valid lines of the landed fuel-mix files."""
    return read_fuel_feed(read_input(spark, data_dir, "fuel_feed"))


def run_check_fuel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each landed fuel-mix file was parsed, to detect upstream column renames."""
    return check_fuel_files(read_input(spark, data_dir, "fuel_feed"))
