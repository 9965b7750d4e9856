"""Readers that map raw landing zone files to the input table schemas.

A landed file's metadata comes only from its path:

    load/17_20251102T060457Z_MAIN.csv                     pull ID, fetch time, region
    fuel/17_20251102T060457Z_MAIN.csv
    weather/90_20251102T060500Z_200_San+Antonio.json      payload ID, fetch time, HTTP status, city

Timestamps may have fractional seconds, the status may be empty, and region and city names are
URL-encoded. Fetchers should write to a temporary name starting with `_` or `.`, which Spark
ignores, and rename the file once it is complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.session import truncate_lineage, create_summary_df
from wattfold.settings import DEFAULT_REGION
from wattfold.sources.fuel_feed import (
    split_fuel_files,
    fuel_lines,
    parse_megawatts,
    unreadable_fuel_lines,
)
from wattfold.sources.inputs import literal_path
from wattfold.sources.schemas import INPUT_COLUMNS

LOAD_COLUMN = "Load"
_ID_AND_TIME_PATTERN = r"(-?\d+)_(\d{8}T\d{6}(?:\.\d{1,6})?Z)"
_GRID_FILE_PATTERN = rf"/(load|fuel)/{_ID_AND_TIME_PATTERN}_()([^/]*)\.csv\z"
_WEATHER_FILE_PATTERN = rf"/(weather)/{_ID_AND_TIME_PATTERN}_(-?\d*)_([^/]*)\.json\z"

# Latitude and longitude of the cities used when no `cities` table is provided.
DEFAULT_CITIES = {
    "Austin": (30.27, -97.74),
    "Houston": (29.76, -95.37),
    "Dallas": (32.78, -96.80),
    "San Antonio": (29.42, -98.49),
    "Midland": (31.997, -102.078),
}


def city_dimension(spark: SparkSession, region: str = DEFAULT_REGION) -> DataFrame:
    """Build the `cities` dimension table from `DEFAULT_CITIES`."""
    rows = (
        (city, region, *coordinates) for city, coordinates in DEFAULT_CITIES.items()
    )
    return create_summary_df(spark, rows, INPUT_COLUMNS["cities"])


class LandingZone:
    """A snapshot of a landing directory, materialized so its many small files are read only once."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        def extract_path_group(group: int) -> Column:
            matches = (
                F.regexp_extract("path", pattern, group)
                for pattern in (_GRID_FILE_PATTERN, _WEATHER_FILE_PATTERN)
            )
            return F.concat(*matches)

        iso_timestamp = F.regexp_replace(
            extract_path_group(3), r"(....)(..)(..T..)(..)", "$1-$2-$3:$4:"
        )
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = reader.load(literal_path(landing_dir)).select(
            "path",
            extract_path_group(2).try_cast("long").alias("id"),
            iso_timestamp.try_cast("timestamp").alias("fetched_at"),
            extract_path_group(4).try_cast("int").alias("http_status"),
            F.try_url_decode(extract_path_group(5)).alias("place"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        )
        has_valid_name = (
            F.isnotnull("id") & F.isnotnull("fetched_at") & F.isnotnull("place")
        )
        self._files = truncate_lineage(
            files.withColumn("feed", F.when(has_valid_name, extract_path_group(1)))
        )

    def pulls(self) -> DataFrame:
        """Build `grid_pulls`, using the earliest file's metadata if a pull's files conflict."""
        earliest = F.min(F.struct("fetched_at", F.col("place").alias("region"))).alias(
            "first"
        )
        pulls = (
            self._of("load", "fuel").groupBy(F.col("id").alias("pull_id")).agg(earliest)
        )
        return pulls.select("pull_id", "first.region", "first.fetched_at")

    def load_feed(self) -> DataFrame:
        """Build `load_feed` from the `Time` and `Load` columns, located by each file's header."""
        raw_load = F.get(
            "cells", F.array_position("header", LOAD_COLUMN).cast("int") - 1
        )
        lines = fuel_lines(split_fuel_files(self._texts("load"))).filter(
            F.isnotnull("ts")
        )
        return lines.select("pull_id", "ts", parse_megawatts(raw_load).alias("load_mw"))

    def unreadable_load_lines(self) -> DataFrame:
        """Return the raw lines rejected by `load_feed`, each with a `reason`."""
        return unreadable_fuel_lines(self._texts("load"))

    def fuel_feed(self) -> DataFrame:
        """Build `fuel_feed` from the raw fuel-mix files."""
        return self._texts("fuel")

    def weather_payloads(self) -> DataFrame:
        """Build `weather_payloads` for all cities."""
        renamed_cols = F.col("id").alias("payload_id"), F.col("place").alias("city")
        return self._of("weather").select(
            *renamed_cols, "fetched_at", "http_status", "body"
        )

    def misnamed_files(self) -> DataFrame:
        """Return the files whose paths match no feed, with their full content and a `reason`."""
        unmatched_files = self._files.filter(F.isnull("feed"))
        return unmatched_files.select(
            "path", "body", F.lit("unreadable_name").alias("reason")
        )

    def _of(self, *feeds: str) -> DataFrame:
        return self._files.filter(F.col("feed").isin(*feeds))

    def _texts(self, feed: str) -> DataFrame:
        return self._of(feed).select(F.col("id").alias("pull_id"), "body")
