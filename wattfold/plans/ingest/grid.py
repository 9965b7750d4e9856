"""Resample landed pulls of load samples and fuel-mix files into 5-minute grid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import local_day, add_seconds
from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.series import (
    bucket_means,
    last_bucket_before_next,
    time_spine,
    series_window,
)
from wattfold.plans.ingest.history import open_store_with_history
from wattfold.plans.ingest.load import Load, offer_rows
from wattfold.session import execute_concurrently, truncate_lineage
from wattfold.settings import CAPACITY_HEADROOM, HOUR, LOOKBACK_HOURS, LOCAL_ZONE
from wattfold.sources.fuel_feed import FUEL_LINE_KEYS, parse_fuel_feed, read_fuel_feed
from wattfold.sources.inputs import read_inputs
from wattfold.sources.schemas import GRID
from wattfold.sources.store import Store

GRID_INPUTS = ("grid_pulls", "load_feed", "fuel_feed")
MEASURES = ("load_mw", "wind_mw", "solar_mw")
GRID_COLUMNS = ("ts", "region", "load_mw", "capacity_mw", "wind_mw", "solar_mw")
# Orders a region's pulls from the earliest to the latest.
PULL_ORDER = ("fetched_at", "pull_id")


def join_load_fuel(load_feed: DataFrame, fuel_mix: DataFrame) -> DataFrame:
    """Average load, wind and solar per pull and bin; `in_load` and `in_fuel` flag the source feeds.

    `fuel_mix` must already be parsed. Unioning the feeds before aggregating aligns them in the
    aggregation's own shuffle, avoiding a separate join.
    """
    samples = union_by_name(
        load_feed.withColumn("is_load", F.lit(True)),
        fuel_mix.withColumn("is_load", F.lit(False)),
    )
    feed_flags = F.bool_or("is_load").alias("in_load"), F.bool_or(
        ~F.col("is_load")
    ).alias("in_fuel")
    return bucket_means(samples, ["pull_id"], MEASURES, *feed_flags)


def estimate_capacity(
    bins: DataFrame, *partition_by: Column | str, headroom: float = CAPACITY_HEADROOM
) -> DataFrame:
    """Estimate `capacity_mw`, absent from the feeds, as `headroom` times peak load per partition."""
    return bins.withColumn(
        "capacity_mw", F.max("load_mw").over(series_window(*partition_by)) * headroom
    )


def recent_bins(
    pulls: DataFrame,
    load_feed: DataFrame,
    fuel_mix: DataFrame,
    hours: float | None = LOOKBACK_HOURS,
) -> DataFrame:
    """Return each pull's bins for the last `hours` covered by both feeds, including null-load bins.

    Capacity is estimated from the pull's full load series, before the lookback filter is applied.
    `hours=None` keeps the entire overlap.
    """

    def feed_bound(agg_func, feed_flag: str) -> Column:
        return agg_func(F.when(F.col(feed_flag), F.col("ts"))).over(
            series_window("pull_id")
        )

    start_ts = F.greatest(feed_bound(F.min, "in_load"), feed_bound(F.min, "in_fuel"))
    end_ts = F.least(feed_bound(F.max, "in_load"), feed_bound(F.max, "in_fuel"))
    if hours is not None:
        start_ts = F.greatest(start_ts, add_seconds(end_ts, -hours * HOUR))
    has_both_feeds = (
        feed_bound(F.min, "in_load").isNotNull()
        & feed_bound(F.min, "in_fuel").isNotNull()
    )

    bins = time_spine(
        estimate_capacity(join_load_fuel(load_feed, fuel_mix), "pull_id"),
        first=F.when(has_both_feeds, F.greatest("ts", start_ts)),
        last=F.least(last_bucket_before_next(["pull_id"], "ts"), end_ts),
        name="bin",
    ).select(
        "pull_id",
        F.col("bin").alias("ts"),
        "capacity_mw",
        *(
            F.when(F.col("bin") == F.col("ts"), F.col(name)).alias(name)
            for name in MEASURES
        ),
    )
    return bins.join(pulls, "pull_id").select(*GRID_COLUMNS, *PULL_ORDER)


def ingest_grid(
    store: Store,
    pulls: DataFrame,
    load_feed: DataFrame,
    fuel_feed: DataFrame,
    hours: float | None = LOOKBACK_HOURS,
) -> Load:
    """Insert the pulls' recent bins into the grid table, skipping existing keys.

    Bins with a null load are quarantined instead of inserted, so a later pull can still fill them.
    """
    parsed_lines = truncate_lineage(parse_fuel_feed(fuel_feed))
    fuel_mix = parsed_lines.filter(F.isnotnull("ts"))
    malformed = parsed_lines.filter(F.isnull("ts"))
    bins, _ = execute_concurrently(
        store.spark,
        lambda: truncate_lineage(recent_bins(pulls, load_feed, fuel_mix, hours)),
        lambda: store.set_aside(
            "fuel_lines",
            malformed.select(*FUEL_LINE_KEYS, "line", "reason"),
            FUEL_LINE_KEYS,
        ),
    )
    has_load = F.isnotnull("load_mw")
    reason = F.lit("no_load").alias("reason")
    null_load_bins = bins.filter(~has_load).select("pull_id", "ts", "region", reason)
    load_result, _ = execute_concurrently(
        store.spark,
        lambda: offer_rows(store, GRID, bins.filter(has_load), PULL_ORDER),
        lambda: store.set_aside("grid_bins", null_load_bins, ["pull_id", "ts"]),
    )
    return load_result


def backfill_grid(
    pulls: DataFrame,
    load_feed: DataFrame,
    fuel_feed: DataFrame,
    zone: str = LOCAL_ZONE,
    headroom: float = CAPACITY_HEADROOM,
) -> DataFrame:
    """Build grid history from all pulls, estimating capacity per region and calendar day in `zone`.

    Unlike `ingest_grid`, this applies corrections: each measure comes from the latest pull in which
    it is not null.
    """

    def latest_non_null(measure: str) -> Column:
        version = F.when(F.isnotnull(measure), F.struct(*PULL_ORDER))
        return F.max_by(measure, version).alias(measure)

    history = (
        lookup_join(
            join_load_fuel(load_feed, read_fuel_feed(fuel_feed)), pulls, ["pull_id"]
        )
        .groupBy("region", "ts")
        .agg(*map(latest_non_null, MEASURES))
        .filter(F.isnotnull("load_mw"))
    )
    with_capacity = estimate_capacity(
        history, "region", local_day("ts", zone), headroom=headroom
    )
    return with_capacity.select(*GRID_COLUMNS)


def run_ingest_grid(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    hours: float | None = LOOKBACK_HOURS,
) -> DataFrame:
    """Ingest landed pulls and return the full grid table, with inserted rows flagged `is_new`."""
    store = open_store_with_history(spark, data_dir, store_dir, GRID)
    load_result = ingest_grid(store, *read_inputs(spark, data_dir, *GRID_INPUTS), hours)
    return load_result.resulting_table()


def run_backfill_grid(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    zone: str = LOCAL_ZONE,
    headroom: float = CAPACITY_HEADROOM,
) -> DataFrame:
    """Rebuild the `grid_history` table from all landed pulls and return it."""
    history = backfill_grid(*read_inputs(spark, data_dir, *GRID_INPUTS), zone, headroom)
    return Store.open(spark, store_dir).materialize(
        "grid_history", history, GRID.layout
    )
