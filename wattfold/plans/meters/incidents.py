"""Cluster outages that are close in time and space, such as those from one storm, into incidents.

Pairwise comparison would be quadratic for the large storms that matter most. Instead:

1. Divide space into a grid of areas small enough that all cities in an `area` are within the
   distance threshold. Sessionize each area's outages by time alone; each session is a `burst`.
2. Group each burst's outages by time bucket (`cell`). Each group (`patch`) has a bounded number of
   neighbours. Compare one representative city per group with one from each neighbour, and compute
   connected components from the resulting links.
3. Compare city by city only for neighbouring groups that remain in different components, and only
   for cities within the distance threshold of the other group's bounding box.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.geo import (
    AXES,
    bounding_box,
    box_distance_km,
    great_circle_km,
    position_km,
)
from wattfold.functions.temporal import seconds_between, add_seconds, time_bucket
from wattfold.operators.components import connected_components
from wattfold.operators.frames import lookup_join
from wattfold.operators.series import time_spine
from wattfold.operators.sessions import sessionize
from wattfold.plans.meters.locations import city_observations, with_city_as_of
from wattfold.plans.meters.outages import METER_TS_KEYS, filter_events_by_type
from wattfold.session import truncate_lineage
from wattfold.settings import MINUTE, OFFLINE
from wattfold.sources.inputs import read_inputs

# An area is a cube half the distance threshold wide, so its diagonal is below the threshold.
_AREAS_PER_LINK = 2


@dataclass(frozen=True)
class LinkThresholds:
    """Maximum time gap and distance for linking two outages in the same region."""

    seconds: int = MINUTE
    km: float = 50.0

    def joins(self, earlier: Column, later: Column) -> Column:
        """Check if two locations are linked. `later` must be in the same or next time bucket."""
        is_near = great_circle_km(earlier["position"], later["position"]) <= self.km
        return is_near & (
            seconds_between(earlier["last_ts"], later["first_ts"]) <= self.seconds
        )


def outage_incidents(
    events: DataFrame,
    telemetry: DataFrame,
    cities: DataFrame,
    thresholds: LinkThresholds = LinkThresholds(),
) -> DataFrame:
    """Return each outage with its incident's start time, first meter and size.

    An outage is assigned the city of its meter's last reading as of the outage. An incident is a
    connected component of linked outages; an outage with no city or no links forms its own incident.
    """
    outage_starts = (
        filter_events_by_type(events, OFFLINE).select(METER_TS_KEYS).distinct()
    )
    located_outages = _with_area(
        with_city_as_of(outage_starts, city_observations(telemetry)),
        cities,
        thresholds.km,
    )
    outages = truncate_lineage(
        _with_burst(truncate_lineage(located_outages), thresholds.seconds)
    )

    members = _with_component_root(
        outages, _connected_components(outages, thresholds), "burst", "incident"
    )
    incident_sizes = members.groupBy("incident").agg(
        F.count("*").alias("incident_outages"),
        F.count_distinct("city").alias("incident_cities"),
    )
    return lookup_join(members, incident_sizes, ["incident"]).select(
        "meter_id",
        F.col("ts").alias("offline_ts"),
        "city",
        F.col("incident.ts").alias("incident_start"),
        F.col("incident.meter_id").alias("first_meter_id"),
        "incident_outages",
        "incident_cities",
    )


def _with_area(
    outages: DataFrame, cities: DataFrame, max_distance_km: float
) -> DataFrame:
    """Add `position` and `area`. A city missing from `cities` gets its own area."""
    city_positions = cities.select(
        "city", "region", position_km("lat", "lon").alias("position")
    )
    grid_coords = (
        F.floor(F.col("position")[axis] * _AREAS_PER_LINK / max_distance_km).alias(axis)
        for axis in AXES
    )
    unmatched_city = F.when(F.isnull("region"), F.col("city")).alias("unlisted")
    joined = lookup_join(outages, city_positions, ["city"], "left")
    return joined.withColumn(
        "area", F.struct("region", *grid_coords, unmatched_city)
    ).drop("region")


def _with_burst(outages: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Add the time bucket `cell` and the session `burst`, identified by its earliest outage."""
    outage_key = F.struct("ts", "meter_id")
    located_outages = outages.filter(F.isnotnull("city"))
    bursts = sessionize(
        located_outages, ["area"], max_gap_seconds, {"burst": (F.min, outage_key)}
    )
    # An area's bursts are over `max_gap_seconds` apart, so a bucket that wide overlaps at most one.
    burst_buckets = time_spine(bursts, "first_ts", "last_ts", "cell", max_gap_seconds)
    bucketed_outages = outages.withColumn("cell", time_bucket("ts", max_gap_seconds))
    joined = lookup_join(bucketed_outages, burst_buckets, ["area", "cell"], "left")
    return joined.select(
        *bucketed_outages.columns, F.coalesce("burst", outage_key).alias("burst")
    )


def _connected_components(outages: DataFrame, thresholds: LinkThresholds) -> DataFrame:
    """Find connected components of bursts. A `spot` aggregates a group's outages at one location."""
    time_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    locations = (
        outages.filter(F.isnotnull("position"))
        .groupBy("area", F.struct("burst", "cell").alias("patch"), "position")
        .agg(F.struct(*time_bounds, "position").alias("spot"))
    )
    pairs = truncate_lineage(_candidate_group_pairs(locations, thresholds))
    linked_pairs = pairs.filter(thresholds.joins(F.col("a.spot"), F.col("b.spot")))
    roots = connected_components(linked_pairs.select("a.patch.burst", "b.patch.burst"))
    missed_links = truncate_lineage(
        _find_missed_links(pairs, roots, locations, thresholds)
    )
    return (
        roots
        if missed_links.isEmpty()
        else connected_components(roots.union(missed_links))
    )


def _find_missed_links(
    pairs: DataFrame, roots: DataFrame, locations: DataFrame, thresholds: LinkThresholds
) -> DataFrame:
    """Find cross-component links missed by comparing one representative location per group."""
    unresolved_pairs = pairs.filter(F.greatest("a.spots", "b.spots") > 1)
    unresolved_pairs = _with_component_root(
        unresolved_pairs, roots, "a.patch.burst", "root_a"
    )
    unresolved_pairs = _with_component_root(
        unresolved_pairs, roots, "b.patch.burst", "root_b"
    )
    cross_component_pairs = unresolved_pairs.filter(F.col("root_a") != F.col("root_b"))
    candidates = find_candidate_locations(
        cross_component_pairs, locations, thresholds.km
    )
    linked_pairs = candidates.filter(thresholds.joins(F.col("spot_a"), F.col("spot_b")))
    return linked_pairs.select("root_a", "root_b").distinct()


def find_candidate_locations(
    pairs: DataFrame, locations: DataFrame, max_distance_km: float
) -> DataFrame:
    """Expand group pairs (`a`, `b`) into candidate location pairs (`spot_a`, `spot_b`).

    Each location must be within `max_distance_km` of the other group's bounding box.
    """
    group_keys = {"patch_a": F.col("a.patch"), "patch_b": F.col("b.patch")}

    def get_locations_in_range(side: str, other_side: str) -> DataFrame:
        side_locations = locations.select(
            F.col("patch").alias(f"patch_{side}"), F.col("spot").alias(f"spot_{side}")
        )
        position = F.col(f"spot_{side}.position")
        point_box = F.struct(position.alias("low"), position.alias("high"))
        joined = pairs.withColumns(group_keys).join(side_locations, f"patch_{side}")
        return joined.filter(
            box_distance_km(point_box, F.col(f"{other_side}.box")) <= max_distance_km
        )

    return get_locations_in_range("a", "b").join(
        get_locations_in_range("b", "a").select(*group_keys, "spot_b"), list(group_keys)
    )


def _candidate_group_pairs(
    locations: DataFrame, thresholds: LinkThresholds
) -> DataFrame:
    """Return candidate pairs of groups from different bursts, with `b` no earlier than `a`."""

    # Join on blocks twice the distance threshold wide, so each group probes at most two per axis.
    def block_index(axis: str, offset: int = 0) -> Column:
        return F.floor((F.col("area")[axis] + offset) / (2 * _AREAS_PER_LINK))

    groups = locations.groupBy("area", "patch").agg(
        F.min("spot").alias("spot"),
        F.count("*").alias("spots"),
        bounding_box(F.col("position")).alias("box"),
    )
    summary = F.struct("patch", "spot", "spots", "box")
    bucket = F.col("patch.cell")
    indexed_groups = groups.select(
        summary.alias("b"),
        "area.region",
        bucket,
        *(block_index(axis).alias(axis) for axis in AXES),
    )
    probe_groups = groups.select(
        summary.alias("a"), "area", "area.region", "patch"
    ).withColumn(
        "cell", F.explode(F.array(bucket, add_seconds(bucket, thresholds.seconds)))
    )
    for axis in AXES:
        blocks = F.sequence(
            block_index(axis, -_AREAS_PER_LINK), block_index(axis, _AREAS_PER_LINK)
        )
        probe_groups = probe_groups.withColumn(axis, F.explode(blocks))
    return (
        probe_groups.join(indexed_groups, ["region", "cell", *AXES])
        .filter(F.col("a.patch.burst") != F.col("b.patch.burst"))
        .filter(box_distance_km(F.col("a.box"), F.col("b.box")) <= thresholds.km)
        .select("a", "b")
    )


def _with_component_root(
    df: DataFrame, roots: DataFrame, burst_col: str, output_col: str
) -> DataFrame:
    joined = lookup_join(
        df.withColumn("node", F.col(burst_col)), roots, ["node"], "left"
    )
    return joined.select(*df.columns, F.coalesce("root", "node").alias(output_col))


def run_outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each outage to an incident."""
    return outage_incidents(
        *read_inputs(spark, data_dir, "meter_events", "meter_telemetry", "cities")
    )
