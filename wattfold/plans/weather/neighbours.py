"""Nearest-neighbour imputation of missing city temperatures within a region.

The set of cities with a temperature changes hourly, and an all-pairs comparison for each hour is
quadratic in the region size. Instead, each region's cities are sorted by Z-order and packed into a
spatial tree with `FAN_OUT` children per node. Each city with a missing temperature runs a
branch-and-bound search of that hour's tree, one join per level, pruning nodes whose bounding box is
farther away than the nearest source found so far. The search is exact, and a region of up to
`FAN_OUT` cities needs only one join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattfold.functions.geo import (
    bounding_box,
    box_distance_km,
    chord_km,
    great_circle_km,
    position_km,
    z_order,
)
from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.ordered import running
from wattfold.plans.weather.hourly import (
    CITY_HOUR_KEYS,
    REGION_HOUR_KEYS,
    hourly_city_temps,
)
from wattfold.session import truncate_lineage
from wattfold.sources.inputs import read_inputs

FAN_OUT = 32

_NODE_KEYS = [*REGION_HOUR_KEYS, "node"]
# Distances in kilometres are rounded to this many decimal places to detect ties.
_TIE_DECIMALS = 9
_TOLERANCE_KM = 1e-6


def fill_weather_from_neighbours(
    weather: DataFrame, cities: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return a temperature for every city and hour in which any city in its region has one.

    `source_city` is the city itself or, for imputed values, its nearest neighbour with a
    temperature. Ties are broken by ascending city name.
    """
    city_nodes = truncate_lineage(_assign_leaf_nodes(cities, fan_out))
    last_leaf_by_region = city_nodes.groupBy("region").agg(
        F.max("node").alias("last_leaf")
    )
    known_temps = truncate_lineage(
        lookup_join(hourly_city_temps(weather), city_nodes, ["city"])
    )

    # Include the leaf node in the join key to spread a large region across many tasks.
    missing_df = (
        lookup_join(
            known_temps.select(REGION_HOUR_KEYS).distinct(),
            last_leaf_by_region,
            ["region"],
        )
        .select(
            *REGION_HOUR_KEYS,
            F.explode(F.sequence(F.lit(0), "last_leaf")).alias("node")
        )
        .join(city_nodes, ["region", "node"])
        .repartition(*CITY_HOUR_KEYS)
        .join(known_temps, CITY_HOUR_KEYS, "anti")
        .withColumns({"node": F.lit(0).cast("long"), "bound_km": F.lit(float("inf"))})
    )
    last_leaf = last_leaf_by_region.agg(F.max("last_leaf")).first()[0] or 0
    for level in reversed(_build_inner_levels(known_temps, last_leaf, fan_out)):
        missing_df = _descend(missing_df, level)

    measured_df = known_temps.select(
        *CITY_HOUR_KEYS,
        "temp_c",
        F.col("city").alias("source_city"),
        F.lit(0.0).alias("distance_km")
    )
    return union_by_name(measured_df, _nearest_in_leaves(missing_df, known_temps))


def _assign_leaf_nodes(cities: DataFrame, fan_out: int) -> DataFrame:
    """Compute each city's `position` and leaf `node`, with `fan_out` cities per leaf in Z-order."""
    ranked_cities = running(
        cities.withColumn("curve", z_order("lat", "lon")),
        ["region"],
        {"place": (F.sum, F.lit(1))},
        order=["curve", "city"],
        piece=F.shiftright("curve", 16),
    )
    return ranked_cities.select(
        "city",
        "region",
        position_km("lat", "lon").alias("position"),
        F.floor((F.col("place") - 1) / fan_out).alias("node"),
    )


def _build_inner_levels(
    known_temps: DataFrame, last_leaf: int, fan_out: int
) -> list[DataFrame]:
    """Build the inner tree levels bottom-up. Each node lists its `children` that have a source."""
    position = F.col("position")
    children = F.collect_list(F.struct("number", "box", "source")).alias("children")
    levels, leaves_per_child = [], 1
    while leaves_per_child <= last_leaf:
        child_id = F.floor(F.col("node") / leaves_per_child).alias("number")
        bounding_boxes = known_temps.groupBy(*REGION_HOUR_KEYS, child_id).agg(
            bounding_box(position).alias("box"), F.min(position).alias("source")
        )
        parent_id = F.floor(F.col("number") / fan_out).alias("node")
        levels.append(
            bounding_boxes.groupBy(*REGION_HOUR_KEYS, parent_id).agg(children)
        )
        leaves_per_child *= fan_out
    return levels


def _expand_children(missing_df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each row to its node, tighten `bound_km` and explode to one row per `child`."""
    distances = F.transform(
        "children", lambda child: chord_km(F.col("position"), child["source"])
    )
    return (
        lookup_join(missing_df, nodes, _NODE_KEYS)
        .withColumn(
            "bound_km", F.least("bound_km", F.array_min(distances) + _TOLERANCE_KM)
        )
        .withColumn("child", F.explode("children"))
        .drop("children")
    )


def _descend(missing_df: DataFrame, level: DataFrame) -> DataFrame:
    """Descend one tree level, pruning children that cannot contain the nearest source."""
    point_box = F.struct(
        F.col("position").alias("low"), F.col("position").alias("high")
    )
    is_within_bound = F.col("gap_km") <= F.col("bound_km")
    return (
        _expand_children(missing_df, level)
        .withColumn("node", F.col("child.number"))
        .withColumn("gap_km", box_distance_km(point_box, F.col("child.box")))
        .filter(is_within_bound)
        # Apply the tightest bound across the few remaining branches of each city and hour.
        .withColumn(
            "bound_km", F.min("bound_km").over(Window.partitionBy(CITY_HOUR_KEYS))
        )
        .filter(is_within_bound)
        .drop("child", "gap_km")
    )


def _nearest_in_leaves(missing_df: DataFrame, known_temps: DataFrame) -> DataFrame:
    sources = F.collect_list(
        F.struct("city", "temp_c", F.col("position").alias("source"))
    )
    distance = great_circle_km(F.col("position"), F.col("child.source"))
    candidate = F.struct(
        F.round(distance, _TIE_DECIMALS).alias("rank"),
        F.col("child.city").alias("source_city"),
        "child.temp_c",
        distance.alias("distance_km"),
    )
    return (
        _expand_children(
            missing_df, known_temps.groupBy(_NODE_KEYS).agg(sources.alias("children"))
        )
        .filter(chord_km(F.col("position"), F.col("child.source")) <= F.col("bound_km"))
        .groupBy(CITY_HOUR_KEYS)
        .agg(F.min(candidate).alias("nearest"))
        .select(*CITY_HOUR_KEYS, "nearest.*")
        .drop("rank")
    )


def run_fill_weather_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly city temperatures, imputing missing values from the nearest neighbour."""
    return fill_weather_from_neighbours(
        *read_inputs(spark, data_dir, "weather", "cities")
    )
