"""Clustering of regional daily load shapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import utc_day
from wattfold.operators.kmeans import kmeans
from wattfold.operators.series import bucket_means
from wattfold.session import truncate_lineage
from wattfold.settings import DAY, HOUR
from wattfold.sources.inputs import read_input
from wattfold.sources.store import Store

HOURS_PER_DAY = DAY // HOUR
TYPICAL_SHAPES = 4


def load_shapes(grid: DataFrame) -> DataFrame:
    """Compute `shape`, the 24 hourly loads divided by their mean, per region and complete UTC day."""
    return (
        bucket_means(
            grid.filter(~F.isnan("load_mw")), ["region"], ["load_mw"], seconds=HOUR
        )
        .groupBy("region", utc_day("ts").alias("day"))
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "load_mw"))).alias("hours"),
            F.avg("load_mw").alias("mean_mw"),
        )
        .filter((F.size("hours") == HOURS_PER_DAY) & (F.col("mean_mw") > 0))
        .withColumn(
            "shape", F.transform("hours.load_mw", lambda load: load / F.col("mean_mw"))
        )
        .select("region", "day", "shape")
    )


def cluster_load_shapes(
    grid: DataFrame, num_clusters: int = TYPICAL_SHAPES
) -> DataFrame:
    """Run k-means on `load_shapes`, adding each shape's `cluster` and `distance` to its centroid."""
    shapes = truncate_lineage(load_shapes(grid))
    return kmeans(shapes, ["region", "day"], "shape", HOURS_PER_DAY, num_clusters)


def typical_shapes(clustered: DataFrame) -> DataFrame:
    """Return the day count and centroid shape of each cluster."""
    centroid = F.array(*(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("days"), centroid.alias("shape")
    )


def run_cluster_load_shapes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign daily load shapes to four clusters and write the centroids to `typical_load_shapes`."""
    clustered = cluster_load_shapes(read_input(spark, data_dir, "grid_conditions"))
    Store.open(spark, store_dir).materialize(
        "typical_load_shapes", typical_shapes(clustered)
    )
    return clustered
