"""Readers for the corpus tables in a data directory, each stored as `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join
from wattfold.operators.membership import bloom_prefilter


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning a single small file because rows are costly to process."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism and len(df.inputFiles()) == 1:
        return df.repartition(parallelism)
    return df


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one (doc_id, quality, toxic) row per labelled document, keeping its worst labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        F.col("doc_id").isNotNull()
    )
    return labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join document text and language to `labels` on `doc_id`, dropping unlabelled documents."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", "lang")
    return lookup_join(bloom_prefilter(texts, labels, ["doc_id"]), labels, ["doc_id"])
