"""Training data sampling and model size limits for classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattfold.llm.tasks import materialize
from wattfold.operators.frames import lookup_join

NUM_STRATA = 32
MAX_MODEL_ROWS = 8_000_000


def training_sample(examples: DataFrame, bytes_per_label: int) -> DataFrame:
    """Sample distinct, whole texts per label, up to `bytes_per_label` bytes plus `NUM_STRATA` texts.

    `examples` must have `text` and `label`; rows missing either are dropped. Texts are sampled by
    hash, so the result does not depend on row order. Every label gets at least one text.
    """
    size = F.octet_length("text")
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    valid_df = examples.filter(F.col("label").isNotNull() & (size > 0))
    valid_df = valid_df.select(
        F.col("label").cast("string"), "text", text_hash.alias("draw")
    )

    # Prefilter to about twice the byte budget to keep nearly all texts out of the shuffle.
    fraction = 2 * bytes_per_label / (F.avg(size) * F.approx_count_distinct("draw"))
    cutoff = F.greatest(fraction * float(2**63), F.min("draw").cast("double"))
    cutoffs = materialize(valid_df.groupBy("label").agg(cutoff.alias("cutoff")))
    sampled = lookup_join(valid_df, cutoffs, ["label"]).filter(
        F.col("draw") <= F.col("cutoff")
    )

    stratum_window = Window.partitionBy("label", F.col("draw") % NUM_STRATA).orderBy(
        "draw", "text"
    )
    preceding_bytes = F.sum(size).over(stratum_window) - size
    ranked = sampled.distinct().withColumn("before", preceding_bytes)
    return ranked.filter(F.col("before") * NUM_STRATA < bytes_per_label).select(
        "label", "text"
    )


def collect_model(counts: DataFrame) -> pa.Table:
    """Collect a model's count table, raising ValueError if it is too large to broadcast."""
    table = counts.limit(MAX_MODEL_ROWS + 1).toArrow()
    if len(table) > MAX_MODEL_ROWS:
        raise ValueError(
            f"the model has over {MAX_MODEL_ROWS} counts; learn from less per label"
        )
    return table
