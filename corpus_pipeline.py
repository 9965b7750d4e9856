"""Five-stage pipeline that converts raw documents to token ids.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Empty input produces empty output, and extra columns pass through regardless of their names.
No stage truncates its input texts, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.llm.jaccard_join import drop_near_duplicates
from wattfold.llm.language import filter_known_languages, train_languages
from wattfold.llm.mixing import resample
from wattfold.llm.queries import byte_pair_report, corpus_mixture
from wattfold.llm.repeated_passages import remove_repeats
from wattfold.llm.tables import read_table
from wattfold.llm.tasks import unpack_row
from wattfold.session import new_scratch_path, short_lived_steps


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the `lang` column and keep confidently classified documents.

    A null or incorrect `lang` does not disqualify a document. Null texts, texts without letters
    and ties between languages are dropped. Duplicate rows and null ids get no special handling.
    """
    return filter_known_languages(docs, train_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near duplicates and duplicate rows, keeping the lowest id.

    Null ids sort last. Texts that are null or contain no words are never grouped and are all kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage of at least 200 bytes.

    Modified texts get an updated `n_chars` and are dropped if they become empty. Null and empty
    input texts are kept, null ids sort last, and rows with the same id and text rank equally.
    """
    deduped_df = remove_repeats(
        docs.select(F.struct("*").alias("row"), "doc_id", "text")
    )
    is_unchanged = F.size("removed_spans") == 0
    remaining_text = F.col("kept_bytes").cast("string")
    return unpack_row(
        deduped_df.filter(is_unchanged | (remaining_text != "")),
        text=F.when(is_unchanged, F.col("text")).otherwise(remaining_text),
        n_chars=F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length(remaining_text)
        ),
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target token shares by domain and source.

    The total token count is preserved. Copies keep their `doc_id`, and texts without words are
    never sampled. The null source has its own target, and identical rows are sampled equally often.
    """
    return resample(docs, corpus_mixture(spark, docs, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and digests for round-trip verification, treating null text as empty.

    Emits one row per input row, including duplicates and null ids. Other columns are dropped.
    """
    return byte_pair_report(docs)


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with short_lived_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
