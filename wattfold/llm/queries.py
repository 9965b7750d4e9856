"""Queries that run each operator on a full table in a data directory and return a short report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.llm.byte_pairs import round_trip
from wattfold.llm.embedding_dedup import embedding_components
from wattfold.llm.jaccard_join import jaccard_classes
from wattfold.llm.language import identify_language, train_languages
from wattfold.llm.mixing import (
    Mixture,
    fit_mixture,
    tempered_source_weights,
    train_domains,
    with_rates,
)
from wattfold.llm.quality import fit_likelihood_ratio, evaluate_quality
from wattfold.llm.repeated_passages import remove_repeats
from wattfold.llm.tables import join_labels, read_table, read_labels
from wattfold.llm.tasks import materialize
from wattfold.llm.token_attribution import attribute_tokens
from wattfold.llm.vocabulary import load_vocabulary

# Target token shares for high-quality text per language and low-quality text in any language.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, "poor": 0.05}


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard >= 0.8, 5-word shingles)."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def corpus_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> Mixture:
    """Fit sampling rates to `DOMAIN_WEIGHTS`, weighting sources by the square root of their size.

    The domain classifier is trained on the documents annotated in the `labels` table.
    """
    domain = F.when(F.col("quality") == 0, "poor").when(
        F.col("quality") == 1, F.col("lang")
    )
    examples = join_labels(docs, read_labels(spark, data_dir)).select(
        "text", domain.alias("domain")
    )
    classifier = train_domains(materialize(examples))
    return fit_mixture(docs, classifier, DOMAIN_WEIGHTS, tempered_source_weights(docs))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely domain, sampling rate and number of sampled copies."""
    docs = read_table(spark, data_dir, "documents")
    mixture = corpus_mixture(spark, docs, data_dir)
    domains = F.lit(list(mixture.classifier.domains)).cast("array<string>")
    posterior = F.array_max("posteriors")
    return with_rates(docs, mixture).select(
        "doc_id",
        "source",
        F.get(
            domains, (F.array_position("posteriors", posterior) - 1).cast("int")
        ).alias("domain"),
        posterior.alias("posterior"),
        "n_tokens",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags, using documents labelled good and not toxic as trusted."""
    docs = read_table(spark, data_dir, "documents")
    trusted_labels = read_labels(spark, data_dir).filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    model = fit_likelihood_ratio(trusted=join_labels(docs, trusted_labels), raw=docs)
    return evaluate_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per paragraph. Counts sum to `doc_tokens`; an empty text is one paragraph."""
    token_counts = attribute_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )
    return token_counts.select("doc_id", "n_tokens", F.posexplode("sections")).select(
        "doc_id",
        F.col("pos").alias("paragraph"),
        F.col("col.name").alias("section"),
        F.col("col.start").alias("start_char"),
        F.col("col.stop").alias("stop_char"),
        F.col("col.tokens").cast("long").alias("n_tokens"),
        F.col("col.crossing").alias("n_crossing"),
        F.col("n_tokens").alias("doc_tokens"),
    )


def byte_pair_report(docs: DataFrame) -> DataFrame:
    """Return each document's token count, `packed_ids`, and hashes of the IDs and decoded text."""
    return round_trip(docs, load_vocabulary()).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    return byte_pair_report(read_table(spark, data_dir, "documents")).drop("packed_ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component per label (cosine threshold 0.93)."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing all occurrences of repeated 200-byte substrings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs, keep_first=False, whole_characters=False).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training.

    Documents with a null ID belong to neither split and are also excluded from training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions = identify_language(docs, train_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
