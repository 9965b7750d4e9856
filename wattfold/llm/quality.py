"""Quality filtering using a hashed n-gram log-likelihood ratio and two heuristic rules.

Two multinomials over hashed byte n-grams are fitted, one on trusted texts and one on the full raw
corpus. A text's score is the mean of log(trusted / raw) over its n-grams: slightly above 0 if it
resembles the trusted texts, and well below 0 if its n-grams are rare in them. Bytes are used instead
of words because they need no segmentation and give dense counts even for a small trusted set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.llm.arrays import expand_ranges, factorize, lengths_to_offsets
from wattfold.llm.hashed_ngrams import HashedNgrams, quantize_weights
from wattfold.llm.tasks import ColumnBatches, share, with_fields
from wattfold.llm.text import split_words, text_slices, window_codes
from wattfold.operators.frames import union_by_name

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Quality model with a log(trusted / raw) weight for each hash bucket of `features`."""

    features: HashedNgrams
    weights: np.ndarray


def fit_likelihood_ratio(
    trusted: DataFrame,
    raw: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    smoothing: float = 0.1,
) -> LikelihoodRatio:
    """Fit the model from n-gram counts over the full `text` column of both DataFrames.

    The trusted multinomial is interpolated with the raw one using weight `smoothing`, which caps
    the penalty per n-gram at -log(smoothing). If there is no trusted text, all weights are 0.
    """
    if not 0 < smoothing <= 1:
        raise ValueError("smoothing must be above 0 and at most 1")
    corpora = {"trusted": trusted, "raw": raw}
    counts = features.count(
        union_by_name(
            *(
                df.select("text", F.lit(name).alias("label"))
                for name, df in corpora.items()
            )
        )
    )
    if len(counts) < len(corpora):
        return LikelihoodRatio(features, np.zeros(2**features.bits))
    trusted_probs = counts["trusted"] / counts["trusted"].sum()
    raw_probs = np.maximum(counts["raw"], 1) / counts["raw"].sum()
    ratio = (1 - smoothing) * trusted_probs / raw_probs + smoothing
    return LikelihoodRatio(features, quantize_weights(np.log(ratio)))


def evaluate_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_log_ratio: float = -0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and filter flags computed over each full `text`, without a shuffle.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their code points
    - `n_symbols`: number of characters from `SYMBOLS`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by a word trigram that repeats within the text
    - `log_ratio`: the model's mean weight per n-gram, in nats
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` of them repeated
    - `kept`: not `base_failed`, and `log_ratio` is at least `min_log_ratio`

    Null or empty texts score 0 on every metric and fail the filter. Rows are evaluated
    independently using only `text`, so identical texts get identical results.
    """
    shared_model = share(docs, model)
    scored = with_fields(
        docs,
        "text",
        lambda texts: _compute_metrics(shared_model.value, texts),
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def _compute_metrics(model: LikelihoodRatio, batch: pa.Array) -> ColumnBatches:
    for texts in text_slices(batch):
        words, counts = split_words(texts)
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        encoded = texts.cast(pa.binary()).to_pylist()
        yield (
            counts,
            np.diff(char_offsets[lengths_to_offsets(counts)]),
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
            [_count_duplicate_lines(text) for text in encoded],
            _count_repeated_words(words, counts),
            model.features.mean_weights(texts, model.weights[None])[:, 0],
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(counts)
    rows, starts = expand_ranges(
        offsets[:-1], np.maximum(counts - REPEAT_WINDOW + 1, 0)
    )
    ngrams = window_codes(
        words.dictionary_encode().indices.to_numpy(), starts, REPEAT_WINDOW
    )
    doc_ngram_ids, _ = factorize(ngrams * len(counts) + rows)
    repeat_starts = starts[np.bincount(doc_ngram_ids)[doc_ngram_ids] > 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.diff(lengths_to_offsets(is_repeated)[offsets])
