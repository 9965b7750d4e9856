"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, plus an escape cost for each longer context (method C with
exclusions; Moffat, 1990). The statistics are frozen after training, so a text's code length is
exact and independent of all other texts. The language with the shortest code length is predicted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.llm.arrays import factorize, run_starts
from wattfold.llm.tasks import (
    ColumnBatches,
    map_batches,
    share,
    unpack_row,
    with_fields,
)
from wattfold.llm.text import MAX_NGRAM_SIZE, SYMBOL_BITS, byte_ngrams, byte_lengths
from wattfold.llm.training import collect_model, training_sample

UNDETERMINED = "und"
ALPHABET_SIZE = 256
# Each distinct n-gram is looked up once per chunk, so larger chunks need fewer lookups.
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class _ContextLevel:
    """Sorted contexts of one length and their sorted n-grams (context plus next byte)."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count of each context's next bytes in the next shorter context; excluded on escape.
    excluded: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            suffixes, inverse = np.unique(
                _ngram_suffix(grams, length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            starts = run_starts(suffixes >> SYMBOL_BITS)
            num_symbols = np.diff(starts, append=len(suffixes))
            parent_counts = np.ones(len(suffixes))
            if self.levels:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _ngram_suffix(suffixes, length))
                ]
            self.levels.append(
                _ContextLevel(
                    grams=suffixes,
                    counts=suffix_counts,
                    contexts=suffixes[starts] >> SYMBOL_BITS,
                    totals=np.add.reduceat(suffix_counts, starts),
                    escapes=np.where(num_symbols < ALPHABET_SIZE, num_symbols, 0),
                    excluded=np.add.reduceat(parent_counts, starts),
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each n-gram, given the preceding bytes."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        is_pending = np.ones(len(grams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending)
            suffixes = _ngram_suffix(grams[rows], length + 1)
            context_idx, has_context = _search_sorted(
                level.contexts, suffixes >> SYMBOL_BITS
            )
            rows = rows[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, has_ngram = _search_sorted(level.grams, suffixes[has_context])
            count = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            total = (
                level.totals[context_idx] - excluded[rows] + level.escapes[context_idx]
            )
            bits[rows] += np.log2(total / count)
            excluded[rows], is_pending[rows] = level.excluded[context_idx], ~has_ngram
        bits[is_pending] += np.log2(ALPHABET_SIZE - excluded[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (rows) under each language (columns)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams in byte_ngrams(texts, self.order + 1, _CHUNK_BYTES):
            codes, unique_ngrams = factorize(ngrams.values)
            for column, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.bits(unique_ngrams)[codes]
                lengths[ngrams.rows, column] += np.add.reduceat(
                    bits_per_byte, ngrams.starts
                )
        return lengths


def train_languages(
    examples: DataFrame, order: int = 3, bytes_per_language: int = 8 * 2**20
) -> LanguageModels:
    """Train one PPM model per `lang` on `text`, with contexts of up to `order` bytes.

    Each model is trained on a sample of about `bytes_per_language` (see `training_sample`).
    Rows with a null language or no text are ignored, and duplicate texts count once.
    """
    if not 0 <= order < MAX_NGRAM_SIZE:
        raise ValueError(f"order must be from 0 to {MAX_NGRAM_SIZE - 1}")
    labelled = examples.select("text", F.col("lang").alias("label"))
    sample = training_sample(labelled, bytes_per_language)
    partial_counts = map_batches(
        sample, partial(_count, order), "label string, gram long, n long"
    )
    counts = collect_model(
        partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))
    )
    trees = {}
    for language in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["label"], language))
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, its posterior `score` under a uniform prior, and its `bits_per_byte`.

    Only `text` is read, without truncation, and each row is scored independently. Ties go to the
    first language in alphabetical order. A text that is null or has no letters gets `und`, a score
    of 0 and null `bits_per_byte`, as does every text if `models` has no languages.
    """
    shared_models = share(docs, models)
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_fields(
        docs, "text", lambda texts: _predict(shared_models.value, texts), schema
    )


def filter_known_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows of `docs` written in one of the trained languages, unchanged.

    Drops texts with no letters, texts that fit several languages about equally well, and texts
    that no model can compress, which indicates an unknown script.
    """
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), models
    )
    is_known = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return unpack_row(predictions.filter(is_known))


def _count(order: int, batch: pa.RecordBatch) -> ColumnBatches:
    for language in batch["label"].unique():
        texts = batch["text"].filter(pc.equal(batch["label"], language))
        for ngrams in byte_ngrams(texts, order + 1, _CHUNK_BYTES):
            unique_ngrams, counts = np.unique(ngrams.values, return_counts=True)
            yield pa.repeat(language, len(unique_ngrams)), unique_ngrams, counts


def _predict(models: LanguageModels, texts: pa.Array) -> ColumnBatches:
    if not models.trees:
        yield [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
        return
    has_letter = (
        pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(False)
    )
    lengths = models.code_lengths(texts)
    min_lengths = lengths.min(axis=1)
    posterior = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
    predictions = pa.array(list(models.trees)).take(lengths.argmin(axis=1))
    yield (
        pc.if_else(has_letter, predictions, UNDETERMINED),
        posterior * has_letter,
        pa.array(min_lengths / np.maximum(byte_lengths(texts), 1), mask=~has_letter),
    )


def _ngram_suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << SYMBOL_BITS * length) - 1)


def _search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in `sorted_values` and a mask of the values that were found."""
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return indices, sorted_values[indices] == values
