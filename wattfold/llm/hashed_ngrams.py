"""Feature hashing for byte n-grams, with a fixed number of buckets regardless of corpus size."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.llm.tasks import ColumnBatches, map_partitions
from wattfold.llm.text import NgramBatch, byte_ngrams, byte_lengths
from wattfold.llm.training import collect_model

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes the `size`-byte n-gram ending at each byte of a text into one of `2**bits` buckets."""

    size: int = 4
    bits: int = 17

    def count(self, examples: DataFrame) -> dict[str, np.ndarray]:
        """Return the bucket counts of `text` per `label`, pre-aggregating within each partition."""
        partial_counts = map_partitions(
            examples, self._count, "label string, bucket long, n long"
        )
        table = collect_model(
            partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
        )
        counts = {}
        for label in sorted(table["label"].unique().to_pylist()):
            label_counts = table.filter(pc.equal(table["label"], label))
            counts[label] = np.bincount(
                label_counts["bucket"], label_counts["n"], 2**self.bits
            )
        return counts

    def mean_weights(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the mean feature weight per text (rows) and row of `weights` (columns).

        Empty texts get 0.
        """
        sums = np.zeros((len(texts), len(weights)))
        for ngrams in self._buckets(texts):
            for column, bucket_weights in enumerate(weights):
                sums[ngrams.rows, column] += np.add.reduceat(
                    bucket_weights[ngrams.values], ngrams.starts
                )
        return sums / np.maximum(byte_lengths(texts), 1)[:, None]

    def _buckets(self, texts: pa.Array) -> Iterator[NgramBatch]:
        for ngrams in byte_ngrams(texts, self.size):
            hashed = ngrams.values.view(np.uint64)
            hashed *= _HASH_MULTIPLIER
            hashed >>= np.uint64(64 - self.bits)
            yield ngrams

    def _count(self, batches: Iterator[pa.RecordBatch]) -> ColumnBatches:
        totals = defaultdict(lambda: np.zeros(2**self.bits, np.int64))
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                for ngrams in self._buckets(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    totals[label] += np.bincount(ngrams.values, minlength=2**self.bits)
        for label, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            yield [label] * len(nonzero_buckets), nonzero_buckets, counts[
                nonzero_buckets
            ]


def quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights to multiples of 2**-16 so their sums are exact and order-independent."""
    return np.round(weights * 2**16) / 2**16
