"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity.

Pruning implements BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattfold.llm.arrays import expand_ranges, lengths_to_offsets, run_starts
from wattfold.llm.text import split_words, window_codes

# MinHash values are truncated to 16 bits, so a band of four packs into one 64-bit integer.
VALUES_PER_BAND = 4
VALUES_PER_STEP = 32
_MATRIX_CELLS = 2**21
# Odd multiplier from the SplitMix64 finaliser.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Similarity:
    """Match texts whose sets of `words`-word shingles have Jaccard similarity >= `threshold`.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `words` words forms a
    single shingle. The false negative rate is on the order of `tolerance` per pruning step for
    pairs exactly at the threshold, and much lower for more similar pairs.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold < 1 or not 0 < self.tolerance < 1:
            raise ValueError(
                "words must be positive, threshold and tolerance between 0 and 1"
            )

    @property
    def signature_length(self) -> int:
        """Number of MinHash values that bounds the LSH miss rate at `threshold` by `tolerance`."""
        bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**VALUES_PER_BAND)
        )
        return VALUES_PER_STEP * math.ceil(bands * VALUES_PER_BAND / VALUES_PER_STEP)

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to `n_compared`.

        Under a uniform prior the similarity is Beta(m + 1, n - m + 1), whose upper tail equals the
        lower tail of a binomial distribution with n + 1 trials.
        """
        matches = np.arange(n_compared + 1)
        trials = n_compared + 1
        log_factorial = np.concatenate(
            [[0], np.cumsum(np.log(np.arange(1, trials + 1)))]
        )
        log_binom = (
            log_factorial[trials]
            - log_factorial[matches]
            - log_factorial[trials - matches]
        )
        log_prob = matches * np.log(self.threshold) + (trials - matches) * np.log1p(
            -self.threshold
        )
        return np.cumsum(np.exp(log_binom + log_prob))

    def required_matches(self) -> list[int]:
        """Return the minimum cumulative match count needed to pass each pruning step."""
        steps = range(VALUES_PER_STEP, self.signature_length + 1, VALUES_PER_STEP)
        return [int(np.searchsorted(self.posterior(n), self.tolerance)) for n in steps]

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        """Compute MinHash signatures as one integer per band (empty for texts with no words)."""
        codes, vocabulary, starts, rows = self._shingles(texts)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
        )
        word_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])[codes]
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.words):
            shingles = (shingles + word_hashes[starts + offset]) * _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        shingles = shingles.astype(np.uint32) | 1
        row_starts = run_starts(rows)
        minhashes = np.empty((len(row_starts), self.signature_length), np.uint16)
        for index in range(self.signature_length):
            multiplier = np.uint32(xxhash.xxh32_intdigest(b"", seed=index) | 1)
            minhashes[:, index] = (
                np.minimum.reduceat(shingles * multiplier, row_starts) >> 1
            )
        bands = minhashes.view(np.int64)
        lengths = np.bincount(rows[row_starts], minlength=len(texts)) * bands.shape[1]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), bands.ravel()
        )

    def exact(self, texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact Jaccard similarity of texts `left[i]` and `right[i]`, without hashing."""
        codes, _, starts, rows = self._shingles(texts)
        entries = np.sort(window_codes(codes, starts, self.words) * len(texts) + rows)
        shingles, rows = np.divmod(entries[run_starts(entries)], len(texts))
        sizes = np.bincount(rows, minlength=len(texts))

        # The binary text-by-shared-shingle matrix times its transpose gives intersection sizes.
        is_shared = np.bincount(shingles) > 1
        columns = (np.cumsum(is_shared) - 1)[shingles][is_shared[shingles]]
        rows = rows[is_shared[shingles]]
        block_width = max(1, _MATRIX_CELLS // len(texts))
        intersection = np.zeros(len(left))
        for block_start in range(0, int(is_shared.sum()), block_width):
            block = slice(
                *np.searchsorted(columns, [block_start, block_start + block_width])
            )
            matrix = np.zeros(
                (len(texts), columns[block][-1] - block_start + 1), np.float32
            )
            matrix[rows[block], columns[block] - block_start] = 1
            intersection += (matrix @ matrix.T)[left, right]
        return intersection / (sizes[left] + sizes[right] - intersection)

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Return word codes (1-based, 0 pads short texts), vocabulary, shingle starts and rows."""
        words, counts = split_words(pc.utf8_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        padded_counts = np.where(counts > 0, np.maximum(counts, self.words), 0)
        offsets = lengths_to_offsets(padded_counts)
        codes = np.zeros(offsets[-1], np.int64)
        codes[expand_ranges(offsets[:-1], counts)[1]] = encoded.indices.to_numpy() + 1
        rows, starts = expand_ranges(
            offsets[:-1], np.maximum(padded_counts - self.words + 1, 0)
        )
        return codes, encoded.dictionary, starts, rows


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    required_matches: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally and return the candidate pairs that pass every step."""
    values = signatures.view(np.uint16).reshape(len(signatures), -1, VALUES_PER_STEP)
    chunks = values.swapaxes(0, 1).copy()
    matches = np.zeros(len(left), np.int64)
    for chunk, min_matches in zip(chunks, required_matches):
        is_equal = chunk.take(left, axis=0) == chunk.take(right, axis=0)
        matches += sum(np.bitwise_count(is_equal.view(np.uint64)).T)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right
