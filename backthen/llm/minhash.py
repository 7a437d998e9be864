"""Shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from backthen.llm.words import (
    Words,
    run_offsets,
    dense_codes,
    iter_batch_slices,
    to_numpy,
)

# Fibonacci hashing constant: 2 ** 64 divided by the golden ratio (odd, with well-mixed bits).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 2 << 20
_SHINGLE_BATCH_SIZE = 1024
_DENSE_PAIRS_PER_SET = 4

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and settings for LSH candidate generation and pruning.

    With the defaults, the false negative rate is about 3e-6 for a pair exactly at the threshold
    and about 7e-9 at a similarity of 0.85. Pairs below the threshold are never reported.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    hashes_per_test: int = 32
    tolerance: float = 1e-8

    @property
    def n_hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_size

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the 64-bit hashes of each text's lowercased word shingles, including duplicates.

        A text shorter than `shingle_words` has a single shingle; a text without words has none.
        """
        padding = self.shingle_words - 1
        for batch_slice in iter_batch_slices(texts, _SLICE_BYTES):
            words = Words.of(texts[batch_slice])
            vocab = to_numpy(pc.utf8_lower(words.vocabulary).cast(pa.binary()))
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
            )
            starts = run_offsets(words.lengths + padding)
            padded = np.zeros(starts[-1] + padding, np.uint64)
            padded[np.arange(len(words.ids)) + words.owners * padding] = hashes[
                words.ids
            ]
            shingle_hashes = np.zeros(starts[-1], np.uint64)
            for offset in range(self.shingle_words):
                shingle_hashes += padded[offset : offset + len(shingle_hashes)]
                shingle_hashes *= _HASH_MULTIPLIER
            for start, n_words in zip(starts.tolist(), words.lengths.tolist()):
                yield shingle_hashes[
                    start : start + max(n_words - padding, min(n_words, 1))
                ]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature, or empty bytes if there are no shingles.

        Each minimum is truncated to 16 bits. Collisions can keep a candidate but never drop one.
        """
        if not len(shingles):
            return b""
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        minima = [
            (
                _multipliers(self.n_hashes)
                * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
            ).min(axis=1)
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE)
        ]
        return (np.minimum.reduce(minima) >> 1).astype("<u2").tobytes()

    def share_a_band(self, signatures: np.ndarray) -> np.ndarray:
        """Return a square boolean matrix marking the signature pairs that match in any LSH band."""
        band_keys = np.zeros((len(signatures), self.bands), np.uint64)
        for offset in range(self.band_size):
            band_keys = (
                band_keys + signatures[:, offset :: self.band_size]
            ) * _HASH_MULTIPLIER
        return (band_keys[:, None] == band_keys[None, :]).any(axis=2)

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Pairs:
        """Compare signatures incrementally, dropping pairs unlikely to reach the threshold."""
        matches = np.zeros(len(left), np.int64)
        for start in range(0, self.n_hashes, self.hashes_per_test):
            chunk = signatures[:, start : start + self.hashes_per_test]
            matches += (chunk[left] == chunk[right]).sum(axis=1)
            keep = matches >= least_matches(
                start + chunk.shape[1], self.threshold, self.tolerance
            )
            left = left[keep]
            right = right[keep]
            matches = matches[keep]
        return left, right

    def verify(self, texts: pa.Array, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Return the pairs whose exact Jaccard similarity over shingles meets the threshold."""
        sets = [_distinct(shingles) for shingles in self.shingles(texts)]
        sizes = np.array([len(members) for members in sets])
        if len(left) > _DENSE_PAIRS_PER_SET * len(sets):
            n_common = _pairwise_intersection_sizes(sets)[left, right]
        else:
            intersections = (
                np.intersect1d(sets[i], sets[j], True) for i, j in zip(left, right)
            )
            n_common = np.fromiter(map(len, intersections), np.int64, len(left))
        is_similar = (
            n_common / (sizes[left] + sizes[right] - n_common) >= self.threshold
        )
        return left[is_similar], right[is_similar]


@cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matches among `compared` hashes needed to avoid pruning.

    With a uniform prior, the posterior similarity after m matches in n is Beta(m + 1, n - m + 1).
    Its mass above the threshold equals the CDF of Binomial(n + 1, threshold) at m.
    """
    trials = compared + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, cdf in enumerate(accumulate(pmf)) if cdf >= tolerance), compared
    )


@cache
def _multipliers(count: int) -> np.ndarray:
    """Return a column vector of odd multipliers; each permutes the odd 32-bit integers."""
    multipliers = [
        xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(count)
    ]
    return np.array(multipliers, np.uint32)[:, None]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    ]


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise multiplication of the incidence matrix.

    Only the off-diagonal entries are valid.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    codes = dense_codes(np.concatenate(sets))
    is_shared = np.bincount(codes)[codes] > 1
    block_ids, offsets = np.divmod(dense_codes(codes[is_shared]), _SHINGLE_BATCH_SIZE)
    set_ids = set_ids[is_shared]
    overlaps = np.zeros((len(sets), len(sets)))
    for indices in np.split(
        np.argsort(block_ids), np.cumsum(np.bincount(block_ids))[:-1]
    ):
        incidence = np.zeros((len(sets), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[set_ids[indices], offsets[indices]] = 1
        overlaps += incidence @ incidence.T
    return overlaps
