"""Shingle sets, MinHash signatures and their sequential Bayesian comparison.

The comparison uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared one
batch of hashes at a time, and a candidate pair is pruned as soon as the posterior probability that
it meets the similarity threshold is negligible.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from storeline.llm.words import HASH_MULTIPLIER, mix64, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``percent``. ``miss_probability`` bounds the false negative rate for pairs exactly
    at that threshold. This error budget is split evenly between banding and pruning; more similar
    pairs have a much lower false negative rate.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent < 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "percent and miss_probability must lie strictly inside their ranges"
            )

    @cached_property
    def bands(self) -> int:
        """The minimum number of LSH bands that meets the false negative bound at the threshold."""
        log_mismatch_prob = math.log1p(-((self.percent / 100) ** self.band_hashes))
        return math.ceil(math.log(self.miss_probability / 2) / log_mismatch_prob)

    @cached_property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_hashes

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of hashes compared.

        With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior, whose mass
        above the threshold t equals the Binomial(n + 1, t) CDF at m. For a pair with similarity t,
        the probability of m or fewer matches is at most 1 / (1 - t) times that mass, which
        determines the bound.
        """
        t = self.percent / 100
        sample_sizes = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]
        bound = self.miss_probability / 2 / len(sample_sizes) * (1 - t)

        def binomial_pmf(m: int, n: int) -> float:
            return math.exp(
                math.log(math.comb(n, m)) + m * math.log(t) + (n - m) * math.log(1 - t)
            )

        def compute_min_matches(n: int) -> int:
            posteriors = accumulate(binomial_pmf(m, n + 1) for m in range(n + 1))
            return sum(posterior < bound for posterior in posteriors)

        return {n: compute_min_matches(n) for n in sample_sizes}

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` gives a single shingle of all its words. A text with
        no words gives an empty set.
        """
        words = split_words(texts, lower=True)
        remaining_words = np.repeat(words.bounds[1:], words.counts) - np.arange(
            len(words.hashes)
        )
        shingles = words.hashes.copy()
        for offset in range(1, self.shingle_words):
            extended = mix64(
                shingles[:-offset] * HASH_MULTIPLIER + words.hashes[offset:]
            )
            np.copyto(
                shingles[:-offset], extended, where=remaining_words[:-offset] > offset
            )
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sets = []
        for start, count in zip(words.bounds.tolist(), counts.tolist()):
            sorted_shingles = np.sort(shingles[start : start + count])
            is_first = np.ones(count, bool)
            np.not_equal(sorted_shingles[1:], sorted_shingles[:-1], out=is_first[1:])
            sets.append(sorted_shingles[is_first])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with the low 16 bits of each MinHash; zeros for an empty set."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = np.concatenate(sets).astype(np.uint32)
        min_hashes = np.empty((self.hashes, len(starts)), np.uint32)
        permuted = np.empty_like(shingles)
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.hashes, 2)
        )
        for row, (multiplier, offset) in zip(
            min_hashes, hash_params.astype(np.uint32), strict=True
        ):
            np.multiply(shingles, multiplier | 1, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.zeros((len(sets), self.hashes), np.uint16)
        signatures[sizes > 0] = min_hashes.T
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's LSH bucket key, one row per band. Bands do not share buckets."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for offset in range(self.band_hashes):
            keys = mix64(keys + signatures[:, offset :: self.band_hashes].T)
        return np.ascontiguousarray(keys).view(np.int64)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs of row indices that pass every round of pruning."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            matches += (batch[left] == batch[right]).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = end
        return left, right
