"""MinHash signatures, with Bayesian pruning and exact verification of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starmart.llm.linking import PairPredicate

_SHINGLES_PER_STEP = 256
_SIGNATURE_VALUES = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme, configured by a similarity threshold and a false negative bound.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold_percent``. The false negative rate is at most
    ``miss_probability`` at the threshold, and far lower for more similar pairs. This error budget
    is split evenly between LSH banding and pruning, and determines the signature length.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    miss_probability: float = 2.5e-6
    band_rows: int = 5
    batch: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "Need a threshold of 1 to 99 percent and a probability below 1"
            )

    @cached_property
    def bands(self) -> int:
        band_match_prob = (self.threshold_percent / 100) ** self.band_rows
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-band_match_prob)
        )

    @cached_property
    def length(self) -> int:
        return math.ceil(self.bands * self.band_rows / self.batch) * self.batch

    @cached_property
    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each batch to avoid pruning.

        Under a uniform prior, given m matches in n values, the posterior probability that the match
        rate is at least q is P(Binomial(n + 1, q) <= m). A pair is pruned once this is negligible
        for the match rate at the threshold. The probability that a true pair has so few matches is
        at most 1 / (1 - q) times the posterior, which the cutoff accounts for.
        """
        threshold = self.threshold_percent / 100
        match_rate = threshold + (1 - threshold) / _SIGNATURE_VALUES
        posterior_cutoff = (
            self.miss_probability / 2 * (1 - match_rate) * self.batch / self.length
        )
        pmf = np.array([1 - match_rate, match_rate])
        min_matches = []
        for n_compared in range(1, self.length + 1):
            pmf = np.convolve(pmf, [1 - match_rate, match_rate])
            if n_compared % self.batch == 0:
                min_matches.append(
                    int(np.searchsorted(np.cumsum(pmf), posterior_cutoff))
                )
        return min_matches

    def shingles(self, text: bytes) -> set[bytes]:
        """Return a text's shingles: one if it is shorter than a shingle, none if it is blank."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of ``shingles``, sorted."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        hashes = np.sort(np.convolve(hashes, self._word_factors[: len(words)], "valid"))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash value under each of ``length`` permutations."""
        odd_hashes = (hashes >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(self.length, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
            permuted = (
                odd_hashes[start : start + _SHINGLES_PER_STEP] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def signature(self, minima: np.ndarray) -> np.ndarray:
        """Reduce each minimum to one byte. ``least_matches`` accounts for the added collisions."""
        return ((minima * self._permutations[::-1]) >> 24).astype(np.uint8)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key per band. Each band uses a different hash function."""
        weighted = (
            minima[: self._band_factors.size].reshape(self.bands, -1)
            * self._band_factors
        )
        return weighted.sum(axis=1).view(np.int64)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare signatures batch by batch and return the indices of the unpruned pairs."""
        pairs, matches = np.arange(len(left)), 0
        for batch_index, min_matches in enumerate(self.least_matches):
            if not len(pairs):
                break
            values = signatures[
                :, batch_index * self.batch : (batch_index + 1) * self.batch
            ]
            matches = matches + (values[left[pairs]] == values[right[pairs]]).sum(
                axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def signature_test(self, members: pa.Table) -> PairPredicate:
        """Return a pair predicate that applies Bayesian pruning to the ``signature`` column."""
        packed = b"".join(members["signature"].to_pylist())
        signatures = np.frombuffer(packed, np.uint8).reshape(-1, self.length)
        return lambda left, right: self.plausible(signatures, left, right)

    def text_test(self, members: pa.Table) -> PairPredicate:
        """Return a pair predicate on ``text`` that prunes, then checks exact Jaccard similarity."""
        texts = members["text"].to_pylist()
        signatures = self.signature(
            np.array([self.minima(self.shingle_hashes(t)) for t in texts])
        )
        shingles = cache(lambda row: self.shingles(texts[row]))

        def is_near_duplicate(left_row: int, right_row: int) -> bool:
            intersection = len(shingles(left_row) & shingles(right_row))
            union = len(shingles(left_row)) + len(shingles(right_row)) - intersection
            return (
                intersection > 0
                and 100 * intersection >= self.threshold_percent * union
            )

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            candidates = self.plausible(signatures, left, right)
            is_match = map(
                is_near_duplicate, left[candidates].tolist(), right[candidates].tolist()
            )
            return candidates[np.fromiter(is_match, bool)]

        return verify_pairs

    @cached_property
    def _word_factors(self) -> np.ndarray:
        return self._odd_numbers(b"word", self.shingle_words)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return self._odd_numbers(b"permutation", self.length).astype(np.uint32)

    @cached_property
    def _band_factors(self) -> np.ndarray:
        return self._odd_numbers(b"band", self.bands * self.band_rows).reshape(
            self.bands, -1
        )

    def _odd_numbers(self, salt: bytes, count: int) -> np.ndarray:
        hashes = [
            xxh3_64_intdigest(b"%s %d" % (salt, n), self.seed) for n in range(count)
        ]
        return np.array(hashes, np.uint64) | 1
