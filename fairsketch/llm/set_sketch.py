"""SetSketch (Ertl, 2021): one-byte registers that are both mergeable and locality-sensitive.

Each register stores the minimum of an exponentially distributed hash over the set, quantized to one
of 256 exponentially spaced levels. The sketch of a union is the register-wise maximum, and the
probability that two sets match on a register is approximately their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from fairsketch.llm.ragged import Ragged

# Level k covers minima from MAX_TRACKED_MINIMUM / BASE ** k up to BASE times that value, so one
# byte supports cardinalities from 1 to about 10 ** 8.
BASE = 1.1
MAX_TRACKED_MINIMUM = 20.0
MAX_REGISTER_LEVEL = 255
LEVEL_COLLISION_PROBABILITY = math.log(BASE) / 4
BISECTION_STEPS = 10


@dataclass(frozen=True)
class SetSketch:
    """Sketch configuration: ``bands`` LSH bands of ``band_size`` registers each."""

    bands: int
    band_size: int
    seed: int = 0

    @classmethod
    def finding(
        cls, similarity: float, miss_rate: float, band_size: int, seed: int
    ) -> "SetSketch":
        """Use enough bands to cap the false negative rate for ``similarity`` at ``miss_rate``."""
        band_miss_prob = max(1 - similarity**band_size, miss_rate)
        return cls(
            math.ceil(math.log(miss_rate) / math.log(band_miss_prob)), band_size, seed
        )

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.band_size

    def registers(self, sets: Ragged) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes; an empty set gives all zeros."""
        odd_multipliers = (
            np.random.default_rng(self.seed).integers(2**32, size=self.size) | 1
        )
        elements = (sets.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        nonempty_rows = np.flatnonzero(sets.lengths)
        starts = sets.offsets[nonempty_rows]
        hash_buffer = np.empty_like(elements)
        minima = [
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=hash_buffer), starts
            )
            for multiplier in odd_multipliers.astype(np.uint32)
        ]
        exponential_minima = -np.log1p(np.stack(minima, axis=1) / -(2.0**32))
        levels = np.floor(
            1 - np.log(exponential_minima / MAX_TRACKED_MINIMUM) / math.log(BASE)
        )
        registers = np.zeros((sets.size, self.size), np.uint8)
        registers[nonempty_rows] = np.clip(levels, 0, MAX_REGISTER_LEVEL)
        return registers

    def standard_error(self, similarity: float) -> float:
        """Return the standard error of the match-count estimator, an upper bound for the MLE's."""
        match_prob = similarity + (1 - similarity) * LEVEL_COLLISION_PROBABILITY
        return math.sqrt(match_prob * (1 - match_prob) / self.size) / (
            1 - LEVEL_COLLISION_PROBABILITY
        )


def estimate_similarity(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each sketch pair, given the set sizes.

    Each register is greater in ``a``, greater in ``b``, or equal, with probabilities that depend on
    the similarity. The log-likelihood of those three counts is concave, so it is maximized by
    bisection on its derivative.
    """
    n_greater = np.count_nonzero(a > b, axis=1)
    n_less = np.count_nonzero(a < b, axis=1)
    n_equal = a.shape[1] - n_greater - n_less
    u = size_a / (size_a + size_b)
    v = size_b / (size_a + size_b)

    def prob_and_neg_slope(
        exclusive_share: np.ndarray, other_share: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(this set's register is greater) and its negated derivative, up to scale.

        ``exclusive_share`` is the fraction of the union that belongs only to this set.
        """
        complement = 1 - exclusive_share * (BASE - 1) / BASE
        return -np.log(complement) / math.log(BASE), other_share / complement

    low = np.zeros(len(a))
    high = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        p, neg_dp = prob_and_neg_slope(u - v * mid, v)
        q, neg_dq = prob_and_neg_slope(v - u * mid, u)
        is_increasing = (
            n_equal * (neg_dp + neg_dq) / (1 - p - q)
            > n_greater * neg_dp / p + n_less * neg_dq / q
        )
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return high
