"""Apply center update rules to a single Arrow batch of a center table."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fairsketch.functions.center_updates import (
    BALANCE_TOLERANCE,
    BALANCE_TRIALS,
    UPDATE_RULES,
    Moments,
)

# Every weight evaluated during bisection is a multiple of 1 / WEIGHT_STEPS.
WEIGHT_STEPS = 2 ** (BALANCE_TRIALS - 1)


class CenterBatch(NamedTuple):
    """A batch of clusters, followed by a zero-cost placeholder cluster for all remaining points.

    The placeholder preserves the global group sizes, which every fair update rule depends on.
    """

    centers: np.ndarray
    moments: Moments

    @classmethod
    def of(
        cls, centers: pa.Array, totals: pa.Array, group_sizes: np.ndarray
    ) -> "CenterBatch":
        """Build a batch from ``totals[cluster][group] = (count, cost sum, *coordinate sums)``."""
        centers = centers.flatten().to_numpy().reshape(len(centers), -1)
        totals = (
            totals.flatten()
            .flatten()
            .to_numpy()
            .reshape(len(centers), len(group_sizes), -1)
        )
        placeholder = np.zeros_like(totals[:1])
        placeholder[0, :, 0] = group_sizes - totals[..., 0].sum(axis=0)
        centers = np.vstack([centers, centers[:1]])
        return cls(
            centers, Moments.from_totals(centers, np.concatenate([totals, placeholder]))
        )

    def stepped(self, method: str) -> pa.Array:
        """Return the centers after one step of a rule that updates each cluster independently."""
        return _to_list_array(
            UPDATE_RULES[method](self.centers, self.moments).centers[:-1]
        )

    def blended(self, weight_a: float) -> pa.Array:
        """Return the optimal centers for the given weight of group A."""
        return _to_list_array(self._blend(weight_a)[:-1])

    def cost_gaps(self) -> np.ndarray:
        """Return this batch's part of the mean cost gap (A - B) at each weight of A from 0 to 1."""
        candidates = map(self._blend, np.arange(WEIGHT_STEPS + 1) / WEIGHT_STEPS)
        return np.array(
            [np.subtract(*self.moments.group_costs(centers)) for centers in candidates]
        )

    def _blend(self, weight_a: float) -> np.ndarray:
        return self.moments.blend(self.centers, np.array([weight_a, 1 - weight_a]))


def find_balancing_weight(gaps: np.ndarray) -> float:
    """Bisect the ``cost_gaps`` of all clusters for the weight of A that equalizes group costs."""
    weight = 0.5
    for step_exponent in range(2, BALANCE_TRIALS + 1):
        gap = gaps[int(weight * WEIGHT_STEPS)]
        if abs(gap) >= BALANCE_TOLERANCE:
            weight += np.sign(gap) / 2**step_exponent
    return float(weight)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
