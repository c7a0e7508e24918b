"""Soft assignment of one task's points to clusters, with a price per group and cluster."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class AssignmentTotals(NamedTuple):
    """Soft-assignment sums over all points, normalized by the point count.

    ``shares`` is indexed by group and cluster, ``overlaps`` holds each group's pairwise products of
    cluster shares, and ``positions`` is indexed by cluster and axis.
    """

    dual: float
    cost: float
    shares: np.ndarray
    overlaps: np.ndarray
    positions: np.ndarray


class SoftAssignmentPricing(NamedTuple):
    """Assigns each point cluster shares of ``softmax(-(cost + group price) / blur)``."""

    centers: np.ndarray
    prices: np.ndarray
    blur: float

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate ``features, group_no`` rows into ``AssignmentTotals`` sums, one per ``slot``."""
        totals = sum(
            self._sums(batch["features"], batch["group_no"]) for batch in batches
        )
        if np.ndim(totals):
            yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    def read_totals(self, flat_totals: np.ndarray) -> AssignmentTotals:
        """Unpack and normalize the output of ``add_up`` after it is summed over all tasks."""
        (dual, cost), positions, overlaps = np.split(
            flat_totals, [2, 2 + self.centers.size]
        )
        n = overlaps.sum()
        overlaps = overlaps.reshape(*self.prices.shape, -1) / n
        positions = positions.reshape(self.centers.shape) / n
        return AssignmentTotals(
            dual / n, cost / n, overlaps.sum(axis=2), overlaps, positions
        )

    def deal(self, vectors: pa.Array, groups: pa.Array, draws: pa.Array) -> pa.Array:
        """Sample a cluster from each point's cumulative shares, using its draw between 0 and 1."""
        _, shares, _ = self._divide(_matrix(vectors), groups.to_numpy())
        return pa.array(
            (shares.cumsum(axis=0)[:-1] <= draws.to_numpy()).sum(axis=0), pa.int32()
        )

    def _sums(self, vectors: pa.Array, groups: pa.Array) -> np.ndarray:
        points, groups = _matrix(vectors), groups.to_numpy()
        costs, shares, duals = self._divide(points, groups)
        shares_by_group = [
            shares[:, groups == group] for group in range(len(self.prices))
        ]
        overlaps = [group_shares @ group_shares.T for group_shares in shares_by_group]
        parts = [duals.sum(), (shares * costs).sum(), shares @ points, overlaps]
        return np.concatenate([np.ravel(part) for part in parts])

    def _divide(self, points: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return costs and shares by cluster and point, and each point's soft-min scaled cost."""
        costs = np.array(
            [np.square(points - center).sum(axis=1) for center in self.centers]
        )
        scaled_costs = (costs + self.prices[groups].T) / self.blur
        min_costs = scaled_costs.min(axis=0)
        weights = np.exp(min_costs - scaled_costs)
        return (
            costs,
            weights / weights.sum(axis=0),
            min_costs - np.log(weights.sum(axis=0)),
        )


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asfortranarray(vectors.flatten().to_numpy().reshape(len(vectors), -1))
