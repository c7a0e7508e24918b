"""Center update rules based on the moments that Spark aggregates per cluster and group.

Every rule sets a center to a weighted average of its cluster's group means; the rules differ only
in the group weights. Arrays may have leading batch axes, so one call can update multiple models.
"""

import warnings
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Training converges when centers move less than SHIFT_TOLERANCE. Group costs are considered equal
# within BALANCE_TOLERANCE. Bisection for the balancing weight tries BALANCE_TRIALS weights.
SHIFT_TOLERANCE = 1e-4
BALANCE_TOLERANCE = 1e-8
BALANCE_TRIALS = 10

SAME_MEAN_PRECISION = 1e-14
MINIMAX_GAP = 2e-3
MINIMAX_TRIALS = 2000


def _divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, treating 0 / 0 from an empty set as 0."""
    return numerator / np.where(denominator > 0, denominator, 1)


class Moments(NamedTuple):
    """Point count, mean and sum of squared deviations (scatter) per cluster and group."""

    counts: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_totals(cls, centers: np.ndarray, totals: np.ndarray) -> "Moments":
        """Build moments from ``totals[cluster, group] = (count, cost sum, *coordinate sums)``.

        The scatter is derived from the costs, which are relative to the nearby center. Sums of
        squared norms would suffer catastrophic cancellation far from the origin.
        """
        counts = totals[..., 0]
        costs = totals[..., 1]
        sums = totals[..., 2:]
        expanded_centers = centers[..., None, :]
        means = np.where(
            costs[..., None] > 0, _divide(sums, counts[..., None]), expanded_centers
        )
        scatter = costs - counts * np.square(means - expanded_centers).sum(axis=-1)
        return cls(counts, means, scatter.clip(min=0))

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both point sets."""
        counts = self.counts + other.counts
        ratio = _divide(other.counts, counts)
        delta = other.means - self.means
        between_scatter = self.counts * ratio * np.square(delta).sum(axis=-1)
        means = np.where(
            ratio[..., None] < 1, self.means + ratio[..., None] * delta, other.means
        )
        return Moments(counts, means, self.scatter + other.scatter + between_scatter)

    @property
    def group_sizes(self) -> np.ndarray:
        """The number of points in each group."""
        return self.counts.sum(axis=-2)

    def total_costs(self, centers: np.ndarray) -> np.ndarray:
        """Sum squared distances to ``centers`` per cluster and group, keeping assignments fixed."""
        offsets = self.means - centers[..., None, :]
        return self.scatter + self.counts * np.square(offsets).sum(axis=-1)

    def cost_shares(self, centers: np.ndarray) -> np.ndarray:
        """Return each cluster's contribution to each group's mean cost."""
        return _divide(self.total_costs(centers), self.group_sizes[..., None, :])

    def group_costs(self, centers: np.ndarray) -> np.ndarray:
        """Return each group's mean cost, or 0 for an empty group."""
        return self.cost_shares(centers).sum(axis=-2)

    def cluster_means(self, centers: np.ndarray) -> np.ndarray:
        """Return each cluster's mean, or its current center if the cluster is empty."""
        return self._average(self.counts, centers)

    def blend(self, centers: np.ndarray, group_weights: np.ndarray) -> np.ndarray:
        """Return the centers that minimise the weighted sum of the groups' mean costs.

        A cluster with zero total weight falls back to its unweighted mean.
        """
        weights = group_weights * _divide(self.counts, self.group_sizes[..., None, :])
        return self._average(weights, self.cluster_means(centers))

    def _average(self, weights: np.ndarray, fallback: np.ndarray) -> np.ndarray:
        total_weight = weights.sum(axis=-1, keepdims=True)
        average = (_divide(weights, total_weight)[..., None] * self.means).sum(axis=-2)
        return np.where(total_weight > 0, average, fallback)


class CenterUpdate(NamedTuple):
    """Result of an update step: the new centers, a convergence flag and the group weights."""

    centers: np.ndarray
    settled: np.ndarray
    group_weights: np.ndarray


UpdateRule = Callable[[np.ndarray, Moments], CenterUpdate]


def standard_update(centers: np.ndarray, moments: Moments) -> CenterUpdate:
    """Move each center to its cluster mean; converges when every shift is within tolerance."""
    new_centers = moments.cluster_means(centers)
    sizes = moments.group_sizes
    converged = _vector_norms(new_centers - centers).max(axis=-1) <= SHIFT_TOLERANCE
    return CenterUpdate(
        new_centers, converged, _divide(sizes, sizes.sum(axis=-1, keepdims=True))
    )


def fair_update(centers: np.ndarray, moments: Moments) -> CenterUpdate:
    """Balance the costs of two groups within each cluster independently.

    Converges when the total shift is below ``SHIFT_TOLERANCE``, counting only clusters that contain
    both groups with distinct means.
    """
    weights = _bisect_group_weights(centers, moments, shared=False)
    new_centers = moments.blend(centers, weights)
    mean_a = moments.means[..., 0, :]
    mean_b = moments.means[..., 1, :]
    means_differ = _vector_norms(mean_a - mean_b) > SAME_MEAN_PRECISION * _vector_norms(
        mean_a
    )
    needs_balancing = means_differ & (moments.counts > 0).all(axis=-1)
    shift = (_vector_norms(new_centers - centers) * needs_balancing).sum(axis=-1)
    return CenterUpdate(new_centers, shift < SHIFT_TOLERANCE, weights)


def thorough_fair_update(centers: np.ndarray, moments: Moments) -> CenterUpdate:
    """Apply ``fair_update``, but check convergence on the total shift of all centers."""
    update = fair_update(centers, moments)
    shift = _vector_norms(update.centers - centers).sum(axis=-1)
    return update._replace(settled=shift < SHIFT_TOLERANCE)


def joint_update(centers: np.ndarray, moments: Moments) -> CenterUpdate:
    """Balance the overall costs of two groups using one weight shared by all clusters.

    Converges when the total shift of all centers is below ``SHIFT_TOLERANCE``.
    """
    weights = _bisect_group_weights(centers, moments, shared=True)
    new_centers = moments.blend(centers, weights)
    shift = _vector_norms(new_centers - centers).sum(axis=-1)
    return CenterUpdate(new_centers, shift < SHIFT_TOLERANCE, weights[..., 0, :])


def minimax_update(centers: np.ndarray, moments: Moments) -> CenterUpdate:
    """Minimise the maximum mean cost across any number of groups, for a single model.

    For any group weights, the minimum weighted cost is a lower bound on the objective.
    Multiplicative weight updates raise that bound until the best centers found reach it. If the
    input centers are already within ``MINIMAX_GAP`` of the bound, they are returned unchanged and
    marked as converged. If ``MINIMAX_TRIALS`` is exhausted first, the best centers so far are
    returned with a warning.
    """
    current_cost = moments.group_costs(centers).max()
    best_centers, best_cost = centers, current_cost
    weights = trial_weights = _divide(moments.group_sizes, moments.group_sizes.sum())
    lower_bound, gradient, step_size = 0.0, 0.0, 1.0
    for _ in range(MINIMAX_TRIALS):
        candidate = moments.blend(centers, trial_weights)
        costs = moments.group_costs(candidate)
        if costs.max() < best_cost:
            best_centers, best_cost = candidate, costs.max()
        if trial_weights @ costs > lower_bound:
            weights = trial_weights
            lower_bound = trial_weights @ costs
            gradient = costs / costs.max() - 1
            step_size = step_size * 1.5
        else:
            step_size /= 2
        if best_cost <= lower_bound * (1 + MINIMAX_GAP / 20):
            break
        trial_weights = weights * np.exp((step_size * gradient).clip(min=-2))
        trial_weights /= trial_weights.sum()
    else:
        warnings.warn(
            f"the minimax step did not converge in {MINIMAX_TRIALS} trials",
            stacklevel=2,
        )
    converged = current_cost <= lower_bound * (1 + MINIMAX_GAP)
    return CenterUpdate(centers if converged else best_centers, converged, weights)


UPDATE_RULES: dict[str, UpdateRule] = {
    "standard": standard_update,
    "fair": fair_update,
    "fair_thorough": thorough_fair_update,
    "joint": joint_update,
    "minimax": minimax_update,
}


def _bisect_group_weights(
    centers: np.ndarray, moments: Moments, shared: bool
) -> np.ndarray:
    """Bisect for weights that equalize two groups' costs, per cluster or overall if ``shared``."""
    if moments.counts.shape[-1] != 2:
        raise ValueError(
            "fair and joint training need two groups; use minimax for more"
        )
    weights = np.array([0.5, 0.5])
    for step_exponent in range(2, BALANCE_TRIALS + 1):
        costs = moments.cost_shares(moments.blend(centers, weights))
        if shared:
            costs = costs.sum(axis=-2, keepdims=True)
        gaps = costs - costs[..., ::-1]
        weights = (
            weights
            + np.sign(gaps) * (np.abs(gaps) >= BALANCE_TOLERANCE) / 2**step_exponent
        )
    return weights


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=-1)
