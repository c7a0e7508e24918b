"""Squared-distance silhouette scores for one batch of points, without pairwise comparisons."""

from typing import NamedTuple

import numpy as np

from fairsketch.functions.nearest import find_nearest


class ClusterStats(NamedTuple):
    """Each cluster's center, point count, mean and mean squared deviation."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def silhouettes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cluster and silhouette score.

        The score is 0 for a singleton cluster or when all other clusters are empty. A point's mean
        squared distance to a cluster is its squared distance to the cluster mean plus the spread.
        """
        clusters, _ = find_nearest(points, self.centers)
        dists_to_means = np.array(
            [np.square(points - mean).sum(axis=1) for mean in self.means]
        )
        distances = (
            dists_to_means + np.where(self.sizes > 0, self.spreads, np.inf)[:, None]
        )
        assigned_idx = (clusters, np.arange(len(points)))
        size = self.sizes[clusters]
        within = distances[assigned_idx] * size / np.maximum(size - 1, 1)
        distances[assigned_idx] = np.inf
        between = distances.min(axis=0)
        denominator = np.maximum(within, between)
        is_defined = (size > 1) & (denominator > 0) & (denominator < np.inf)
        return clusters, np.divide(
            between - within, denominator, np.zeros(len(size)), where=is_defined
        )
