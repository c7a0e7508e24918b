"""Exact nearest-center search for one Arrow batch of points.

Both optimizations only prune centers that cannot be the nearest. Final distances are summed axis by
axis, exactly as in the generated JVM code, and ties go to the lowest center index.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

MAX_BOX_DIMENSION = 4
MIN_CENTERS_TO_PRUNE = 24
MAX_CENTERS_TO_SWEEP = 100
SMALL_PAIR_COUNT = 2**16
BLOCK_PAIR_COUNT = 2**18

NearestResult = tuple[np.ndarray, np.ndarray]


def find_nearest(points: np.ndarray, centers: np.ndarray) -> NearestResult:
    """Return the index of each point's nearest center and the squared distance to it."""
    if points.shape[1] <= MAX_BOX_DIMENSION:
        clusters = _search_bounding_boxes(points, centers)
    else:
        blocks = np.array_split(
            points, 1 + len(points) * len(centers) // BLOCK_PAIR_COUNT
        )
        clusters = np.concatenate([_search_matmul(block, centers) for block in blocks])
    return clusters, _squared_distance(points, centers[clusters])


def assign_batch(
    vectors: pa.Array, center_sets: Sequence[np.ndarray], runner_up: bool
) -> pa.Array:
    """Return each vector's nearest-center match in every center set, or null for a null vector."""
    points = _to_point_matrix(vectors.drop_null(), center_sets[0].shape[1])
    clusters, costs = zip(*(find_nearest(points, centers) for centers in center_sets))
    fields = {
        "cluster_no": np.array(clusters, dtype=np.int32),
        "sq_dist": np.array(costs),
    }
    if runner_up:
        pairs = zip(center_sets, clusters)
        fields["next_sq_dist"] = np.array(
            [_compute_runner_up_costs(points, *pair) for pair in pairs]
        )
    matches = pa.StructArray.from_arrays(
        [field.T.ravel() for field in fields.values()], fields
    )
    end_offsets = np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False)) * len(
        center_sets
    )
    offsets = pa.array(np.append(0, end_offsets), pa.int32())
    return pa.ListArray.from_arrays(offsets, matches, mask=vectors.is_null())


def compute_batch_costs(
    vectors: pa.Array, center_sets: Sequence[np.ndarray]
) -> pa.Array:
    """Return each vector's cost under every center set. Vectors must not be null."""
    points = _to_point_matrix(vectors, center_sets[0].shape[1])
    costs = np.column_stack(
        [_compute_min_costs(points, centers) for centers in center_sets]
    )
    return pa.ListArray.from_arrays(
        np.arange(0, costs.size + 1, len(center_sets)), costs.ravel()
    )


def _to_point_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    if (vectors.value_lengths().to_numpy() != dimension).any():
        raise ValueError(
            f"the centers have dimension {dimension}, but a point does not"
        )
    points = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
    return np.asfortranarray(points, dtype=float)


def _compute_min_costs(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest center.

    With few centers, a running minimum is much cheaper than computing the argmin.
    """
    if points.shape[1] > MAX_BOX_DIMENSION or len(centers) > MAX_CENTERS_TO_SWEEP:
        return find_nearest(points, centers)[1]
    return reduce(np.minimum, (_squared_distance(points, center) for center in centers))


def _squared_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        np.square(left[..., axis] - right[..., axis]) for axis in range(left.shape[-1])
    )


def _search_brute_force(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return _squared_distance(points[None], centers[:, None]).argmin(axis=0)


def _search_bounding_boxes(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Recursively split the points at the median, pruning centers by each half's bounding box."""
    if (
        len(centers) < MIN_CENTERS_TO_PRUNE
        or (len(points) - 1) * len(centers) < SMALL_PAIR_COUNT
    ):
        return _search_brute_force(points, centers)
    order = points[:, np.ptp(points, axis=0).argmax()].argpartition(len(points) // 2)
    clusters = np.empty(len(points), dtype=np.intp)
    for indices in np.array_split(order, 2):
        half = np.asfortranarray(points[indices])
        low, high = half.min(axis=0), half.max(axis=0)
        min_dists = _squared_distance(centers, centers.clip(low, high))
        max_dists = _squared_distance(
            centers, np.where(centers - low > high - centers, low, high)
        )
        candidates = np.flatnonzero(min_dists <= max_dists.min())
        clusters[indices] = candidates[
            _search_bounding_boxes(half, centers[candidates])
        ]
    return clusters


def _search_matmul(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Rank centers with one matrix product, using brute force for ties within rounding error."""
    origin = centers.mean(axis=0)
    shifted_points = points - origin
    shifted_centers = centers - origin
    center_norms = np.square(shifted_centers).sum(axis=1)
    scores = shifted_points @ (-2 * shifted_centers.T) + center_norms
    clusters = scores.argmin(axis=1)

    magnitude = np.square(shifted_points).sum(axis=1) + center_norms.max()
    tolerance = 8 * (points.shape[1] + 2) * np.finfo(float).eps * magnitude
    threshold = scores[np.arange(len(points)), clusters] + tolerance
    is_ambiguous = np.count_nonzero(scores <= threshold[:, None], axis=1) != 1
    clusters[is_ambiguous] = _search_brute_force(points[is_ambiguous], centers)
    return clusters


def _compute_runner_up_costs(
    points: np.ndarray, centers: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    costs = np.empty(len(points))
    for cluster in np.unique(clusters):
        is_member = clusters == cluster
        _, costs[is_member] = find_nearest(
            points[is_member], np.delete(centers, cluster, axis=0)
        )
    return costs
