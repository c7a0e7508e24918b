"""Per-group costs of every possible swap of one chosen site for another site."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

PAIRS_AT_ONCE = 2**16


def compute_site_distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each site."""
    return sum(
        np.square(point_x[:, None] - site_x)
        for point_x, site_x in zip(points.T, sites.T)
    )


def compute_swap_costs(
    points: np.ndarray, weights: np.ndarray, sites: np.ndarray, chosen: Sequence[int]
) -> np.ndarray:
    """Return total costs by ``[group, i, site]``, where ``site`` replaces the i-th chosen site.

    ``weights`` has one row per group and one column per point. A point falls back to its
    second-nearest site only if its nearest is removed, so evaluating all swaps takes just two
    passes over the distances (Schubert and Rousseeuw, 2021).
    """
    totals = np.zeros((len(weights), len(chosen), len(sites)))
    chunk_size = max(PAIRS_AT_ONCE // len(sites), 1)
    for start in range(0, len(points), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances = compute_site_distances(points[chunk], sites)
        chunk_weights = weights[:, chunk]
        chosen_dists = np.column_stack(
            [distances[:, chosen], np.full(len(distances), np.inf)]
        )
        nearest, (cost, runner_up) = (
            chosen_dists.argmin(axis=1),
            np.partition(chosen_dists, 1, axis=1).T[:2],
        )
        cost_after_add = np.minimum(distances, cost[:, None])
        removal_loss = np.minimum(distances, runner_up[:, None]) - cost_after_add
        totals += (chunk_weights @ cost_after_add)[:, None]
        for i in np.unique(nearest):
            totals[:, i] += chunk_weights[:, nearest == i] @ removal_loss[nearest == i]
    return totals


def task_swap_totals(
    batches: Iterator[pa.RecordBatch],
    sites: np.ndarray,
    chosen: Sequence[int],
    groups: int,
) -> Iterator[pa.RecordBatch]:
    """Sum ``compute_swap_costs`` over a task's ``features, group_no`` into ``place, total`` rows."""
    totals = np.zeros((groups, len(chosen), len(sites)))
    for batch in batches:
        points = (
            batch["features"].flatten().to_numpy().reshape(len(batch), sites.shape[1])
        )
        is_member = batch["group_no"].to_numpy() == np.arange(groups)[:, None]
        totals += compute_swap_costs(points, is_member.astype(float), sites, chosen)
    yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})
