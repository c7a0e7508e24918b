"""Fair clustering with centers restricted to candidate sites, using swap-based local search.

One scan computes each group's cost for every swap of a chosen site with another site, and the best
swap is applied. The search first runs on a weighted summary of the data (each group's mean around
each site), so that only a few scans of the full dataset are needed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.typing import ArrayLike

from fairsketch.functions.swaps import (
    compute_site_distances,
    compute_swap_costs,
    task_swap_totals,
)
from fairsketch.operators.centers import as_centers
from fairsketch.operators.moments import PointSet
from fairsketch.plans.joins import MAX_BROADCAST_VALUES
from fairsketch.validation import require_at_least

MAX_SITES = 2_000


def select_sites(
    data: PointSet, sites: ArrayLike, k: int, tolerance: float = 1e-3
) -> list[int]:
    """Return sorted indices of ``k`` distinct sites that locally minimize the worst group's cost.

    On the full dataset, no single swap reduces the highest mean group cost by more than the
    relative ``tolerance``. Ties are broken by lowest index, so empty input gives the first ``k``.
    """
    sites = as_centers(sites)
    require_at_least(1, k=k)
    if (
        not k <= len(sites) <= MAX_SITES
        or data.group_count * k * len(sites) > MAX_BROADCAST_VALUES
    ):
        raise ValueError(f"cannot choose {k} of {len(sites)} sites")
    if not 0 < tolerance < 1:
        raise ValueError(f"tolerance must lie between 0 and 1, got {tolerance}")
    (moments,) = data.measure([sites])
    group_sizes = np.maximum(moments.group_sizes, 1)

    means = moments.means.reshape(-1, sites.shape[1])
    weights = np.tile(np.eye(data.group_count), len(sites)) * moments.counts.ravel()
    chosen = _select_greedily(
        compute_site_distances(means, sites), weights / group_sizes[:, None], k
    )
    # The summary omits the scatter around those means, so add it back to each group's cost.
    scatter = moments.scatter.sum(axis=0)[:, None, None]

    def estimate_swap_costs(chosen: list[int]) -> np.ndarray:
        return compute_swap_costs(means, weights, sites, chosen) + scatter

    for cost_fn in (estimate_swap_costs, partial(_compute_swap_totals, data, sites)):
        chosen = _improve_by_swaps(chosen, cost_fn, group_sizes, tolerance)
    return sorted(chosen)


def _select_greedily(
    distances: np.ndarray, normalized_weights: np.ndarray, k: int
) -> list[int]:
    chosen = []
    for _ in range(k):
        phi = (normalized_weights @ distances).max(axis=0)
        phi[chosen] = np.inf
        chosen.append(int(phi.argmin()))
        distances = np.minimum(distances, distances[:, chosen[-1:]])
    return chosen


def _improve_by_swaps(
    chosen: list[int],
    cost_fn: Callable[[list[int]], np.ndarray],
    group_sizes: np.ndarray,
    tolerance: float,
) -> list[int]:
    """Repeatedly apply the best swap. The minimum relative improvement guarantees termination."""
    while True:
        phi = (cost_fn(chosen) / group_sizes[:, None, None]).max(axis=0)
        current_cost = phi[0, chosen[0]]
        phi[:, chosen] = np.inf
        position, site = np.unravel_index(phi.argmin(), phi.shape)
        if not phi[position, site] < current_cost * (1 - tolerance):
            return chosen
        chosen = [*chosen[:position], int(site), *chosen[position + 1 :]]


def _compute_swap_totals(
    data: PointSet, sites: np.ndarray, chosen: list[int]
) -> np.ndarray:
    partition_fn = partial(
        task_swap_totals, sites=sites, chosen=chosen, groups=data.group_count
    )
    points = data.frame.select("features", "group_no").dropna()
    sums = (
        points.mapInArrow(partition_fn, "place bigint, total double")
        .groupBy("place")
        .sum("total")
    )
    flat_indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    totals = np.zeros((data.group_count, len(chosen), len(sites)))
    totals.flat[flat_indices] = values
    return totals
