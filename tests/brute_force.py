"""Brute-force, in-memory reference implementations of the clustering methods."""

import math
from typing import NamedTuple

import numpy as np

from fairsketch.queries import tables_sql
from tests.comparing import run_sql


class Points(NamedTuple):
    """Point coordinates and a boolean mask for membership in group A."""

    positions: np.ndarray
    is_a: np.ndarray

    def take(self, mask) -> "Points":
        return Points(self.positions[mask], self.is_a[mask])

    @property
    def sizes(self) -> tuple[int, int]:
        return int(self.is_a.sum()), int((~self.is_a).sum())


def load(folder: str, source: str, column: str = "grp") -> tuple[Points, np.ndarray]:
    """Load the points of a ``tables_sql`` source, along with the values of ``column``."""
    _, rows = run_sql(
        folder, f"WITH {source} SELECT position, side = 'A', {column} FROM points"
    )
    positions, is_a, column_values = zip(*rows)
    return Points(np.array(positions), np.array(is_a)), np.array(
        column_values, dtype=object
    )


def pickups(folder: str) -> Points:
    return load(folder, tables_sql.PICKUP_POINTS)[0]


def riders(folder: str) -> Points:
    return load(folder, tables_sql.RIDER_POINTS)[0]


def file_points(folder: str) -> Points:
    return load(folder, tables_sql.FILE_POINTS)[0]


def centers(folder: str, set_name: str) -> np.ndarray:
    sql = f"SELECT center FROM center_sets WHERE set_name = '{set_name}' ORDER BY cluster_no"
    return np.array([center for (center,) in run_sql(folder, sql)[1]])


def assign(positions: np.ndarray, center_set) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = np.array(
        [((positions - center) ** 2).sum(axis=1) for center in center_set]
    )
    return squared_distances.argmin(axis=0), squared_distances.min(axis=0)


def mean_cost(positions: np.ndarray, center_set) -> float:
    return assign(positions, center_set)[1].mean() if len(positions) else 0.0


def group_costs(points: Points, center_set) -> tuple[float, float, float]:
    """Return the mean cost of group A, the mean cost of group B, and their maximum."""
    costs = [
        mean_cost(points.positions[mask], center_set)
        for mask in (points.is_a, ~points.is_a)
    ]
    return (*costs, max(costs))


def exact_mean(positions: np.ndarray) -> np.ndarray:
    return positions[0] + (positions - positions[0]).mean(axis=0)


def standard_step(
    points: Points, center_set: np.ndarray, assignments=None
) -> np.ndarray:
    if assignments is None:
        assignments, _ = assign(points.positions, center_set)
    new_centers = center_set.copy()
    for cluster in set(assignments):
        new_centers[cluster] = exact_mean(points.positions[assignments == cluster])
    return new_centers


def fair_step(points: Points, center_set: np.ndarray, joint: bool, assignments=None):
    """Return the updated centers, the clusters whose two group means differ, and the final weight.

    Each bisection step places the centers for a candidate weight and recomputes every member's
    distance.
    """
    if assignments is None:
        assignments, _ = assign(points.positions, center_set)
    new_centers = standard_step(points, center_set, assignments)
    groups_by_cluster = {
        cluster: [
            points.positions[(assignments == cluster) & mask]
            for mask in (points.is_a, ~points.is_a)
        ]
        for cluster in set(assignments)
    }
    adjustable_clusters = [
        cluster
        for cluster, (a, b) in groups_by_cluster.items()
        if len(a) and len(b) and (exact_mean(a) != exact_mean(b)).any()
    ]

    def evaluate_weight(cluster_ids: list[int], weight: float) -> float:
        for cluster in set(cluster_ids) & set(adjustable_clusters):
            a, b = groups_by_cluster[cluster]
            group_weights = (
                weight * len(a) / points.sizes[0],
                (1 - weight) * len(b) / points.sizes[1],
            )
            new_centers[cluster] = np.average(
                [exact_mean(a), exact_mean(b)], axis=0, weights=group_weights
            )
        cost_a, cost_b = (
            sum(
                ((groups_by_cluster[cluster][group] - new_centers[cluster]) ** 2).sum()
                for cluster in cluster_ids
            )
            / max(points.sizes[group], 1)
            for group in (0, 1)
        )
        return cost_a - cost_b

    weight = 0.5
    for cluster_ids in (
        [list(groups_by_cluster)]
        if joint
        else [[cluster] for cluster in adjustable_clusters]
    ):
        low, high = 0.0, 1.0
        for _ in range(10):
            weight = (low + high) / 2
            cost_gap = evaluate_weight(cluster_ids, weight)
            if abs(cost_gap) < 1e-8:
                break
            low, high = (weight, high) if cost_gap > 0 else (low, weight)
    return new_centers, adjustable_clusters, weight


def train(
    points: Points, method: str, initial_centers, max_iter: int
) -> list[np.ndarray]:
    """Return the initial centers followed by the centers after each iteration."""
    history = [np.array(initial_centers, dtype=float)]
    while len(history) <= max_iter:
        if method == "standard":
            new_centers = standard_step(points, history[-1])
        else:
            new_centers, adjustable_clusters, _ = fair_step(
                points, history[-1], joint=method == "joint"
            )
        shifts = np.array([math.dist(*pair) for pair in zip(new_centers, history[-1])])
        history.append(new_centers)
        if method == "standard" and shifts.max() <= 1e-4:
            break
        if (
            method != "standard"
            and (shifts[adjustable_clusters] if method == "fair" else shifts).sum()
            < 1e-4
        ):
            break
    return history
