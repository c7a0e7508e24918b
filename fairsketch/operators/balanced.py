"""Balanced clustering: every cluster contains each group in its overall proportion.

Fair training equalises group costs and keeps each point assigned to its nearest center. Here, some
points are instead assigned to a farther center so that no cluster is dominated by one group.

A price (dual variable) per cluster and group is added to the distance, and each point is softly
assigned to the clusters by the resulting cost. Newton's method finds the prices at which all groups
have the same distribution over clusters, and the centers move to the weighted means of their
points. Every step is one scan that aggregates over all points.
"""

import warnings
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.pricing import SoftAssignmentPricing, AssignmentTotals
from fairsketch.functions.vectors import squared_distance
from fairsketch.operators.audit import cost_aggregates
from fairsketch.operators.centers import all_centers_window, as_centers, centers_frame
from fairsketch.operators.moments import PointSet
from fairsketch.operators.points import A_AND_REST, GroupPair
from fairsketch.operators.seeding import init_centers
from fairsketch.plans.reuse import cached
from fairsketch.validation import NoPointsError, require_at_least

# Annealing schedule for the soft-assignment temperature, relative to the mean cost.
BLUR_SCHEDULE = np.geomspace(0.5, 0.02, 12)
# Imbalance tolerances, as a fraction of all points, for the intermediate and final iterations.
ROUGH_BALANCE, FINAL_BALANCE = 3e-3, 1e-6
LOT_BITS = 53


class BalancedClustering(NamedTuple):
    """The centers, and the input rows with their ``cluster_no`` and ``sq_dist``."""

    centers: np.ndarray
    assignments: DataFrame


def balanced_kmeans(
    points: DataFrame,
    dimension: int,
    k: int,
    labels: Sequence[str] = ("A",),
    key: Sequence[str] | None = None,
    start: ArrayLike | None = None,
    seed: int = 0,
    max_steps: int = 200,
) -> BalancedClustering:
    """Cluster so that each of ``labels``, and the rest, has the same share in every cluster.

    Points on a cluster boundary are assigned by a hash of the seed and their ``key`` columns (all
    columns by default). As a result, the shares hold in expectation even when many points coincide,
    duplicates land in the same cluster, and for given ``start`` centers the result is independent of
    partitioning. Warns with the remaining imbalance if ``max_steps`` Newton steps do not converge.
    """
    require_at_least(1, k=k)
    spark = points.sparkSession
    points = points.drop("cluster_no", "sq_dist")
    passthrough_cols = points.drop("features").columns
    data = PointSet.of(points.dropna(subset="features"), labels, keep=passthrough_cols)
    aligned_features, variance = _align_group_means(data, dimension)
    with cached(
        data.frame.select(aligned_features.alias("features"), "group_no")
    ) as aligned_df:
        aligned_data = PointSet(aligned_df, data.group_count)
        start = (
            init_centers(aligned_data, k, seed) if start is None else as_centers(start)
        )
        pricing = _fit(aligned_data, start, variance, max_steps)

    @F.arrow_udf("int")
    def sample_clusters(
        vectors: pa.Array, groups: pa.Array, uniform_draws: pa.Array
    ) -> pa.Array:
        return pricing.deal(vectors, groups, uniform_draws)

    key_hash = F.xxhash64(F.lit(seed), *(key or points.columns))
    uniform_draw = F.shiftrightunsigned(key_hash, 64 - LOT_BITS) / 2.0**LOT_BITS
    assignments = (
        data.frame.withColumn(
            "cluster_no", sample_clusters(aligned_features, "group_no", uniform_draw)
        )
        .join(F.broadcast(centers_frame(spark, pricing.centers)), "cluster_no", "left")
        .withColumn("sq_dist", squared_distance("features", "center", dimension))
        .select(*points.columns, "cluster_no", "sq_dist")
    )
    return BalancedClustering(pricing.centers, assignments)


def balance_report(
    assignments: DataFrame, centers: np.ndarray, groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Return each non-empty cluster's center, counts, mean cost, and share of B vs. the overall share."""
    global_window = all_centers_window()
    return (
        assignments.groupBy("cluster_no")
        .agg(*cost_aggregates(groups))
        .join(centers_frame(assignments.sparkSession, centers), "cluster_no")
        .select("cluster_no", "center", "n", "n_a", "n_b", "delta")
        .withColumn("share_b", F.col("n_b") / F.col("n"))
        .withColumn(
            "overall_share_b",
            F.sum("n_b").over(global_window) / F.sum("n").over(global_window),
        )
    )


def _align_group_means(data: PointSet, dimension: int) -> tuple[Column, float]:
    """Shift every group onto the overall mean, and return the shifted features and their variance.

    The shift changes the cost of every balanced clustering by the same amount and leaves its centers
    unchanged. It keeps the offset between groups from dominating the structure within them.
    """
    if (first_row := data.frame.select("features").first()) is None:
        raise NoPointsError("there are no points to cluster")
    reference_point = np.array([first_row.features])
    (moments,) = data.measure([reference_point])
    shifts = (moments.cluster_means(reference_point) - moments.means[0]).T.tolist()
    shifted = [
        F.col("features")[axis] + F.lit(shifts[axis])[F.col("group_no")]
        for axis in range(dimension)
    ]
    return F.array(*shifted), moments.scatter.sum() / moments.counts.sum()


def _fit(
    data: PointSet, start: np.ndarray, variance: float, max_steps: int
) -> SoftAssignmentPricing:
    """Alternate between solving for prices and updating centers while lowering the temperature."""
    centers = start
    prices = np.zeros((data.group_count, len(start)))
    mean_cost = variance / len(start)
    min_cost = 1e-9 * variance or 1.0
    for temperature in BLUR_SCHEDULE:
        pricing = SoftAssignmentPricing(
            centers, prices, temperature * max(mean_cost, min_cost)
        )
        tolerance = FINAL_BALANCE if temperature == BLUR_SCHEDULE[-1] else ROUGH_BALANCE
        pricing, totals = _solve_dual(data, pricing, tolerance, max_steps)
        sizes = totals.shares.sum(axis=0)[:, None]
        centers = np.divide(
            totals.positions, sizes, out=centers.copy(), where=sizes > 0
        )
        prices, mean_cost = pricing.prices, totals.cost
    return pricing


def _solve_dual(
    data: PointSet, pricing: SoftAssignmentPricing, tolerance: float, max_steps: int
) -> tuple[SoftAssignmentPricing, AssignmentTotals]:
    """Maximise the concave dual with damped Newton steps. Its gradient is the cluster imbalance."""
    totals, damping = _measure(data, pricing), 1e-3
    # Constrain each cluster's prices to sum to zero when weighted by group share.
    centering = np.eye(data.group_count) - totals.shares.sum(axis=1)
    projection = np.kron(centering, np.eye(len(pricing.centers)))
    blocks = np.split(projection, data.group_count)
    steps = 0
    while np.abs(imbalance := totals.shares.ravel() @ projection).max() >= tolerance:
        if (steps := steps + 1) > max_steps:
            detail = f"a cluster is off by {np.abs(imbalance).max():.2g} of all points"
            warnings.warn(f"balancing did not converge: {detail}", stacklevel=4)
            break
        hessian = damping * np.eye(len(imbalance))
        for block, shares, overlaps in zip(blocks, totals.shares, totals.overlaps):
            hessian += block.T @ (np.diag(shares) - overlaps) @ block
        step = (projection @ np.linalg.solve(hessian, imbalance)).reshape(
            pricing.prices.shape
        )
        trial = pricing._replace(prices=pricing.prices + pricing.blur * step)
        if (trial_totals := _measure(data, trial)).dual < totals.dual:
            damping *= 10
        else:
            pricing = trial
            totals = trial_totals
            damping = max(damping / 5, 1e-14)
    return pricing, totals


def _measure(data: PointSet, pricing: SoftAssignmentPricing) -> AssignmentTotals:
    """Compute the assignment totals in one scan by merging per-partition partial sums."""
    partial_sums = data.frame.mapInArrow(pricing.add_up, "slot bigint, total double")
    rows = sorted(partial_sums.groupBy("slot").sum("total").collect())
    return pricing.read_totals(np.array([total for _, total in rows]))
