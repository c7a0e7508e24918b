"""Analyze the cost gap between groups: the mean cost of B minus the mean cost of A."""

from collections.abc import Sequence

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.operators.assignment import assign_clusters
from fairsketch.operators.audit import cluster_composition
from fairsketch.operators.centers import all_centers_window
from fairsketch.operators.points import A_AND_REST, GroupPair


def cost_gap_breakdown(
    points: DataFrame, centers: ArrayLike, groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Decompose the overall gap into two additive terms per cluster (Kitagawa, 1955).

    ``service_gap`` comes from the groups having different mean costs within the cluster, and can be
    closed by moving its center. ``location_gap`` comes from the groups being assigned to the cluster
    in different proportions, and indicates that high-cost clusters need more centers.
    """
    share_a, share_b = (
        F.try_divide(n, F.sum(n).over(all_centers_window())) for n in ("n_a", "n_b")
    )
    # If a group is absent from a cluster, use the other group's cost so the service gap is zero.
    cost_a = F.coalesce("cost_a", "cost_b", F.lit(0.0))
    cost_b = F.coalesce("cost_b", "cost_a", F.lit(0.0))
    return cluster_composition(points, centers, groups).select(
        "cluster_no",
        share_a.alias("share_a"),
        share_b.alias("share_b"),
        ((share_a + share_b) / 2 * (cost_b - cost_a)).alias("service_gap"),
        ((cost_a + cost_b) / 2 * (share_b - share_a)).alias("location_gap"),
    )


def gap_confidence(
    points: DataFrame,
    centers: ArrayLike,
    by: Sequence[str] = (),
    z_threshold: float = 3.0,
    groups: GroupPair = A_AND_REST,
    min_points: int = 30,
) -> DataFrame:
    """Compute ``gap`` and its ``standard_error`` per key to test for statistical significance.

    ``worse_grp`` is set only if the gap exceeds ``z_threshold`` standard errors and both groups have
    at least ``min_points``: costs are heavily skewed, so the standard error is unreliable for small
    samples. The gap is null if either group is absent.
    """
    costs = [
        F.when(is_member, F.col("sq_dist")) for is_member in (groups.is_a, groups.is_b)
    ]
    variance = sum(F.try_divide(F.var_samp(cost), F.count(cost)) for cost in costs)
    has_min_points = F.least("n_a", "n_b") >= min_points
    is_significant = has_min_points & (
        F.abs("gap") > z_threshold * F.col("standard_error")
    )
    return (
        assign_clusters(points, centers)
        .groupBy(*by)
        .agg(
            F.count(costs[0]).alias("n_a"),
            F.count(costs[1]).alias("n_b"),
            (F.avg(costs[1]) - F.avg(costs[0])).alias("gap"),
            F.sqrt(variance).alias("standard_error"),
        )
        .withColumn(
            "worse_grp", F.when(is_significant, F.expr("if(gap > 0, 'B', 'A')"))
        )
    )
