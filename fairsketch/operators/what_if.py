"""What-if analysis of how changing the centers affects each group, without retraining."""

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.vectors import (
    MAX_UNROLLED_DIMENSION,
    array_distance_sql,
    doubles_sql,
    squared_distance_sql,
)
from fairsketch.operators.assignment import (
    assign_clusters,
    coordinate_names,
    coordinates_sql,
)
from fairsketch.operators.audit import cost_aggregates, evaluate_center_sets
from fairsketch.operators.centers import (
    all_centers_window,
    as_centers,
    join_all_centers,
)
from fairsketch.operators.moments import PointSet
from fairsketch.operators.points import A_AND_REST, GroupPair
from fairsketch.validation import require_at_least


def center_change_impact(
    points: DataFrame,
    old_centers: ArrayLike,
    new_centers: ArrayLike,
    groups: GroupPair = A_AND_REST,
) -> DataFrame:
    """Compare two center sets, with counts and mean costs by old cluster, new cluster and group."""
    for prefix, centers in (("old", old_centers), ("new", new_centers)):
        renames = {"cluster_no": f"{prefix}_cluster_no", "sq_dist": f"{prefix}_sq_dist"}
        points = assign_clusters(points, centers).withColumnsRenamed(renames)
    old_cost = F.col("old_sq_dist")
    new_cost = F.col("new_sq_dist")
    return points.groupBy(
        "old_cluster_no", "new_cluster_no", groups.letter.alias("grp")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(new_cost < old_cost).alias("n_better"),
        F.count_if(new_cost > old_cost).alias("n_worse"),
        F.avg(old_cost).alias("old_cost"),
        F.avg(new_cost).alias("new_cost"),
    )


def center_removal_impact(
    points: DataFrame, centers: ArrayLike, groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Compute the reassigned point count and group costs for removing each center individually.

    One scan covers all centers, because removing a center only reassigns its own points, each to
    its second-nearest center.
    """
    cost = F.col("sq_dist")
    penalty = F.col("next_sq_dist") - F.col("sq_dist")
    totals_df = (
        assign_clusters(points, centers, runner_up=True)
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("n_moved"),
            *_group_totals(groups, cost=cost, penalty=penalty),
        )
    )

    def cost_without_center(group: str) -> Column:
        total = F.sum(f"cost_{group}").over(all_centers_window()) + F.col(
            f"penalty_{group}"
        )
        return F.try_divide(total, F.sum(f"n_{group}").over(all_centers_window()))

    report_df = join_all_centers(totals_df, centers).fillna(0)
    cost_cols = _cost_columns(cost_without_center("a"), cost_without_center("b"))
    return report_df.select("cluster_no", "n_moved", *cost_cols)


def center_addition_impact(
    points: DataFrame,
    centers: ArrayLike,
    sites: ArrayLike,
    groups: GroupPair = A_AND_REST,
) -> DataFrame:
    """Compute the reassigned point counts and group costs for adding each candidate site.

    One scan covers all sites. A point contributes only to sites closer than its current center,
    and to a sentinel site treated as being at distance 0 from every point. The sentinel's savings
    therefore equal the baseline total costs.
    """
    sites = as_centers(sites)
    if sites.shape[1] != as_centers(centers).shape[1]:
        raise ValueError("the sites and the centers differ in dimension")
    sentinel_index = len(sites)
    sites_with_sentinel = np.vstack([sites, np.zeros_like(sites[0])])
    is_sentinel = F.col("cluster_no") == sentinel_index

    assigned_df = assign_clusters(points, centers).select("features", "grp", "sq_dist")
    saving = F.col("sq_dist") - F.when(is_sentinel, 0.0).otherwise(
        F.col("site_sq_dist")
    )
    totals_df = (
        _distances_to_sites(assigned_df, sites_with_sentinel)
        .filter(is_sentinel | (F.col("site_sq_dist") < F.col("sq_dist")))
        .groupBy("cluster_no")
        .agg(*_group_totals(groups, saving=saving))
    )

    def cost_with_site(group: str) -> Column:
        group_size, baseline_cost = (
            F.max(F.when(is_sentinel, F.col(f"{name}_{group}"))).over(
                all_centers_window()
            )
            for name in ("n", "saving")
        )
        return F.try_divide(baseline_cost - F.col(f"saving_{group}"), group_size)

    report_df = join_all_centers(totals_df, sites_with_sentinel).fillna(0)
    return report_df.select(
        F.col("cluster_no").alias("site_no"),
        F.col("n_a").alias("n_won_a"),
        F.col("n_b").alias("n_won_b"),
        *_cost_columns(cost_with_site("a"), cost_with_site("b")),
    ).filter(F.col("site_no") != sentinel_index)


def fairness_tradeoff_curve(
    points: DataFrame, centers: ArrayLike, steps: int = 10, label_a: str = "A"
) -> DataFrame:
    """Score centers interpolated from the group B means (step 0) to the group A means (last step).

    One scan computes the group means of the current clusters, and a second scores all steps.
    """
    require_at_least(1, steps=steps)
    centers = as_centers(centers)
    (moments,) = PointSet.of(points, [label_a]).measure([centers])
    weights = np.linspace((0, 1), (1, 0), steps + 1)
    center_sets = {
        str(step): moments.blend(centers, pair) for step, pair in enumerate(weights)
    }
    scores_df = evaluate_center_sets(
        points, center_sets, cost_aggregates(GroupPair(label_a))
    )
    return scores_df.select(
        F.col("set_no").alias("step_no"), "delta", "cost_a", "cost_b", "phi"
    )


def _distances_to_sites(points: DataFrame, sites: np.ndarray) -> DataFrame:
    """Explode to one row per point and site, adding ``cluster_no`` and ``site_sq_dist``."""
    dimension = sites.shape[1]
    if dimension <= MAX_UNROLLED_DIMENSION:
        points = points.selectExpr("*", *coordinates_sql("features", dimension))
        fields = [f"site.col{axis + 1}" for axis in range(dimension)]
        sql_type, distance_sql = "struct", squared_distance_sql(
            coordinate_names(dimension), fields
        )
    else:
        sql_type, distance_sql = "array", array_distance_sql("features", "site")
    sites_sql = ", ".join(f"{sql_type}({doubles_sql(site)})" for site in sites)
    exploded_df = points.selectExpr(
        "*", f"posexplode(array({sites_sql})) AS (cluster_no, site)"
    )
    return exploded_df.withColumn("site_sq_dist", F.expr(distance_sql))


def _group_totals(groups: GroupPair, **metrics: Column) -> list[Column]:
    """Build per-group aggregates, suffixed ``_a`` and ``_b``: the count ``n`` and metric sums."""
    return [
        F.sum(F.when(is_member, metric)).alias(f"{name}_{group}")
        for group, is_member in (("a", groups.is_a), ("b", groups.is_b))
        for name, metric in {"n": F.lit(1), **metrics}.items()
    ]


def _cost_columns(mean_a: Column, mean_b: Column) -> list[Column]:
    cost_a = F.greatest(mean_a, F.lit(0.0))
    cost_b = F.greatest(mean_b, F.lit(0.0))
    return [
        cost_a.alias("cost_a"),
        cost_b.alias("cost_b"),
        F.greatest(cost_a, cost_b).alias("phi"),
    ]
