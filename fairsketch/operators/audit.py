"""Per-group cost and fairness metrics for given cluster centers.

A point's cost is its squared distance to the nearest center. ``delta``, the standard k-means
objective, is the mean cost of all points. ``phi``, the fair objective, is the larger of the two
groups' mean costs, where an empty group costs 0. Every audit is one scan with a map-side aggregation.
"""

from collections.abc import Mapping, Sequence

from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.operators.assignment import assign_clusters, compute_center_set_costs
from fairsketch.operators.centers import all_centers_window, join_all_centers
from fairsketch.operators.points import A_AND_B, A_AND_REST, GroupPair
from fairsketch.operators.ranking import first_k_distinct_rows
from fairsketch.plans.frames import local_frame
from fairsketch.plans.joins import broadcast_if_small

QUANTILE_ACCURACY = 2_000
# Relative tolerance for ties: smaller differences come from floating-point summation order.
TIE_PRECISION = 1e-12


def cost_aggregates(groups: GroupPair = A_AND_REST) -> list[Column]:
    """Return aggregates over assigned points: n, n_a, n_b, delta, cost_a, cost_b and phi."""
    cost_a = _mean_cost(groups.is_a)
    cost_b = _mean_cost(groups.is_b)
    return [
        F.count("*").alias("n"),
        F.count_if(groups.is_a).alias("n_a"),
        F.count_if(groups.is_b).alias("n_b"),
        F.avg("sq_dist").alias("delta"),
        cost_a.alias("cost_a"),
        cost_b.alias("cost_b"),
        F.greatest(cost_a, cost_b).alias("phi"),
    ]


def objectives(
    points: DataFrame,
    centers: ArrayLike,
    by: Sequence[str | Column] = (),
    groups: GroupPair = A_AND_REST,
) -> DataFrame:
    """Compute the ``cost_aggregates`` for one center set, overall or grouped by ``by``."""
    return assign_clusters(points, centers).groupBy(*by).agg(*cost_aggregates(groups))


def evaluate_center_sets(
    points: DataFrame,
    center_sets: Mapping[str, ArrayLike],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row per set with ``set_no``, ``set_name``, ``k`` and the aggregates, in one scan.

    For empty input, ``delta`` is null and every other aggregate is 0.
    """
    rows = [
        (set_no, name, len(centers))
        for set_no, (name, centers) in enumerate(center_sets.items())
    ]
    sets_df = local_frame(
        points.sparkSession, rows, "set_no int, set_name string, k int"
    )
    scores = (
        compute_center_set_costs(points, list(center_sets.values()))
        .groupBy("set_no")
        .agg(*aggregates)
    )
    report = sets_df.join(broadcast_if_small(scores, len(rows)), "set_no", "left")
    return report.fillna(0, [name for name in scores.columns if name != "delta"])


def standard_objective(
    points: DataFrame, center_sets: Mapping[str, ArrayLike]
) -> DataFrame:
    """Return the point count and ``delta`` for each named center set."""
    report = evaluate_center_sets(points, center_sets, cost_aggregates())
    return report.select("set_name", "k", "n", "delta")


def fair_objective(
    points: DataFrame, center_sets: Mapping[str, ArrayLike], labels: GroupPair = A_AND_B
) -> DataFrame:
    """Return group costs and ``phi`` for each named center set, flagging the fairest as ``is_best``.

    ``phi`` compares label A with all other points, and ``phi_strict`` with label B only. Ties go to
    the set name that sorts first.
    """
    phi_strict = F.greatest(_mean_cost(labels.is_a), _mean_cost(labels.is_b)).alias(
        "phi_strict"
    )
    aggregates = [*cost_aggregates(GroupPair(labels.a)), phi_strict]
    global_window = Window.partitionBy()
    is_fairest = F.col("phi") <= F.min("phi").over(global_window) * (1 + TIE_PRECISION)
    return (
        evaluate_center_sets(points, center_sets, aggregates)
        .withColumn("contender", F.when(is_fairest, F.col("set_name")))
        .withColumn(
            "is_best", F.col("set_name") == F.min("contender").over(global_window)
        )
        .select("set_name", "k", "cost_a", "cost_b", "phi", "phi_strict", "is_best")
    )


def group_costs(points: DataFrame, centers: ArrayLike) -> DataFrame:
    """Return the count, total cost and mean cost for each raw group label, including null."""
    return (
        assign_clusters(points, centers)
        .groupBy("grp")
        .agg(
            F.count("*").alias("n"),
            F.sum("sq_dist").alias("total_cost"),
            F.avg("sq_dist").alias("mean_cost"),
        )
    )


def cluster_composition(
    points: DataFrame, centers: ArrayLike, groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Return each center with its per-group counts and mean costs (null for an empty group)."""
    return _cluster_totals(points, centers, groups).select(
        "cluster_no",
        "center",
        "n_a",
        "n_b",
        (F.col("n") - F.col("n_a") - F.col("n_b")).alias("n_other"),
        F.try_divide("sum_a", "n_a").alias("cost_a"),
        F.try_divide("sum_b", "n_b").alias("cost_b"),
    )


def clustering_audit(
    points: DataFrame, centers: ArrayLike, groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Return each center with its per-group counts and the overall totals, ``delta`` and ``phi``.

    ``total_b`` counts all points outside group A, even when group B is a single label.
    """

    def grand_total(column: str) -> Column:
        return F.sum(column).over(all_centers_window())

    cost_a = F.try_divide(grand_total("sum_a"), grand_total("n_a"))
    cost_b = F.try_divide(grand_total("sum_b"), grand_total("n_b"))
    return _cluster_totals(points, centers, groups).select(
        "cluster_no",
        "center",
        "n_a",
        "n_b",
        grand_total("n").alias("total_n"),
        grand_total("n_a").alias("total_a"),
        (grand_total("n") - grand_total("n_a")).alias("total_b"),
        F.try_divide(grand_total("sum_all"), grand_total("n")).alias("delta"),
        F.greatest(cost_a, cost_b, F.lit(0.0)).alias("phi"),
    )


def fairness_cube(
    points: DataFrame,
    centers: ArrayLike,
    by: Mapping[str, str],
    groups: GroupPair = A_AND_REST,
) -> DataFrame:
    """Compute the ``cost_aggregates`` over a cube of columns, which may include ``cluster_no``.

    ``by`` maps each column to the name of a flag that says whether a row is grouped by that column,
    which distinguishes subtotals from null values. The points are scanned and aggregated once, and
    all subtotals are rolled up from the finest-grained aggregate.
    """
    base_totals = (
        assign_clusters(points, centers).groupBy(*by).agg(*_cost_totals(groups))
    )
    cost_a, cost_b = (
        F.coalesce(F.try_divide(F.sum(f"sum_{group}"), F.sum(f"n_{group}")), F.lit(0.0))
        for group in "ab"
    )
    aggregates = {name: F.sum(name) for name in ("n", "n_a", "n_b")} | {
        "delta": F.sum("sum_all") / F.sum("n"),
        "cost_a": cost_a,
        "cost_b": cost_b,
        "phi": F.greatest(cost_a, cost_b),
    }
    flags = {flag: F.grouping(column) == 0 for column, flag in by.items()}
    cube = base_totals.cube(*by).agg(
        *(value.alias(name) for name, value in (flags | aggregates).items())
    )
    return cube.select(*flags, *by, *aggregates)


def daily_fairness_drift(
    points: DataFrame, centers: ArrayLike, time_col: str, groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Return the objectives per ``day``, with ``phi_ratio`` relative to the previous calendar day."""
    # An unpartitioned window is safe here because the aggregate has only one row per day.
    day_window = Window.orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(day_window)) == 1
    ratio = F.when(is_consecutive, F.try_divide("phi", F.lag("phi").over(day_window)))
    daily = objectives(
        points, centers, [F.col(time_col).cast("date").alias("day")], groups
    )
    return daily.withColumn("phi_ratio", ratio)


def group_cost_quantiles(
    points: DataFrame,
    centers: ArrayLike,
    percentiles: Sequence[int] = (50, 90, 99),
    groups: GroupPair = A_AND_REST,
) -> DataFrame:
    """Return the count, maximum cost and cost percentiles (``p50``, ...) per cluster and group.

    The percentiles come from mergeable sketches with a rank error of ``1 / QUANTILE_ACCURACY``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        assign_clusters(points, centers)
        .groupBy("cluster_no", groups.letter.alias("grp"))
        .agg(
            F.count("*").alias("n"),
            F.max("sq_dist").alias("max_cost"),
            F.percentile_approx("sq_dist", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_cols = {
        f"p{percentile}": F.col("quantiles")[index]
        for index, percentile in enumerate(percentiles)
    }
    return summaries.withColumns(percentile_cols).drop("quantiles")


def worst_served_points(
    points: DataFrame,
    centers: ArrayLike,
    key: str,
    limit: int,
    groups: GroupPair = A_AND_REST,
) -> DataFrame:
    """Return the ``limit`` highest-cost points per cluster and group, counting duplicates once."""
    costs = assign_clusters(points, centers).select(
        "cluster_no", groups.letter.alias("grp"), key, "sq_dist"
    )
    top_costs = first_k_distinct_rows(
        costs, [F.desc("sq_dist"), key], limit, ["cluster_no", "grp"]
    )
    return top_costs.select("cluster_no", "grp", "place_no", key, "sq_dist")


def _mean_cost(is_member: Column) -> Column:
    return F.coalesce(F.avg(F.when(is_member, F.col("sq_dist"))), F.lit(0.0))


def _cost_totals(groups: GroupPair) -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.count_if(groups.is_a).alias("n_a"),
        F.count_if(groups.is_b).alias("n_b"),
        F.sum("sq_dist").alias("sum_all"),
        F.sum(F.when(groups.is_a, F.col("sq_dist"))).alias("sum_a"),
        F.sum(F.when(groups.is_b, F.col("sq_dist"))).alias("sum_b"),
    ]


def _cluster_totals(
    points: DataFrame, centers: ArrayLike, groups: GroupPair
) -> DataFrame:
    totals = (
        assign_clusters(points, centers)
        .groupBy("cluster_no")
        .agg(*_cost_totals(groups))
    )
    return join_all_centers(totals, centers).fillna(0)
