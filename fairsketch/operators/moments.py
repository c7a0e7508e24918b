"""Sufficient statistics for all training methods: counts, sums and costs per cluster and group."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.center_updates import Moments
from fairsketch.functions.vectors import squared_distance, squared_norm
from fairsketch.operators.assignment import assign_clusters, assign_to_center_sets
from fairsketch.operators.centers import as_centers, centers_frame
from fairsketch.operators.points import A_AND_REST, GroupPair
from fairsketch.plans.reuse import cached

# Relative tolerance: scatter below this fraction of the cost it is derived from is rounding error.
SCATTER_PRECISION = 1e-14


@dataclass(frozen=True)
class PointSet:
    """Points projected to the training columns: ``features`` and a zero-based ``group_no``."""

    frame: DataFrame
    group_count: int

    @classmethod
    def of(
        cls,
        points: DataFrame,
        labels: Sequence[str] = ("A",),
        rest: bool = True,
        keep: Sequence[str | Column] = (),
    ) -> "PointSet":
        """Create a point set with one group per label.

        Other points form a final group if ``rest`` is true and are dropped otherwise. ``keep`` lists
        additional columns to retain.
        """
        group_no = F.lit(len(labels))
        for index, label in enumerate(labels):
            group_no = F.when(F.col("grp") == label, index).otherwise(group_no)
        if not rest:
            points = points.filter(F.col("grp").isin(*labels))
        frame = points.select(*keep, "features", group_no.alias("group_no"))
        return cls(frame, len(labels) + rest)

    def measure(self, center_sets: Sequence[np.ndarray]) -> list[Moments]:
        """Compute the moments for each center set in a single scan.

        Uses map-side partial aggregation and collects one row per center set, cluster and group.
        Rows with null features are ignored.
        """
        dimension = center_sets[0].shape[1]
        rows = (
            assign_to_center_sets(self.frame, center_sets)
            .groupBy("set_no", "cluster_no", "group_no")
            .agg(moment_totals(dimension))
            .collect()
        )
        totals = [
            np.zeros((len(centers), self.group_count, 2 + dimension))
            for centers in center_sets
        ]
        for set_no, cluster_no, group_no, values in rows:
            if cluster_no is not None:
                totals[set_no][cluster_no, group_no] = values
        return [Moments.from_totals(*pair) for pair in zip(center_sets, totals)]


@contextmanager
def training_set(
    points: DataFrame, labels: Sequence[str] = ("A",), rest: bool = True
) -> Iterator[PointSet]:
    """Yield a ``PointSet``, cached within the context so later passes skip reading and parsing."""
    point_set = PointSet.of(points, labels, rest)
    with cached(point_set.frame):
        yield point_set


def moment_totals(dimension: int) -> Column:
    """Build the ``totals`` aggregate: an array of the count, total cost and coordinate sums."""
    return F.expr(
        f"array(double(count(*)), sum(sq_dist), {_sums_sql(dimension)}) AS totals"
    )


def cluster_moments(
    points: DataFrame, centers: ArrayLike, groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Compute ``n``, ``sums``, ``means``, ``sq_sum`` and ``scatter`` per non-empty cluster and group.

    ``sq_sum`` is the sum of squared norms; ``scatter`` is the sum of squared distances to ``means``.
    """
    dimension = as_centers(centers).shape[1]
    n, cost = F.col("n"), F.col("cost")
    scatter = cost - n * squared_distance("means", "center", dimension)
    return (
        assign_clusters(points, centers)
        .groupBy("cluster_no", groups.letter.alias("grp"))
        .agg(
            F.count("*").alias("n"),
            F.sum("sq_dist").alias("cost"),
            F.expr(f"array({_sums_sql(dimension)}) AS sums"),
        )
        .join(centers_frame(points.sparkSession, centers), "cluster_no")
        .withColumn("means", F.transform("sums", lambda total: total / n))
        .withColumn(
            "scatter",
            F.when(scatter > SCATTER_PRECISION * cost, scatter).otherwise(0.0),
        )
        .withColumn("sq_sum", F.col("scatter") + n * squared_norm("means", dimension))
        .select("cluster_no", "grp", "n", "sums", "means", "sq_sum", "scatter")
    )


def _sums_sql(dimension: int) -> str:
    return ", ".join(f"sum(features[{axis}])" for axis in range(dimension))
