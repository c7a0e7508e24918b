"""Assignment and training for center sets that are too large to broadcast.

A center table has rows of ``cluster_no`` (unique, not necessarily contiguous) and ``center``, and
may grow with the data. It is never collected or broadcast. Each iteration finds the nearest centers
with a spatial join, aggregates the moments per cluster, and updates the centers on the executors.
Only global aggregates reach the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.center_batches import CenterBatch, find_balancing_weight
from fairsketch.functions.center_updates import SHIFT_TOLERANCE
from fairsketch.functions.guards import fail_on_invalid_rows
from fairsketch.functions.vectors import is_finite_vector, squared_distance
from fairsketch.operators.points import GroupPair
from fairsketch.operators.spatial_join import CELL_ROWS, nearest_join
from fairsketch.plans.reuse import checkpointed, materialize
from fairsketch.plans.storage import scratch_folder
from fairsketch.validation import require_at_least

TABLE_METHODS = ("standard", "fair_thorough", "joint")


class TrainedTable(NamedTuple):
    """Rows of ``cluster_no, center, n_a, n_b``, the iteration count, and each group's mean cost."""

    centers: DataFrame
    rounds: int
    cost_a: float
    cost_b: float

    @property
    def phi(self) -> float:
        """The larger of the two groups' mean costs."""
        return max(self.cost_a, self.cost_b)


def grid_centers(points: DataFrame, key: str, spacing: float) -> DataFrame:
    """Pick one initial center per non-empty grid cell: the point with the lowest ``key``."""
    if not spacing > 0:
        raise ValueError(f"spacing must be positive, got {spacing}")
    cell = F.transform("features", lambda coordinate: F.floor(coordinate / spacing))
    point = F.struct(
        F.col(key).cast("bigint").alias("cluster_no"), F.expr("features AS center")
    )
    cells = points.dropna(subset="features").groupBy(cell)
    return cells.agg(F.min(point).alias("first")).select("first.*")


def assign_from_table(
    points: DataFrame,
    centers: DataFrame,
    key: str,
    dimension: int,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Add ``cluster_no`` and ``sq_dist`` to points with a unique integer ``key``.

    Ties go to the lowest cluster number. Points with null features are dropped, and both columns
    are null if ``centers`` is empty. The query fails if a center is not a finite vector.
    """
    is_valid = is_finite_vector(F.col("center"), dimension).eqNullSafe(True)
    centers = fail_on_invalid_rows(
        centers, ~is_valid, F.lit(f"expected finite centers of length {dimension}")
    )
    centers = centers.select(
        F.col("cluster_no").alias(key),
        F.col("center").cast("array<double>").alias("features"),
    )
    points = points.drop("cluster_no", "sq_dist")
    matched = nearest_join(
        points, centers, key, dimension, cell_rows, carry=F.struct("*")
    )
    return matched.selectExpr("carried.*", "nearest_id AS cluster_no", "sq_dist")


def train_center_table(
    points: DataFrame,
    initial_centers: DataFrame,
    dimension: int,
    method: str = "joint",
    max_iter: int = 10,
    label_a: str = "A",
    cell_rows: int = CELL_ROWS,
) -> TrainedTable:
    """Train a center table from ``initial_centers``, matching what ``train`` gives for small models.

    Group B is every point outside group A. Points with identical features are deduplicated before
    the join and weighted by their count. A center with no points is left unchanged.
    """
    if method not in TABLE_METHODS:
        raise ValueError(f"method must be one of {TABLE_METHODS}, got {method!r}")
    require_at_least(0, max_iter=max_iter)
    centers = initial_centers.selectExpr(
        "bigint(cluster_no) cluster_no", "cast(center AS array<double>)"
    )
    with scratch_folder(points.sparkSession, "center-table") as scratch_dir:
        positions = materialize(
            _distinct_positions(points, GroupPair(label_a)), f"{scratch_dir}/positions"
        )
        group_sizes = np.array(
            [size or 0 for size in positions.agg(F.sum("n_a"), F.sum("n_b")).first()]
        )
        centers, converged = (
            materialize(centers, f"{scratch_dir}/start"),
            not group_sizes.any(),
        )
        if group_sizes.any() and centers.isEmpty():
            raise ValueError("expected at least one center")
        for iteration in range(max_iter + 1):
            assigned = assign_from_table(positions, centers, "id", dimension, cell_rows)
            cluster_stats = materialize(
                _measure(assigned, centers, dimension),
                f"{scratch_dir}/sums-{iteration}",
            )
            if converged or iteration == max_iter:
                break
            updates = cluster_stats.select(
                "cluster_no",
                "center",
                _updated_center_column(cluster_stats, method, group_sizes),
            )
            updates = materialize(updates, f"{scratch_dir}/moves-{iteration}")
            converged = _has_converged(updates, method, dimension)
            centers = updates.selectExpr("cluster_no", "moved AS center")
        costs = cluster_stats.selectExpr(
            "sum(totals[0][1])", "sum(totals[1][1])"
        ).first()
        counts = ["bigint(totals[0][0]) AS n_a", "bigint(totals[1][0]) AS n_b"]
        trained = checkpointed(
            cluster_stats.selectExpr("cluster_no", "center", *counts)
        )
    mean_costs = [
        (cost or 0.0) / max(size, 1) for cost, size in zip(costs, group_sizes.tolist())
    ]
    return TrainedTable(trained, iteration, *mean_costs)


def _distinct_positions(points: DataFrame, groups: GroupPair) -> DataFrame:
    counts = F.count_if(groups.is_a).alias("n_a"), F.count_if(groups.is_b).alias("n_b")
    distinct = points.dropna(subset="features").groupBy("features").agg(*counts)
    return distinct.withColumn("id", F.monotonically_increasing_id())


def _measure(assigned: DataFrame, centers: DataFrame, dimension: int) -> DataFrame:
    """Return every center with ``totals[group] = (count, total cost, *coordinate sums)``."""
    values = ["1D", "sq_dist", *(f"features[{axis}]" for axis in range(dimension))]
    sums = [
        F.array(*(F.expr(f"sum({weight} * {value})") for value in values))
        for weight in ("n_a", "n_b")
    ]
    totals = assigned.groupBy("cluster_no").agg(F.array(*sums).alias("totals"))
    totals_or_zero = F.coalesce("totals", F.lit([[0.0] * len(values)] * 2))
    return centers.join(totals, "cluster_no", "left").withColumn(
        "totals", totals_or_zero
    )


def _updated_center_column(
    cluster_stats: DataFrame, method: str, group_sizes: np.ndarray
) -> Column:
    weight_a = (
        _find_shared_weight(cluster_stats, group_sizes) if method == "joint" else None
    )

    @F.arrow_udf("array<double>")
    def update_centers(centers: pa.Array, totals: pa.Array) -> pa.Array:
        batch = CenterBatch.of(centers, totals, group_sizes)
        return batch.stepped(method) if weight_a is None else batch.blended(weight_a)

    return update_centers("center", "totals").alias("moved")


def _find_shared_weight(cluster_stats: DataFrame, group_sizes: np.ndarray) -> float:
    """Find the balancing weight, evaluating all bisection candidates in one pass over the clusters."""

    def compute_cost_gaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = CenterBatch.of(
                batch["center"], batch["totals"], group_sizes
            ).cost_gaps()
            yield pa.record_batch({"trial": np.arange(len(gaps)), "gap": gaps})

    partial_gaps = cluster_stats.select("center", "totals").mapInArrow(
        compute_cost_gaps, "trial bigint, gap double"
    )
    rows = sorted(partial_gaps.groupBy("trial").sum("gap").collect())
    return find_balancing_weight(np.array([gap for _, gap in rows]))


def _has_converged(updates: DataFrame, method: str, dimension: int) -> bool:
    shift = F.sqrt(squared_distance("center", "moved", dimension))
    max_shift, total_shift = updates.agg(F.max(shift), F.sum(shift)).first()
    return (
        max_shift <= SHIFT_TOLERANCE
        if method == "standard"
        else total_shift < SHIFT_TOLERANCE
    )
