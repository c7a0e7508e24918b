"""Train one model per key, for any number of keys of any size.

Models are stored as DataFrame rows and never collected to the driver. Each iteration joins the
active models to their points, aggregates the moments, and updates the models in parallel. A key's
points stay distributed; only its 2 * k moment rows are shuffled to a single task.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.center_updates import UPDATE_RULES, Moments
from fairsketch.functions.vectors import doubles_sql
from fairsketch.operators.assignment import assign_to_own_centers
from fairsketch.operators.centers import as_centers
from fairsketch.operators.moments import PointSet, moment_totals
from fairsketch.plans.joins import can_broadcast, join_on_keys, salted_join
from fairsketch.plans.reuse import cached, checkpointed
from fairsketch.validation import require_at_least

KEYED_METHODS = ("standard", "fair", "fair_thorough", "joint")


def train_per_key(
    points: DataFrame,
    by: Sequence[str],
    method: str,
    start: ArrayLike,
    max_iter: int = 10,
    label_a: str = "A",
) -> DataFrame:
    """Train an independent model per key from ``start``, with per-key totals and convergence checks.

    Returns one row per key and center: ``cluster_no``, ``center``, ``rounds``, ``n`` and ``phi``.
    """
    if method not in KEYED_METHODS:
        raise ValueError(f"method must be one of {KEYED_METHODS}, got {method!r}")
    require_at_least(0, max_iter=max_iter)
    start = as_centers(start)
    k, dimension = start.shape

    with cached(PointSet.of(points, [label_a], keep=by).frame) as data:
        models = checkpointed(
            data.groupBy(*by).agg(F.count("*").alias("n"))
        ).selectExpr(
            "*", f"array({doubles_sql(start.flat)}) AS centers", "false AS settled"
        )
        finished_models = []
        active_count = models.count()
        for iteration in range(max_iter + 1):
            with_moments = _measure(data, models, active_count, by, k, dimension)
            updated = checkpointed(
                with_moments.select(*models.columns, _step(method, k, dimension))
            )
            is_final = F.col("settled") | F.lit(iteration == max_iter)
            finished_models.append(
                updated.filter(is_final).withColumn("rounds", F.lit(iteration))
            )
            models = updated.filter(~is_final).select(
                *by, "n", "step.centers", "step.settled"
            )
            active_count = models.count()
            if not active_count:
                break

    center = F.slice("centers", F.col("cluster_no") * dimension + 1, dimension)
    return (
        reduce(DataFrame.unionByName, finished_models)
        .withColumn("cluster_no", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
        .select(*by, "cluster_no", center.alias("center"), "rounds", "n", "step.phi")
    )


def assign_per_key(
    points: DataFrame, trained_models: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``cluster_no`` and ``sq_dist`` using each key's model from ``train_per_key``.

    Points whose key has no model are dropped.
    """
    sorted_centers_sql = "sort_array(collect_list(struct(cluster_no, center)))"
    models = trained_models.groupBy(*by).agg(
        F.expr(f"flatten({sorted_centers_sql}.center) AS centers")
    )
    point_counts = points.groupBy(*by).agg(F.count("*").alias("n"))
    model_count, k, dimension = trained_models.selectExpr(
        "count_if(cluster_no = 0)", "max(cluster_no) + 1", "max(size(center))"
    ).first()
    models = join_on_keys(models, point_counts, by)
    assigned = _assign(points, models, model_count, by, k or 1, dimension or 1)
    return assigned.select(*points.columns, "cluster_no", "sq_dist")


def _assign(
    data: DataFrame,
    models: DataFrame,
    model_count: int,
    by: Sequence[str],
    k: int,
    dimension: int,
) -> DataFrame:
    if can_broadcast(model_count, k * dimension + len(models.columns)):
        joined = join_on_keys(data, F.broadcast(models), by)
    else:
        joined = salted_join(data, models, by, "n")
    return assign_to_own_centers(joined, k, dimension)


def _measure(
    data: DataFrame,
    models: DataFrame,
    model_count: int,
    by: Sequence[str],
    k: int,
    dimension: int,
) -> DataFrame:
    """Add ``slots`` (cluster and group indices) and their moment ``totals`` to each model row."""
    moments = (
        _assign(data, models, model_count, by, k, dimension)
        .groupBy(*by, F.expr("cluster_no * 2 + group_no AS slot"))
        .agg(moment_totals(dimension))
        .select(*by, F.struct("slot", "totals").alias("moment"))
    )
    states = models.select(*by, F.struct("n", "centers", "settled").alias("state"))
    return (
        moments.unionByName(states, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.expr("first(state, true) AS state"),
            F.expr("collect_list(moment) AS moments"),
        )
        .select(
            *by,
            "state.*",
            F.expr("moments.slot AS slots"),
            F.expr("moments.totals AS totals"),
        )
    )


def _step(method: str, k: int, dimension: int) -> Column:
    """Build the ``step`` struct: ``phi`` for a model's current centers, plus its next state."""
    update_rule = UPDATE_RULES[method]

    @F.arrow_udf("phi double, centers array<double>, settled boolean")
    def update_models(
        flat_centers: pa.Array, slots: pa.Array, totals: pa.Array
    ) -> pa.Array:
        centers = flat_centers.flatten().to_numpy().reshape(-1, k, dimension)
        dense = np.zeros((len(centers), 2 * k, 2 + dimension))
        indices = slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()
        dense[indices] = (
            totals.flatten().flatten().to_numpy().reshape(-1, 2 + dimension)
        )
        moments = Moments.from_totals(
            centers, dense.reshape(len(centers), k, 2, 2 + dimension)
        )
        new_centers, converged, _ = update_rule(centers, moments)
        phi = moments.group_costs(centers).max(axis=-1)
        fields = [
            phi,
            pa.array(list(new_centers.reshape(len(centers), k * dimension))),
            converged,
        ]
        return pa.StructArray.from_arrays(fields, ["phi", "centers", "settled"])

    return update_models("centers", "slots", "totals").alias("step")
