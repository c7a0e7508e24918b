"""Compare training methods, cluster counts and initializations.

Models in a comparison share each scan, so it needs only as many scans as the slowest to converge.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.operators.audit import cost_aggregates, objectives
from fairsketch.operators.keyed_training import assign_per_key, train_per_key
from fairsketch.operators.moments import PointSet, training_set
from fairsketch.operators.points import GroupPair
from fairsketch.operators.seeding import (
    best_kmeans_plus_plus,
    sample_candidates,
    kmeans_plus_plus,
)
from fairsketch.operators.training import (
    Model,
    Score,
    score_center_sets,
    train,
    train_models,
)
from fairsketch.plans.frames import local_frame
from fairsketch.validation import NoPointsError, require_at_least

SWEEP_SCHEMA = "k int, method string, cluster_no int, center array<double>, n bigint, delta double, phi double"


class RestartResult(NamedTuple):
    """The initial centers, trained model and score of a single restart."""

    start: np.ndarray
    model: Model
    score: Score


def compare_clusterings(
    points: DataFrame,
    initial_centers: ArrayLike,
    max_iter: int = 20,
    label_a: str = "A",
) -> DataFrame:
    """Train standard, fair and joint models from the same centers and return one row per method.

    ``delta_ratio`` is the price of fairness: a method's mean cost relative to standard k-means.
    """
    models = [
        Model.start(method, initial_centers) for method in ("standard", "fair", "joint")
    ]
    with training_set(points, [label_a]) as data:
        models = train_models(data, models, max_iter)
        scores = score_center_sets(data, [model.centers for model in models])
    standard_delta = scores[0].delta
    rows = [
        (
            model.method,
            *score.group_sizes,
            model.rounds,
            score.delta,
            *score.group_costs,
        )
        + (score.phi, score.delta / standard_delta if standard_delta else None)
        for model, score in zip(models, scores)
    ]
    schema = (
        "method string, n_a bigint, n_b bigint, rounds int, delta double, "
        "cost_a double, cost_b double, phi double, delta_ratio double"
    )
    return local_frame(points.sparkSession, rows, schema)


def k_sweep(
    points: DataFrame,
    k_values: Sequence[int],
    max_iter: int = 10,
    seed: int = 0,
    label_a: str = "A",
) -> DataFrame:
    """Return the initial, standard and fair centers and their scores for each k."""
    require_at_least(1, k=min(k_values))
    with training_set(points, [label_a]) as data:
        try:
            candidates = sample_candidates(data, max(k_values), seed)
        except NoPointsError:
            return local_frame(points.sparkSession, [], SWEEP_SCHEMA)
        center_sets = {
            (k, "start"): best_kmeans_plus_plus(candidates, k, seed) for k in k_values
        }
        runs = [(k, method) for k in k_values for method in ("standard", "fair")]
        models = [Model.start(method, center_sets[k, "start"]) for k, method in runs]
        for run, model in zip(runs, train_models(data, models, max_iter)):
            center_sets[run] = model.centers
        scores = score_center_sets(data, list(center_sets.values()))
    rows = [
        (*run, cluster_no, center, score.n, score.delta, score.phi)
        for (run, centers), score in zip(center_sets.items(), scores)
        for cluster_no, center in enumerate(centers)
    ]
    return local_frame(points.sparkSession, rows, SWEEP_SCHEMA)


def kmeans_restarts(
    data: PointSet,
    k: int,
    seeds: Sequence[int],
    max_iter: int = 20,
    method: str = "standard",
) -> list[RestartResult]:
    """Train one k-means++ initialized model per seed; return an empty list if there are no points."""
    require_at_least(1, number_of_seeds=len(seeds))
    try:
        candidates = sample_candidates(data, k, seeds[0])
    except NoPointsError:
        return []
    initial_center_sets = [kmeans_plus_plus(candidates, k, seed) for seed in seeds]
    models = train_models(
        data,
        [Model.start(method, centers) for centers in initial_center_sets],
        max_iter,
    )
    scores = score_center_sets(data, [model.centers for model in models])
    return list(map(RestartResult, initial_center_sets, models, scores))


def holdout_fairness(
    points: DataFrame,
    is_train: Column,
    initial_centers: ArrayLike,
    max_iter: int = 10,
    label_a: str = "A",
) -> DataFrame:
    """Train standard and fair models on the ``is_train`` rows and score them on both splits."""
    models = [Model.start(method, initial_centers) for method in ("standard", "fair")]
    with training_set(points.filter(is_train), [label_a]) as data:
        center_sets = [model.centers for model in train_models(data, models, max_iter)]
        scores_by_split = {"train": score_center_sets(data, center_sets)}
    test_data = PointSet.of(points.filter(~is_train.eqNullSafe(True)), [label_a])
    scores_by_split["test"] = score_center_sets(test_data, center_sets)
    rows = [
        (model.method, split_name, *score.group_sizes, *score.group_costs, score.phi)
        for split_name, scores in scores_by_split.items()
        for model, score in zip(models, scores)
    ]
    schema = (
        "method string, split_name string, n_a bigint, n_b bigint, "
        "cost_a double, cost_b double, phi double"
    )
    return local_frame(points.sparkSession, rows, schema)


def per_key_model_gain(
    points: DataFrame,
    by: Sequence[str],
    is_train: Column,
    initial_centers: ArrayLike,
    max_iter: int = 10,
    label_a: str = "A",
) -> DataFrame:
    """Compare per-key models with a shared model by ``phi`` on each key's held-out points.

    One joint model is trained on the ``is_train`` rows and used to warm-start a model per key on
    that key's training points. ``gain`` is the relative reduction from ``phi_shared``; a negative
    value means that the key's model overfits. ``n`` counts the held-out points. A key with points in
    only one split has null for ``gain`` and for each ``phi`` that cannot be computed.
    """
    train_points = points.filter(is_train)
    test_points = points.filter(~is_train.eqNullSafe(True))
    with training_set(train_points, [label_a]) as data:
        shared_centers = train(data, "joint", initial_centers, max_iter).centers
    models = train_per_key(train_points, by, "joint", shared_centers, max_iter, label_a)

    groups = GroupPair(label_a)
    shared_scores = objectives(
        test_points, shared_centers, by, groups
    ).withColumnRenamed("phi", "phi_shared")
    keyed_scores = (
        assign_per_key(test_points, models, by)
        .groupBy(*by)
        .agg(*cost_aggregates(groups))
    )
    combined = shared_scores.select(*by, "n", "phi_shared")
    for df in (
        keyed_scores.select(*by, F.col("phi").alias("phi_own")),
        models.select(*by),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    metrics = [F.max(name).alias(name) for name in ("n", "phi_shared", "phi_own")]
    per_key = combined.groupBy(*by).agg(*metrics).fillna(0, "n")
    return per_key.withColumn("gain", 1 - F.try_divide("phi_own", "phi_shared"))
