"""Standard, fair and balanced k-means training. Unless noted, group B is all points not in A."""

import warnings
from contextlib import suppress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators import (
    balanced,
    clustering,
    model_selection,
    seeding,
    training,
)
from fairsketch.operators.center_tables import grid_centers, train_center_table
from fairsketch.operators.keyed_training import train_per_key
from fairsketch.operators.moments import PointSet, training_set
from fairsketch.operators.resumable_training import TrainingRun
from fairsketch.operators.summaries import summarize
from fairsketch.operators.training import score, train
from fairsketch.plans.frames import local_frame
from fairsketch.plans.reuse import materialize
from fairsketch.plans.storage import new_folder
from fairsketch.queries.tables import CITY_AXES, FILE_AXES, Tables, expand_axes
from fairsketch.sources.center_sets import load_centers, save_center_sets
from fairsketch.validation import NoPointsError

SEED = 7
TRAINING_BATCHES = 18
# Initial zone centers are about 500 metres apart.
ZONE_SPACING, ZONE_ITERATIONS = 0.005, 3
CITY_CENTER = "cluster_no int, lat double, lon double"
WIDE_CENTER = "cluster_no int, dim_no int, coord double"


def init_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 8 well-separated initial centers for the pickups, with their mean cost."""
    rows = []
    with suppress(NoPointsError), training_set(
        Tables(spark, data_dir).pickups()
    ) as data:
        centers = seeding.init_centers(data, 8, SEED)
        metrics = score(data, centers)
        rows = _center_rows(centers, metrics.n, metrics.delta)
    return local_frame(spark, rows, f"{CITY_CENTER}, n bigint, delta double")


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standard k-means (k=8) on the pickups and return the final centers and cluster sizes."""
    tables = Tables(spark, data_dir)
    initial_centers = tables.centers("start_8")
    model, metrics = clustering.kmeans(
        tables.pickups(), max_iter=20, start=initial_centers
    )
    rows = [
        (*center, size, model.rounds, metrics.delta)
        for center, size in zip(_center_rows(model.centers), metrics.cluster_sizes)
    ]
    return local_frame(
        spark, rows, f"{CITY_CENTER}, n bigint, rounds int, delta double"
    )


def fair_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one fair update (k=8), moving each center towards its cluster's higher-cost group."""
    tables = Tables(spark, data_dir)
    update, moments = training.fair_step(
        PointSet.of(tables.pickups()), tables.centers("start_8")
    )
    sizes = moments.counts.astype(int)
    rows = [
        (*center, *counts)
        for center, counts in zip(_center_rows(update.centers), sizes)
    ]
    return local_frame(spark, rows, f"{CITY_CENTER}, n_a bigint, n_b bigint")


def fair_step_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one joint update of 10 rider centers; ``gamma`` is the shared weight of group A."""
    tables = Tables(spark, data_dir)
    data = PointSet.of(tables.riders())
    update, _ = training.fair_step(data, tables.centers("riders_10"), joint=True)
    rows = _coordinate_rows(update.centers, update.group_weights[0])
    return local_frame(spark, rows, f"{WIDE_CENTER}, gamma double")


def fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fair k-means (k=8) on the pickups, balancing each cluster independently."""
    return _train_city_centers(Tables(spark, data_dir), "fair")


def fair_kmeans_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fair k-means (k=8) on the pickups to equalise the groups' overall costs."""
    return _train_city_centers(Tables(spark, data_dir), "joint")


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price of fairness for standard, fair and joint runs from the same 4 centers."""
    tables = Tables(spark, data_dir)
    initial_centers = tables.centers("start_4")
    return model_selection.compare_clusterings(
        tables.pickups(), initial_centers, max_iter=20
    )


def fair_kmeans_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fair k-means on the rider vectors, then save, reload and score the model."""
    tables = Tables(spark, data_dir)
    path = f"{new_folder(spark, 'rider-model')}/centers"
    with training_set(tables.riders()) as data:
        model = train(data, "fair", tables.centers("riders_10"), max_iter=10)
        save_center_sets(spark, {"fair": model.centers}, path)
        centers = load_centers(spark, path, "fair")
        rows = _coordinate_rows(centers, model.rounds, score(data, centers).phi)
    return local_frame(spark, rows, f"{WIDE_CENTER}, rounds int, phi double")


def fair_kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a fair run on the point files after one iteration, resume it and return its history."""
    tables = Tables(spark, data_dir)
    initial_centers = tables.centers("file_4")
    checkpoint_dir = new_folder(spark, "training-run")
    with training_set(tables.file_points()) as data:
        TrainingRun(data, "fair", initial_centers, checkpoint_dir).advance_to(1)
        resumed = TrainingRun(data, "fair", initial_centers, checkpoint_dir)
        resumed.advance_to(20)
    return expand_axes(
        expand_axes(resumed.history(), FILE_AXES), ("cost_a", "cost_b"), "group_costs"
    )


def fair_kmeans_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train fair k-means (k=4) for each fleet, whatever its size, sharing passes over the data."""
    tables = Tables(spark, data_dir)
    initial_centers = tables.centers("start_4")
    models = train_per_key(
        tables.pickups(), ["fleet"], "fair", initial_centers, max_iter=10
    )
    return expand_axes(models.drop("rounds"), CITY_AXES)


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare standard and fair k-means for k = 2, 4, 8 and 16 to choose the number of hubs."""
    pickups = Tables(spark, data_dir).pickups()
    sweep = model_selection.k_sweep(pickups, (2, 4, 8, 16), max_iter=10, seed=SEED)
    return expand_axes(sweep, CITY_AXES)


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run standard k-means with 5 seeds, then flag and save the fairest run (lowest ``phi``)."""
    with training_set(Tables(spark, data_dir).pickups()) as data:
        runs = model_selection.kmeans_restarts(
            data, 4, range(SEED, SEED + 5), max_iter=20
        )
    best_run = min(runs, key=lambda run: run.score.phi, default=None)
    if best_run:
        path = f"{new_folder(spark, 'restarts')}/centers"
        save_center_sets(spark, {"fairest": best_run.model.centers}, path)
    rows = [
        (
            run_no,
            *initial_row,
            *center,
            run.score.n,
            run.score.delta,
            run.score.phi,
            run is best_run,
        )
        for run_no, run in enumerate(runs)
        for initial_row, center in zip(_center_rows(run.start), run.model.centers)
    ]
    schema = (
        "run_no int, cluster_no int, start_lat double, start_lon double, lat double, lon double, "
        "n bigint, delta double, phi double, is_best boolean"
    )
    return local_frame(spark, rows, schema)


def holdout_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier batches and evaluate fairness on the held-out later batches."""
    tables = Tables(spark, data_dir)
    is_train = F.col("batch_no") < TRAINING_BATCHES
    initial_centers = tables.centers("start_4")
    return model_selection.holdout_fairness(
        tables.pickups(), is_train, initial_centers, max_iter=10
    )


def fleet_model_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fairness of per-fleet models and a shared model on held-out later batches."""
    tables = Tables(spark, data_dir)
    is_train = F.col("batch_no") < TRAINING_BATCHES
    initial_centers = tables.centers("start_4")
    return model_selection.per_key_model_gain(
        tables.pickups(), ["fleet"], is_train, initial_centers, max_iter=10
    )


def fair_kmeans_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a weighted summary to avoid a scan per iteration, then score on all pickups."""
    tables = Tables(spark, data_dir)
    data = PointSet.of(tables.pickups())
    summary = summarize(data, len(CITY_AXES), max_size=20_000)
    model = train(summary, "joint", tables.centers("start_4"), max_iter=100)
    metrics = score(data, model.centers)
    rows = _center_rows(model.centers, metrics.n, len(summary), metrics.phi)
    return local_frame(
        spark, rows, f"{CITY_CENTER}, n bigint, summary_size bigint, phi double"
    )


def fair_kmeans_multigroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 10 rider centers that minimise the maximum cost across groups A to D."""
    tables = Tables(spark, data_dir)
    with training_set(tables.riders(), labels=("A", "B", "C", "D"), rest=False) as data:
        model = train(data, "minimax", tables.centers("riders_10"), max_iter=200)
        metrics = score(data, model.centers)
    if not model.settled:
        warnings.warn(
            f"training did not converge in {model.rounds} iterations", stacklevel=2
        )
    rows = _coordinate_rows(model.centers, metrics.n, metrics.phi)
    return local_frame(spark, rows, f"{WIDE_CENTER}, n bigint, phi double")


def balanced_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pickups into 8 districts, each with roughly the citywide group proportions.

    Writes each pickup's district assignment to storage. Returns one row per district with its
    center, group sizes, mean cost ``delta``, and ``share_b`` alongside the citywide share.
    """
    pickups = Tables(spark, data_dir).pickups().select("pickup_id", "features", "grp")
    centers, assignments = balanced.balanced_kmeans(
        pickups, len(CITY_AXES), k=8, key=["pickup_id"], seed=SEED
    )
    assignments = materialize(
        assignments, f"{new_folder(spark, 'districts')}/assignments"
    )
    return expand_axes(balanced.balance_report(assignments, centers), CITY_AXES)


def fair_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fair center for each grid zone that has pickups, with no limit on the zone count.

    Returns one row per zone with its center and pickup count per group, plus the iteration count,
    both groups' overall mean costs and their maximum, ``phi``.
    """
    pickups = Tables(spark, data_dir).pickups()
    initial_centers = grid_centers(pickups, "pickup_id", ZONE_SPACING)
    model = train_center_table(
        pickups, initial_centers, len(CITY_AXES), "joint", ZONE_ITERATIONS
    )
    metrics = {
        name: F.lit(getattr(model, name))
        for name in ("rounds", "cost_a", "cost_b", "phi")
    }
    return expand_axes(model.centers.withColumns(metrics), CITY_AXES)


def _train_city_centers(tables: Tables, method: str) -> DataFrame:
    pickups = tables.pickups()
    initial_centers = tables.centers("start_8")
    model, metrics = clustering.fair_kmeans(
        pickups, max_iter=20, start=initial_centers, method=method
    )
    rows = _center_rows(model.centers, model.rounds, *metrics.group_costs, metrics.phi)
    schema = f"{CITY_CENTER}, rounds int, cost_a double, cost_b double, phi double"
    return local_frame(tables.spark, rows, schema)


def _center_rows(centers: np.ndarray, *metrics) -> list[tuple]:
    return [
        (cluster_no, *center, *metrics) for cluster_no, center in enumerate(centers)
    ]


def _coordinate_rows(centers: np.ndarray, *metrics) -> list[tuple]:
    return [(*index, coord, *metrics) for index, coord in np.ndenumerate(centers)]
