"""Jobs that generate, cluster and audit point files.

Each job writes its tables to subdirectories of ``output`` and fails if they already exist. A
``run.json`` file next to each report records the source and parameters.
"""

import time
from collections.abc import Callable

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from fairsketch.jobs.runs import record_run
from fairsketch.operators.audit import clustering_audit
from fairsketch.operators.moments import PointSet, training_set
from fairsketch.operators.points import A_AND_B
from fairsketch.operators.seeding import init_centers
from fairsketch.operators.training import score, train
from fairsketch.plans.frames import local_frame
from fairsketch.plans.reuse import materialize
from fairsketch.sources.center_sets import save_center_sets
from fairsketch.sources.point_files import cached_points, read_points, write_points
from fairsketch.sources.synthetic import DECIMALS, blob_centers, generate_points
from fairsketch.validation import require_at_least

COMPARISON_SCHEMA = (
    "method string, cluster_no int, center array<double>, rounds int, n bigint, n_a bigint, "
    "n_b bigint, delta double, phi double, train_seconds double, score_seconds double"
)


def run_fairness_audit(
    spark: SparkSession,
    path: str,
    min_partitions: int,
    k: int,
    max_iter: int,
    seed: int,
    output: str,
    dimension: int | None = None,
) -> DataFrame:
    """Train standard k-means on point files and audit its fairness for labels A and B.

    Writes ``quarantine`` (invalid lines), ``centers`` and ``report``, and returns the report.
    """
    run_params = _validate_parameters(path, min_partitions, k, max_iter, seed)
    quarantine_path = f"{output}/quarantine"
    with cached_points(
        spark, path, quarantine_path, dimension, min_partitions
    ) as points:
        data = PointSet.of(points)
        model = train(data, "standard", init_centers(data, k, seed), max_iter)
        audit = clustering_audit(points, model.centers, A_AND_B)
        report = materialize(audit, f"{output}/report")
    save_center_sets(spark, {"standard": model.centers}, f"{output}/centers")
    n, phi = report.select("total_n", "phi").first()
    run_results = {"n": n, "centers": model.centers.tolist(), "phi": phi}
    record_run(
        spark, output, job_name="fairness_audit_job", **run_params, **run_results
    )
    return report


def run_fair_vs_standard(
    spark: SparkSession,
    path: str,
    min_partitions: int,
    k: int,
    max_iter: int,
    seed: int,
    output: str,
    dimension: int | None = None,
) -> DataFrame:
    """Compare standard and fair k-means on point files, using the same sampled initial centers.

    Writes ``quarantine`` (invalid lines), ``centers`` and ``report``. Returns the report, which has
    one row per initial, standard and fair center, with objective values and timings.
    """
    run_params = _validate_parameters(path, min_partitions, k, max_iter, seed)
    quarantine_path = f"{output}/quarantine"
    with cached_points(
        spark, path, quarantine_path, dimension, min_partitions
    ) as points:
        data = PointSet.of(points)
        initial_centers = init_centers(data, k, seed)
        return _compare_methods(
            data, initial_centers, output, job_name="fair_vs_standard_job", **run_params
        )


def run_generator(
    spark: SparkSession, n: int, k: int, seed: int, output: str
) -> DataFrame:
    """Generate ``n`` points in ``k`` blobs, write them to ``output`` and return them."""
    points = generate_points(spark, n, k, seed)
    write_points(points, output, dimension=2, decimals=DECIMALS)
    return points


def run_scale_experiment(
    spark: SparkSession, n: int, k: int, max_iter: int, seed: int, output: str
) -> DataFrame:
    """Generate point files, read them back, and compare both methods from the true blob centers.

    Writes ``points``, ``centers`` and ``report``, with the same report as ``run_fair_vs_standard``.
    """
    require_at_least(0, max_iter=max_iter)
    path = f"{output}/points"
    run_generator(spark, n, k, seed, path)
    run_params = {"source_path": path, "k": k, "max_rounds": max_iter, "seed": seed}
    with training_set(read_points(spark, path, dimension=2, strict=True)) as data:
        return _compare_methods(
            data, blob_centers(k), output, job_name="scale_experiment", **run_params
        )


def _validate_parameters(
    path: str, min_partitions: int, k: int, max_iter: int, seed: int
) -> dict:
    """Validate the arguments of a point-file job and return them as run metadata."""
    require_at_least(1, min_partitions=min_partitions, k=k)
    require_at_least(0, max_iter=max_iter, seed=seed)
    return {
        "source_path": path,
        "min_partitions": min_partitions,
        "k": k,
        "max_rounds": max_iter,
        "seed": seed,
    }


def _compare_methods(
    data: PointSet, start: ArrayLike, output: str, **run_params
) -> DataFrame:
    """Train and score both methods, then write the centers, report and run metadata.

    The methods run sequentially on already cached points so that each is timed in isolation.
    """
    spark = data.frame.sparkSession
    center_sets, scores, rows = {}, {}, []

    def evaluate(
        method: str, centers: ArrayLike, rounds: int, train_seconds: float | None
    ) -> None:
        result, score_seconds = _time_call(score, data, centers)
        metrics = (result.n, *result.group_sizes, result.delta, result.phi)
        center_sets[method], scores[method] = centers, result
        rows.extend(
            (method, cluster_no, center, rounds, *metrics, train_seconds, score_seconds)
            for cluster_no, center in enumerate(centers)
        )

    evaluate("start", start, 0, None)
    for method in ("standard", "fair"):
        model, seconds = _time_call(
            train, data, method, start, run_params["max_rounds"]
        )
        evaluate(method, model.centers, model.rounds, seconds)
    save_center_sets(spark, center_sets, f"{output}/centers")
    report = materialize(
        local_frame(spark, rows, COMPARISON_SCHEMA).coalesce(1), f"{output}/report"
    )
    fair_score = scores["fair"]
    record_run(
        spark,
        output,
        **run_params,
        n=fair_score.n,
        centers=center_sets["fair"].tolist(),
        phi=fair_score.phi,
    )
    return report


def _time_call(func: Callable, *args) -> tuple:
    start_time = time.perf_counter()
    result = func(*args)
    return result, time.perf_counter() - start_time
