"""End-to-end jobs run on the recorded point files, feeds and business tables."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.vectors import is_finite
from fairsketch.jobs import clustering
from fairsketch.jobs.heavy_hitters import HeavyHitterJob
from fairsketch.jobs.model_refresh import ModelRefreshJob
from fairsketch.jobs.runs import RunCatalog
from fairsketch.jobs.segmentation import run_fair_segmentation
from fairsketch.jobs.site_selection import run_site_selection
from fairsketch.jobs.sketch_recovery import SketchRecoveryJob
from fairsketch.operators.audit import cost_aggregates
from fairsketch.operators.points import as_points
from fairsketch.operators.recovery import RecoverableSketch
from fairsketch.plans.frames import local_frame
from fairsketch.plans.storage import new_folder, scratch_folder
from fairsketch.queries.tables import (
    CITY_AXES,
    FILE_AXES,
    PLANE_AXES,
    SKETCH_DEPTH,
    SKETCH_WIDTH,
    Tables,
    expand_axes,
)
from fairsketch.streaming.replay import replay, replay_as_text
from fairsketch.validation import NoPointsError

SEED = 7
CLUSTERING = {"min_partitions": 1, "k": 4, "max_iter": 20, "seed": SEED, "dimension": 3}
SEGMENT_SCHEMA = (
    "c_custkey bigint, grp string, n_orders bigint, spend double, "
    "cluster_no int, sq_dist double, phi double"
)


def fairness_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train standard k-means (k=4) on the point files and report the costs for groups A and B."""
    output = new_folder(spark, "fairness-audit")
    with scratch_folder(spark, "point-files") as folder:
        points_path = Tables(spark, data_dir).export_point_files(f"{folder}/files")
        report = clustering.run_fairness_audit(
            spark, points_path, output=output, **CLUSTERING
        )
    return expand_axes(report, FILE_AXES)


def fair_vs_standard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train standard and fair centers on the point files, and report each set's fair objective."""
    output = new_folder(spark, "fair-vs-standard")
    with scratch_folder(spark, "point-files") as folder:
        points_path = Tables(spark, data_dir).export_point_files(f"{folder}/files")
        report = clustering.run_fair_vs_standard(
            spark, points_path, output=output, **CLUSTERING
        )
    report = report.select("method", "cluster_no", "center", "phi", "n", "n_a", "n_b")
    return expand_axes(report, FILE_AXES)


def generate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic eight-blob dataset with as many rows as the recorded point files."""
    n = Tables(spark, data_dir).read("point_lines").count()
    output = f"{new_folder(spark, 'generated')}/points"
    return expand_axes(
        clustering.run_generator(spark, n, 8, SEED, output), PLANE_AXES, "features"
    )


def generated_points_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare standard and fair training on generated files as large as the recorded ones."""
    n = Tables(spark, data_dir).read("point_lines").count()
    output = new_folder(spark, "scale-experiment")
    report = clustering.run_scale_experiment(
        spark, n, k=4, max_iter=20, seed=SEED, output=output
    )
    trained = expand_axes(report.filter("method != 'start'"), PLANE_AXES)
    return trained.select("method", "cluster_no", *PLANE_AXES, "n_a", "n_b", "phi")


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all feeds as one text stream up to 80% of its lines, and report the top ten items."""
    return _run_heavy_hitter_job(
        Tables(spark, data_dir), new_folder(spark, "heavy-hitters")
    ).publish()


def sketch_only_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the heavy hitters from a fixed-size sketch of updates and retractions.

    An item is a heavy hitter if its absolute net weight exceeds 1/200 of the tail weight, which is
    the total over all items except the ten largest.
    """
    folder = new_folder(spark, "sketch-recovery")
    job = SketchRecoveryJob(
        spark, folder, RecoverableSketch(share=1 / 200, outliers=10)
    )
    for updates in replay(
        Tables(spark, data_dir).read("item_updates").drop("update_id")
    ):
        job.catch_up(updates)
    return job.write_report(f"{folder}/report").drop("tail_estimate")


def fair_site_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight candidate sites to minimize the cost of the worse-off group of pickups."""
    tables = Tables(spark, data_dir)
    output = new_folder(spark, "site-selection")
    report = run_site_selection(tables.pickups(), tables.centers("sites"), 8, output)
    return expand_axes(report, CITY_AXES)


def job_run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record two audits, a comparison and a heavy-hitter run in a catalog, then list its runs."""
    tables = Tables(spark, data_dir)
    catalog = RunCatalog(spark, new_folder(spark, "run-catalog"))

    def run_clustering(job: Callable, min_partitions: int, output: str) -> str:
        job(
            spark,
            points_path,
            output=output,
            **CLUSTERING | {"min_partitions": min_partitions},
        )
        return output

    def run_heavy_hitters(output: str) -> str:
        job = _run_heavy_hitter_job(tables, output)
        job.publish()
        return job.results

    with scratch_folder(spark, "point-files") as folder:
        points_path = tables.export_point_files(f"{folder}/files")
        catalog.store(1, partial(run_clustering, clustering.run_fairness_audit, 1))
        catalog.store(2, partial(run_clustering, clustering.run_fairness_audit, 2))
        catalog.store(3, partial(run_clustering, clustering.run_fair_vs_standard, 2))
    catalog.store(4, run_heavy_hitters)
    return catalog.runs().drop("seed", "report_path")


def fair_model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the hubs every four batches, and deploy models that are 1% fairer on later data."""
    tables = Tables(spark, data_dir)
    folder = new_folder(spark, "model-refresh")
    job = ModelRefreshJob(spark, folder, tables.centers("hubs_now"), period_batches=4)
    job.advance(tables.pickups(), source_ended=True)
    return expand_axes(job.history(), CITY_AXES)


def fair_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four fair segments by account balance, order count and spend.

    Group B holds the customers whose market segment is BUILDING or null. Orders without a finite
    price are excluded.
    """
    tables = Tables(spark, data_dir)
    order_totals = (
        tables.read("orders")
        .filter(is_finite(F.col("o_totalprice")))
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(F.count("*").alias("n_orders"), F.sum("o_totalprice").alias("spend"))
    )
    customers = tables.read("customer").join(order_totals, "c_custkey", "left")
    feature_cols = ["c_acctbal", "n_orders", "spend"]
    label = F.when(F.col("c_mktsegment") != "BUILDING", "A").otherwise("B")
    points = as_points(customers.fillna(0, feature_cols[1:]), feature_cols, label)
    points = points.select("c_custkey", "grp", *feature_cols[1:], "features")
    output = new_folder(spark, "segments")
    try:
        segments = run_fair_segmentation(
            points, len(feature_cols), "c_custkey", 4, 20, output
        )
    except NoPointsError:
        return local_frame(spark, [], SEGMENT_SCHEMA)
    return segments.withColumn(
        "phi", F.lit(segments.agg(*cost_aggregates()).first().phi)
    )


def _run_heavy_hitter_job(tables: Tables, output: str) -> HeavyHitterJob:
    lines = tables.read("item_lines")
    family = tables.families()["base"]
    threshold = max(1, math.ceil(lines.count() * 4 / 5))
    job = HeavyHitterJob(
        tables.spark, threshold, SKETCH_DEPTH, SKETCH_WIDTH, 10, output, family
    )
    for folder in replay_as_text(lines):
        job.consume(folder)
        if job.counter.is_done:
            break
    return job
