"""Job that trains a fair segmentation on features with different units and scores rows with it."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.assignment import assign_clusters
from fairsketch.operators.moments import training_set
from fairsketch.operators.training import train
from fairsketch.plans.frames import local_frame
from fairsketch.plans.reuse import cached, materialize
from fairsketch.sources.center_sets import load_centers, save_center_sets
from fairsketch.validation import NoPointsError, require_at_least

SCALE_SCHEMA = "means array<double>, deviations array<double>"


class Scale(NamedTuple):
    """Each feature's mean and population standard deviation."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def of(cls, points: DataFrame, dimension: int) -> "Scale":
        """Compute the means and standard deviations in a single scan."""
        feature_cols = [F.col("features")[axis] for axis in range(dimension)]
        means, stddevs = points.agg(
            F.array(*map(F.avg, feature_cols)),
            F.array(*map(F.stddev_pop, feature_cols)),
        ).first()
        if None in means:
            raise NoPointsError("there are no points to segment")
        return cls(means, stddevs)

    def apply(self, points: DataFrame) -> DataFrame:
        """Standardize ``features`` to z-scores. A constant feature becomes 0."""
        scaled_cols = [
            (F.col("features")[axis] - mean) / stddev if stddev else F.lit(0.0)
            for axis, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        ]
        return points.withColumn("features", F.array(*scaled_cols))


class Segmentation(NamedTuple):
    """Cluster centers and the feature scaling used to train them."""

    scale: Scale
    centers: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load a model written by ``save``."""
        scale = Scale(
            *spark.read.schema(SCALE_SCHEMA).parquet(f"{folder}/scale").first()
        )
        return cls(scale, load_centers(spark, f"{folder}/centers", "segments"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``scale`` and ``centers`` tables."""
        local_frame(spark, [self.scale], SCALE_SCHEMA).write.parquet(f"{folder}/scale")
        save_center_sets(spark, {"segments": self.centers}, f"{folder}/centers")

    def assign(self, points: DataFrame) -> DataFrame:
        """Replace unscaled ``features`` with ``cluster_no`` and ``sq_dist`` in scaled units."""
        return assign_clusters(self.scale.apply(points), self.centers).drop("features")


def run_fair_segmentation(
    points: DataFrame, dimension: int, key: str, k: int, max_iter: int, output: str
) -> DataFrame:
    """Standardize the features, train fair centers and assign every point using the saved model.

    The initial centers are the ``k`` points with the lowest ``key``, so the result is independent
    of partitioning and feature units. Writes ``model`` and ``assignments``, and returns the latter.
    """
    require_at_least(1, k=k)
    spark = points.sparkSession
    with cached(points):
        scale = Scale.of(points, dimension)
        scaled_points = scale.apply(points)
        initial_centers = [
            row.features
            for row in scaled_points.orderBy(key).select("features").take(k)
        ]
        with training_set(scaled_points) as data:
            model = Segmentation(
                scale, train(data, "fair", initial_centers, max_iter).centers
            )
        model.save(spark, f"{output}/model")
        assignments = Segmentation.load(spark, f"{output}/model").assign(points)
        return materialize(assignments.drop("sq_norm"), f"{output}/assignments")
