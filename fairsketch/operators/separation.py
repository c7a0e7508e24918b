"""Cluster separation via silhouette scores, which do not automatically improve with more centers."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.functions.center_updates import Moments
from fairsketch.functions.silhouettes import ClusterStats
from fairsketch.operators.centers import as_centers
from fairsketch.operators.moments import PointSet


def cluster_silhouette(
    points: DataFrame, center_sets: Mapping[str, ArrayLike], label_a: str = "A"
) -> DataFrame:
    """Compute the mean ``silhouette`` per set, cluster and group, and each ``set_silhouette``.

    A point's silhouette, from -1 to 1, compares its mean squared distance to the rest of its
    cluster with that to the nearest other cluster. The result is exact and takes two scans for all
    center sets: one to compute the cluster moments, and one to score each point against them.
    """
    data = PointSet.of(points, [label_a])
    center_arrays = list(map(as_centers, center_sets.values()))
    cluster_stats = list(
        map(_build_cluster_shapes, center_arrays, data.measure(center_arrays))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            vectors = np.asfortranarray(vectors, dtype=float)
            for set_no, stats in enumerate(cluster_stats):
                clusters, scores = stats.silhouettes(vectors)
                columns = [
                    np.full(len(batch), set_no),
                    batch["group_no"],
                    clusters,
                    scores,
                ]
                yield pa.record_batch(
                    columns, names=["set_no", "group_no", "cluster_no", "score"]
                )

    set_window = Window.partitionBy("set_name")
    set_mean = F.sum(F.col("n") * F.col("silhouette")).over(set_window) / F.sum(
        "n"
    ).over(set_window)
    return (
        data.frame.dropna(subset="features")
        .mapInArrow(
            score_batches,
            "set_no bigint, group_no int, cluster_no bigint, score double",
        )
        .groupBy("set_no", "cluster_no", "group_no")
        .agg(F.count("*").alias("n"), F.avg("score").alias("silhouette"))
        .select(
            F.lit(list(center_sets))[F.col("set_no").cast("int")].alias("set_name"),
            F.col("cluster_no").cast("int"),
            F.when(F.col("group_no") == 0, "A").otherwise("B").alias("grp"),
            "n",
            "silhouette",
        )
        .withColumn("set_silhouette", set_mean)
    )


def _build_cluster_shapes(centers: np.ndarray, moments: Moments) -> ClusterStats:
    sizes = moments.counts.sum(axis=1)
    means = moments.cluster_means(centers)
    variances = moments.total_costs(means).sum(axis=1) / np.maximum(sizes, 1)
    return ClusterStats(centers, sizes, means, variances)
