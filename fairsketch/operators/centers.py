"""Utilities for cluster centers, stored as a small matrix indexed by cluster number."""

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec

from fairsketch.plans.frames import local_frame
from fairsketch.plans.joins import MAX_BROADCAST_VALUES, broadcast_if_small


def as_centers(centers: ArrayLike) -> np.ndarray:
    """Convert ``centers`` to a matrix, validating that it is finite and small enough to broadcast."""
    try:
        matrix = np.asarray(centers, dtype=float)
    except ValueError as error:
        raise ValueError("centers must be numeric vectors of one dimension") from error
    if matrix.ndim != 2 or matrix.size == 0:
        raise ValueError("expected at least one center with at least one coordinate")
    if not np.isfinite(matrix).all():
        raise ValueError("centers must be finite")
    if matrix.size > MAX_BROADCAST_VALUES:
        limit_message = (
            f"a center set may hold at most {MAX_BROADCAST_VALUES} coordinates"
        )
        raise ValueError(
            f"{limit_message}; keep more in a table; see operators.center_tables"
        )
    return matrix


def centers_frame(spark: SparkSession, centers: ArrayLike) -> DataFrame:
    """Return the centers as a DataFrame with columns ``cluster_no`` and ``center``."""
    rows = enumerate(as_centers(centers).tolist())
    return local_frame(spark, rows, "cluster_no int, center array<double>")


def all_centers_window() -> WindowSpec:
    """Return an unpartitioned window for reports with one row per center, which fit in one task."""
    return Window.partitionBy()


def join_all_centers(cluster_stats: DataFrame, centers: ArrayLike) -> DataFrame:
    """Left join the centers to per-cluster rows, adding ``center``; unmatched centers get nulls."""
    centers_df = centers_frame(cluster_stats.sparkSession, centers)
    return centers_df.join(
        broadcast_if_small(cluster_stats, len(centers)), "cluster_no", "left"
    )
