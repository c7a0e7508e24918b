"""Tables of named center sets, with one row per center."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.centers import as_centers
from fairsketch.plans.frames import collect_bounded, local_frame

CENTER_SET_SCHEMA = "set_name string, cluster_no int, center array<double>"
MAX_CENTERS = 200_000


def collect_center_sets(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect center sets, ordered by name. Each must be numbered consecutively from 0."""
    rows = collect_bounded(
        df.select("set_name", "cluster_no", "center"), MAX_CENTERS, "centers"
    )
    centers_by_set = defaultdict(list)
    for set_name, cluster_no, center in sorted(rows):
        if cluster_no != len(centers_by_set[set_name]):
            raise ValueError(
                f"center set {set_name!r} is not numbered from 0 without gaps"
            )
        centers_by_set[set_name].append(center)
    return {
        set_name: as_centers(centers) for set_name, centers in centers_by_set.items()
    }


def load_centers(spark: SparkSession, path: str, set_name: str) -> np.ndarray:
    """Load one named center set from a Parquet table."""
    df = spark.read.schema(CENTER_SET_SCHEMA).parquet(path)
    center_sets = collect_center_sets(df.filter(F.col("set_name") == set_name))
    if not center_sets:
        raise KeyError(f"no center set {set_name!r} in {path}")
    return center_sets[set_name]


def save_center_sets(
    spark: SparkSession, center_sets: Mapping[str, ArrayLike], path: str
) -> None:
    """Write named center sets as Parquet, which stores coordinates without loss of precision."""
    rows = [
        (set_name, cluster_no, center)
        for set_name, centers in center_sets.items()
        for cluster_no, center in enumerate(as_centers(centers))
    ]
    local_frame(spark, rows, CENTER_SET_SCHEMA).coalesce(1).write.parquet(path)
