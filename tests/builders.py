"""Helpers for building small test inputs."""

import io
from contextlib import redirect_stdout

import numpy as np
from pyspark.sql import DataFrame

from fairsketch.plans.frames import local_frame


class Inbox:
    """A file stream source that gets one new Parquet file per ``deliver`` call."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def deliver(self, rows):
        df = local_frame(self._spark, rows, self._schema)
        df.coalesce(1).write.parquet(self._path, mode="append")
        return self.stream


def make_points_df(spark, positions, labels=None) -> DataFrame:
    """Build a DataFrame of points with a sequential ``id``; ``labels`` defaults to all A."""
    vectors = [
        None if position is None else [float(x) for x in position]
        for position in positions
    ]
    rows = zip(
        range(len(vectors)), vectors, ["A"] * len(vectors) if labels is None else labels
    )
    return local_frame(spark, rows, "id bigint, features array<double>, grp string")


def make_two_group_df(spark, group_a, group_b) -> DataFrame:
    return make_points_df(
        spark, [*group_a, *group_b], "A" * len(group_a) + "B" * len(group_b)
    )


def make_items_df(spark, items) -> DataFrame:
    return local_frame(spark, [(item,) for item in items], "item bigint")


def make_blobs(
    n_points: int, dimension: int, seed: int = 0
) -> tuple[np.ndarray, list[str]]:
    """Generate labelled points in three Gaussian blobs, about 25% in the higher-variance group B."""
    rng = np.random.default_rng(seed)
    is_b = rng.random(n_points) < 0.25
    centers = rng.normal(0, 6, (3, dimension))[rng.integers(3, size=n_points)]
    noise = rng.normal(size=(n_points, dimension)) * (1 + is_b[:, None]) + is_b[:, None]
    return centers + noise, ["B" if flag else "A" for flag in is_b]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
