"""A synthetic two-group dataset on which standard k-means gives the minority group a high cost."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.validation import require_at_least

# Distribution parameters: radius of the circle of blob centers, overall ratio of A to B points,
# target percentage of A in each blob, and each group's per-axis standard deviation.
RADIUS = 10.0
A_PER_B = 10
BLOB_PERCENT_A = 95
SPREAD_A = 0.8
SPREAD_B = 2.0
DECIMALS = 4


def blob_centers(k: int) -> np.ndarray:
    """Return the centers of ``k`` blobs, evenly spaced on a circle."""
    angles = 2 * np.pi * np.arange(k) / k
    return RADIUS * np.column_stack([np.cos(angles), np.sin(angles)])


def generate_points(
    spark: SparkSession,
    n: int,
    k: int,
    seed: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Generate ``n`` points in ``k`` Gaussian blobs.

    The columns are ``point_no``, ``blob_no``, ``grp`` and ``features``. Blob sizes differ by at
    most one, and A points come first within each blob. Each blob gets the target percentage of A
    as long as both groups' overall quotas allow, so the last blobs contain more B.

    Blob, group and noise are deterministic in ``point_no`` and the seed, so the output does not
    depend on partitioning or task retries.
    """
    require_at_least(0, n=n)
    require_at_least(2, k=k)
    base_size, n_large_blobs = divmod(n, k)
    quota_a = n * A_PER_B // (A_PER_B + 1)
    n_a_small, n_a_large = (
        size * BLOB_PERCENT_A // 100 for size in (base_size, base_size + 1)
    )

    def running_sum(n_blobs: Column, per_small: int, per_large: int) -> Column:
        return n_blobs * per_small + F.least(n_blobs, F.lit(n_large_blobs)) * (
            per_large - per_small
        )

    def cumulative_size(n_blobs: Column) -> Column:
        return running_sum(n_blobs, base_size, base_size + 1)

    def cumulative_size_a(n_blobs: Column) -> Column:
        target_a = F.least(running_sum(n_blobs, n_a_small, n_a_large), F.lit(quota_a))
        return F.greatest(target_a, cumulative_size(n_blobs) - (n - quota_a))

    point_no = F.col("point_no")
    blob = F.col("blob_no")
    blob_no = F.expr(
        f"greatest(point_no div {base_size + 1}, (point_no - {n_large_blobs}) div {max(base_size, 1)})"
    )
    is_a = point_no - cumulative_size(blob) < cumulative_size_a(
        blob + 1
    ) - cumulative_size_a(blob)

    stddev = F.when(F.col("grp") == "A", SPREAD_A).otherwise(SPREAD_B)
    noise_radius = stddev * F.sqrt(-2 * F.log(_hash_to_uniform(point_no, seed, 0)))
    noise_angle = 2 * math.pi * _hash_to_uniform(point_no, seed, 1)
    blob_angle = blob * (2 * math.pi / k)
    coordinates = [
        RADIUS * fn(blob_angle) + noise_radius * fn(noise_angle)
        for fn in (F.cos, F.sin)
    ]
    features = F.array(
        *[F.rint(value * 10**DECIMALS) / 10**DECIMALS for value in coordinates]
    )
    return (
        spark.range(0, n, numPartitions=num_partitions)
        .toDF("point_no")
        .withColumn("blob_no", blob_no)
        .withColumn("grp", F.when(is_a, "A").otherwise("B"))
        .select("point_no", blob.cast("int"), "grp", features.alias("features"))
    )


def _hash_to_uniform(point_no: Column, seed: int, salt: int) -> Column:
    """Return a uniform value in the open interval (0, 1) from the top 52 bits of a hash."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), point_no), 12
    )
    return (bits + 0.5) / 2**52
