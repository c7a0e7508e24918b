"""Nearest-center assignment as a shuffle-free projection, for both batch and streaming DataFrames.

Small models are unrolled into SQL arithmetic that runs in whole-stage code generation. Larger ones
use an Arrow UDF. Both paths produce bit-identical clusters and costs.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.nearest import compute_batch_costs, assign_batch
from fairsketch.functions.vectors import (
    array_distance_sql,
    doubles_sql,
    squared_distance_sql,
)
from fairsketch.operators.centers import as_centers

# Spark disables whole-stage codegen above 100 fields, and the JVM does not JIT-compile methods over
# 8,000 bytes. This cap on coordinate terms leaves headroom under both limits for adjacent operators.
MAX_UNROLLED_TERMS = 70


def assign_clusters(
    points: DataFrame, centers: ArrayLike, runner_up: bool = False
) -> DataFrame:
    """Add ``cluster_no``, the nearest center, and ``sq_dist``, the squared distance to it.

    Ties go to the lowest cluster number, and rows with null features get nulls. ``runner_up`` also
    adds ``next_sq_dist``, the squared distance to the second-nearest center. The query fails if a
    point's dimension differs from that of the centers.
    """
    return assign_to_center_sets(points, [centers], runner_up).drop("set_no")


def assign_to_center_sets(
    points: DataFrame, center_sets: Sequence[ArrayLike], runner_up: bool = False
) -> DataFrame:
    """Assign every point under several center sets in one scan; ``set_no`` identifies the set."""
    center_sets = _validate_center_sets(center_sets)
    if runner_up and (len(center_sets) > 1 or len(center_sets[0]) < 2):
        raise ValueError("a runner-up needs a single set of at least two centers")
    k, dimension = max(centers.shape for centers in center_sets)
    assign = _assign_unrolled if can_unroll(k, dimension) else _assign_with_arrow
    return assign(
        points.drop("set_no", "cluster_no", "sq_dist"), center_sets, runner_up
    )


def compute_center_set_costs(
    points: DataFrame, center_sets: Sequence[ArrayLike]
) -> DataFrame:
    """Return one row per point and center set, adding only ``set_no`` and the cost ``sq_dist``.

    Points with null features are dropped. The work is proportional to the total number of centers,
    even if the sets differ in size.
    """
    center_sets = _validate_center_sets(center_sets)

    @F.arrow_udf("array<double>")
    def compute_costs(vectors: pa.Array) -> pa.Array:
        return compute_batch_costs(vectors, center_sets)

    non_null_df = points.drop("set_no", "sq_dist").dropna(subset="features")
    return non_null_df.select(
        "*", F.posexplode_outer(compute_costs("features")).alias("set_no", "sq_dist")
    )


def assign_to_own_centers(points: DataFrame, k: int, dimension: int) -> DataFrame:
    """Assign each point using its own ``centers`` column, a flattened array of k vectors."""
    validated_df = points.selectExpr("*", _checked_vector_sql(dimension))
    # An array element access generates about three times as much code as a field access.
    if can_unroll(3 * k, dimension):
        elements = np.reshape(
            [f"centers[{n}]" for n in range(k * dimension)], (k, dimension)
        )
        distance_sql = [
            squared_distance_sql(coordinate_names(dimension), center)
            for center in elements
        ]
        validated_df = validated_df.selectExpr(
            "*", *coordinates_sql("_vector", dimension)
        )
        array_sql = f"array({', '.join(distance_sql)})"
    else:
        distance_sql = array_distance_sql(
            "_vector", f"slice(centers, _no * {dimension} + 1, {dimension})"
        )
        array_sql = f"transform(sequence(0, {k - 1}), _no -> {distance_sql})"
    distances_df = validated_df.selectExpr("*", f"{array_sql} AS _distances")
    return distances_df.selectExpr(
        *_quote_identifiers(points.columns),
        "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_no",
        "array_min(_distances) AS sq_dist",
    )


def can_unroll(k: int, dimension: int) -> bool:
    """Whether distances to ``k`` centers fit in one compiled method; the point counts as two centers."""
    return (k + 2) * dimension <= MAX_UNROLLED_TERMS


def coordinate_names(dimension: int) -> list[str]:
    """Return the names of the columns that ``coordinates_sql`` defines."""
    return [f"_x{axis}" for axis in range(dimension)]


def coordinates_sql(vector: str, dimension: int) -> list[str]:
    """Return SQL that extracts coordinates as non-nullable columns, avoiding per-term null checks."""
    names = coordinate_names(dimension)
    return [
        f"coalesce({vector}[{axis}], 0D) AS {name}" for axis, name in enumerate(names)
    ]


def _validate_center_sets(center_sets: Sequence[ArrayLike]) -> list[np.ndarray]:
    center_sets = [as_centers(centers) for centers in center_sets]
    if len({centers.shape[1] for centers in center_sets}) != 1:
        raise ValueError("expected one or more center sets of the same dimension")
    return center_sets


def _checked_vector_sql(dimension: int) -> str:
    error_sql = (
        f"raise_error('the centers have dimension {dimension}, but a point does not')"
    )
    return f"if(features IS NULL OR size(features) = {dimension}, features, {error_sql}) AS _vector"


def _assign_unrolled(
    points: DataFrame, center_sets: list[np.ndarray], runner_up: bool
) -> DataFrame:
    k, dimension = max(centers.shape for centers in center_sets)
    vector_sql = _checked_vector_sql(dimension)
    # Emitting the coordinates from a generator keeps them out of the generated code, so every training
    # iteration reuses one compiled class. The size field lets smaller sets skip their padded centers.
    structs = [
        f"struct({doubles_sql(np.resize(centers, k * dimension))}, {len(centers)} AS size)"
        for centers in center_sets
    ]
    model_sql = f"posexplode(array({', '.join(structs)})) AS (set_no, _model)"
    fields = np.reshape(
        [f"_model.col{n + 1}" for n in range(k * dimension)], (k, dimension)
    )

    names = [f"_d{cluster}" for cluster in range(k)]
    distances = [
        squared_distance_sql(coordinate_names(dimension), center) for center in fields
    ]
    for cluster in range(min(map(len, center_sets)), k):
        distances[cluster] = (
            f"if(_model.size > {cluster}, {distances[cluster]}, double('inf'))"
        )
    distances = [f"{distance} AS {name}" for distance, name in zip(distances, names)]
    argmin_cases = " ".join(
        f"WHEN {name} = _least THEN {cluster}" for cluster, name in enumerate(names)
    )
    result_fields = [f"CASE {argmin_cases} END AS cluster_no", "_least AS sq_dist"]
    if runner_up:
        result_fields.append(
            f"sort_array(array({', '.join(names)}))[1] AS next_sq_dist"
        )
    # The final generator blocks predicate pushdown, which would duplicate the distance expressions.
    result_sql = (
        f"inline(array(if(_vector IS NULL, NULL, struct({', '.join(result_fields)}))))"
    )
    return (
        points.selectExpr("*", vector_sql, *coordinates_sql("_vector", dimension))
        .selectExpr("*", model_sql)
        .selectExpr(
            "*", *distances, f"least({', '.join(names)}, double('inf')) AS _least"
        )
        .selectExpr(*_quote_identifiers(points.columns), "set_no", result_sql)
    )


def _assign_with_arrow(
    points: DataFrame, center_sets: list[np.ndarray], runner_up: bool
) -> DataFrame:
    fields = "cluster_no: int, sq_dist: double" + (
        ", next_sq_dist: double" if runner_up else ""
    )

    @F.arrow_udf(f"array<struct<{fields}>>")
    def find_nearest_centers(vectors: pa.Array) -> pa.Array:
        return assign_batch(vectors, center_sets, runner_up)

    matches = F.posexplode_outer(find_nearest_centers("features")).alias(
        "set_no", "_match"
    )
    return points.select("*", matches).select(
        *_quote_identifiers(points.columns), "set_no", "_match.*"
    )


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]
