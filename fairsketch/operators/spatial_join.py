"""Nearest-neighbor join against a table of centers that is too large to broadcast.

Space is partitioned into cells with roughly equal numbers of centers. Each point first searches
its closest cell, which resolves most points. The rest then search their ring: all other cells whose
bounding boxes lie within the best distance found so far, with no limit on their number. Partition
boundaries come from a sample, but they only affect load balancing; results are always exact.

To handle skew, centers are deduplicated by position and cells with many query points are salted
across several tasks. The join is intended for low-dimensional data; in high dimensions, few cells
can be pruned.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairsketch.functions.cell_tree import Boxes, CellTree, as_matrix
from fairsketch.functions.nearest import find_nearest
from fairsketch.operators.points import A_AND_REST, GroupPair
from fairsketch.plans.joins import MAX_BROADCAST_VALUES, broadcast_if_small
from fairsketch.plans.reuse import checkpointed, materialize
from fairsketch.plans.storage import scratch_folder
from fairsketch.validation import require_at_least

CELL_ROWS = 100_000
SAMPLES_PER_CELL = 16
MATCH_SCHEMA = "id bigint, nearest_id bigint, sq_dist double, features array<double>, ring array<bigint>"


def nearest_join(
    points: DataFrame,
    centers: DataFrame,
    key: str,
    dimension: int,
    cell_rows: int = CELL_ROWS,
    carry: Column | None = None,
) -> DataFrame:
    """Find the nearest center for each point, returning ``key, nearest_id, sq_dist``.

    Both tables need ``features`` and the integer column ``key``, which must be unique among the
    points. Ties are broken by the lowest key. Rows with null features are dropped, and if there are
    no centers, ``nearest_id`` and ``sq_dist`` are null. Each task holds about ``cell_rows`` points
    and as many centers. The optional ``carry`` column is passed through as ``carried``, which
    avoids a second join.
    """
    require_at_least(1, dimension=dimension, cell_rows=cell_rows)
    extra_cols = [] if carry is None else ["carried"]
    cols = [F.col(key).cast("bigint").alias("id"), "features"]
    points = points.dropna(subset="features").select(
        *cols, *(carry.alias(c) for c in extra_cols)
    )
    centers = centers.dropna(subset="features").select(*cols)
    with scratch_folder(points.sparkSession, "nearest-join") as temp_dir:
        unique_centers = centers.groupBy("features").agg(F.min("id").alias("id"))
        index = _CellIndex(
            materialize(unique_centers, f"{temp_dir}/centers"), dimension, cell_rows
        )
        first_pass = index.visit(
            points.withColumn("cell", index.closest()), find_ring=True
        )
        first_pass = materialize(first_pass, f"{temp_dir}/at-home")
        pending = first_pass.filter(F.size("ring") > 0)
        ring_pass = index.visit(
            pending.select("id", "features", F.explode("ring").alias("cell"))
        )
        best = F.min(
            F.when(F.col("sq_dist").isNotNull(), F.struct("sq_dist", "nearest_id"))
        )
        merged = pending.unionByName(ring_pass, allowMissingColumns=True).groupBy("id")
        merged = merged.agg(
            best.alias("best"), *(F.first(c, True).alias(c) for c in extra_cols)
        )
        resolved = first_pass.filter(F.size("ring") == 0).drop("features", "ring")
        matches = resolved.unionByName(merged.select("id", "best.*", *extra_cols))
        return checkpointed(matches.withColumnRenamed("id", key))


def nearest_other_group(
    points: DataFrame, key: str, dimension: int, groups: GroupPair = A_AND_REST
) -> DataFrame:
    """Find each point's nearest neighbor in the other group, as ``key, grp, nearest_id, sq_dist``.

    Points are deduplicated first. ``grp`` is A or B, and points in neither group are excluded.
    """
    deduped = checkpointed(
        points.select(key, groups.letter.alias("grp"), "features").distinct()
    )

    def match_groups(source: str, target: str) -> DataFrame:
        sides = (deduped.filter(F.col("grp") == label) for label in (source, target))
        matches = nearest_join(*sides, key, dimension)
        return matches.select(key, F.lit(source).alias("grp"), "nearest_id", "sq_dist")

    return match_groups("A", "B").union(match_groups("B", "A"))


class _CellIndex:
    """Spatial index that partitions a materialized table of distinct centers into cells."""

    def __init__(self, centers: DataFrame, dimension: int, cell_rows: int):
        self._dimension = dimension
        self._cell_rows = cell_rows
        self._tree = self._fit_tree(centers)
        self._centers = centers.withColumn(
            "cell", _cell_column(self._tree.cells_of, dimension)
        )
        self._boxes = self._measure_boxes()

    def closest(self) -> Column:
        """Return the cell most likely to contain the center nearest to ``features``."""
        return _cell_column(self._boxes.closest_cells, self._dimension)

    def visit(self, queries: DataFrame, find_ring: bool = False) -> DataFrame:
        """Find each query point's nearest center within its ``cell``.

        With ``find_ring``, also list the other cells that could contain a better match.
        """
        dimension = self._dimension
        boxes = self._boxes if find_ring else None
        extra_fields = queries.drop("id", "features", "cell").schema

        def search_cell(points: pa.Table, centers: pa.Table) -> pa.Table:
            vectors = as_matrix(points["features"], dimension)
            centers = centers.sort_by("id")
            ids = pa.nulls(len(points), pa.int64())
            sq_dists = np.full(len(points), np.inf)
            if len(points) and len(centers):
                indices, sq_dists = find_nearest(
                    vectors, as_matrix(centers["features"], dimension)
                )
                ids = centers["id"].take(indices)
            rows, ring = (
                boxes.in_reach(vectors, sq_dists) if boxes else np.empty((2, 0), int)
            )
            is_other_cell = ring != points["cell"].to_numpy()[rows]
            offsets = np.searchsorted(rows[is_other_cell], np.arange(len(points) + 1))
            pending_indices = pa.array(
                np.arange(len(points)), mask=np.diff(offsets) == 0
            )
            return pa.table(
                {
                    "id": points["id"],
                    "nearest_id": ids,
                    "sq_dist": pa.array(
                        sq_dists, mask=np.full(len(points), not len(centers))
                    ),
                    "features": points["features"].take(pending_indices),
                    "ring": pa.ListArray.from_arrays(offsets, ring[is_other_cell]),
                    **{name: points[name] for name in extra_fields.names},
                }
            )

        n_salts = F.ceil(F.count("*") / self._cell_rows).alias("shares")
        salt_counts = checkpointed(queries.groupBy("cell").agg(n_salts))
        salt_counts = broadcast_if_small(salt_counts, self._tree.n_cells)
        query_salt = F.pmod(F.xxhash64("id"), "shares").alias("share")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
        query_df, center_df = (
            side.join(salt_counts, "cell").select(salt, *side.columns)
            for side, salt in ((queries, query_salt), (self._centers, all_salts))
        )
        cogrouped = query_df.groupBy("cell", "share").cogroup(
            center_df.groupBy("cell", "share")
        )
        return cogrouped.applyInArrow(
            search_cell, StructType([*StructType.fromDDL(MATCH_SCHEMA), *extra_fields])
        )

    def _fit_tree(self, centers: DataFrame) -> CellTree:
        """Fit the partitioning tree to a sample of the centers.

        Depth is capped to keep the sample to about ``MAX_BROADCAST_VALUES`` coordinates. Beyond
        that, more centers produce larger cells rather than a deeper tree.
        """
        n_centers = max(centers.count(), 1)
        parallelism = centers.sparkSession.sparkContext.defaultParallelism
        target_cells = min(max(n_centers / self._cell_rows, parallelism), n_centers)
        max_cells = max(MAX_BROADCAST_VALUES // (SAMPLES_PER_CELL * self._dimension), 1)
        depth = min(math.ceil(math.log2(target_cells)), int(math.log2(max_cells)))
        fraction = min(SAMPLES_PER_CELL * 2**depth / n_centers, 1.0)
        sample = centers.select("features").sample(fraction, seed=0).toArrow()
        return CellTree.balancing(as_matrix(sample["features"], self._dimension), depth)

    def _measure_boxes(self) -> Boxes:
        coordinates = [F.col("features")[axis] for axis in range(self._dimension)]
        corners = [F.array(*map(agg_fn, coordinates)) for agg_fn in (F.min, F.max)]
        cells, low, high = self._centers.groupBy("cell").agg(*corners).toArrow().columns
        low, high = (as_matrix(corner, self._dimension) for corner in (low, high))
        return Boxes.around(self._tree.n_cells, cells.to_numpy(), low, high)


def _cell_column(
    assign_cells: Callable[[np.ndarray], np.ndarray], dimension: int
) -> Column:
    @F.arrow_udf("bigint")
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(assign_cells(as_matrix(vectors, dimension)))

    # Mark the UDF nondeterministic so it is not re-evaluated in the null filters that joins add.
    return cell.asNondeterministic()("features")
