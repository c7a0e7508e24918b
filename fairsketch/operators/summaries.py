"""Compact weighted summaries of large point sets.

Spark partitions space into a bounded number of cells and aggregates the input to one weighted point
per cell and group. Every input point contributes to the weights, means and scatter.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.center_updates import Moments
from fairsketch.functions.nearest import find_nearest
from fairsketch.operators.assignment import assign_clusters
from fairsketch.operators.moments import PointSet
from fairsketch.operators.ranking import first_k_rows
from fairsketch.validation import NoPointsError, require_at_least

MAX_GRID_DIMENSION = 3
SAMPLING_PASSES = 2
CELL_ID_BITS = 60
# Larger samples use an intermediate top-k, since each task would send a full sample to the driver.
MAX_DIRECT_SAMPLE_SIZE = 100


@dataclass(frozen=True, eq=False)
class Summary:
    """A point set reduced to one weighted point per non-empty cell and group."""

    groups: np.ndarray
    weights: np.ndarray
    positions: np.ndarray
    scatter: np.ndarray
    group_count: int

    def __len__(self) -> int:
        return len(self.weights)

    def measure(self, center_sets: Sequence[np.ndarray]) -> list[Moments]:
        """Compute moments per center set, assigning each weighted point to its nearest center."""
        return [self._measure(centers) for centers in center_sets]

    def _measure(self, centers: np.ndarray) -> Moments:
        clusters, sq_dists = find_nearest(self.positions, centers)
        costs = self.scatter + self.weights * sq_dists
        bins = clusters * self.group_count + self.groups
        n_bins = len(centers) * self.group_count
        columns = (self.weights, costs, *(self.weights * self.positions.T))
        totals = np.column_stack(
            [np.bincount(bins, column, n_bins) for column in columns]
        )
        return Moments.from_totals(
            centers, totals.reshape(len(centers), self.group_count, -1)
        )


def summarize(
    data: PointSet, dimension: int, max_size: int, method: str = "grid", seed: int = 0
) -> Summary:
    """Build a summary of at most ``max_size`` weighted points.

    The ``grid`` method is cheaper but limited to three dimensions; ``anchors`` supports any number.
    """
    require_at_least((1 + SAMPLING_PASSES) * data.group_count, max_size=max_size)
    if method == "anchors":
        return sampled_summary(
            data, (max_size // data.group_count - 1) // SAMPLING_PASSES, seed
        )
    if method != "grid" or dimension > MAX_GRID_DIMENSION:
        raise ValueError(
            f"method must be anchors or, up to {MAX_GRID_DIMENSION} dimensions, grid"
        )
    return grid_summary(data, dimension, max_size)


def grid_summary(data: PointSet, dimension: int, max_size: int) -> Summary:
    """Summarize points on a grid whose cells widen with distance from the interquartile range.

    Half of the cell boundaries are spaced linearly and half logarithmically, to resolve both
    outliers and the bulk of the data. The grid is refined as long as the current number of
    non-empty cells guarantees that the result will fit in ``max_size``.
    """
    stats_sql = (
        "array(min({0}), max({0})) || percentile_approx({0}, array(0.25, 0.75), 1000)"
    )
    stats_df = data.frame.selectExpr(
        *(stats_sql.format(f"features[{n}]") for n in range(dimension))
    )
    if np.isnan(stats := np.array(stats_df.first(), dtype=float)).any():
        return _aggregate_cells(data, F.lit(0), dimension)
    low, high, lower_quartile, upper_quartile = stats.T
    origin = (lower_quartile + upper_quartile) / 2
    scale = float((upper_quartile - origin).max() or (high - low).max() / max_size or 1)

    def refine_bits(bits: int, n_occupied: int) -> int:
        extra_bits = int(math.log2(max_size / n_occupied) / dimension)
        return min(bits + extra_bits, CELL_ID_BITS // dimension)

    max_offset = float(np.abs(np.array([low, high]) - origin).max() / scale) or 1.0
    offsets = [
        (F.col("features")[axis] - mid) / scale
        for axis, mid in enumerate(origin.tolist())
    ]
    unit_coords = [
        (2 + x / max_offset + F.asinh(x) / math.asinh(max_offset)) / 4 for x in offsets
    ]
    bits = refine_bits(0, data.group_count)
    while True:
        summary = _aggregate_cells(data, _grid_cell(unit_coords, bits), dimension)
        if not summary.scatter.any() or refine_bits(bits, len(summary)) == bits:
            return summary
        bits = refine_bits(bits, len(summary))


def sampled_summary(
    data: PointSet, sample_size: int, seed: int, min_cells: int = 1
) -> Summary:
    """Summarize points around anchors sampled as in k-means|| (Bahmani et al., 2012).

    The first anchor is sampled uniformly. Each pass then samples ``sample_size`` points, weighted
    by squared distance to the nearest existing anchor. Extra passes run while there are fewer than
    ``min_cells`` distinct anchors and some point does not coincide with an anchor.
    """
    anchors = _weighted_sample(data.frame, F.lit(1.0), 1, (seed, 0))
    if not anchors:
        raise NoPointsError("there are no points to draw centers from")
    n_passes = 0
    while n_passes < SAMPLING_PASSES or len(anchors) < min_cells:
        candidates = assign_clusters(data.frame, anchors).filter(F.col("sq_dist") > 0)
        sample = _weighted_sample(
            candidates, F.col("sq_dist"), sample_size, (seed, 1 + n_passes)
        )
        if not sample:
            break
        anchors, n_passes = anchors + sample, n_passes + 1
    (moments,) = data.measure([np.array(anchors)])
    occupied = moments.counts.nonzero()
    return Summary(
        occupied[1], *(moment[occupied] for moment in moments), data.group_count
    )


def _weighted_sample(
    points: DataFrame, weight: Column, size: int, seed: tuple[int, int]
) -> list[tuple]:
    """Sample ``size`` rows by weight using exponential sort keys; return the distinct positions."""
    sort_key = (
        -F.log1p(-F.rand(int(np.random.default_rng(seed).integers(2**31)))) / weight
    )
    keyed_df = points.select("features", sort_key.alias("clock"))
    if size > MAX_DIRECT_SAMPLE_SIZE:
        keyed_df = keyed_df.withColumn(
            "relay", F.spark_partition_id() % MAX_DIRECT_SAMPLE_SIZE
        )
        keyed_df = first_k_rows(keyed_df, ["clock"], size, ["relay"])
    return sorted({tuple(row.features) for row in keyed_df.orderBy("clock").take(size)})


def _grid_cell(unit_coords: list[Column], bits: int) -> Column:
    """Encode unit-cube coordinates as a grid cell ID, using ``2 ** bits`` bins per axis."""
    cell_id = F.lit(0).cast("bigint")
    for coord in unit_coords:
        index = F.greatest(
            F.least(F.floor(coord * 2**bits), F.lit(2**bits - 1)), F.lit(0)
        )
        cell_id = F.shiftleft(cell_id, bits) + index
    return cell_id


def _aggregate_cells(data: PointSet, cell_id: Column, dimension: int) -> Summary:
    coordinates = [F.col("features")[axis] for axis in range(dimension)]
    variance = sum(map(F.var_pop, coordinates))
    table = (
        data.frame.dropna(subset="features")
        .groupBy(cell_id.alias("cell"), "group_no")
        .agg(F.count("*"), variance * F.count("*"), *map(F.avg, coordinates))
        .toArrow()
        .sort_by([("cell", "ascending"), ("group_no", "ascending")])
    )
    _, groups, weights, scatter, *means = (
        column.to_numpy() for column in table.columns
    )
    return Summary(groups, weights, np.array(means).T, scatter, data.group_count)
