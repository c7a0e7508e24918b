"""Balanced k-d tree partitioning of centers, with bounding-box pruning for neighbor search."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class CellTree(NamedTuple):
    """A complete k-d tree. Node 1 is the root, and node ``n`` has children 2n and 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def balancing(cls, sample: np.ndarray, depth: int) -> "CellTree":
        """Build a tree of the given ``depth``, splitting nodes at their widest axis's median."""
        axes = np.zeros(2**depth, int)
        cuts = np.zeros(2**depth)
        node_samples = {1: sample}
        for node in range(1, 2**depth):
            points = node_samples.pop(node)
            if len(points):
                # Use the interquartile range so outliers and repeated values do not skew the split.
                q1, median, q3 = np.quantile(
                    points, [0.25, 0.5, 0.75], axis=0, method="lower"
                )
                axes[node] = axis = np.argmax(q3 - q1)
                has_upper_ties = median[axis] == q3[axis]
                cuts[node] = (
                    np.nextafter(median[axis], -np.inf)
                    if has_upper_ties
                    else median[axis]
                )
            is_right = points[:, axes[node]] > cuts[node]
            node_samples[2 * node], node_samples[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(axes, cuts)

    @property
    def n_cells(self) -> int:
        """The number of leaf cells."""
        return len(self.cuts)

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the cell containing each point."""
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.n_cells.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.n_cells


class Boxes(NamedTuple):
    """Bounding boxes of the centers under each ``CellTree`` node; NaN for empty nodes."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(
        cls, n_cells: int, cells: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "Boxes":
        """Build the bounding boxes of all nodes bottom-up from those of the non-empty cells."""
        corners = np.full((2, 2 * n_cells, low.shape[1]), np.nan)
        corners[:, n_cells + cells] = low, high
        while parent_start := n_cells // 2:
            for bounds, merge_fn in zip(corners, (np.fmin, np.fmax)):
                children = bounds[n_cells : 2 * n_cells]
                bounds[parent_start:n_cells] = merge_fn(children[::2], children[1::2])
            n_cells = parent_start
        return cls(*corners)

    def closest_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell each point reaches by greedily descending into the nearer child box."""
        n_cells, nodes = len(self.low) // 2, np.ones(len(points), int)
        for _ in range(n_cells.bit_length() - 1):
            left, right = (
                self._distances(points, 2 * nodes + child)[0] for child in (0, 1)
            )
            nodes = 2 * nodes + ((right < left) | np.isnan(left))
        return nodes - n_cells

    def in_reach(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (point, cell) index pairs for nearest-center search, ordered by point.

        ``reach`` is an upper bound on the squared distance to the nearest center. It tightens
        during traversal, since a box contains a center no farther than its farthest corner.
        """
        n_cells, reach = len(self.low) // 2, reach.copy()
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for level in range(n_cells.bit_length()):
            if level:
                rows = rows.repeat(2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            min_sq_dist, max_sq_dist = self._distances(points[rows], nodes)
            np.fmin.at(reach, rows, max_sq_dist)
            is_candidate = min_sq_dist <= reach[rows]
            rows = rows[is_candidate]
            nodes = nodes[is_candidate]
        return rows, nodes - n_cells

    def _distances(
        self, points: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max squared distance from each point to its node's bounding box."""
        below = self.low[nodes] - points
        above = points - self.high[nodes]
        axis_distances = np.maximum(below, above).clip(min=0)
        return _squared_norm(axis_distances), _squared_norm(np.minimum(below, above))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a NumPy matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    if (vectors.value_lengths().to_numpy() != dimension).any():
        raise ValueError(f"expected vectors of dimension {dimension}")
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def _squared_norm(offsets: np.ndarray) -> np.ndarray:
    """Sum squares axis by axis, as all other distances do, so rounding cannot violate a bound."""
    return sum(np.square(offsets).T)
