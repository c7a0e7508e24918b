"""Test the cell-partitioned nearest-neighbor join against brute-force pairwise distances."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fairsketch.functions.cell_tree import Boxes, CellTree
from fairsketch.operators.points import A_AND_B
from fairsketch.operators.spatial_join import nearest_join, nearest_other_group
from tests.builders import make_points_df
from tests.comparing import assert_same_rows

POSITIONS = st.lists(
    st.tuples(*[st.integers(-6, 6).map(lambda n: n / 10)] * 2), min_size=1
)


def squared_distances(points, centers):
    return np.square(points[:, None] - centers).sum(axis=2)


def build_bounding_boxes(tree, centers):
    cell_ids = tree.cells_of(centers)
    centers_by_cell = [centers[cell_ids == cell] for cell in np.unique(cell_ids)]
    corners = [
        np.array([agg(cell_centers, axis=0) for cell_centers in centers_by_cell])
        for agg in (np.min, np.max)
    ]
    return Boxes.around(tree.n_cells, np.unique(cell_ids), *corners)


def generate_layouts():
    rng = np.random.default_rng(0)
    grid = rng.permutation(np.indices((15, 15)).reshape(2, -1).T).astype(float)
    yield grid + 0.5, np.vstack([grid, grid])
    skewed_points = rng.normal(size=(900, 2))
    skewed_points[::3] = skewed_points[0]
    yield np.vstack([skewed_points[:500], [[1e9, -1e9], [0, 50]]]), skewed_points[500:]
    yield rng.normal(20, 1, (300, 3)), rng.normal(0, 1, (300, 3))
    angles = rng.uniform(0, 2 * np.pi, 300)
    yield rng.normal(0, 1e-3, (50, 2)), np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )


@settings(deadline=None)
@given(POSITIONS, POSITIONS, st.integers(0, 5))
def test_candidate_cells_include_every_nearest_center(points, centers, depth):
    points = np.array(points)
    centers = np.array(centers)
    tree = CellTree.balancing(centers[::2], depth)
    distances = squared_distances(points, centers)
    point_indices, nearest = np.nonzero(
        distances == distances.min(axis=1, keepdims=True)
    )
    for squared_radii in (distances.min(axis=1), np.full(len(points), np.inf)):
        candidates = set(
            zip(*build_bounding_boxes(tree, centers).in_reach(points, squared_radii))
        )
        assert set(zip(point_indices, tree.cells_of(centers)[nearest])) <= candidates


def test_cells_are_balanced_and_distant_points_have_few_candidate_cells():
    centers = np.random.default_rng(1).standard_cauchy((64_000, 2))
    tree = CellTree.balancing(centers[::15], depth=8)
    assert np.bincount(tree.cells_of(centers)).max() < 3 * len(centers) / tree.n_cells
    boxes = build_bounding_boxes(tree, centers)
    outliers = 1e6 * np.random.default_rng(2).normal(size=(100, 2))
    in_closest_cell = tree.cells_of(centers) == boxes.closest_cells(outliers)[:, None]
    point_indices, _ = boxes.in_reach(
        outliers,
        np.where(in_closest_cell, squared_distances(outliers, centers), np.inf).min(
            axis=1
        ),
    )
    assert len(point_indices) < 5 * len(outliers)


def test_cells_are_split_when_most_centers_share_maximum_coordinate():
    centers = np.random.default_rng(3).random((10_000, 2)) * [-100, 1]
    centers[:6000, 0] = 0
    assert (
        np.bincount(CellTree.balancing(centers, depth=5).cells_of(centers)).max() < 500
    )


def test_nearest_join_matches_brute_force_with_ties_skew_and_outliers(spark):
    def check_layout(layout):
        distances = squared_distances(*layout)
        dfs = [make_points_df(spark, side) for side in layout]
        nearest_df = nearest_join(*dfs, "id", layout[0].shape[1], cell_rows=12)
        expected = zip(
            range(len(distances)), distances.argmin(axis=1), distances.min(axis=1)
        )
        assert sorted(nearest_df.collect()) == list(expected)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_layout, generate_layouts()))


def test_nearest_other_group_returns_nulls_when_other_group_is_empty(spark):
    points_df = make_points_df(
        spark, [(0, 0), (1, 1), None, (2, 2)], ["A", "A", "B", "C"]
    )
    nearest_df = nearest_other_group(points_df.union(points_df), "id", 2, A_AND_B)
    assert_same_rows(nearest_df, [(0, "A", None, None), (1, "A", None, None)])
