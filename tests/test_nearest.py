"""Test that the nearest-center kernels match the brute-force reference and each other."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fairsketch.functions.nearest import find_nearest
from fairsketch.operators import assignment
from fairsketch.operators.assignment import (
    assign_clusters,
    assign_to_center_sets,
    can_unroll,
)
from tests import brute_force as brute
from tests.builders import get_query_plan, make_points_df

JIT_METHOD_LIMIT = 8000


@pytest.fixture(params=["unrolled", "arrow"])
def kernel(request, monkeypatch):
    if request.param == "arrow":
        monkeypatch.setattr(assignment, "MAX_UNROLLED_TERMS", 0)


@settings(max_examples=40, deadline=None)
@given(
    dimension=st.sampled_from([1, 2, 4, 5, 32]),
    k=st.sampled_from([1, 7, 300]),
    offset=st.sampled_from([0.0, 1e8]),
    seed=st.integers(0, 1000),
)
def test_find_nearest_is_exact_on_lattice_with_ties(dimension, k, offset, seed):
    rng = np.random.default_rng(seed)
    centers = rng.integers(-4, 5, (k, dimension)) + offset
    points = rng.integers(-12, 13, (600, dimension)) / 2 + offset
    points[:200], points[-1] = points[0], 1e5 + offset
    clusters, costs = find_nearest(points, centers)
    expected_clusters, expected_costs = brute.assign(points, centers)
    assert (clusters == expected_clusters).all()
    assert (costs == expected_costs).all()


def test_ties_resolve_to_lowest_index_and_nulls_propagate(spark, kernel):
    points = make_points_df(spark, [(1, 0), None, (2, 0), (5, 0)])
    assigned = assign_clusters(
        points, [(2, 0), (0, 0), (2, 0)], runner_up=True
    ).orderBy("id")
    actual = [
        (row.cluster_no, row.sq_dist, row.next_sq_dist) for row in assigned.collect()
    ]
    assert actual == [(0, 1, 1), (None, None, None), (0, 0, 0), (0, 9, 9)]


def test_center_sets_of_different_sizes_match_brute_force_exactly(spark, kernel):
    rng = np.random.default_rng(1)
    positions = rng.normal(1e6, 1, (200, 3))
    center_sets = [rng.normal(1e6, 1, (k, 3)) for k in (1, 9, 4)]
    rows = (
        assign_to_center_sets(make_points_df(spark, positions), center_sets)
        .orderBy("id")
        .collect()
    )
    for set_no, centers in enumerate(center_sets):
        actual = [(row.cluster_no, row.sq_dist) for row in rows if row.set_no == set_no]
        assert actual == list(zip(*brute.assign(positions, centers)))


@pytest.mark.parametrize("center", [(0,), (0, 0, 0)])
def test_dimension_mismatch_raises_descriptive_error(spark, kernel, center):
    with pytest.raises(Exception, match=f"centers have dimension {len(center)}"):
        assign_clusters(make_points_df(spark, [(1, 2)] * 3), [center]).collect()


@pytest.mark.parametrize(
    "centers", [[], [[]], [(0, 0), (1,)], [(0, np.nan)], [(np.inf, 0)]]
)
def test_rejects_invalid_centers(spark, centers):
    with pytest.raises(ValueError, match="center"):
        assign_clusters(make_points_df(spark, [(1, 2)]), centers)


@pytest.mark.parametrize("dimension", [1, 2, 3, 8, 23])
def test_largest_unrolled_models_fit_jit_limit_without_shuffle_or_python_udf(
    spark, dimension
):
    k = max(k for k in range(1, 100) if can_unroll(k, dimension))
    centers = np.random.default_rng(0).normal(size=(k, dimension))
    points = spark.range(9).select(
        F.array_repeat(F.rand(0), dimension).alias("features")
    )
    filtered = assign_clusters(points, centers).filter("cluster_no = 0 AND sq_dist > 1")
    assert not re.search("Exchange|Python|Join", get_query_plan(filtered))
    assert all(
        "*(1)" in line for line in get_query_plan(filtered).strip().splitlines()[1:]
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(filtered, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_LIMIT
