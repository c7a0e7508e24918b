"""Tests for training and assignment with DataFrame-backed centers, against in-memory results."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from fairsketch.functions.center_batches import CenterBatch, find_balancing_weight
from fairsketch.operators.center_tables import (
    TABLE_METHODS,
    assign_from_table,
    train_center_table,
)
from fairsketch.operators.centers import centers_frame
from fairsketch.queries import tables_sql, training
from tests import brute_force as brute
from tests.builders import make_blobs, make_points_df


def make_blobs_with_duplicates():
    """Return points, labels and initial centers; a third of the points coincide and the last cluster is empty."""
    positions, labels = make_blobs(600, 2)
    initial_centers = np.vstack([positions[:20], [[1e6, 0]]])
    positions[::3] = positions[0]
    return brute.Points(positions, np.array(labels) == "A"), labels, initial_centers


def test_all_table_methods_match_in_memory_training(spark):
    points, labels, initial_centers = make_blobs_with_duplicates()
    points_df = make_points_df(spark, [*points.positions, None], [*labels, "A"])

    def check_method(method):
        result = train_center_table(
            points_df, centers_frame(spark, initial_centers), 2, method, 1, cell_rows=50
        )
        *_, expected = brute.train(points, method, initial_centers, 1)
        rows = sorted(result.centers.collect())
        assert np.array([row.center for row in rows]) == pytest.approx(expected)
        assert (*result[2:], result.phi) == pytest.approx(
            brute.group_costs(points, expected)
        )
        assert (result.rounds, rows[-1].n_a, rows[-1].n_b) == (1, 0, 0)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_method, TABLE_METHODS))


def test_batching_does_not_change_center_updates():
    points, _, initial_centers = make_blobs_with_duplicates()
    clusters, costs = brute.assign(points.positions, initial_centers)
    totals = np.zeros((len(initial_centers), 2, 4))
    values = [np.ones(len(costs)), costs, points.positions]
    np.add.at(totals, (clusters, (~points.is_a).astype(int)), np.column_stack(values))
    columns = [pa.array(array.tolist()) for array in (initial_centers, totals)]
    group_sizes = np.array(points.sizes)
    batches = [
        CenterBatch.of(*(c[offset : offset + 8] for c in columns), group_sizes)
        for offset in (0, 8, 16)
    ]
    updated_centers = [
        center
        for batch in batches
        for center in batch.stepped("fair_thorough").to_pylist()
    ]
    assert np.array(updated_centers) == pytest.approx(
        brute.fair_step(points, initial_centers, joint=False)[0]
    )
    weight = find_balancing_weight(sum(batch.cost_gaps() for batch in batches))
    assert weight == brute.fair_step(points, initial_centers, joint=True)[2]


def test_assignment_preserves_input_columns_with_conflicting_names(spark):
    points, labels, centers = make_blobs_with_duplicates()
    centers = np.vstack([centers, centers])
    points_df = make_points_df(spark, points.positions, labels)
    points_df = points_df.selectExpr(
        "id AS n", "features", "grp", "-id AS id", "1 cell", "2 carried"
    )
    assigned_df = assign_from_table(
        points_df, centers_frame(spark, centers), "n", 2, cell_rows=50
    )
    assert assigned_df.columns == [*points_df.columns, "cluster_no", "sq_dist"]
    expected = zip(
        sorted(points_df.collect()), *brute.assign(points.positions, centers)
    )
    assert sorted(assigned_df.collect()) == [
        (*row, *assignment) for row, *assignment in expected
    ]


def test_training_stops_on_convergence_and_invalid_centers_are_rejected(spark):
    points_df = make_points_df(spark, [(0, 0), (2, 0)], "AB")
    centers_df = centers_frame(spark, [(1, 0)])
    assert train_center_table(points_df, centers_df, 2)[1:] == (1, 1, 1)
    assert train_center_table(points_df.limit(0), centers_df.limit(0), 2)[1:] == (
        0,
        0,
        0,
    )
    with pytest.raises(ValueError, match="at least one center"):
        train_center_table(points_df, centers_df.limit(0), 2)
    with pytest.raises(Exception, match="finite centers"):
        assign_from_table(points_df, centers_df, "id", 3)


@pytest.mark.parametrize("query", [training.fair_pickup_zones])
def test_fair_pickup_zones_match_brute_force(rows, data_dir):
    (points, ids), first_pickup_by_cell = (
        brute.load(data_dir, tables_sql.PICKUP_POINTS, "pickup_id"),
        {},
    )
    for pickup_id, position in sorted(zip(ids, points.positions.tolist())):
        cell = tuple(np.floor(np.array(position) / training.ZONE_SPACING))
        first_pickup_by_cell.setdefault(cell, (pickup_id, position))
    cluster_ids, initial_centers = zip(*first_pickup_by_cell.values())
    history, rows = brute.train(
        points, "joint", initial_centers, training.ZONE_ITERATIONS
    ), sorted(rows)
    assert [row.cluster_no for row in rows] == list(cluster_ids)
    assert np.array([(row.lat, row.lon) for row in rows]) == pytest.approx(
        history[-1], abs=1e-9
    )
    assert (sum(row.n_a for row in rows), sum(row.n_b for row in rows)) == points.sizes
    assert rows[0][-4:] == pytest.approx(
        (len(history) - 1, *brute.group_costs(points, history[-1]))
    )
