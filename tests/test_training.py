"""Worked examples and property tests for the training methods."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fairsketch.functions import center_updates
from fairsketch.operators import assignment, balanced, keyed_training
from fairsketch.operators.balanced import balance_report, balanced_kmeans
from fairsketch.operators.clustering import fair_kmeans, kmeans
from fairsketch.operators.keyed_training import train_per_key
from fairsketch.operators.model_selection import k_sweep, kmeans_restarts
from fairsketch.operators.moments import PointSet, cluster_moments, training_set
from fairsketch.operators.resumable_training import TrainingRun
from fairsketch.operators.seeding import init_centers
from fairsketch.operators.summaries import summarize
from fairsketch.operators.training import fair_step, score, train
from fairsketch.plans import joins
from fairsketch.plans.reuse import checkpointed
from fairsketch.sources.center_sets import load_centers, save_center_sets
from fairsketch.validation import NoPointsError
from tests import brute_force as brute
from tests.builders import make_blobs, make_points_df, make_two_group_df
from tests.comparing import assert_same_rows

MIRROR_A = [(0, 0)] * 3 + [(100, 0)]
MIRROR_B = [(4, 0)] + [(104, 0)] * 3

# Case name -> (group A points, group B points, initial centers, expected centers, expected phi).
FAIR_STEP_CASES = {
    "symmetric": ([(0, 0), (0, 2)], [(4, 0), (4, 2)], [(0, 0)], [(2, 1)], 5),
    "imbalanced": ([(0, 0)] * 3, [(4, 0)], [(0, 0)], [(2, 0)], 4),
    "saturated": ([(0, -10), (0, 10)], [(1, 0)], [(0, 0)], [(2**-10, 0)], 100 + 2**-20),
    "same_mean": ([(-1, 0), (1, 0)], [(0, -2), (0, 2)], [(5, 5)], [(0, 0)], 4),
    "one_group": ([(0, 0), (2, 0)], [], [(0, 0)], [(1, 0)], 1),
    "tie": ([(1, 0)], [], [(0, 0), (2, 0)], [(1, 0), (2, 0)], 0),
    "mirror": (
        MIRROR_A,
        MIRROR_B,
        [(0, 0), (100, 0)],
        [(1.46336, 0), (102.53664, 0)],
        3.214702,
    ),
}


@pytest.mark.parametrize("name", FAIR_STEP_CASES)
def test_fair_step_examples(spark, name):
    group_a, group_b, initial_centers, expected_centers, expected_phi = FAIR_STEP_CASES[
        name
    ]
    data = PointSet.of(make_two_group_df(spark, group_a, group_b))
    update, _ = fair_step(data, initial_centers)
    assert update.centers == pytest.approx(np.array(expected_centers), abs=1e-6)
    assert score(data, update.centers).phi == pytest.approx(expected_phi, abs=1e-6)


def test_joint_step_outperforms_per_cluster_balancing_on_mirrored_clusters(spark):
    data = PointSet.of(make_two_group_df(spark, MIRROR_A, MIRROR_B))
    update, _ = fair_step(data, [(0, 0), (100, 0)], joint=True)
    assert update.centers.tolist() == [[1, 0], [103, 0]]
    assert update.group_weights.tolist() == [0.5, 0.5]


def test_fair_training_stops_early_without_mixed_group_clusters(spark):
    data = PointSet.of(make_two_group_df(spark, [(0, 0), (2, 0)], [(10, 0), (14, 0)]))
    initial_centers = [(0, 0), (10, 0), (99, 99)]
    fair = train(data, "fair", initial_centers)
    joint = train(data, "joint", initial_centers)
    assert (
        fair.centers.tolist() == joint.centers.tolist() == [[1, 0], [12, 0], [99, 99]]
    )
    assert (
        fair.rounds,
        joint.rounds,
        train(data, "fair_thorough", initial_centers).rounds,
    ) == (1, 2, 2)
    assert train(data, "fair", initial_centers, max_iter=0).rounds == 0


def test_standard_training_matches_mllib(spark):
    points_df = make_points_df(spark, *make_blobs(400, 3))
    vectors_df = points_df.select(array_to_vector("features").alias("features"))
    mllib_model = KMeans(k=3, seed=1, maxIter=50).fit(vectors_df)
    model, result = kmeans(points_df, start=mllib_model.clusterCenters())
    assert model.rounds == 1 and model.centers == pytest.approx(
        np.array(mllib_model.clusterCenters())
    )
    assert result.delta * result.n == pytest.approx(mllib_model.summary.trainingCost)
    assert kmeans(points_df, k=3)[1].delta <= result.delta * 1.001


def test_joint_training_equalizes_group_costs_unlike_standard_training(spark):
    positions = np.random.default_rng(0).normal(size=(400, 2)) + np.tile(
        [(0, 0), (40, 0)], (200, 1)
    )
    points_df = make_two_group_df(spark, positions[:360], positions[360:] + (0, 4))
    _, standard = fair_kmeans(points_df, k=2, method="standard")
    _, joint = fair_kmeans(points_df, k=2, method="joint")
    assert joint.group_costs[0] == pytest.approx(joint.group_costs[1], rel=0.01)
    assert standard.delta < joint.delta <= joint.phi < standard.phi / 2


def test_training_is_numerically_stable_far_from_origin(spark):
    positions, labels = make_blobs(60, 2)
    base_df, shifted_df = (
        make_points_df(spark, positions + shift, labels) for shift in (0, 1e8)
    )
    expected = train(PointSet.of(base_df), "fair", positions[:3], max_iter=2).centers
    actual = train(
        PointSet.of(shifted_df), "fair", positions[:3] + 1e8, max_iter=2
    ).centers
    assert actual - 1e8 == pytest.approx(expected, abs=1e-6)
    scatter = (
        cluster_moments(shifted_df, [(1e8, 1e8)]).filter("grp = 'B'").first().scatter
    )
    group_b = positions[np.array(labels) == "B"]
    assert scatter == pytest.approx(group_b.var(axis=0).sum() * len(group_b))


def test_empty_input_preserves_initial_centers_and_cannot_be_seeded(spark):
    data = PointSet.of(make_points_df(spark, []))
    for method in ("standard", "fair", "joint", "minimax"):
        assert train(data, method, [(1, 2)]).centers.tolist() == [[1, 2]]
    result = score(data, [(1, 2)])
    assert (result.n, result.delta, result.phi) == (0, None, 0)
    assert train(summarize(data, 2, 100), "joint", [(1, 2)]).centers.tolist() == [
        [1, 2]
    ]
    assert (
        kmeans_restarts(data, 2, [0])
        == k_sweep(make_points_df(spark, []), [2]).collect()
        == []
    )
    with pytest.raises(NoPointsError):
        init_centers(data, 2)
    with pytest.raises(NoPointsError):
        balanced_kmeans(make_points_df(spark, []), 2, k=2)


def test_minimax_finds_circumcenter_of_three_groups(spark):
    points_df = make_points_df(spark, [(0, 0)] * 20 + [(6, 0), (3, 9)], "A" * 20 + "BC")
    data = PointSet.of(points_df, labels="ABCD", rest=False)
    model = train(data, "minimax", [(0, 0)])
    assert model.settled
    assert model.centers[0] == pytest.approx([3, 4], abs=1e-2)
    with pytest.raises(ValueError, match="two groups"):
        train(data, "fair", [(0, 0)])


def test_seeding_returns_each_distinct_position_when_k_exceeds_distinct_count(spark):
    positions = (
        [(0.1, 0.1)] * 500 + [(0.7, 0.1)] * 400 + [(0.1, 0.3)] * 99 + [(0.1, 0.1001)]
    )
    data = PointSet.of(make_points_df(spark, positions))
    assert sorted(map(tuple, init_centers(data, 6))) == sorted(set(positions))


def test_seeding_is_deterministic_for_fixed_seed(spark):
    data = PointSet.of(make_points_df(spark, *make_blobs(300, 2)))
    assert init_centers(data, 3, seed=4) == pytest.approx(
        init_centers(data, 3, seed=4), rel=1e-12
    )


@pytest.mark.parametrize(
    ("dimension", "method"), [(1, "grid"), (2, "grid"), (6, "anchors")]
)
def test_summary_preserves_group_sizes_and_costs_with_extreme_outlier(
    spark, dimension, method
):
    positions, labels = make_blobs(3000, dimension)
    positions[0] = 1e5
    data = PointSet.of(make_points_df(spark, positions, labels))
    summary = summarize(data, dimension, max_size=600, method=method)
    assert 60 < len(summary) <= 600
    for centers, tolerance in (([positions[1]], 1e-9), (positions[:6], 0.2)):
        summary_score = score(summary, centers)
        exact_score = score(data, centers)
        assert summary_score.group_sizes == exact_score.group_sizes
        assert summary_score.group_costs == pytest.approx(
            exact_score.group_costs, rel=tolerance
        )


def test_summary_preserves_dense_region_resolution_with_many_outliers(spark):
    positions, labels = make_blobs(3000, 2)
    positions[:150] = np.random.default_rng(0).uniform(-1e4, 1e4, (150, 2))
    summary = summarize(
        PointSet.of(make_points_df(spark, positions, labels)), 2, max_size=1000
    )
    assert summary.weights.sum() == 3000 and len(summary) <= 1000
    assert (
        summary.weights.max() < 1000
        and (np.abs(summary.positions) < 50).all(axis=1).sum() > 100
    )


@pytest.mark.parametrize("reach", [30, 1e4])
def test_training_on_summary_approximates_exact_cost_with_outliers(spark, reach):
    positions, labels = make_blobs(3000, 2)
    positions[:150] = np.random.default_rng(0).uniform(-reach, reach, (150, 2))
    initial_centers = positions[-4:]
    points = brute.Points(positions, np.array(labels) == "A")
    summary = summarize(
        PointSet.of(make_points_df(spark, positions, labels)), 2, max_size=1000
    )
    exact_centers = brute.train(points, "joint", initial_centers, 100)[-1]
    approx_model = train(summary, "joint", initial_centers, 100)
    assert (
        brute.group_costs(points, approx_model.centers)[2]
        <= 1.1 * brute.group_costs(points, exact_centers)[2]
    )


def test_summary_is_limited_only_by_max_size_and_has_no_method_fallback(spark):
    data = PointSet.of(make_points_df(spark, make_blobs(6000, 4)[0]), labels=())
    assert 4000 < len(summarize(data, 4, max_size=4500, method="anchors")) <= 4500
    with pytest.raises(ValueError, match="anchors"):
        summarize(data, 4, max_size=4500)


def test_training_ignores_rows_with_null_features(spark):
    model, result = kmeans(make_points_df(spark, [(0,), None, (4,)]), start=[(9,)])
    assert (model.centers.tolist(), result.n) == ([[2]], 2)


def test_balanced_kmeans_mixes_spatially_separated_groups(spark):
    group_a = [(0, y) for y in (0, 3) for _ in range(600)]
    group_b = [(50, y) for y in (0, 3) for _ in range(200)]
    centers, assignments = balanced_kmeans(
        make_two_group_df(spark, group_a, group_b), dimension=2, k=2
    )
    assert np.sort(centers, axis=0) == pytest.approx(
        np.array([(12.5, 0), (12.5, 3)]), abs=0.2
    )
    for row in balance_report(assignments, centers).collect():
        assert row.share_b == pytest.approx(0.25, abs=0.02)


def test_balanced_kmeans_splits_group_located_at_single_position(spark):
    group_a = [(x, 0) for x in (-10, 10, 10) for _ in range(1000)]
    centers, assignments = balanced_kmeans(
        make_two_group_df(spark, group_a, [(1, 0)] * 3000), 2, k=2
    )
    rows = balance_report(assignments, centers).collect()
    assert sorted(row.n_a for row in rows) == [1000, 2000]
    assert sum(row.n for row in rows) == 6000
    assert all(row.share_b == pytest.approx(0.5, abs=0.03) for row in rows)


def test_balanced_kmeans_is_invariant_to_partitioning_and_duplicates(spark):
    positions, labels = make_blobs(3000, 2)
    points_df = make_points_df(spark, positions, labels)
    baseline, duplicated = (
        balanced_kmeans(df, 2, k=3, key=["id"], start=positions[:3])
        for df in (points_df.coalesce(1), points_df.union(points_df).repartition(3))
    )
    assert baseline.centers == pytest.approx(duplicated.centers)
    clusters = [
        set(result.assignments.select("id", "cluster_no").collect())
        for result in (baseline, duplicated)
    ]
    assert clusters[0] == clusters[1]
    for row in balance_report(baseline.assignments, baseline.centers).collect():
        assert row.share_b == pytest.approx(row.overall_share_b, abs=0.01)


def test_warns_when_step_limit_is_reached_before_convergence(spark, monkeypatch):
    points_df = make_points_df(spark, *make_blobs(300, 2))
    monkeypatch.setattr(balanced, "BLUR_SCHEDULE", [0.02])
    with pytest.warns(UserWarning, match="balancing did not converge"):
        balanced_kmeans(points_df, 2, k=3, max_steps=1)
    monkeypatch.setattr(center_updates, "MINIMAX_TRIALS", 1)
    with pytest.warns(UserWarning, match="minimax step did not converge"):
        train(PointSet.of(points_df), "minimax", [(0, 0)], max_iter=1)


def test_keyed_training_matches_reference_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    monkeypatch.setattr(assignment, "MAX_UNROLLED_TERMS", 0)
    positions, labels = make_blobs(120, 3)
    key_col = F.when(F.col("id") >= 80, F.col("id") % 2)
    points_df = make_points_df(spark, positions, labels).withColumn("key", key_col)
    rows = train_per_key(
        points_df, ["key"], "joint", positions[:2], max_iter=2
    ).collect()

    keys = np.array([None] * 80 + [0, 1] * 20)
    all_points = brute.Points(positions, np.array(labels) == "A")
    assert len(rows) == 6
    for row in rows:
        center_history = brute.train(
            all_points.take(keys == row.key), "joint", positions[:2], 2
        )
        assert row.center == pytest.approx(center_history[-1][row.cluster_no])
        assert (row.rounds, row.n) == (len(center_history) - 1, (keys == row.key).sum())


def test_resumed_run_skips_completed_scans_and_ignores_partial_write(
    spark, tmp_path, monkeypatch
):
    positions, labels = make_blobs(80, 2)
    scans, original_measure = [], PointSet.measure
    monkeypatch.setattr(
        PointSet, "measure", lambda *args: scans.append(1) or original_measure(*args)
    )

    with training_set(make_points_df(spark, positions, labels)) as data:

        def open_run(name, initial_centers=positions[:3]):
            return TrainingRun(data, "fair", initial_centers, str(tmp_path / name))

        rounds = open_run("straight").advance_to(30).rounds
        scans.clear()
        open_run("stopped").advance_to(1)
        # Simulate a partially written journal entry.
        (tmp_path / "stopped" / "0000000002.json.0.draft").write_text('{"centers": [[')
        assert open_run("stopped").advance_to(30).settled
        assert open_run("stopped").advance_to(99).rounds == rounds
        assert len(scans) == rounds + 1
        assert_same_rows(
            open_run("stopped").history(), open_run("straight").history().collect()
        )
        with pytest.raises(ValueError, match="other settings"):
            open_run("stopped", positions[3:6])


def test_cache_eviction_between_iterations_does_not_change_results(spark, monkeypatch):
    positions, labels = make_blobs(80, 2)
    points_df = make_points_df(spark, positions, labels).withColumn(
        "key", F.col("id") % 2
    )
    expected = train_per_key(
        points_df, ["key"], "fair", positions[:2], max_iter=2
    ).collect()

    def clear_cache_and_checkpoint(df):
        spark.catalog.clearCache()
        return checkpointed(df)

    monkeypatch.setattr(keyed_training, "checkpointed", clear_cache_and_checkpoint)
    actual_df = train_per_key(points_df, ["key"], "fair", positions[:2], max_iter=2)
    assert_same_rows(actual_df, expected)


def test_saved_centers_round_trip_exactly(spark, tmp_path):
    centers = np.random.default_rng(0).normal(size=(12, 5))
    path = str(tmp_path / "centers")
    save_center_sets(spark, {"one": centers, "other": centers[:2]}, path)
    assert (load_centers(spark, path, "one") == centers).all()
    with pytest.raises(KeyError):
        load_centers(spark, path, "missing")
