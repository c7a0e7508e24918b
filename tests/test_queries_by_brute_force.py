"""Test queries that have no reference SQL against brute-force results or guaranteed bounds."""

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fairsketch.queries import (
    audits,
    frequencies,
    point_data,
    streams,
    tables_sql,
    training,
    whole_jobs,
    whole_jobs_sql,
)
from tests import brute_force as brute
from tests.comparing import assert_same_rows, run_sql

GEO_COLUMNS = ("lat", "lon")
XYZ_COLUMNS = ("x", "y", "z")

on_sample_only = pytest.mark.parametrize("data_dir", ["sample_dir"], indirect=True)


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query])


def make_center_rows(centers, *metrics):
    return [(cluster, *center, *metrics) for cluster, center in enumerate(centers)]


def make_coordinate_rows(centers, *metrics):
    return [(*index, value, *metrics) for index, value in np.ndenumerate(centers)]


def compute_scores(points, centers):
    delta = brute.mean_cost(points.positions, centers)
    phi = brute.group_costs(points, centers)[2]
    return sum(points.sizes), delta, phi


def extract_centers(rows, coord_cols, **filters):
    rows = [
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items())
    ]
    rows.sort(key=lambda row: row.cluster_no)
    assert [row.cluster_no for row in rows] == list(range(len(rows)))
    return np.array([[row[col] for col in coord_cols] for row in rows])


def assert_valid_initial_centers(centers, points, k):
    assert len(np.unique(centers, axis=0)) == len(centers) == k
    assert (centers >= points.positions.min(axis=0)).all()
    assert (centers <= points.positions.max(axis=0)).all()


def count_items_by_port(data_dir):
    counts = defaultdict(Counter)
    for port, item in run_sql(
        data_dir, f"WITH {tables_sql.ITEMS} SELECT port, item FROM items"
    )[1]:
        counts[port][item] += 1
    return counts


@parametrize_query(training.kmeans)
def test_kmeans(rows, data_dir):
    points = brute.pickups(data_dir)
    history = brute.train(points, "standard", brute.centers(data_dir, "start_8"), 20)
    clusters, costs = brute.assign(points.positions, history[-1])
    expected = [
        (*row, (clusters == row[0]).sum(), len(history) - 1, costs.mean())
        for row in make_center_rows(history[-1])
    ]
    assert_same_rows(rows, expected)


@parametrize_query(training.fair_step)
def test_fair_step(rows, data_dir):
    points = brute.pickups(data_dir)
    initial = brute.centers(data_dir, "start_8")
    clusters, _ = brute.assign(points.positions, initial)
    updated, _, _ = brute.fair_step(points, initial, joint=False)
    expected = [
        (*row, *points.take(clusters == row[0]).sizes)
        for row in make_center_rows(updated)
    ]
    assert_same_rows(rows, expected)


@parametrize_query(training.fair_step_joint)
def test_fair_step_joint(rows, data_dir):
    initial = brute.centers(data_dir, "riders_10")
    updated, _, weight = brute.fair_step(brute.riders(data_dir), initial, joint=True)
    assert_same_rows(rows, make_coordinate_rows(updated, weight))


@pytest.mark.parametrize(
    ("query", "method"),
    [(training.fair_kmeans, "fair"), (training.fair_kmeans_joint, "joint")],
)
def test_fair_kmeans(rows, data_dir, method):
    points = brute.pickups(data_dir)
    history = brute.train(points, method, brute.centers(data_dir, "start_8"), 20)
    expected = make_center_rows(
        history[-1], len(history) - 1, *brute.group_costs(points, history[-1])
    )
    assert_same_rows(rows, expected)


@parametrize_query(training.compare_clusterings)
def test_compare_clusterings(rows, data_dir):
    points = brute.pickups(data_dir)
    initial = brute.centers(data_dir, "start_4")
    histories = {
        name: brute.train(points, name, initial, 20)
        for name in ("standard", "fair", "joint")
    }
    deltas = {
        name: brute.mean_cost(points.positions, history[-1])
        for name, history in histories.items()
    }
    expected = [
        (
            name,
            *points.sizes,
            len(history) - 1,
            deltas[name],
            *brute.group_costs(points, history[-1]),
        )
        + (deltas[name] / deltas["standard"],)
        for name, history in histories.items()
    ]
    assert_same_rows(rows, expected)


@parametrize_query(training.fair_kmeans_wide)
def test_fair_kmeans_wide(rows, data_dir):
    points = brute.riders(data_dir)
    history = brute.train(points, "fair", brute.centers(data_dir, "riders_10"), 10)
    expected = make_coordinate_rows(
        history[-1], len(history) - 1, brute.group_costs(points, history[-1])[2]
    )
    assert_same_rows(rows, expected)


@parametrize_query(training.fair_kmeans_resume)
def test_fair_kmeans_resume(rows, data_dir):
    points = brute.file_points(data_dir)
    history = brute.train(points, "fair", brute.centers(data_dir, "file_4"), 20)
    expected = [
        (iteration, *row)
        for iteration, centers in enumerate(history)
        for row in make_center_rows(centers, *brute.group_costs(points, centers)[:2])
    ]
    assert_same_rows(rows, expected)


@parametrize_query(training.fair_kmeans_per_fleet)
def test_fair_kmeans_per_fleet(rows, data_dir):
    all_points, fleets = brute.load(data_dir, tables_sql.PICKUP_POINTS, "fleet")
    initial = brute.centers(data_dir, "start_4")
    expected = []
    for fleet in set(fleets):
        points = all_points.take(fleets == fleet)
        centers = brute.train(points, "fair", initial, 10)[-1]
        metrics = (sum(points.sizes), brute.group_costs(points, centers)[2])
        expected += [(fleet, *row) for row in make_center_rows(centers, *metrics)]
    assert_same_rows(rows, expected)


@parametrize_query(training.holdout_fairness)
def test_holdout_fairness(rows, data_dir):
    points, batches = brute.load(data_dir, tables_sql.PICKUP_POINTS, "batch_no")
    splits = {"train": points.take(batches < 18), "test": points.take(batches >= 18)}
    expected = []
    for method in ("standard", "fair"):
        centers = brute.train(
            splits["train"], method, brute.centers(data_dir, "start_4"), 10
        )[-1]
        for name, split in splits.items():
            expected.append(
                (method, name, *split.sizes, *brute.group_costs(split, centers))
            )
    assert_same_rows(rows, expected)


@parametrize_query(training.fleet_model_gain)
def test_fleet_model_gain(rows, data_dir):
    points, extra_cols = brute.load(
        data_dir, tables_sql.PICKUP_POINTS, "(fleet, batch_no)"
    )
    fleets = extra_cols[:, 0]
    is_train = extra_cols[:, 1] < 18
    shared_model = brute.train(
        points.take(is_train), "joint", brute.centers(data_dir, "start_4"), 10
    )[-1]
    expected = []
    for fleet in set(fleets[is_train]) & set(fleets[~is_train]):
        fleet_model = brute.train(
            points.take(is_train & (fleets == fleet)), "joint", shared_model, 10
        )[-1]
        holdout = points.take(~is_train & (fleets == fleet))
        phi_shared, phi_fleet = (
            brute.group_costs(holdout, centers)[2]
            for centers in (shared_model, fleet_model)
        )
        expected.append(
            (
                fleet,
                sum(holdout.sizes),
                phi_shared,
                phi_fleet,
                1 - phi_fleet / phi_shared,
            )
        )
    for fleet in set(fleets[is_train]) ^ set(fleets[~is_train]):
        holdout = points.take(~is_train & (fleets == fleet))
        phi_shared = (
            brute.group_costs(holdout, shared_model)[2] if sum(holdout.sizes) else None
        )
        expected.append((fleet, sum(holdout.sizes), phi_shared, None, None))
    assert_same_rows(rows, expected)


@parametrize_query(training.init_centers)
def test_init_centers(rows, data_dir):
    points = brute.pickups(data_dir)
    initial = extract_centers(rows, GEO_COLUMNS)
    delta = brute.mean_cost(points.positions, initial)
    assert_valid_initial_centers(initial, points, 8)
    assert_same_rows(rows, make_center_rows(initial, sum(points.sizes), delta))
    trained = brute.train(points, "standard", initial, 20)[-1]
    assert delta <= points.positions.var(axis=0).sum()
    assert delta <= 1.5 * brute.mean_cost(points.positions, trained)


@parametrize_query(training.k_sweep)
def test_k_sweep(rows, data_dir):
    points = brute.pickups(data_dir)
    expected = []
    for k in (2, 4, 8, 16):
        initial = extract_centers(rows, GEO_COLUMNS, k=k, method="start")
        assert_valid_initial_centers(initial, points, k)
        for method in ("start", "standard", "fair"):
            centers = (
                initial
                if method == "start"
                else brute.train(points, method, initial, 10)[-1]
            )
            expected += [
                (k, method, *r)
                for r in make_center_rows(centers, *compute_scores(points, centers))
            ]
    assert_same_rows(rows, expected)


@parametrize_query(training.kmeans_restarts)
def test_kmeans_restarts(rows, data_dir):
    points = brute.pickups(data_dir)
    initial_sets = [
        extract_centers(rows, ("start_lat", "start_lon"), run_no=run)
        for run in range(5)
    ]
    expected = []
    for run, initial in enumerate(initial_sets):
        assert_valid_initial_centers(initial, points, 4)
        centers = brute.train(points, "standard", initial, 20)[-1]
        stacked = np.hstack([initial, centers])
        expected += [
            (run, *row)
            for row in make_center_rows(stacked, *compute_scores(points, centers))
        ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert len(np.unique(initial_sets, axis=0)) == 5
    assert len({row.run_no for row in rows if row.is_best}) == 1
    assert {row.phi for row in rows if row.is_best} == {min(row.phi for row in rows)}


@parametrize_query(training.fair_kmeans_from_summary)
def test_fair_kmeans_from_summary(rows, data_dir):
    points = brute.pickups(data_dir)
    centers = extract_centers(rows, GEO_COLUMNS)
    summary_size = rows[0].summary_size
    phi = brute.group_costs(points, centers)[2]
    assert_same_rows(
        rows, make_center_rows(centers, sum(points.sizes), summary_size, phi)
    )
    full_data_centers = brute.train(
        points, "joint", brute.centers(data_dir, "start_4"), 20
    )[-1]
    assert 0 < summary_size <= 20_000
    assert phi <= 1.1 * brute.group_costs(points, full_data_centers)[2]


@parametrize_query(training.fair_kmeans_multigroup)
def test_fair_kmeans_multigroup(rows, data_dir):
    points, labels = brute.load(data_dir, tables_sql.RIDER_POINTS)
    groups = [points.positions[labels == label] for label in "ABCD"]
    centers = np.reshape([row.coord for row in sorted(rows)], (10, 32))
    phi = max(brute.mean_cost(group, centers) for group in groups)
    assert_same_rows(rows, make_coordinate_rows(centers, sum(map(len, groups)), phi))
    assert phi <= max(
        brute.mean_cost(g, brute.centers(data_dir, "riders_10")) for g in groups
    )

    # For any group weights, the minimum weighted cost is a lower bound on phi for this assignment.
    positions = np.vstack(groups)
    sizes = np.array([len(group) for group in groups])
    group_ids, (clusters, _) = np.repeat(range(4), sizes), brute.assign(
        positions, centers
    )
    weights, lower_bound = np.full(4, 0.25), 0.0
    for _ in range(200):
        point_weights = (weights / sizes)[group_ids]
        for cluster in set(clusters):
            mask = clusters == cluster
            centers[cluster] = np.average(
                positions[mask], axis=0, weights=point_weights[mask]
            )
        costs = (
            np.bincount(group_ids, ((positions - centers[clusters]) ** 2).sum(axis=1))
            / sizes
        )
        lower_bound = max(lower_bound, weights @ costs)
        weights = weights * costs / (weights @ costs)
    assert lower_bound >= 0.99 * phi


@parametrize_query(training.balanced_kmeans)
@on_sample_only
def test_balanced_kmeans(rows, data_dir):
    points = brute.pickups(data_dir)
    assert (sum(row.n_a for row in rows), sum(row.n_b for row in rows)) == points.sizes
    for row in rows:
        assert abs(row.n_b - row.n * row.overall_share_b) <= 2 + 0.01 * row.n
    delta = sum(row.n * row.delta for row in rows) / sum(points.sizes)
    unconstrained = brute.train(
        points, "standard", extract_centers(rows, GEO_COLUMNS), 20
    )[-1]
    assert delta <= 2 * brute.mean_cost(points.positions, unconstrained)


@parametrize_query(streams.stream_fair_kmeans)
def test_stream_fair_kmeans(rows, data_dir):
    points, batches = brute.load(data_dir, tables_sql.PICKUP_POINTS, "batch_no")
    centers = brute.centers(data_dir, "start_8")
    expected = []
    clusters = np.full(len(batches), -1)
    for batch in sorted(set(batches)):
        clusters[batches == batch], _ = brute.assign(
            points.positions[batches == batch], centers
        )
        seen = clusters >= 0
        centers, _, _ = brute.fair_step(
            points.take(seen), centers, False, clusters[seen]
        )
        for row in make_center_rows(centers):
            expected.append((batch, *row, *points.take(clusters == row[0]).sizes))
    assert_same_rows(rows, expected)


@parametrize_query(whole_jobs.fairness_audit_job)
def test_fairness_audit_job(rows, data_dir):
    points, labels = brute.load(data_dir, tables_sql.FILE_POINTS)
    centers = extract_centers(rows, XYZ_COLUMNS)
    clusters, costs = brute.assign(points.positions, centers)
    phi = max(costs[labels == label].mean() for label in "AB")
    expected = [
        (*row, *(np.sum((clusters == row[0]) & (labels == label)) for label in "AB"))
        + (sum(points.sizes), *points.sizes, costs.mean(), phi)
        for row in make_center_rows(centers)
    ]
    assert_valid_initial_centers(centers, points, 4)
    assert_same_rows(rows, expected)
    updated = brute.standard_step(points, centers)
    assert brute.mean_cost(points.positions, updated) >= 0.98 * costs.mean()


@parametrize_query(whole_jobs.fair_vs_standard_job)
def test_fair_vs_standard_job(rows, data_dir):
    points = brute.file_points(data_dir)
    initial = extract_centers(rows, XYZ_COLUMNS, method="start")
    expected = []
    assert_valid_initial_centers(initial, points, 4)
    for method in ("start", "standard", "fair"):
        centers = (
            initial
            if method == "start"
            else brute.train(points, method, initial, 20)[-1]
        )
        metrics = (
            brute.group_costs(points, centers)[2],
            sum(points.sizes),
            *points.sizes,
        )
        expected += [(method, *row) for row in make_center_rows(centers, *metrics)]
    assert_same_rows(rows, expected)


@parametrize_query(whole_jobs.generate_points)
@on_sample_only
def test_generate_points(rows):
    assert sorted(row.point_no for row in rows) == list(range(1000))
    assert Counter(row.grp for row in rows) == {"A": 909, "B": 91}
    assert Counter(row.blob_no for row in rows) == dict.fromkeys(range(8), 125)


@parametrize_query(whole_jobs.generated_points_experiment)
@on_sample_only
def test_generated_points_experiment(rows):
    assert {(row.n_a, row.n_b) for row in rows} == {(909, 91)}
    assert all(abs(row.phi - 8) < 3 for row in rows)
    for method in ("standard", "fair"):
        centers = extract_centers(rows, ("x", "y"), method=method)
        assert centers == pytest.approx(
            np.array([(10, 0), (0, 10), (-10, 0), (0, -10)]), abs=2
        )


@parametrize_query(whole_jobs.job_run_catalog)
@on_sample_only
def test_job_run_catalog(rows, data_dir):
    *clustering_runs, stream_run = sorted(rows)
    points = brute.file_points(data_dir)
    assert [
        (row.run_no, row.job_name, row.min_partitions) for row in clustering_runs
    ] == [
        (1, "fairness_audit_job", 1),
        (2, "fairness_audit_job", 2),
        (3, "fair_vs_standard_job", 2),
    ]
    for row in clustering_runs:
        assert (row.k, row.max_rounds, row.threshold, row.n) == (
            4,
            20,
            None,
            sum(points.sizes),
        )
        assert np.shape(json.loads(row.centers)) == (4, 3)
    fair_run = clustering_runs[-1]
    assert fair_run.phi == pytest.approx(
        brute.group_costs(points, json.loads(fair_run.centers))[2]
    )
    sql = f"SELECT processed, cm_error, cs_error FROM ({whole_jobs_sql.STREAM_HEAVY_HITTERS})"
    assert_same_rows(
        [(stream_run.n, stream_run.cm_error, stream_run.cs_error)],
        run_sql(data_dir, sql)[1][:1],
    )
    assert (stream_run.k, stream_run.sketch_depth, stream_run.sketch_width) == (
        10,
        5,
        512,
    )
    assert stream_run.family_name == "base" and all(row.source_path for row in rows)


@parametrize_query(whole_jobs.fair_model_refresh_job)
def test_fair_model_refresh_job(rows, data_dir):
    points, batches = brute.load(data_dir, tables_sql.PICKUP_POINTS, "batch_no")
    live = brute.centers(data_dir, "hubs_now")
    candidate = None
    version = 0
    expected = []
    for period in sorted(set(batches // 4)):
        period_points = points.take(batches // 4 == period)
        live_phi = brute.group_costs(period_points, live)[2]
        candidate_phi = (
            None
            if candidate is None
            else brute.group_costs(period_points, candidate)[2]
        )
        if promoted := candidate is not None and candidate_phi < 0.99 * live_phi:
            live, version = candidate, version + 1
        candidate = brute.train(period_points, "fair", live, 10)[-1]
        for cluster, *rest in make_center_rows(
            live, sum(period_points.sizes), live_phi, candidate_phi, promoted
        ):
            expected.append((period, cluster, version, *rest))
    assert_same_rows(rows, expected)


@parametrize_query(whole_jobs.fair_segmentation_job)
def test_fair_segmentation_job(rows, data_dir):
    sql = """SELECT c_custkey, if(c_mktsegment <> 'BUILDING', 'A', 'B'), count(o_totalprice),
        coalesce(sum(o_totalprice), 0), c_acctbal
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey AND isfinite(o_totalprice)
    WHERE isfinite(c_acctbal) GROUP BY ALL ORDER BY 1"""
    customers = run_sql(data_dir, sql)[1]
    features = np.array([row[2:] for row in customers])
    is_a = [row[1] == "A" for row in customers]
    points = brute.Points(
        (features - features.mean(axis=0)) / features.std(axis=0), np.array(is_a)
    )
    centers = brute.train(points, "fair", points.positions[:4], 20)[-1]
    phi = brute.group_costs(points, centers)[2]
    assignments = brute.assign(points.positions, centers)
    assert_same_rows(
        rows,
        [
            (*row[:4], *assignment, phi)
            for row, *assignment in zip(customers, *assignments)
        ],
    )


@parametrize_query(audits.cluster_silhouette)
def test_cluster_silhouette(rows, data_dir):
    points, expected = brute.riders(data_dir), []
    distances = np.square(points.positions[:, None] - points.positions).sum(axis=2)
    for name in ("riders_10", "riders_40", "riders_128"):
        clusters, _ = brute.assign(points.positions, brute.centers(data_dir, name))
        scores = np.zeros(len(clusters))
        for i, cluster in enumerate(clusters):
            inter_dists = [
                distances[i, clusters == c].mean() for c in set(clusters) - {cluster}
            ]
            if inter_dists and (n_others := (clusters == cluster).sum() - 1):
                intra = distances[i, clusters == cluster].sum() / n_others
                inter = min(inter_dists)
                scores[i] = (inter - intra) / max(intra, inter)
        for cluster, is_a in set(zip(clusters, points.is_a)):
            group_scores = scores[(clusters == cluster) & (points.is_a == is_a)]
            expected.append(
                (
                    name,
                    cluster,
                    "BA"[int(is_a)],
                    len(group_scores),
                    group_scores.mean(),
                    scores.mean(),
                )
            )
    assert_same_rows(rows, expected)


@parametrize_query(point_data.write_points)
def test_write_points(rows, data_dir):
    points = brute.pickups(data_dir)
    assert all(re.fullmatch(r"(-?\d+\.\d{4},){2}[AB]", row.line) for row in rows)
    # Scale by 1 + 1e-15 so that values exactly halfway in decimal round away from zero.
    expected = Counter(
        f"{lat:.4f},{lon:.4f},{'A' if is_a else 'B'}"
        for (lat, lon), is_a in zip(points.positions * (1 + 1e-15), points.is_a)
    )
    assert dict(rows) == expected


@parametrize_query(audits.group_cost_quantiles)
def test_group_cost_quantiles(rows, data_dir):
    points = brute.pickups(data_dir)
    clusters, costs = brute.assign(
        points.positions, brute.centers(data_dir, "hubs_now")
    )
    assert sum(row.n for row in rows) == len(costs)
    for row in rows:
        sorted_costs = np.sort(
            costs[(clusters == row.cluster_no) & (points.is_a == (row.grp == "A"))]
        )
        assert (row.n, row.max_cost) == (len(sorted_costs), sorted_costs[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = max(math.floor((quantile - 0.001) * row.n) - 1, 0)
            high = min(math.ceil((quantile + 0.001) * row.n), row.n - 1)
            assert sorted_costs[low] <= value <= sorted_costs[high]


@parametrize_query(frequencies.frequent_items_by_share)
def test_frequent_items_by_share(rows, data_dir):
    for port, counts in count_items_by_port(data_dir).items():
        total, reported = counts.total(), [row for row in rows if row.port == port]
        required = {item for item, count in counts.items() if count >= 0.01 * total}
        assert required <= {row.item for row in reported}
        for row in reported:
            assert row.port_items == total
            assert counts[row.item] >= 0.008 * total
            assert abs(row.estimate - counts[row.item]) <= 0.001 * total


@parametrize_query(streams.stream_bounded_top_k)
def test_stream_bounded_top_k(rows, data_dir):
    counts = sum(count_items_by_port(data_dir).values(), Counter())
    error_bound = counts.total() / 2000
    top_items = {row.item for row in rows}
    assert len(top_items) == 10
    assert {row.processed for row in rows} == {counts.total()}
    assert all(0 <= counts[row.item] - row.estimate <= error_bound for row in rows)
    max_excluded_count = max(
        count for item, count in counts.items() if item not in top_items
    )
    assert max_excluded_count <= min(counts[item] for item in top_items) + error_bound


@parametrize_query(streams.stream_distinct_items)
def test_stream_distinct_items(rows, data_dir):
    counts = count_items_by_port(data_dir)
    counts[None] = sum(counts.values(), Counter())
    assert_same_rows(
        [row[:2] for row in rows], [(port, c.total()) for port, c in counts.items()]
    )
    for row in rows:
        assert row.distinct_estimate == pytest.approx(len(counts[row.port]), rel=0.03)
