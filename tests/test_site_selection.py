"""Test selection from candidate sites against a brute-force evaluation of every swap."""

import numpy as np
import pytest

from fairsketch.functions.swaps import compute_site_distances, compute_swap_costs
from fairsketch.jobs.site_selection import run_site_selection
from fairsketch.queries import whole_jobs
from fairsketch.sources.center_sets import load_centers
from tests import brute_force as brute
from tests.builders import make_points_df, make_two_group_df
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("chosen", [[4], [0, 1, 7]])
def test_single_pass_swap_costs_match_brute_force(chosen):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9000, 3))
    sites = rng.normal(size=(9, 3))
    weights, sites[1] = rng.random((2, 9000)), sites[0]
    swap_costs = compute_swap_costs(points, weights, sites, chosen)
    distances = compute_site_distances(points, sites)
    for slot, site in np.ndindex(len(chosen), len(sites)):
        costs = distances[:, [*chosen[:slot], site, *chosen[slot + 1 :]]].min(axis=1)
        assert swap_costs[:, slot, site] == pytest.approx(weights @ costs)


@pytest.mark.parametrize("query", [whole_jobs.fair_site_selection_job])
def test_no_swap_improves_sites_selected_for_pickups(rows, data_dir):
    points, sites, rows = (
        brute.pickups(data_dir),
        brute.centers(data_dir, "sites"),
        sorted(rows),
    )
    chosen = [row.site_no for row in rows]
    costs = brute.group_costs(points, sites[chosen])
    nearest, _ = brute.assign(points.positions, sites[chosen])
    group_counts = [
        np.bincount(nearest[points.is_a == is_a], minlength=8) for is_a in (True, False)
    ]
    metrics = (len(nearest), *costs)
    assert_same_rows(
        rows,
        [
            (site_no, *sites[site_no], *counts, *metrics)
            for site_no, *counts in zip(chosen, *group_counts)
        ],
    )
    assert len(set(chosen)) == 8
    for slot, site in np.ndindex(8, len(sites)):
        swapped_sites = sites[[*chosen[:slot], site, *chosen[slot + 1 :]]]
        assert brute.group_costs(points, swapped_sites)[2] >= 0.999 * costs[2]


def test_selection_accounts_for_small_distant_group_and_is_saved(spark, tmp_path):
    points_df = make_two_group_df(spark, [(0,)] * 99, [(10,)])
    report_df = run_site_selection(points_df, [(0,), (4,), (10,)], 1, str(tmp_path))
    assert_same_rows(report_df, [(1, [4.0], 99, 1, 100, 16.0, 36.0, 36.0)])
    assert load_centers(spark, f"{tmp_path}/centers", "chosen").tolist() == [[4]]


def test_selects_first_sites_when_there_are_no_valid_points(spark, tmp_path):
    report_df = run_site_selection(
        make_points_df(spark, [None]), [(1,), (1,), (2,)], 2, str(tmp_path)
    )
    assert_same_rows(
        report_df, [(site_no, [1.0], 0, 0, 0, 0.0, 0.0, 0.0) for site_no in (0, 1)]
    )


@pytest.mark.parametrize(
    ("sites", "k"), [([(0,)], 0), ([(0,)], 2), ([], 1), ([(np.nan,)], 1)]
)
def test_rejects_invalid_arguments(spark, tmp_path, sites, k):
    with pytest.raises(ValueError):
        run_site_selection(make_points_df(spark, [(0,)]), sites, k, str(tmp_path))
