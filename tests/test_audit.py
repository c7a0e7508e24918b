"""Edge-case tests for the clustering audits and what-if analyses."""

import numpy as np
import pytest

from fairsketch.operators import audit, gaps, what_if
from fairsketch.operators.points import A_AND_B
from tests import brute_force as brute
from tests.builders import make_blobs, make_points_df, make_two_group_df
from tests.comparing import assert_same_rows

CENTERS = [(0.0, 0.0), (9.0, 9.0)]


def test_other_labels_count_as_group_b_unless_b_is_specified(spark):
    points_df = make_points_df(spark, [(1, 0), (2, 0), (4, 0)], "ABC")
    default_df = audit.clustering_audit(points_df, CENTERS).drop("center")
    strict_df = audit.clustering_audit(points_df, CENTERS, A_AND_B).drop("center")
    assert_same_rows(
        default_df, [(0, 1, 2, 3, 1, 2, 7.0, 10.0), (1, 0, 0, 3, 1, 2, 7.0, 10.0)]
    )
    assert_same_rows(
        strict_df, [(0, 1, 1, 3, 1, 2, 7.0, 4.0), (1, 0, 0, 3, 1, 2, 7.0, 4.0)]
    )


def test_empty_input_still_reports_every_center_and_center_set(spark):
    empty_df = make_points_df(spark, [])
    report_df = audit.clustering_audit(empty_df, CENTERS).select(
        "cluster_no", "total_n", "delta", "phi"
    )
    assert_same_rows(report_df, [(0, 0, None, 0.0), (1, 0, None, 0.0)])
    assert_same_rows(
        audit.standard_objective(empty_df, {"two": CENTERS}), [("two", 2, 0, None)]
    )
    assert_same_rows(
        what_if.center_addition_impact(empty_df, CENTERS, [(1, 1)]), [(0,) * 6]
    )
    removals_df = what_if.center_removal_impact(empty_df, CENTERS)
    assert_same_rows(removals_df, [(0, 0, 0, 0, 0), (1, 0, 0, 0, 0)])


def test_fair_objective_breaks_ties_by_set_name(spark):
    points_df = make_points_df(spark, *make_blobs(50, 2))
    center_sets = {"c": CENTERS, "b": CENTERS[::-1], "a": [(500.0, 0.0)]}
    best_df = (
        audit.fair_objective(points_df, center_sets)
        .filter("is_best")
        .select("set_name")
    )
    assert_same_rows(best_df, [("b",)])


def test_what_if_analyses_match_brute_force_in_high_dimensions(spark):
    positions, labels = make_blobs(70, 20)
    points_df = make_points_df(spark, positions, labels)
    is_a = np.array(labels) == "A"
    centers = positions[:5]
    candidates = positions[3:9]

    def compute_costs(center_set):
        return brute.group_costs(brute.Points(positions, is_a), center_set)

    removals_df = what_if.center_removal_impact(points_df, centers).drop("n_moved")
    assert_same_rows(
        removals_df, [(n, *compute_costs(np.delete(centers, n, 0))) for n in range(5)]
    )
    additions_df = what_if.center_addition_impact(points_df, centers, candidates).drop(
        "n_won_a", "n_won_b"
    )
    assert_same_rows(
        additions_df,
        [
            (n, *compute_costs([*centers, candidate]))
            for n, candidate in enumerate(candidates)
        ],
    )


def test_center_removal_requires_at_least_two_centers(spark):
    with pytest.raises(ValueError, match="at least two centers"):
        what_if.center_removal_impact(make_points_df(spark, [(1, 1)]), CENTERS[:1])


def test_cost_gap_decomposes_into_service_and_location_gaps(spark):
    group_a = [(1, 0)] * 3 + [(9, 12)]
    group_b = [(2, 0)] + [(9, 12)] * 3
    rows = gaps.cost_gap_breakdown(
        make_two_group_df(spark, group_a, group_b), CENTERS
    ).collect()
    assert_same_rows(rows, [(0, 0.75, 0.25, 1.5, -1.25), (1, 0.25, 0.75, 0, 4.5)])
    overall = audit.objectives(
        make_two_group_df(spark, group_a, group_b), CENTERS
    ).first()
    assert (
        sum(r.service_gap + r.location_gap for r in rows)
        == overall.cost_b - overall.cost_a
    )
