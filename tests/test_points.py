"""Tests for loading points from tables and files, and for writing point files."""

import math
from collections import Counter

import numpy as np
import pytest

from fairsketch.operators.points import A_AND_B, as_points, group_counts, select_group
from fairsketch.plans.frames import local_frame
from fairsketch.sources.point_files import (
    point_file_quality,
    read_lines,
    read_points,
    write_points,
)
from fairsketch.sources.synthetic import blob_centers, generate_points
from fairsketch.validation import NoPointsError
from tests.builders import get_query_plan, make_points_df
from tests.comparing import assert_same_rows

# Synthetic input with deliberately malformed lines.
DIRTY_CSV = "x,y,label\n1,2,A\r\n\n \t\n 3.5 ,-4e0, B \n1,2\n1,NaN,A\n5,6,\n"


@pytest.fixture
def dirty_file(tmp_path):
    (tmp_path / "points.csv").write_bytes(DIRTY_CSV.encode())
    return str(tmp_path / "points.csv")


def test_on_invalid_mode_drops_keeps_or_rejects_invalid_vectors(spark):
    vectors = [[3.0, 4.0], None, [1.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    df = local_frame(
        spark, [(vector, 7) for vector in vectors], "v array<float>, kind int"
    )
    assert_same_rows(
        as_points(df, "v", "kind", 2).drop("v", "kind"), [([3, 4], "7", 25.0)]
    )
    assert group_counts(as_points(df, "v", "kind", 2, "keep")).first() == (1, 0, 1, 5)
    with pytest.raises(Exception, match="invalid point"):
        as_points(df, "v", "kind", 2, on_invalid="fail").count()
    assert as_points(df.limit(1), "v", "kind", 2, on_invalid="fail").count() == 1


def test_null_labels_are_included_in_complement_group(spark):
    points = make_points_df(spark, [(0,)] * 4, ["A", "B", "a", None])
    assert [row.grp for row in select_group(points, "A", rest=True).collect()] == [
        "B",
        "a",
        None,
    ]
    assert select_group(points, None).count() == 1
    assert group_counts(points).first() == (4, 1, 3, 0)
    assert group_counts(points, groups=A_AND_B).first() == (4, 1, 1, 0)


def test_validity_and_label_filters_are_pushed_down(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/pickups.parquet")
    filtered = select_group(as_points(df, ["lat", "lon"], "grp"), "B").select(
        "features"
    )
    plan = get_query_plan(filtered, "formatted")
    assert "LessThan(lat,Infinity)" in plan and "(grp,B)" in plan
    assert "ReadSchema: struct<lat:double,lon:double,grp:string>" in plan


def test_invalid_lines_are_quarantined_with_reason(spark, dirty_file, tmp_path):
    points = read_points(spark, dirty_file, quarantine=str(tmp_path / "bad"))
    assert_same_rows(
        points.drop("sq_norm"), [([1, 2], "A"), ([3.5, -4], " B"), ([5, 6], "")]
    )
    reasons = [
        ("x,y,label", "bad_number"),
        ("1,2", "ragged"),
        ("1,NaN,A", "bad_number"),
    ]
    quarantined = spark.read.parquet(str(tmp_path / "bad"))
    assert_same_rows(quarantined, [("points.csv", *reason) for reason in reasons])


def test_quality_report_counts_every_line(spark, dirty_file):
    report = point_file_quality(read_lines(spark, dirty_file), 2).drop("file_name")
    counts = {"ok": 1, "blank": 2, "ragged": 1, "bad_number": 2, "other_label": 2}
    assert dict(report.collect()) == counts


def test_strict_mode_rejects_invalid_lines_and_skips_blank_lines(
    spark, dirty_file, tmp_path
):
    with pytest.raises(
        Exception, match=r"invalid point line \(bad_number\): x,y,label"
    ):
        read_points(spark, dirty_file, 2, strict=True).count()
    (tmp_path / "clean.csv").write_text("1,2,A\n\n")
    assert read_points(spark, str(tmp_path / "clean.csv"), 2, strict=True).count() == 1


def test_read_points_respects_min_partitions(spark, dirty_file):
    assert (
        read_points(spark, dirty_file, 2, min_partitions=5).rdd.getNumPartitions() == 5
    )


def test_dimension_inference_fails_without_valid_points(spark, tmp_path):
    (tmp_path / "header.csv").write_text("x,y,label\n")
    with pytest.raises(NoPointsError):
        read_points(spark, str(tmp_path / "header.csv"))


@pytest.mark.parametrize("dimension", [1, 2, 64])
def test_point_files_round_trip(spark, tmp_path, dimension):
    positions = np.random.default_rng(0).normal(0, 1e4, (20, dimension)).round(4)
    points = make_points_df(spark, positions, "AB" * 10).drop("id")
    write_points(points, str(tmp_path / "out"), dimension)
    assert_same_rows(
        read_points(spark, str(tmp_path / "out")).drop("sq_norm"), points.collect()
    )


def test_overwrite_replaces_output_without_data_loss(spark, tmp_path):
    path = str(tmp_path / "out")
    new_points = make_points_df(spark, [(1e21, -1e-9)])
    write_points(make_points_df(spark, [(1, 2)] * 3), path, 2)
    with pytest.raises(Exception, match="expected dimension 1"):
        write_points(new_points, path, 1)
    assert spark.read.text(path).count() == 3

    write_points(new_points, path, 2)
    assert_same_rows(
        spark.read.text(path), [("1000000000000000000000.0000,-0.0000,A",)]
    )
    (backup_dir,) = tmp_path.glob("out.previous-*")
    assert spark.read.text(str(backup_dir)).count() == 3
    with pytest.raises(FileExistsError, match="will not replace"):
        write_points(new_points, str(tmp_path), 2)


def test_write_points_rejects_label_containing_delimiter(spark, tmp_path):
    with pytest.raises(Exception, match="comma or a line break"):
        write_points(make_points_df(spark, [(1, 2)], ["A,B"]), str(tmp_path / "out"), 2)


@pytest.mark.parametrize(
    ("n", "k", "last_a", "last_b"),
    [
        (1100, 4, [261, 261, 261, 217], [14, 14, 14, 58]),
        (22, 4, [5, 5, 5, 5], [1, 1, 0, 0]),
        (3, 5, [0, 1, 1, 0, 0], [1, 0, 0, 0, 0]),
        (11000, 50, [209, 177, 0, 0], [11, 43, 220, 220]),
        (0, 2, [0, 0], [0, 0]),
    ],
)
def test_generated_blobs_meet_group_quotas(spark, n, k, last_a, last_b):
    keys = [
        (row.blob_no, row.grp) for row in sorted(generate_points(spark, n, k).collect())
    ]
    assert len(keys) == n and keys == sorted(keys)
    counts = Counter(keys)
    last_blobs = range(k - len(last_a), k)
    assert [counts[blob, "A"] for blob in last_blobs] == last_a
    assert [counts[blob, "B"] for blob in last_blobs] == last_b


def test_generated_noise_is_gaussian_with_per_group_stddev(spark):
    rows = generate_points(spark, 44_000, 4, seed=3).collect()
    noise = (
        np.array([row.features for row in rows])
        - blob_centers(4)[[r.blob_no for r in rows]]
    )
    for group, stddev in (("A", 0.8), ("B", 2.0)):
        z_scores = noise[[row.grp == group for row in rows]] / stddev
        tolerance = 5 / math.sqrt(len(z_scores))
        assert z_scores.mean(axis=0) == pytest.approx([0, 0], abs=tolerance)
        assert np.cov(z_scores.T) == pytest.approx(np.eye(2), abs=tolerance)
        assert (np.abs(z_scores) < 1).mean() == pytest.approx(0.6827, abs=tolerance / 2)


def test_generated_points_depend_on_seed_but_not_partitioning(spark):
    def generate(seed, num_partitions):
        return sorted(generate_points(spark, 100, 3, seed, num_partitions).collect())

    assert generate(1, 1) == generate(1, 7) != generate(2, 7)
    with pytest.raises(ValueError, match="k must be"):
        generate_points(spark, 100, 1)
