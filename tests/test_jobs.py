"""End-to-end tests for the jobs and their CLI commands."""

import json
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairsketch.cli import main
from fairsketch.jobs.clustering import (
    run_fair_vs_standard,
    run_fairness_audit,
    run_generator,
)
from fairsketch.jobs.heavy_hitters import HeavyHitterJob, run_heavy_hitters
from fairsketch.jobs.model_refresh import ModelRefreshJob
from fairsketch.jobs.runs import RunCatalog, record_run
from fairsketch.jobs.segmentation import run_fair_segmentation
from fairsketch.sources.center_sets import load_centers, save_center_sets
from fairsketch.sources.point_files import read_points
from fairsketch.sources.sketch_store import load_sketches, merge_sketches
from fairsketch.validation import NoPointsError
from tests.builders import make_blobs, make_points_df
from tests.comparing import assert_same_rows


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def point_file(tmp_path):
    # The last line is deliberately malformed.
    (tmp_path / "points.csv").write_text("0,0,A\n0,0,A\n0,0,A\n4,0,B\n\n4,oops,B\n")
    return str(tmp_path / "points.csv")


def test_audit_writes_report_centers_and_quarantine(spark, point_file, output):
    main(["audit", point_file, "2", "4", "20", "--output", output])
    report = spark.read.parquet(f"{output}/report").select(
        "center", "n_a", "n_b", "phi"
    )
    assert_same_rows(report, [([0, 0], 3, 0, 0), ([4, 0], 0, 1, 0)])
    assert len(load_centers(spark, f"{output}/centers", "standard")) == 2
    quarantined = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(quarantined, [("points.csv", "4,oops,B", "bad_number")])
    run = json.loads(Path(output, "run.json").read_text())
    params = {"source_path": point_file, "min_partitions": 2, "k": 4, "max_rounds": 20}
    assert run.items() >= params.items()


def test_compare_reports_costs_and_timings_for_both_methods(spark, point_file, output):
    main(["compare", point_file, "1", "1", "20", "--output", output])
    report = spark.read.parquet(f"{output}/report").filter("method != 'start'")
    expected = [("standard", [1, 0], 3, 9), ("fair", [2, 0], 4, 4)]
    assert_same_rows(report.select("method", "center", "delta", "phi"), expected)
    assert all(
        row.train_seconds > 0 and row.score_seconds > 0 for row in report.collect()
    )
    assert load_centers(spark, f"{output}/centers", "fair").tolist() == [[2, 0]]


@pytest.mark.parametrize("job", [run_fairness_audit, run_fair_vs_standard])
def test_clustering_jobs_reject_invalid_arguments_and_empty_input(
    spark, tmp_path, output, job
):
    (tmp_path / "empty.csv").write_text("\n")
    for arguments in (
        (0, 2, 5, 0),
        (1, 0, 5, 0),
        (1, 2, -1, 0),
        (1, 2.5, 5, 0),
        (1, 2, 5, "x"),
    ):
        with pytest.raises(ValueError, match="must be an integer"):
            job(spark, str(tmp_path / "empty.csv"), *arguments, output)
    assert not Path(output).exists()
    with pytest.raises(NoPointsError):
        job(spark, str(tmp_path / "empty.csv"), 1, 2, 5, 0, output, dimension=2)


def test_generated_files_match_returned_points(spark, output):
    points = run_generator(spark, 5000, 3, 1, output).select("features", "grp")
    assert_same_rows(
        read_points(spark, output, strict=True).drop("sq_norm"), points.collect()
    )


def test_heavy_hitters_resumes_and_writes_report_and_listing(spark, tmp_path, output):
    source = tmp_path / "in"
    source.mkdir()
    command = ["heavy-hitters", str(source), "13", "2", "4", "2", "--output", output]
    # The non-numeric item is deliberately malformed.
    (source / "0.txt").write_text("\n".join("1 1 1 2 2 3 1 1 2 3 3 -5 oops".split()))
    main(command)
    assert not spark.read.parquet(f"{output}/results-1/report").first().reached

    (source / "1.txt").write_text("\n".join("1 2 3 -5 8192".split()))
    main(command)
    report = spark.read.parquet(f"{output}/results-2/report")
    assert_same_rows(report, [(17, 5, 3, 2 / 9, 7 / 36, True)])
    assert spark.read.parquet(f"{output}/results-2/listing").collect() == [
        (1, 6, 7),
        (2, 4, 4),
    ]
    assert spark.read.parquet(f"{output}/state/quarantine").first().line == "oops"

    run = json.loads(Path(output, "results-2", "run.json").read_text())
    params = {
        "source_path": str(source),
        "threshold": 13,
        "sketch_depth": 2,
        "sketch_width": 4,
    }
    assert run.items() >= params.items()
    sketches = load_sketches(
        spark, *(f"{output}/results-{run_no}/sketches" for run_no in (1, 2))
    )
    merged = merge_sketches(sketches).filter("sketch_kind = 'count_min'")
    assert_same_rows(
        merged.groupBy("hash_row").sum("counter"), [(0, 12 + 17), (1, 12 + 17)]
    )


def test_heavy_hitters_counts_files_added_to_existing_partition(
    spark, tmp_path, output
):
    batch_dir = tmp_path / "in" / "batch_no=0"
    batch_dir.mkdir(parents=True)
    job = HeavyHitterJob(spark, threshold=2, depth=2, width=4, k=1, output=output)
    for name, text in (("first.txt", "1\n2\n"), ("second.txt", "9\n9\n9\n")):
        (batch_dir / name).write_text(text)
        assert job.consume(str(batch_dir.parent))
    assert_same_rows(job.publish().select("item", "freq", "processed"), [(9, 3, 5)])


def test_heavy_hitters_stops_reading_files_after_threshold(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    for file_no in range(6):
        file = tmp_path / "in" / f"{file_no}.txt"
        file.write_text(f"{file_no}\n" * 5)
        os.utime(file, (1_700_000_000 + file_no,) * 2)
    hitters = run_heavy_hitters(
        spark, str(tmp_path / "in"), 6, 2, 4, 1, output, files_per_batch=1
    )
    assert_same_rows(
        hitters.select("item", "processed", "listed"), [(0, 10, True), (1, 10, False)]
    )


def test_follow_mode_times_out_on_idle_source(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    hitters = run_heavy_hitters(
        spark, str(tmp_path / "in"), 6, 2, 4, 1, output, True, timeout=1
    )
    assert hitters.isEmpty() and not spark.streams.active
    assert_same_rows(
        spark.read.parquet(f"{output}/results-1/report"), [(0, 0, 0, 0, 0, False)]
    )


@pytest.mark.parametrize(
    "numbers", [(0, 1, 1, 1), (1, 0, 1, 1), (1, 1, 0, 1), (1, 1, 1, 0)]
)
def test_heavy_hitters_rejects_non_positive_arguments(spark, output, numbers):
    with pytest.raises(ValueError, match="at least 1"):
        run_heavy_hitters(spark, "unused", *numbers, output)
    with pytest.raises(SystemExit):
        main(["heavy-hitters", "unused", *map(str, numbers), "--output", output])


def test_catalog_store_is_idempotent_and_excludes_failed_runs(spark, output):
    def make_run_fn(k):
        return (
            lambda run_dir: record_run(spark, run_dir, job_name="made up", k=k)
            or run_dir
        )

    catalog = RunCatalog(spark, output)
    with pytest.raises(ZeroDivisionError):
        catalog.store(1, lambda run_dir: 1 / 0)
    assert catalog.runs().isEmpty()
    for run_no, k in ((1, 10), (2, 20), (1, 30)):
        catalog.store(run_no, make_run_fn(k))
    runs = RunCatalog(spark, output).runs().select("run_no", "k", "phi")
    assert_same_rows(runs, [(1, 10, None), (2, 20, None)])


def test_model_refresh_promotes_fairer_candidate_and_skips_completed_periods(
    spark, output
):
    points = make_points_df(spark, [(0,), (4,)] * 3, "AB" * 3).withColumn(
        "batch_no", F.col("id") * 2
    )
    for input_df in (points.filter("batch_no < 4"), points, points):
        job = ModelRefreshJob(spark, output, deployed=[(10,)], period_batches=4)
        job.advance(input_df, source_ended=input_df is points)
    expected = [
        (0, 0, [10], 100, None, False),
        (1, 1, [2], 100, 4, True),
        (2, 1, [2], 4, 4, False),
    ]
    assert_same_rows(job.history().drop("cluster_no", "n"), expected)
    assert job.live_centers.tolist() == [[2]]


def test_period_split_across_calls_is_evaluated_on_all_points(spark, output):
    points = make_points_df(spark, *make_blobs(240, 2)).withColumn(
        "batch_no", F.col("id") % 12
    )

    def make_job(name):
        return ModelRefreshJob(
            spark, f"{output}/{name}", [(0, 0), (3, 3)], 4, max_iter=2
        )

    make_job("at once").advance(points, source_ended=True)
    for last_batch, completed in ((4, {0}), (7, {0}), (9, {0, 1})):
        make_job("in steps").advance(points.filter(F.col("batch_no") <= last_batch))
        assert {
            row.period_no for row in make_job("in steps").history().collect()
        } == completed
    with pytest.raises(ValueError, match="batch 8 had 20 points"):
        make_job("in steps").advance(points.filter("batch_no > 9"), source_ended=True)
    make_job("in steps").advance(points.filter("batch_no >= 8"), source_ended=True)
    assert (
        make_job("in steps").history().collect()
        == make_job("at once").history().collect()
    )
    assert {row.n for row in make_job("in steps").history().collect()} == {80}


def test_segmentation_is_invariant_to_scaling_and_constant_features(spark, output):
    positions, labels = make_blobs(200, 2)
    rescaled = np.column_stack([positions * [1000, 0.01] + 5, np.full(200, 0.1)])
    original_df, rescaled_df = (
        run_fair_segmentation(
            make_points_df(spark, x, labels), n, "id", 3, 3, f"{output}/{n}"
        )
        for x, n in ((positions, 2), (rescaled, 3))
    )
    assert_same_rows(original_df, rescaled_df.collect())


def test_recover_resumes_from_summary_and_keeps_each_report(spark, tmp_path, output):
    (tmp_path / "updates").mkdir()
    # One line is deliberately malformed.
    for file_no, lines in enumerate(["5,3\n6,-2\noops,1\n", "5,-3\n6,-1\n"]):
        (tmp_path / "updates" / f"{file_no}.csv").write_text(lines)
        main(["recover", str(tmp_path / "updates"), "0.01", "--output", output])
    reports = [
        spark.read.parquet(f"{output}/report-{report_no}") for report_no in (0, 1)
    ]
    assert_same_rows(reports[0].select("item", "estimate"), [(5, 3), (6, -2)])
    assert_same_rows(reports[1].select("item", "estimate", "n_updates"), [(6, -3, 4)])


def test_sites_command_selects_sites_for_point_file(
    spark, point_file, tmp_path, output
):
    save_center_sets(
        spark, {"permitted": [(0, 0), (2, 1), (4, 0)]}, str(tmp_path / "sets")
    )
    main(
        [
            "sites",
            point_file,
            str(tmp_path / "sets"),
            "permitted",
            "1",
            "--output",
            output,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/report").select("site_no", "phi"), [(1, 5)]
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == 1


def test_reconcile_writes_table_diff(spark, tmp_path, output):
    for name, start in (("left", 0), ("right", 1)):
        spark.range(start, start + 100).write.parquet(str(tmp_path / name))
    main(
        [
            "reconcile",
            str(tmp_path / "left"),
            str(tmp_path / "right"),
            "id",
            "--output",
            output,
        ]
    )
    assert_same_rows(spark.read.parquet(output), [(0, 1), (100, -1)])


def test_analysis_is_listed_in_help_and_runs_by_name(
    spark, awkward_dir, output, capsys
):
    with pytest.raises(SystemExit):
        main(["analysis", "--help"])
    assert "item_frequencies\n    The exact count" in capsys.readouterr().out
    main(["analysis", "item_frequencies", awkward_dir, "--output", output])
    assert_same_rows(spark.read.parquet(output).filter("port = 5"), [(5, -5, 1)])
