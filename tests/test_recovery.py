"""Test heavy-hitter recovery from a sketch summary alone against exact net weights."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from fairsketch.jobs.sketch_recovery import SketchRecoveryJob
from fairsketch.operators.recovery import TABLE_SPECS, RecoverableSketch
from fairsketch.plans.frames import local_frame
from fairsketch.queries import whole_jobs
from tests.builders import Inbox, make_items_df
from tests.comparing import assert_same_rows, run_sql

NET_WEIGHT_SCHEMA = "item bigint, net bigint"
NOISE_WEIGHTS = {10**12 + n: (-1) ** n for n in range(150_000)}
ADVERSARIAL_NET_WEIGHTS = {
    "ten extreme items": {
        0: 1,
        -1: -1,
        2**63 - 1: 2**60,
        -(2**63): -(2**60),
        8191: 3,
        16382: -3,
    },
    "one item in the tail": {**{n: 10**15 for n in range(10)}, 99: -1},
    "opposite neighbours": {2**40 + n: (-1) ** n * 1000 for n in range(10 + 199)},
    "nothing but light items": {n << 32: 7 for n in range(10 + 400)},
    "both bounds under giants and dust": {
        **{n: 10**14 for n in range(10)},
        **{100 + n: -1001 for n in range(25)},
        **{200 + n: 499 for n in range(50)},
        **NOISE_WEIGHTS,
    },
    "skewed": {n * 8191: (-1) ** n * (10**6 // n) for n in range(1, 20_000)},
}


def assert_bounds_hold(estimates: dict[int, int], net_weights: dict[int, int]) -> int:
    tail_weight = sum(sorted(map(abs, net_weights.values()))[:-10])
    assert {
        item for item, weight in net_weights.items() if 200 * abs(weight) > tail_weight
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert (
            400 * abs(net_weights[item]) > tail_weight
            and 1000 * abs(estimate - net_weights[item]) <= tail_weight
        )
    return tail_weight


def test_error_bounds_hold_on_adversarial_inputs(spark):
    def check_bounds(seed, net_weights):
        sketch = RecoverableSketch(seed=seed)
        df = local_frame(spark, net_weights.items(), NET_WEIGHT_SCHEMA)
        rows = sketch.heavy_items(sketch.summarize(df)).collect()
        tail_weight = assert_bounds_hold(
            {row.item: row.estimate for row in rows}, net_weights
        )
        assert all(
            row.tail_estimate == pytest.approx(tail_weight, rel=0.1) for row in rows
        )

    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                check_bounds,
                range(len(ADVERSARIAL_NET_WEIGHTS)),
                ADVERSARIAL_NET_WEIGHTS.values(),
            )
        )


def test_summary_size_is_bounded_and_retractions_cancel_updates(spark):
    sketch = RecoverableSketch(share=0.01)
    net_weights_df = spark.range(10**5).selectExpr("id item", "3 net")
    summary = sketch.summarize(net_weights_df)
    assert all(
        table.count() <= spec.depth * sketch.width(spec)
        for table, spec in zip(summary, TABLE_SPECS)
    )
    merged_summary = summary.merge(
        sketch.summarize(
            net_weights_df.filter("item > 1").selectExpr("item", "-net net")
        )
    )
    assert_same_rows(sketch.heavy_items(merged_summary), [(0, 3, 0), (1, 3, 0)])
    assert_same_rows(
        sketch.estimate(make_items_df(spark, [1, 2, None]), merged_summary),
        [(1, 3), (2, 0)],
    )


def test_recovers_top_k_of_skewed_stream_without_candidate_list(spark):
    sketch = RecoverableSketch()
    net_weights = ADVERSARIAL_NET_WEIGHTS["skewed"]
    top_rows = sketch.top_items(
        sketch.summarize(local_frame(spark, net_weights.items(), NET_WEIGHT_SCHEMA)), 30
    ).collect()
    assert [row.item for row in top_rows] == list(net_weights)[:30]


def test_job_handles_early_retraction_and_counts_exactly_once_after_crash(
    spark, tmp_path, crash_once
):
    inbox = Inbox(spark, tmp_path / "in", "item bigint, weight int")
    large_updates = [(7, 2**31 - 1)] * 2
    for batch in (
        [(5, -4), (None, 9), (6, None)],
        [*large_updates, (5, 4), (8, 0)],
        [(-9, -2), *large_updates],
    ):
        job = SketchRecoveryJob(spark, str(tmp_path / "job"), RecoverableSketch())
        job.catch_up(inbox.deliver(batch))
    report_df = job.write_report(str(tmp_path / "report")).drop("tail_estimate")
    assert_same_rows(report_df, [(7, 2**33 - 4, 8, 2**33 - 6), (-9, -2, 8, 2**33 - 6)])
    with pytest.raises(ValueError, match="other settings"):
        SketchRecoveryJob(spark, str(tmp_path / "job"), RecoverableSketch(seed=1))


def test_report_is_empty_without_updates(spark, tmp_path):
    job = SketchRecoveryJob(spark, str(tmp_path / "job"), RecoverableSketch())
    assert job.write_report(str(tmp_path / "report")).isEmpty()


@pytest.mark.parametrize("query", [whole_jobs.sketch_only_heavy_hitters_job])
def test_error_bounds_hold_on_recorded_updates(rows, data_dir):
    _, updates = run_sql(data_dir, "SELECT item, weight FROM item_updates")
    updates, net_weights = [
        update for update in updates if None not in update
    ], Counter()
    for item, weight in updates:
        net_weights[item] += weight
    assert_bounds_hold({row.item: row.estimate for row in rows}, net_weights)
    assert {row[2:] for row in rows} == {(len(updates), net_weights.total())}
    assert len({row.item for row in rows}) == len(rows)
