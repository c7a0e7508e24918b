"""Test worked examples and invariants of the frequency, sketch and top-K operators."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairsketch.functions.hashing import (
    COUNT_MIN,
    COUNT_SKETCH,
    HashFamily,
    Sketch,
    sketch_pair,
)
from fairsketch.operators import ranking, sketch_accuracy
from fairsketch.operators.feed_statistics import feed_overlap, second_moment_estimate
from fairsketch.operators.frequencies import (
    frequent_items_by_share,
    heavy_hitters,
    item_frequencies,
    item_totals,
)
from fairsketch.operators.sketches import (
    build_sketch,
    build_sketches,
    estimate,
    with_estimates,
)
from fairsketch.plans import joins
from fairsketch.plans.frames import local_frame
from fairsketch.sources.hash_families import HASH_PAIR_SCHEMA, collect_hash_families
from fairsketch.sources.sketch_store import (
    IncompatibleSketchesError,
    load_sketches,
    merge_sketches,
    store_sketches,
)
from tests.builders import make_items_df, get_query_plan
from tests.comparing import assert_same_rows

STREAM = [1] * 6 + [2] * 4 + [3] * 4 + [-5] * 2 + [8192]

# Maps sketch depth to (item, Count-Min estimate, Count Sketch estimate) rows at width 4.
EXPECTED_ESTIMATES = {
    2: [
        (1, 7, 8),
        (2, 4, 5),
        (3, 6, 4),
        (-5, 2, 7.5),
        (8192, 7, 8),
        (None, None, None),
    ],
    3: [(1, 7, 7), (2, 4, 4), (3, 4, 6), (-5, 2, -2), (8192, 7, 7), (None, None, None)],
}


@pytest.fixture
def freqs(spark):
    return item_frequencies(make_items_df(spark, STREAM))


def test_default_hash_family_is_deterministic():
    assert HashFamily.draw(9).pairs[:3] == ((5239, 912), (205, 6074), (2254, 2006))


@pytest.mark.parametrize(
    "shape",
    [("other", 1, 1), (COUNT_MIN, 0, 4), (COUNT_MIN, 2, 0), (COUNT_SKETCH, 2, 4)],
)
def test_rejects_invalid_sketch_parameters(shape):
    with pytest.raises(ValueError):
        Sketch(*shape, HashFamily.draw(5))


@pytest.mark.parametrize(
    "second_pair", [(2, 7, 1, 0), (1, 11, 1, 0), (1, 7, 0, 0), (1, 7, 1, 7)]
)
def test_rejects_stored_hash_family_with_index_gap_or_invalid_value(spark, second_pair):
    hash_pairs_df = local_frame(
        spark, [("f", 0, 7, 3, 0), ("f", *second_pair)], HASH_PAIR_SCHEMA
    )
    with pytest.raises(ValueError, match="family 'f'"):
        collect_hash_families(hash_pairs_df)


@pytest.mark.parametrize("depth", EXPECTED_ESTIMATES)
@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_estimates_with_and_without_broadcast(
    spark, monkeypatch, depth, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", broadcast_limit)
    sketches = sketch_pair(depth, 4)
    requests_df = make_items_df(spark, [*set(STREAM), None, 1])
    cells = build_sketches(make_items_df(spark, STREAM), sketches)
    estimates_df = with_estimates(requests_df, cells, sketches)
    assert_same_rows(
        estimates_df, EXPECTED_ESTIMATES[depth] + EXPECTED_ESTIMATES[depth][:1]
    )
    assert_same_rows(
        estimates_df.filter("cm_estimate = 7").select("item"), [(1,), (1,), (8192,)]
    )


@pytest.mark.parametrize(
    ("depth", "errors"), [(2, (2 / 9, 7 / 36)), (3, (1 / 18, 2 / 9))]
)
def test_report_averages_over_all_tied_heavy_hitters(freqs, depth, errors):
    report_df = sketch_accuracy.heavy_hitter_report(freqs, sketch_pair(depth, 4), k=2)
    assert_same_rows(report_df, [(17, 5, 3, *errors)])


def test_top_k_listing_breaks_ties_by_item(freqs):
    top_k_df = sketch_accuracy.top_k_listing(
        freqs, sketch_pair(2, 4)["cm_estimate"], k=2
    )
    assert_same_rows(top_k_df, [(1, 6, 1, 7), (2, 4, 2, 4)])


def test_empty_input_gives_zero_totals_errors_and_estimates(spark):
    empty_df = item_frequencies(make_items_df(spark, []))
    sketches = sketch_pair(2, 4)
    assert item_totals(empty_df).first() == (0, 0)
    assert_same_rows(
        sketch_accuracy.heavy_hitter_report(empty_df, sketches, 3), [(0, 0, 0, 0, 0)]
    )
    estimates_df = with_estimates(
        make_items_df(spark, [5]), build_sketches(empty_df, sketches), sketches
    )
    assert_same_rows(estimates_df, [(5, 0, 0)])
    families = [HashFamily.draw(6)]
    trials_df = sketch_accuracy.hash_family_trials(empty_df, families, 2, 4, [3])
    assert_same_rows(trials_df, [("seed_42", 3, 0, 0, 0)])
    recall_df = sketch_accuracy.sketch_top_k_recall(empty_df, families, 2, 4, 3)
    assert_same_rows(
        recall_df.drop("family_name", "sketch_kind"), [(0, 0, 0, None, None)] * 2
    )


def test_small_sketch_lookup_does_not_shuffle_requests(spark):
    sketch = sketch_pair(5, 64)["cs_estimate"]
    requests_df = spark.range(100).toDF("item")
    plan = get_query_plan(
        estimate(
            requests_df, build_sketch(make_items_df(spark, STREAM), sketch), sketch
        )
    )
    outer_plan_lines = [
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    ]
    assert not any(
        operator in line
        for line in outer_plan_lines
        for operator in ("Exchange", "Join")
    )
    assert "Python" not in plan


@pytest.mark.parametrize("hot_keys", [1, 100])
def test_heavy_hitters_per_key_include_ties(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
    counts = {
        "skewed": [9, 5, 5, 5, 1, 1],
        None: [3, 2, 1],
        "flat": [1] * 30,
        "short": [4],
    }
    rows = [
        (key, item, freq)
        for key, key_counts in counts.items()
        for item, freq in enumerate(key_counts)
    ]
    freqs_df = local_frame(spark, rows, "key string, item bigint, freq bigint")
    hitters = heavy_hitters(freqs_df, 2, ["key"]).collect()
    assert Counter(row.key for row in hitters) == {
        "skewed": 4,
        None: 2,
        "flat": 30,
        "short": 1,
    }
    for row in hitters:
        key_counts = counts[row.key]
        assert row.freq_rank == 1 + sum(freq > row.freq for freq in key_counts)
        assert (row.processed, row.n_distinct) == (sum(key_counts), len(key_counts))


def test_first_k_rows_uses_map_side_limit_or_two_stage_ranking(spark, monkeypatch):
    df = spark.range(0, 60, numPartitions=5).withColumn("key", F.col("id") % 2)
    expected = [(58, 0, 1), (56, 0, 2), (59, 1, 1), (57, 1, 2)]
    top_k_df = ranking.first_k_rows(df, [F.desc("id")], 2, ["key"])
    assert "Partial" in get_query_plan(top_k_df)
    assert_same_rows(top_k_df, expected)
    monkeypatch.setattr(ranking, "MAP_SIDE_RANK_LIMIT", 1)
    assert_same_rows(ranking.first_k_rows(df, [F.desc("id")], 2, ["key"]), expected)


def test_frequent_items_stay_within_bounds_when_summary_overflows(spark):
    item_expr = "if(id % 10 = 0, -1, if(id >= 94400, -2, if(id < 3000, -3, id)))"
    items_df = spark.range(100_000).selectExpr(f"{item_expr} AS item")
    rows = frequent_items_by_share(items_df, share=0.05, error=0.01).collect()
    expected = {-1: pytest.approx(10_000, abs=1000), -2: pytest.approx(5040, abs=1000)}
    assert {row.item: row.estimate for row in rows} == expected


def test_count_products_do_not_overflow_beyond_64_bits(spark):
    rows = [(1, 7, 2**40), (2, 7, 2**41), (3, 8, 1)]
    freqs_df = local_frame(spark, rows, "port int, item bigint, freq bigint")
    sketches = sketch_pair(3, 64)
    moments_df = second_moment_estimate(freqs_df, sketches["cs_estimate"], ["port"])
    assert_same_rows(
        moments_df, [(1, 2**80, 2**80, 1), (2, 2**82, 2**82, 1), (3, 1, 1, 1)]
    )
    overlap_df = feed_overlap(
        freqs_df, sketches["cm_estimate"], "port", [0, 1, 2, 3, 4]
    )
    assert_same_rows(overlap_df, [(1, 2, 2**81, 2**81), (1, 3, 0, 0), (2, 3, 0, 0)])


def test_stored_sketches_merge_only_when_compatible(spark, tmp_path):
    items_df = make_items_df(spark, np.random.default_rng(0).zipf(1.5, 300).tolist())
    family, paths = HashFamily.draw(9), {}
    same_name_family = HashFamily(family.name, family.prime, family.pairs[::-1])
    configs = {
        "one": (16, family),
        "like": (16, family),
        "wider": (32, family),
        "else": (16, same_name_family),
    }
    for name, config in configs.items():
        paths[name] = str(tmp_path / name)
        store_sketches(items_df, [Sketch(COUNT_SKETCH, 3, *config)], [], paths[name])

    merged_df = merge_sketches(load_sketches(spark, paths["one"], paths["like"])).drop(
        "sketch_kind"
    )
    expected_df = build_sketch(
        items_df.union(items_df), Sketch(COUNT_SKETCH, 3, 16, family)
    )
    assert_same_rows(merged_df, expected_df.filter("counter != 0").collect())
    for incompatible_name in ("wider", "else"):
        with pytest.raises(IncompatibleSketchesError):
            merge_sketches(load_sketches(spark, paths["one"], paths[incompatible_name]))
