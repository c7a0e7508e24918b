"""Test set overlap with theta sketches and exact reconciliation with invertible Bloom lookup tables."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairsketch.functions.peeling import CELLS, compute_checksums
from fairsketch.operators.reconciliation import (
    compare_summaries,
    extract_differing_rows,
    reconcile,
    summarize_rows,
)
from fairsketch.operators.set_summaries import (
    build_item_sets,
    merge_item_sets,
    estimate_set_overlap,
)
from fairsketch.plans.frames import local_frame
from fairsketch.plans.reuse import materialize
from fairsketch.queries import sketches, tables_sql
from tests.comparing import assert_same_rows, run_sql

MESSAGE_SCHEMA = "line_id bigint, item bigint"


def make_messages_df(spark, start: int, stop: int):
    return spark.range(start, stop).selectExpr(
        "id AS line_id", "xxhash64(id % 1000) AS item"
    )


def diff_with_except_all(left_df, right_df):
    df_pairs = [(left_df, right_df), (right_df, left_df)]
    left_only_df, right_only_df = (
        df.exceptAll(other_df).groupBy(df.columns).count() for df, other_df in df_pairs
    )
    return left_only_df.collect() + [
        (*row[:-1], -row[-1]) for row in right_only_df.collect()
    ]


def test_overlap_of_large_sets_from_merged_sketches_is_within_two_percent(
    spark, tmp_path
):
    ranges = {"a": range(400_000), "b": range(300_000, 600_000), "c": range(-5, 0)}
    feed_dfs = [
        spark.range(item_range.start, item_range.stop).selectExpr(
            f"'{name}' AS feed", "id AS item"
        )
        for name, item_range in ranges.items()
    ]
    items_df = feed_dfs[0].union(feed_dfs[1]).union(feed_dfs[2])
    partial_sets = [
        build_item_sets(items_df.filter(predicate), "feed")
        for predicate in ("item % 3 != 0", "item % 3 != 1")
    ]
    sets_df = materialize(
        merge_item_sets(partial_sets[0].union(partial_sets[1]), "feed"),
        str(tmp_path / "sets"),
    )
    assert sets_df.agg(F.max(F.length("item_set"))).first()[0] < 600_000
    rows = estimate_set_overlap(sets_df, "feed").collect()
    assert sorted(row[:2] for row in rows) == list(combinations(ranges, 2))
    for feed_a, feed_b, *sizes in rows:
        a, b = set(ranges[feed_a]), set(ranges[feed_b])
        expected = [len(a | b), len(a & b), len(a - b), len(b - a)]
        assert sizes == pytest.approx(expected, abs=0.02 * expected[0])
    assert estimate_set_overlap(sets_df.limit(0), "feed").isEmpty()


@pytest.mark.parametrize("query", [sketches.port_shared_items])
def test_overlap_of_small_feeds_is_exact(rows, data_dir):
    items_by_port = defaultdict(set)
    for port, item in run_sql(
        data_dir, f"WITH {tables_sql.ITEMS} SELECT port, item FROM items"
    )[1]:
        items_by_port[port].add(item)
    pairs = combinations(sorted(items_by_port.items()), 2)
    expected = [
        (port_a, port_b, len(a | b), len(a & b), len(a - b), len(b - a))
        for (port_a, a), (port_b, b) in pairs
    ]
    assert_same_rows(rows, expected)


def test_numpy_checksum_matches_spark_xxhash64(spark):
    rows = (
        make_messages_df(spark, -50, 50)
        .selectExpr("*", "xxhash64(line_id, item)")
        .collect()
    )
    words = np.array(rows).astype(np.uint64)
    assert (compute_checksums(words[:, :2]) == words[:, 2]).all()


def test_recovers_small_difference_from_stored_summaries_alone(spark, tmp_path):
    edge_case_rows = [
        (2**63 - 1, -(2**63)),
        (0, 0),
        (None, 0),
        (0, None),
        (None, None),
        (-1, -1),
        (-1, -1),
    ]
    hot_key_df = spark.range(30_000).selectExpr("5L", "5L")
    left_df = (
        make_messages_df(spark, 0, 60_000)
        .union(local_frame(spark, edge_case_rows, MESSAGE_SCHEMA))
        .union(hot_key_df)
    )
    right_df = make_messages_df(spark, 400, 60_500)
    sides = {"left": left_df, "right": right_df}.items()
    summaries = [
        materialize(summarize_rows(df, 1), str(tmp_path / name)) for name, df in sides
    ]
    assert [summary.count() for summary in summaries] == [CELLS, CELLS]
    differences = extract_differing_rows(compare_summaries(*summaries), left_df.columns)
    assert_same_rows(differences, diff_with_except_all(left_df, right_df))


@pytest.mark.parametrize(
    ("size", "shift", "expected", "attempts", "counted"),
    [
        pytest.param(0, 0, 1, 1, range(1), id="empty"),
        pytest.param(5_000, 0, 1, 1, range(1), id="equal"),
        pytest.param(200_000, 1_500, 1, 2, range(1), id="sized again"),
        pytest.param(200_000, 4_000, 1, 1, range(1, 2), id="cheaper to count"),
        pytest.param(20_000, 9_000, 2_000, 1, range(2, 3), id="counted"),
        pytest.param(20_000, 7_880, 10_240, 1, range(1, 10), id="some shards counted"),
    ],
)
def test_reconcile_returns_complete_difference_at_any_size(
    spark, size, shift, expected, attempts, counted
):
    left_df = make_messages_df(spark, 0, size)
    right_df = make_messages_df(spark, shift, size + shift)
    result = reconcile(left_df, right_df.select("item", "line_id"), expected)
    assert len(result.summary_shards) == attempts and result.counted_shards in counted
    assert result.summary_shards[-1] <= 10
    assert_same_rows(result.differences, diff_with_except_all(left_df, right_df))


def test_reconcile_rejects_non_integer_columns(spark):
    strings_df = spark.sql("SELECT 'a' AS word")
    with pytest.raises(ValueError, match="integer columns"):
        reconcile(strings_df, strings_df)
