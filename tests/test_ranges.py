"""Test the hierarchical range sketch against exact range sums."""

import math
import random
from collections import Counter, defaultdict

import pytest

from fairsketch.functions.hashing import (
    COUNT_MIN,
    COUNT_SKETCH,
    MAX_PRIME,
    HashFamily,
    Sketch,
)
from fairsketch.operators.ranges import HIGHEST_ITEM, LOWEST_ITEM, RangeSketch
from fairsketch.plans.frames import local_frame
from fairsketch.queries import streams, tables_sql
from fairsketch.streaming.summaries import RunningRanges
from tests.builders import Inbox
from tests.comparing import assert_same_rows, run_sql

HASH_FAMILY = HashFamily.draw(15, prime=MAX_PRIME)
UPDATE_SCHEMA = "port int, item bigint, weight bigint"
# Boundary values, plus two items that are congruent modulo the hash prime.
BOUNDARY_WEIGHTS = {
    LOWEST_ITEM: 900,
    -1: 700,
    0: 800,
    2**40: 5000,
    2**40 + MAX_PRIME: 1,
    HIGHEST_ITEM: 600,
}
DENSE_RANGE_WEIGHTS = {2**50 + offset: 4 for offset in range(256)}
NOISE_WEIGHTS = {
    random.Random(seed).randint(LOWEST_ITEM, HIGHEST_ITEM): 1 for seed in range(3000)
}
NET_WEIGHTS = BOUNDARY_WEIGHTS | DENSE_RANGE_WEIGHTS | NOISE_WEIGHTS


def make_updates_df(spark):
    """Build weighted updates for three ports.

    The null port sums to ``NET_WEIGHTS`` after a very large update is retracted.
    Port 1 has one valid item, and the updates for port 2 cancel out.
    """
    rows = [
        (None, 77, -(10**12)),
        *((None, *entry) for entry in NET_WEIGHTS.items()),
        (None, 77, 10**12),
    ]
    rows += [(1, 5, 3), (1, None, 9), (1, 6, None), (2, 8, 4), (2, 8, -4)]
    return local_frame(spark, rows, UPDATE_SCHEMA)


def sum_weights_in_range(net_weights, low, high):
    return sum(weight for item, weight in net_weights.items() if low <= item <= high)


def test_finds_all_heavy_ranges_and_detects_dense_range_of_light_items(spark):
    range_sketch = RangeSketch(Sketch(COUNT_MIN, 5, 512, HASH_FAMILY), 8, ["port"])
    total = sum(NET_WEIGHTS.values())
    rows = range_sketch.heavy_ranges(
        range_sketch.summarize(make_updates_df(spark), "weight"), 0.04
    ).collect()
    heavy_ranges = {(row.bits, row.first_item): row for row in rows if row.port is None}
    exact_sums = Counter({(64, LOWEST_ITEM): total})
    for item, weight in NET_WEIGHTS.items():
        exact_sums.update(
            {(bits, item >> bits << bits): weight for bits in range_sketch.levels}
        )
    assert {
        key for key, weight in exact_sums.items() if weight > 0.04 * total
    } == heavy_ranges.keys()
    for (bits, first_item), row in heavy_ranges.items():
        assert 0 <= row.estimate - exact_sums[bits, first_item] <= math.e * total / 512
        assert (row.last_item, row.total) == (first_item + 2**bits - 1, total)
    high_spread_ranges = {
        key
        for key, row in heavy_ranges.items()
        if row.bits and row.spread > 0.04 * total
    }
    assert high_spread_ranges == {(64, LOWEST_ITEM), (8, 2**50)}
    assert Counter((row.port, row.estimate) for row in rows if row.port) == {(1, 3): 9}


@pytest.mark.parametrize("level_bits", [1, 4])
def test_range_sums_cover_each_requested_range_exactly_once(spark, level_bits):
    range_sketch = RangeSketch(Sketch(COUNT_MIN, 5, 2048, HASH_FAMILY), level_bits)
    net_weights = {
        item: 1 + item % 5
        for item in [LOWEST_ITEM, *range(-20, 40), 2**40, HIGHEST_ITEM]
    }
    endpoints = [
        LOWEST_ITEM,
        LOWEST_ITEM + 1,
        -17,
        -16,
        -1,
        0,
        15,
        16,
        33,
        2**40,
        HIGHEST_ITEM,
    ]
    requests = [(low, high) for low in endpoints for high in endpoints] + [
        (0, 15),
        (None, 3),
        (3, None),
    ]
    summary = range_sketch.summarize(
        local_frame(spark, net_weights.items(), "item bigint, net bigint"), "net"
    )
    sums_df = range_sketch.range_sums(
        local_frame(spark, requests, "low bigint, high bigint"), summary
    )
    rows = sums_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(requests)
    for low, high, estimate in rows:
        assert estimate == (
            None
            if None in (low, high)
            else sum_weights_in_range(net_weights, low, high)
        )


def test_quantiles_of_merged_summaries_are_close_in_rank(spark):
    fractions = [0, 0.05, 0.15, 0.3, 0.5, 0.8, 0.9, 1]
    sketch = Sketch(COUNT_SKETCH, 5, 2048, HASH_FAMILY)
    port_sketch = RangeSketch(sketch, 8, ["port"])
    global_sketch = RangeSketch(sketch, 8)
    dfs_by_sign = [make_updates_df(spark).filter(f"weight {op} 0") for op in "<>"]
    summary = global_sketch.merge(
        *(port_sketch.summarize(df, "weight") for df in dfs_by_sign)
    )
    rows = global_sketch.quantiles(summary, fractions).collect()
    assert sorted(row.fraction for row in rows) == fractions
    for row in rows:
        assert_close_in_rank(row, NET_WEIGHTS | {5: 3})


def assert_close_in_rank(row, net_weights):
    exclusive_rank, inclusive_rank = (
        sum_weights_in_range(net_weights, LOWEST_ITEM, row.item - offset)
        for offset in (1, 0)
    )
    assert row.total == sum(net_weights.values())
    assert (
        exclusive_rank / row.total - 0.01
        <= row.fraction
        <= inclusive_rank / row.total + 0.01
    )


def test_updates_are_counted_exactly_once_after_crash(spark, tmp_path, crash_once):
    range_sketch = RangeSketch(Sketch(COUNT_SKETCH, 3, 16, HASH_FAMILY), 8, ["port"])
    inbox = Inbox(spark, tmp_path / "in", UPDATE_SCHEMA)
    for batch in (
        [(1, 5, -4), (None, 9, 1)],
        [(1, 5, 4), (1, -7, 2**40), (None, 9, 1)],
    ):
        job = RunningRanges(
            spark, str(tmp_path / "job"), range_sketch, "port int", weight="weight"
        )
        job.catch_up(inbox.deliver(batch))
    net_weights_df = local_frame(spark, [(1, -7, 2**40), (None, 9, 2)], UPDATE_SCHEMA)
    assert_same_rows(
        job.summary.read(), range_sketch.summarize(net_weights_df, "weight").collect()
    )


def test_rejects_too_small_threshold_and_out_of_range_fraction(spark):
    narrow_sketch = RangeSketch(Sketch(COUNT_MIN, 2, 64, HASH_FAMILY))
    summary = narrow_sketch.summarize(make_updates_df(spark))
    with pytest.raises(ValueError, match="too small"):
        narrow_sketch.heavy_ranges(summary, 0.01)
    with pytest.raises(ValueError, match="fractions"):
        narrow_sketch.quantiles(summary, [1.5])


@pytest.mark.parametrize("query", [streams.stream_item_quantiles])
def test_quantiles_of_recorded_feeds_are_close_in_rank(rows, data_dir):
    counts_by_port = defaultdict(Counter)
    for port, item in run_sql(
        data_dir, f"WITH {tables_sql.ITEMS} SELECT port, item FROM items"
    )[1]:
        counts_by_port[port][item] += 1
    assert Counter(row.port for row in rows) == dict.fromkeys(
        counts_by_port, len(streams.DECILES)
    )
    for row in rows:
        assert_close_in_rank(row, counts_by_port[row.port])
