"""Test event-time bursts, echoes and recent counts with late data, clock skew and out-of-order arrival."""

import random
from bisect import bisect_right
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from fairsketch.functions.clock import (
    micros_to_timestamp,
    datetime_to_micros,
    timestamp_to_micros,
)
from fairsketch.functions.histograms import compact_marks
from fairsketch.operators import echoes
from fairsketch.plans.frames import local_frame
from fairsketch.plans.settings import default_settings
from fairsketch.queries import streams, tables_sql
from fairsketch.streaming.recent import RecentCounts
from fairsketch.streaming.sender_time import FeedEchoes, ItemBursts
from fairsketch.streaming.tables import AppendTable
from tests.builders import Inbox, get_query_plan
from tests.comparing import assert_same_rows, run_sql

LINE_SCHEMA = "item bigint, port int, sent_at timestamp_ntz"
# The test Spark session's time zone switches to daylight saving time two hours after this.
START = datetime(2025, 3, 9)
GAP = timedelta(minutes=10)
TICK = timedelta(microseconds=1)
SPANS = [timedelta(hours=hours) for hours in (1, 6, 24)]


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def generate_out_of_order_lines(count: int, minutes: int) -> list[tuple]:
    """Generate lines in arrival order.

    A third share one hot item, and some are duplicated, late or future-dated.
    """
    rng = random.Random(count)
    lines = []
    for i in range(count):
        offset = rng.choices([0, -rng.uniform(0, minutes), 90], [90, 9, 1])[0]
        sent_at = (
            timestamp_at(int(i * minutes / count + offset))
            + rng.choice([0, 0, 1, 999]) * TICK
        )
        item = 0 if i % 3 == 0 else int(200 * rng.random() ** 3)
        lines += [(item, rng.choice([1, 1, 2, 3, -4]), sent_at)] * rng.choice(
            [1, 1, 1, 2]
        )
    return lines


def reference_runs(lines):
    runs = []
    for item, sent_at in sorted((item, sent_at) for item, _, sent_at in lines):
        if runs and runs[-1][0] == item and sent_at - runs[-1][2] <= GAP:
            runs[-1] = (item, runs[-1][1], sent_at, runs[-1][3] + 1)
        else:
            runs.append((item, sent_at, sent_at, 1))
    return runs


def reference_echoes(lines):
    times_by_item_and_port = defaultdict(lambda: defaultdict(list))
    matches_by_pair = defaultdict(list)
    for item, port, sent_at in sorted(lines):
        times_by_item_and_port[item][port].append(sent_at)
    for item, port, sent_at in lines:
        for source_port, source_times in times_by_item_and_port[item].items():
            index = bisect_right(source_times, sent_at)
            if (
                source_port != port
                and index
                and sent_at - source_times[index - 1] <= GAP
            ):
                matches_by_pair[source_port, port].append(
                    (item, (sent_at - source_times[index - 1]).total_seconds())
                )
    for pair, matches in matches_by_pair.items():
        items, delays = zip(*matches)
        yield *pair, len(items), len(set(items)), float(np.mean(delays))


def compute_echoes(spark, lines, n_lines: int = 1):
    rows = [
        (item, port, datetime_to_micros(sent_at), n_lines)
        for item, port, sent_at in lines
    ]
    df = local_frame(spark, rows, "item bigint, port int, tick bigint, n_lines bigint")
    return echoes.echoes_by_item(df, sorted({line[1] for line in lines}), GAP // TICK)


def assert_within_ten_percent(rows, lines):
    as_of = max(line[-1] for line in lines)
    times_in_window = defaultdict(list)
    for item, *_, sent_at in lines:
        for span in SPANS:
            if sent_at > as_of - span:
                times_in_window[item, span].append(sent_at)
    expected = [(*key, max(times), as_of) for key, times in times_in_window.items()]
    assert_same_rows([(item, span, *times) for item, span, _, *times in rows], expected)
    for item, span, estimate, *_ in rows:
        assert 10 * abs(estimate - len(times_in_window[item, span])) <= len(
            times_in_window[item, span]
        )


def test_micros_round_trip_is_exact_for_extreme_dates_and_across_dst(spark):
    times = [
        datetime.min,
        datetime(1970, 1, 1) - TICK,
        timestamp_at(150) + TICK,
        datetime.max,
    ]
    df = local_frame(spark, zip(times), "t timestamp_ntz").select(
        timestamp_to_micros("t").alias("tick")
    )
    expected = [((time - datetime(1970, 1, 1)) // TICK, time) for time in times]
    actual = (
        df.select("tick", micros_to_timestamp("tick").alias("t")).toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == expected


def test_bursts_and_echoes_are_exact_in_any_arrival_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(echoes, "PORTS_AT_ONCE", 3)
    lines = generate_out_of_order_lines(1200, 3000) + [
        (0, 1, datetime(1960, 1, 1)),
        (0, 2, datetime(2200, 1, 1)),
    ]
    shuffled = random.Random(0).sample(lines, len(lines))

    def check_job(case_id, job_class, input_lines):
        inbox = Inbox(spark, tmp_path / f"{case_id}-in", LINE_SCHEMA)
        for start in range(0, len(input_lines), 400):
            job = job_class(spark, str(tmp_path / str(case_id)), "sent_at", GAP)
            job.catch_up(
                inbox.deliver([*input_lines[start : start + 400], (1, 1, None)])
            )
        if job_class is FeedEchoes:
            assert_same_rows(job.report(), reference_echoes(lines))
        else:
            assert_same_rows(job.bursts(1), reference_runs(lines))
            assert_same_rows(
                job.bursts(4), [run for run in reference_runs(lines) if run[3] >= 4]
            )

    with ThreadPoolExecutor() as pool:
        arrival_orders = [lines, lines[::-1], shuffled] * 2
        list(
            pool.map(check_job, range(6), [ItemBursts, FeedEchoes] * 3, arrival_orders)
        )


def test_closed_runs_are_evicted_from_state_and_merged_by_late_line(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = ItemBursts(spark, str(tmp_path / "job"), "sent_at", GAP)
    job.catch_up(
        inbox.deliver(
            [
                (7, 1, time)
                for time in (timestamp_at(0), timestamp_at(20), timestamp_at(30) + TICK)
            ]
        )
    )
    assert (job.recent.read().count(), job.history.read().count()) == (3, 0)
    job.catch_up(inbox.deliver([(8, 1, timestamp_at(500))]))
    assert (job.recent.read().count(), job.history.read().count()) == (1, 3)
    job.catch_up(inbox.deliver([(7, 1, timestamp_at(10)), (8, 1, timestamp_at(510))]))
    assert job.recent.read().count() == 1
    assert_same_rows(
        job.bursts(2),
        [
            (7, timestamp_at(0), timestamp_at(20), 3),
            (8, timestamp_at(500), timestamp_at(510), 2),
        ],
    )


def test_history_is_scanned_only_around_late_lines(spark, tmp_path):
    job = ItemBursts(spark, str(tmp_path / "job"), "sent_at", GAP)
    lines = [(n, 1, timestamp_at(30 * n)) for n in range(40)] + [
        (99, 1, datetime(2100, 1, 1))
    ]
    job.catch_up(Inbox(spark, tmp_path / "in", LINE_SCHEMA).deliver(lines))
    recent_df = job.recent.read()
    assert 1 < recent_df.count() < 10
    on_time_df = job._reopened(recent_df.filter("item >= 39"), job.state)
    assert "job/history" not in get_query_plan(on_time_df, "formatted")
    late_df = job._reopened(job.history.read().filter("item = 3"), job.state)
    assert "GreaterThanOrEqual(last" in get_query_plan(late_df, "formatted")


def test_burst_query_skips_parquet_pages_of_short_runs(spark, tmp_path):
    # A Parquet page holds 20,000 rows, and page skipping needs several pages per file.
    singleton_lines = [(item, 1, timestamp_at(item % 100)) for item in range(400_000)]
    burst_lines = [(-item, 1, timestamp_at(item)) for item in range(1, 100)]
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = ItemBursts(spark, str(tmp_path / "job"), "sent_at", GAP)
    for batch in (singleton_lines + 5 * burst_lines, [(0, 1, timestamp_at(900))]):
        job.catch_up(inbox.deliver(batch))
    bursts_df = job.bursts(5)
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(
            bursts_df.collect(),
            [(item, time, time, 5) for item, _, time in burst_lines],
        )
    history_scan = bursts_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0
        < history_scan.metrics().apply("numOutputRows").value()
        < len(singleton_lines) / 3
    )


def test_only_late_rows_join_history_and_match_all_runs_within_gap(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = ItemBursts(spark, str(tmp_path / "job"), "sent_at", GAP)
    null_lines = [(None, 1, timestamp_at(0)), (7, 1, None)]
    boundary = timestamp_at(830) - TICK
    early_lines = [
        (7, 1, boundary),
        (7, 1, boundary),
        (8, 1, boundary),
        (9, 1, timestamp_at(900)),
    ]
    late_lines = [
        (7, 1, boundary + GAP),
        (7, 1, boundary + GAP),
        (8, 1, boundary + GAP + TICK),
    ]
    for batch in (null_lines, early_lines + null_lines, [], late_lines + null_lines):
        job.catch_up(inbox.deliver(batch))
    assert job.state["history_until"] == datetime_to_micros(boundary + TICK)
    assert_same_rows(job.bursts(1), reference_runs(early_lines + late_lines))
    assert_same_rows(job.bursts(2), [(7, boundary, boundary + GAP, 4)])
    reopened_df = job._reopened(job.recent.read(), job.state)
    assert f"< {job.state['history_until']})" in get_query_plan(
        reopened_df, "formatted"
    )


def test_late_line_updates_echo_after_state_eviction(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = FeedEchoes(spark, str(tmp_path / "job"), "sent_at", GAP)
    job.catch_up(
        inbox.deliver(
            [
                (7, 1, timestamp_at(0)),
                (7, 2, timestamp_at(10)),
                (8, 1, timestamp_at(900)),
                (7, None, timestamp_at(9)),
            ]
        )
    )
    assert_same_rows(job.report(), [(1, 2, 1, 1, 600.0)])
    assert_same_rows(job.recent.read().select("item"), [(8,)])
    job.catch_up(inbox.deliver([(7, 1, timestamp_at(10))]))
    assert_same_rows(job.report(), [(1, 2, 1, 1, 0.0), (2, 1, 1, 1, 0.0)])


def test_echoes_read_stored_lines_only_through_cache(spark, tmp_path, monkeypatch):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = FeedEchoes(spark, str(tmp_path / "job"), "sent_at", GAP)
    job.catch_up(inbox.deliver([(7, 1, timestamp_at(0)), (8, 1, timestamp_at(900))]))
    original_write, files_read = AppendTable.write, []

    def spy_write(table, df):
        # inputFiles() does not list the source files of cached data.
        files_read.append(df.inputFiles())
        original_write(table, df)

    monkeypatch.setattr(AppendTable, "write", spy_write)
    job.catch_up(inbox.deliver([(7, 2, timestamp_at(1)), (8, 2, timestamp_at(903))]))
    assert files_read == [[], [], []]
    assert_same_rows(job.report(), [(1, 2, 2, 2, 120.0)])


def test_echoes_store_each_line_once_with_nulls_duplicates_and_empty_batches(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = FeedEchoes(spark, str(tmp_path / "job"), "sent_at", GAP)
    null_lines = [(None, 1, timestamp_at(0)), (7, None, timestamp_at(0)), (7, 2, None)]
    early_lines = [
        (7, 1, timestamp_at(0)),
        (7, 2, timestamp_at(4)),
        (7, 2, timestamp_at(4)),
        (8, 1, timestamp_at(900)),
    ]
    late_lines = [
        (7, 1, timestamp_at(0)),
        (7, 1, timestamp_at(3)),
        (8, 2, timestamp_at(900)),
        (9, 1, timestamp_at(2000)),
    ]
    for batch in (null_lines, early_lines + null_lines, [], late_lines + null_lines):
        job.catch_up(inbox.deliver(batch))
    assert_same_rows(job.report(), reference_echoes(early_lines + late_lines))
    *history_rows, latest_row = [
        (item, port, datetime_to_micros(sent_at), 1)
        for item, port, sent_at in early_lines + late_lines
    ]
    assert_same_rows(job.history.read(), history_rows)
    assert_same_rows(job.recent.read(), [latest_row])


def test_echo_detection_shuffles_lines_once(spark):
    lines = generate_out_of_order_lines(600, 500)
    echoes_df = compute_echoes(spark, lines)
    # The second shuffle moves only partial aggregates.
    assert get_query_plan(echoes_df).count("Exchange") == 2
    assert_same_rows(echoes.echo_report(echoes_df), reference_echoes(lines))


@pytest.mark.parametrize("most", [0, 20, 10**6])
def test_echoes_span_block_boundaries_with_and_without_oversized_blocks(
    spark, monkeypatch, most
):
    monkeypatch.setattr(echoes, "MAX_BLOCK_LINES", most)
    monkeypatch.setattr(echoes, "PORTS_AT_ONCE", 3)
    lines = generate_out_of_order_lines(600, 300)
    boundaries = [
        datetime(1970, 1, 1) + n * echoes.SPANS_PER_BLOCK * GAP for n in (-1, 0, 1)
    ]
    edge_cases = product(
        boundaries, [-GAP - TICK, -GAP, -TICK, 0 * TICK], [0 * TICK, GAP, GAP + TICK]
    )
    for item, (boundary, offset, delay) in enumerate(edge_cases, start=1000):
        lines += [(item, 1, boundary + offset), (item, 2, boundary + offset + delay)]
    echoes_df = compute_echoes(spark, lines)
    assert (get_query_plan(echoes_df).count("Window") > 2) == (most < len(lines))
    assert_same_rows(echoes.echo_report(echoes_df), reference_echoes(lines))


def test_summed_delays_are_exact_beyond_64_bits(spark):
    echoes_df = compute_echoes(
        spark,
        [(7, 1, timestamp_at(0) + TICK), (7, 2, timestamp_at(10))],
        n_lines=10**12 + 1,
    )
    assert_same_rows(
        echoes_df, [(1, 2, 7, 10**12 + 1, (10**12 + 1) * (GAP // TICK - 1))]
    )


@pytest.mark.parametrize("order", ["rising", "falling", "shuffled"])
def test_histogram_stays_compact_and_within_error_bound_at_every_timestamp(order):
    ticks = np.random.default_rng(0).integers(10**9, size=200_000)
    input_ticks = {
        "rising": np.sort(ticks),
        "falling": -np.sort(-ticks),
        "shuffled": ticks,
    }[order]
    marks = np.empty((0, 4), int)
    for batch in np.split(input_ticks, 500):
        lines = np.column_stack(
            [np.zeros_like(batch), batch, *np.ones((2, len(batch)), int)]
        )
        marks = compact_marks(np.vstack([marks, compact_marks(lines, 0.05)]), 0.1)
    n_marks_since = np.searchsorted(-marks[:, 1], -(ticks - 1))
    lower, upper = np.vstack([[0, 0], marks[:, 2:].cumsum(axis=0)])[n_marks_since].T
    exact = len(ticks) - np.searchsorted(np.sort(ticks), ticks)
    assert (
        (lower <= exact).all()
        and (exact <= upper).all()
        and (5 * upper <= 6 * lower).all()
    )
    assert len(marks) < 300


@pytest.mark.parametrize("crash_once", ["after"], indirect=True)
def test_recent_counts_stay_accurate_across_24_micro_batches_and_crash(
    spark, tmp_path, crash_once
):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    lines = generate_out_of_order_lines(12_000, 4000)
    for batch_indices in np.array_split(np.arange(len(lines)), 24):
        inbox.deliver(lines[batch_indices[0] : batch_indices[-1] + 1])
    stream_reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1)
    job = RecentCounts(spark, str(tmp_path / "job"), "sent_at", SPANS[-1], shards=3)
    job.catch_up(stream_reader.parquet(str(tmp_path / "in")))
    rows = job.counts(SPANS).collect()
    assert_within_ten_percent(rows, lines)
    assert 10 * job.marks().filter("item = 0").count() < max(
        row.estimate for row in rows
    )


def test_idle_items_are_evicted_from_state_store(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = RecentCounts(spark, str(tmp_path / "job"), "sent_at", SPANS[-1], shards=50)
    assert job.counts(SPANS).isEmpty()
    job.catch_up(inbox.deliver([(item, 1, timestamp_at(0)) for item in range(100)]))
    boundary_lines = [
        (7, 1, timestamp_at(3000) - span + ticks * TICK)
        for span in SPANS
        for ticks in (0, 1)
    ]
    job.catch_up(inbox.deliver([(7, 1, timestamp_at(3000))]))
    job.catch_up(inbox.deliver([*boundary_lines, (8, 1, datetime(1960, 1, 1))]))
    assert_within_ten_percent(
        job.counts(SPANS).collect(), [*boundary_lines, (7, 1, timestamp_at(3000))]
    )
    assert_same_rows(job.marks().select("item").distinct(), [(7,)])
    assert spark.read.load(f"{job.folder}/checkpoint", "statestore").count() == 1


@pytest.mark.parametrize("query", [streams.stream_recent_counts])
def test_recent_counts_of_recorded_feeds_are_within_ten_percent(rows, data_dir):
    timestamped_items_sql = f"WITH {tables_sql.ITEMS} SELECT item, sent_at FROM items WHERE sent_at IS NOT NULL"
    rows = [(item, timedelta(hours=hours), *rest) for item, hours, *rest in rows]
    assert_within_ten_percent(rows, run_sql(data_dir, timestamped_items_sql)[1])
