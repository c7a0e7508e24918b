"""Tests that finalized bursts and lag profiles are exact for on-time lines and report the rest."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fairsketch.functions import count_packs
from fairsketch.operators.lags import (
    LINES_PER_PACK,
    DEFAULT_SHARDS,
    lag_matches,
    lag_profile,
    estimate_shard_count,
)
from fairsketch.plans.frames import local_frame
from fairsketch.streaming.replay import batch_end_time
from fairsketch.streaming.watermarked import (
    LINE_SCHEMA,
    BurstSessionizer,
    FeedLagCorrelator,
    LatenessBounds,
)
from tests.builders import Inbox
from tests.comparing import assert_same_rows
from tests.test_sender_time import GAP, START, TICK, timestamp_at, reference_runs

MINUTE, MAX_LAG = timedelta(minutes=1), 3
LATENESS_BOUNDS = LatenessBounds(max_late=60 * MINUTE, max_early=5 * MINUTE)


def generate_arriving_lines(count: int, minutes: int) -> list[tuple]:
    """Generate lines in arrival order: a third share one item, many are at or just past a bound."""
    rng = random.Random(count)
    boundary_offsets = [
        -LATENESS_BOUNDS.max_late,
        -LATENESS_BOUNDS.max_late - TICK,
        LATENESS_BOUNDS.max_early,
        LATENESS_BOUNDS.max_early + TICK,
    ]
    lines = []
    for i in range(count):
        arrived_at = timestamp_at(i * minutes // count // 7 * 7)
        offset = rng.choice(
            [*boundary_offsets, *(-rng.randrange(40) * MINUTE for _ in range(6))]
        )
        sent_at = rng.choices(
            [arrived_at + offset, None, datetime(2200, 1, 1)], [96, 2, 2]
        )[0]
        item = 0 if i % 3 == 0 else int(50 * rng.random() ** 3)
        line = (item, rng.choice([1, 1, 2, -4, None]), sent_at, arrived_at)
        lines += [line] * rng.choice([1, 1, 2])
    return lines


def status_of(line) -> str:
    *_, sent_at, arrived_at = line
    if sent_at is None:
        return "untimed"
    if sent_at < arrived_at - LATENESS_BOUNDS.max_late:
        return "late"
    return "early" if sent_at > arrived_at + LATENESS_BOUNDS.max_early else "counted"


def reference_lag_profile(lines):
    """Yield the expected lag profile rows from a brute-force self-join of the lines."""
    bucketed_lines = [
        (item, port, (sent_at - START) // MINUTE) for item, port, sent_at in lines
    ]
    counts = Counter(bucketed_lines)
    pairs = defaultdict(list)
    for source in bucketed_lines:
        for echo in bucketed_lines:
            if source[0] == echo[0] and 0 <= echo[2] - source[2] <= MAX_LAG:
                pairs[source[1], echo[1], echo[2] - source[2]].append((source, echo))
    for key, matches in pairs.items():
        yield *key, sum(min(counts[s], counts[e]) for s, e in set(matches)), len(
            matches
        )


def run_to_completion(job, inbox, lines) -> list[tuple]:
    """Deliver lines in two parts, verify status counts and quarantine, and return on-time lines."""
    midpoint = len(lines) // 2
    job.catch_up(inbox.deliver(lines[:midpoint]))
    job.finish(
        inbox.deliver([*lines[midpoint:], (None, 1, timestamp_at(0), timestamp_at(0))])
    )
    assert_same_rows(job.accounts(), Counter(map(status_of, lines)).items())
    rejected_counts = Counter(
        (*line, status_of(line)) for line in lines if status_of(line) != "counted"
    )
    quarantined = [
        tuple(row.values()) for row in job.quarantine().toArrow().to_pylist()
    ]
    assert_same_rows(
        quarantined, [(*line, count) for line, count in rejected_counts.items()]
    )
    return [line[:3] for line in lines if status_of(line) == "counted"]


def count_state_rows(job, **options) -> int:
    return job.spark.read.load(
        f"{job.folder}/checkpoint", "statestore", **options
    ).count()


@pytest.mark.parametrize("crash_once", ["before"], indirect=True)
def test_closed_bursts_match_reference_after_crash(spark, tmp_path, crash_once):
    job = BurstSessionizer(spark, str(tmp_path / "job"), LATENESS_BOUNDS, GAP)
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    expected_runs = reference_runs(
        run_to_completion(job, inbox, generate_arriving_lines(900, 1500))
    )
    assert_same_rows(job.bursts(1), expected_runs)
    assert_same_rows(job.bursts(4), [run for run in expected_runs if run[3] >= 4])


@pytest.mark.parametrize("crash_once", ["after"], indirect=True)
def test_feed_lags_match_reference_after_crash(spark, tmp_path, crash_once):
    job = FeedLagCorrelator(
        spark, str(tmp_path / "job"), LATENESS_BOUNDS, MINUTE, MAX_LAG
    )
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    on_time_lines = run_to_completion(job, inbox, generate_arriving_lines(900, 400))
    assert_same_rows(
        job.profile().drop("is_peak"), reference_lag_profile(on_time_lines)
    )


def test_session_state_is_evicted_once_no_on_time_line_can_extend_it(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA.replace("port int, ", ""))
    job = BurstSessionizer(spark, str(tmp_path / "job"), LATENESS_BOUNDS, GAP)
    job.advance(
        inbox.deliver(
            [(item, timestamp_at(0), timestamp_at(0)) for item in range(100)]
        ),
        until=timestamp_at(70),
    )
    assert count_state_rows(job) >= 100
    assert_same_rows(job.accounts(), [("pending", 100)])

    on_time_line = (7, timestamp_at(10), timestamp_at(70))
    overdue_line = (8, timestamp_at(10), timestamp_at(69))
    job.advance(inbox.deliver([on_time_line, overdue_line]), until=timestamp_at(71))
    assert count_state_rows(job) <= 2
    assert_same_rows(job.accounts(), [("counted", 99), ("pending", 2), ("overdue", 1)])


def test_lines_out_of_arrival_order_are_reported_as_dropped(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = BurstSessionizer(spark, str(tmp_path / "job"), LATENESS_BOUNDS, GAP)
    assert job.accounts().isEmpty() and job.bursts(1).isEmpty()
    job.catch_up(inbox.deliver([(7, 1, timestamp_at(900), timestamp_at(900))]))
    job.finish(inbox.deliver([(7, 1, timestamp_at(0), timestamp_at(0))] * 3))
    assert_same_rows(job.accounts(), [("counted", 1), ("dropped", 3)])


def test_sessions_are_merged_before_shuffle(spark, tmp_path, capsys):
    stream = Inbox(spark, tmp_path / "in", LINE_SCHEMA).deliver(
        [(7, 1, timestamp_at(0), timestamp_at(0))]
    )
    query = BurstSessionizer(spark, str(tmp_path / "job"), LATENESS_BOUNDS, GAP).start(
        stream, availableNow=True
    )
    query.awaitTermination()
    query.explain()
    assert "MergingSessions" in capsys.readouterr().out.split("Exchange")[1]


def test_join_state_is_bounded_by_watermark(spark, tmp_path):
    lines = [
        (7, 1, timestamp_at(minute), timestamp_at(minute)) for minute in range(500)
    ] * 20
    job = FeedLagCorrelator(
        spark, str(tmp_path / "job"), LATENESS_BOUNDS, MINUTE, MAX_LAG
    )
    job.catch_up(Inbox(spark, tmp_path / "in", LINE_SCHEMA).deliver(lines))
    operators_df = spark.read.load(f"{job.folder}/checkpoint", "state-metadata")
    join_operator_id = (
        operators_df.filter("operatorName = 'symmetricHashJoin'").first().operatorId
    )
    assert (
        0
        < count_state_rows(job, operatorId=join_operator_id, joinSide="left")
        <= 2 * (MAX_LAG + 1)
    )
    assert count_state_rows(job, operatorId=join_operator_id, joinSide="right") <= 1
    assert_same_rows(job.accounts(), [("counted", 433 * 20), ("pending", 67 * 20)])


def test_state_row_count_does_not_grow_with_item_cardinality(spark, tmp_path):
    lines = [
        (item, 1, timestamp_at(minute), timestamp_at(minute))
        for minute in (0, 67)
        for item in range(1000)
    ]
    job = FeedLagCorrelator(
        spark, str(tmp_path / "job"), LATENESS_BOUNDS, MINUTE, MAX_LAG
    )
    job.catch_up(Inbox(spark, tmp_path / "in", LINE_SCHEMA).deliver(lines))
    for operator in spark.read.load(
        f"{job.folder}/checkpoint", "state-metadata"
    ).collect():
        join_options = (
            {"joinSide": "left"} if operator.operatorName == "symmetricHashJoin" else {}
        )
        assert (
            0
            < count_state_rows(job, operatorId=operator.operatorId, **join_options)
            <= 2 * DEFAULT_SHARDS
        )
    assert_same_rows(job.accounts(), [("counted", 1000), ("pending", 1000)])


def test_lag_matches_are_pre_aggregated_per_shard(spark):
    lines_df = spark.range(20_000).selectExpr(
        "id div 2 AS item",
        "int(id % 2) AS port",
        "timestamp_seconds(id % 2 * 60) AS at",
    )
    matches_df = lag_matches(lines_df.withColumn("n_lines", F.lit(2)), MINUTE, MAX_LAG)
    assert matches_df.count() <= 3 * DEFAULT_SHARDS
    expected = [
        (*key, 20_000, 40_000, True) for key in [(0, 0, 0), (0, 1, 1), (1, 1, 0)]
    ]
    assert_same_rows(lag_profile(matches_df), expected)


@pytest.mark.parametrize("shards", [1, 5])
def test_lag_profile_is_independent_of_shards_partitions_and_chunk_size(
    spark, monkeypatch, shards
):
    monkeypatch.setattr(count_packs, "MATCHES_AT_ONCE", 50)
    rng = random.Random(0)
    items = [None, 0, 1, 2**63 - 1, 2**63 - 2, -(2**63)]
    rows = [
        (rng.choice(items), rng.choice([None, 0, -4]), rng.randrange(-300, 300))
        for _ in range(400)
    ]
    lines_df = local_frame(
        spark, [*rows, (0, 0, None)], "item bigint, port int, second int"
    )
    timestamped_df = lines_df.withColumns(
        {"at": F.timestamp_seconds("second"), "n_lines": F.lit(1)}
    )
    profile_df = lag_profile(
        lag_matches(timestamped_df.repartition(3), MINUTE, MAX_LAG, shards)
    )
    expected = reference_lag_profile(
        [(item, port, timestamp_at(second / 60)) for item, port, second in rows]
    )
    assert_same_rows(profile_df.drop("is_peak"), expected)


def test_pair_counts_are_exact_beyond_64_bits(spark):
    large_count = 10**12 + 1
    rows = [(7, 1, 0, large_count), (8, 1, 0, 3), (7, 2, 60, 0)]
    lines_df = local_frame(
        spark, rows, "item bigint, port int, second int, n_lines bigint"
    )
    matches_df = lag_matches(
        lines_df.withColumn("at", F.timestamp_seconds("second")), MINUTE, MAX_LAG
    )
    assert_same_rows(
        lag_profile(matches_df), [(1, 1, 0, large_count + 3, large_count**2 + 9, True)]
    )


def test_shard_count_scales_with_peak_rows_per_step(spark):
    dense_df = spark.range(3 * LINES_PER_PACK).selectExpr(
        "timestamp_seconds(id % 60) AS sent_at"
    )
    sparse_df = spark.range(3 * LINES_PER_PACK).selectExpr(
        "timestamp_seconds(id) AS sent_at"
    )
    dfs = dense_df, sparse_df, dense_df.limit(0)
    assert [estimate_shard_count(df, "sent_at", MINUTE) for df in dfs] == [4, 1, 1]


def test_relayed_feed_peaks_at_its_delay_and_hot_key_does_not_explode_join(spark):
    source_df = spark.range(1, 601).selectExpr(
        "id AS item", "1 AS port", "id * 10 AS second"
    )
    relayed_df = source_df.selectExpr("item", "2 AS port", "second + 120")
    hot_key_df = spark.range(2_000_000).selectExpr("0L", "int(3 + id % 2)", "id % 60")
    lines_df = (
        source_df.union(relayed_df).union(hot_key_df).withColumn("n_lines", F.lit(1))
    )
    matches_df = lag_matches(
        lines_df.withColumn("at", F.timestamp_seconds("second")), MINUTE, MAX_LAG
    )
    assert matches_df.filter("source_port > 2").count() == 4
    assert_same_rows(
        lag_profile(matches_df).filter("source_port < echo_port"),
        [(1, 2, 2, 600, 600, True), (3, 4, 0, 10**6, 10**12, True)],
    )


@pytest.mark.parametrize(
    ("step", "max_lag"), [(TICK, 1), (0 * MINUTE, 1), (MINUTE, -1)]
)
def test_invalid_step_or_max_lag_raises(spark, step, max_lag):
    with pytest.raises(ValueError):
        lag_matches(spark.range(0), step, max_lag)


def test_batch_end_time_ignores_outlier_and_null_timestamps(spark):
    rows = [
        (5, timestamp_at(610)),
        (7, timestamp_at(720)),
        (7, datetime(1960, 1, 1)),
        (8, None),
    ]
    recorded_df = local_frame(spark, rows, "batch_no int, sent_at timestamp_ntz")
    end_times_df = recorded_df.select(
        batch_end_time(recorded_df, "sent_at", 60 * MINUTE)
    )
    assert_same_rows(
        end_times_df,
        [
            (timestamp_at(660),),
            (timestamp_at(780),),
            (timestamp_at(780),),
            (timestamp_at(840),),
        ],
    )
