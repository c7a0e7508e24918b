"""Tests for sliding-window heavy hitters with late data, ties and null timestamps."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fairsketch.operators.ranking import partition_top_k_with_ties
from fairsketch.streaming.leaders import WindowedHeavyHitters
from tests.builders import Inbox
from tests.comparing import assert_same_rows

LINE_SCHEMA = "item bigint, sent_at timestamp_ntz"


def timestamp_at(hours: int) -> datetime:
    return datetime(2025, 3, 9) + timedelta(hours=hours)


def make_job(spark, tmp_path, k: int) -> WindowedHeavyHitters:
    return WindowedHeavyHitters(
        spark, str(tmp_path / "job"), "sent_at", "2 hours", "1 hour", k
    )


def reference_heavy_hitters(lines, k: int):
    counts_by_window = defaultdict(Counter)
    for item, sent_at in lines:
        for hours in (0, 1) if sent_at else ():
            counts_by_window[sent_at - timedelta(hours=hours)][item] += 1
    for start, counts in counts_by_window.items():
        cutoff = counts.most_common(k)[-1][1]
        yield from (
            (start, item, n, counts.total())
            for item, n in counts.items()
            if n >= cutoff
        )


def test_micro_batch_updates_each_state_row_once(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    for _ in range(2):
        stream = inbox.deliver([(item, timestamp_at(0)) for item in range(50)])
        query = make_job(spark, tmp_path, k=2).start(stream, availableNow=True)
        query.awaitTermination()
        # Two windows, each with 50 item counts plus one row for the window total.
        assert [
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        ] == [2 * 51]


def test_adjacent_windows_share_state_row(spark, tmp_path):
    lines = [(item, timestamp_at(hour)) for item in range(50) for hour in (1, 2, 3)]
    job = make_job(spark, tmp_path, k=2)
    query = job.start(
        Inbox(spark, tmp_path / "in", LINE_SCHEMA).deliver(lines), availableNow=True
    )
    query.awaitTermination()
    assert [
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    ] == [51]
    assert_same_rows(job.hitters.read(), reference_heavy_hitters(lines, k=2))


def test_catch_up_writes_no_changelog_and_can_alternate_with_live_runs(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    job = make_job(spark, tmp_path, k=2)
    lines = [(item, timestamp_at(item % 5)) for item in range(20)]
    job.catch_up(inbox.deliver(lines))
    live_query = job.start(inbox.deliver(lines))
    live_query.processAllAvailable()
    live_query.stop()
    job.catch_up(inbox.deliver(lines))
    state_dir = tmp_path / "job/checkpoint/state/0/0"
    assert [path.name for path in state_dir.glob("*.changelog")] == ["2.changelog"]
    assert_same_rows(job.hitters.read(), reference_heavy_hitters(3 * lines, k=2))


@pytest.mark.parametrize(
    ("kind", "span", "slide"),
    [
        ("timestamp_ntz", "1 hour", "1 hour"),
        ("timestamp_ntz", "1 day 1 minute", "170 minutes"),
        ("timestamp", "2 hours", "1 hour"),
    ],
)
def test_heavy_hitters_match_batch_query_on_edge_case_rows(
    spark, tmp_path, kind, span, slide
):
    # Cover the hours around the Unix epoch and both daylight saving time transitions.
    days = [datetime(1969, 12, 31, 20), timestamp_at(0), datetime(2025, 11, 2)]
    if kind == "timestamp":
        days = [day.replace(tzinfo=timezone.utc) for day in days]
    timestamps = [
        None,
        *(day + timedelta(minutes=37 * n) for day in days for n in range(14)),
    ]
    lines = [
        (item, ts)
        for n, ts in enumerate(timestamps)
        for item in (n % 3, n % 5, None, -(2**63))
    ]
    inbox = Inbox(spark, tmp_path / "in", f"item bigint, sent_at {kind}")
    job = WindowedHeavyHitters(
        spark, str(tmp_path / "job"), "sent_at", span, slide, k=2
    )
    for micro_batch in (lines, lines[::29]):
        job.catch_up(inbox.deliver(micro_batch))
    window_start = (
        F.window("sent_at", span, slide).start.cast("timestamp_ntz").alias("start")
    )
    counts_df = (
        spark.read.parquet(str(tmp_path / "in")).groupBy(window_start, "item").count()
    )
    # Null is also the sentinel key for the window total, so null items count twice toward it.
    weight = F.when(F.isnull("item"), 2).otherwise(1)
    window_spec = Window.partitionBy("start")
    with_totals_df = counts_df.withColumn(
        "size", F.sum(weight * F.col("count")).over(window_spec)
    ).dropna()
    ranked_df = with_totals_df.withColumn(
        "rank", F.rank().over(window_spec.orderBy(F.desc("count")))
    )
    assert_same_rows(
        job.hitters.read(), ranked_df.filter("rank <= 2").drop("rank").collect()
    )


def test_heavy_hitters_are_exact_with_ties_duplicates_late_data_and_empty_batches(
    spark, tmp_path
):
    skewed_lines = [
        (item, timestamp_at(hour))
        for hour in range(8)
        for item in range(12)
        for _ in range(item)
    ]
    tied_lines = [(item, timestamp_at(20)) for item in range(40)]
    late_lines = [(1, timestamp_at(0))] * 10 + [
        (2, timestamp_at(3)),
        (7, timestamp_at(20)),
        (8, timestamp_at(20)),
        (5, timestamp_at(-50)),
    ]
    inbox = Inbox(spark, tmp_path / "in", LINE_SCHEMA)
    lines = []
    for micro_batch in (
        [(3, None)],
        skewed_lines + tied_lines,
        [(3, None)],
        late_lines,
    ):
        lines += micro_batch
        job = make_job(spark, tmp_path, k=2)
        job.catch_up(inbox.deliver(micro_batch))
        assert_same_rows(job.hitters.read(), reference_heavy_hitters(lines, k=2))


def test_each_partition_returns_local_top_k_with_ties(spark):
    df = spark.range(20, numPartitions=2).select(
        F.lit(None).cast("int").alias("key"), "id"
    )
    top_k_df = partition_top_k_with_ties(
        df.withColumn("score", F.expr("id div 2")), "score", 3, ["key"]
    )
    assert_same_rows(top_k_df.select("id"), zip([6, 7, 8, 9, 16, 17, 18, 19]))
