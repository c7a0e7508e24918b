"""Tests for streaming jobs under crashes, replays, duplicate deliveries and out-of-sync inputs."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from fairsketch.functions.hashing import sketch_pair
from fairsketch.plans.frames import local_frame
from fairsketch.sources.item_lines import read_item_stream
from fairsketch.streaming.counts import UPDATE_SCHEMA, NetWeights, RunningFrequencies
from fairsketch.streaming.ingest import ItemIngest
from fairsketch.streaming.job import LARGE_STATE_SETTINGS
from fairsketch.streaming.points import PointAssignments, StreamingFairKMeans
from fairsketch.streaming.probes import (
    PROBE_SCHEMA,
    ProbeEstimates,
    union_items_and_probes,
)
from fairsketch.streaming.summaries import BoundedTopK, DistinctItems, RunningSketch
from fairsketch.streaming.tables import AppendTable, UpsertTable
from fairsketch.streaming.threshold import ThresholdCounter
from tests.builders import Inbox
from tests.comparing import assert_same_rows, assert_streams_match_sql

BATCHES = [[1, 1, 1, 2, 2, 3], [1, 1, 2, 3, 3, -5], [1, 2, 3, -5, 8192]]


def test_results_match_sql_after_crash_recovery(spark, awkward_dir, crash_once):
    query_names = [
        "consume_until",
        "frequency_table_upsert",
        "stream_count_min",
        "stream_dedup_frequencies",
        "stream_fairness_monitor",
        "stream_feed_echoes",
        "stream_frequencies",
        "stream_item_bursts",
        "stream_probe_estimates",
        "stream_running_top_k",
        "stream_windowed_heavy_hitters",
    ]
    assert_streams_match_sql(spark, awkward_dir, query_names)
    assert len(crash_once) == len(query_names)


def test_distinct_items_recovers_from_crash(spark, tmp_path, crash_once):
    inbox = Inbox(spark, tmp_path / "in", "port int, item bigint")
    job = DistinctItems(spark, str(tmp_path / "job"))
    for rows in ([(1, 5), (1, 6)], [(1, 5), (2, 5)], [(2, 7)]):
        job.catch_up(inbox.deliver(rows))
    assert_same_rows(job.totals(), [(1, 3, 2), (2, 2, 2), (None, 5, 3)])


def test_bounded_top_k_stays_within_error_bound_after_crash(
    spark, tmp_path, crash_once
):
    inbox = Inbox(spark, tmp_path / "in", "item bigint")
    counts = Counter()
    skewed_items = np.random.default_rng(0).zipf(1.3, 900).tolist()
    for items in (range(1000, 1500), skewed_items, [*range(2000, 2400), *[7] * 300]):
        counts.update(items)
        job = BoundedTopK(spark, str(tmp_path / "job"), capacity=25)
        job.catch_up(inbox.deliver([(item,) for item in items]))
        summary = job.summary.read().collect()
        assert len(summary) == 25 and {row.processed for row in summary} == {
            counts.total()
        }
        estimates = Counter({row.item: row.estimate for row in summary})
        assert all(
            0 <= counts[item] - estimates[item] <= counts.total() / 25
            for item in counts
        )
    assert job.top(1).first().item == 7


def test_streaming_kmeans_restores_centers_on_restart(spark, tmp_path, crash_once):
    inbox = Inbox(spark, tmp_path / "in", "features array<double>, grp string")
    for rows in ([([0.0], "A")] * 3, [([4.0], "B")]):
        job = StreamingFairKMeans(spark, str(tmp_path / "job"), start=[[9.0]])
        job.catch_up(inbox.deliver(rows))
    assert_same_rows(job.history.read(), [(0, 0, [0.0], 3, 0), (1, 0, [2.0], 3, 1)])


def test_running_frequencies_writes_only_changed_rows(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", "item bigint")
    for items in ([(1,), (2,)], [(2,), (3,)]):
        job = RunningFrequencies(spark, str(tmp_path / "job"))
        job.catch_up(inbox.deliver(items))
    assert_same_rows(spark.read.parquet(f"{job.counts.path}/part=1"), [(2, 2), (3, 1)])
    assert_same_rows(job.counts.read(), [(1, 1), (2, 2), (3, 1)])
    assert all(spark.conf.get(key, None) is None for key in LARGE_STATE_SETTINGS)


def test_checkpoint_and_journal_mismatch_raises(spark, tmp_path):
    job = BoundedTopK(spark, str(tmp_path / "job"), capacity=5)
    with job.transaction() as state:
        state["epoch"] = 7
    with pytest.raises(StreamingQueryException, match="do not match"):
        job.catch_up(Inbox(spark, tmp_path / "in", "item bigint").deliver([(1,)]))


def test_sketch_stores_one_state_row_per_cell_and_rejects_shape_change(spark, tmp_path):
    stream = Inbox(spark, tmp_path / "in", "item bigint").deliver(
        [(n,) for n in range(500)]
    )
    job = RunningSketch(spark, str(tmp_path / "job"), sketch_pair(2, 4)["cs_estimate"])
    query = job.start(stream, availableNow=True)
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [8]
    with pytest.raises(ValueError, match="other settings"):
        RunningSketch(spark, str(tmp_path / "job"), sketch_pair(2, 5)["cs_estimate"])


@pytest.mark.parametrize(
    ("threshold", "report"),
    [
        (6, (6, 3, 0, True)),
        (7, (12, 4, 1, True)),
        (13, (17, 5, 2, True)),
        (100, (17, 5, 2, False)),
    ],
)
def test_counts_whole_batches_until_threshold_is_reached(
    spark, tmp_path, threshold, report
):
    rows = [
        (batch_no, str(item))
        for batch_no, batch in enumerate(BATCHES)
        for item in batch
    ]
    job = ThresholdCounter(spark, str(tmp_path / "job"), threshold)
    job.catch_up(
        Inbox(spark, tmp_path / "in", "batch_no int, line string").deliver(rows)
    )
    assert_same_rows(job.report().drop("port"), [report])
    assert job.has_reached == report[-1]
    assert job.is_done == (report[-1] and report[-2] < 2)


def test_threshold_counter_waits_for_all_expected_ports(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", "port int, batch_no int, line string")
    job = ThresholdCounter(spark, str(tmp_path / "job"), threshold=1, ports=[1, 2])
    job.catch_up(inbox.deliver([(1, 0, "5")]))
    assert not job.is_done
    job.run_until_done(
        inbox.deliver([(1, 1, "6"), (2, 1, "7"), (2, 2, "8")]), timeout=120
    )
    assert job.is_done and not spark.streams.active
    assert_same_rows(job.frequencies(), [(1, 5, 1), (2, 7, 1)])


def test_probes_can_arrive_before_or_after_items(spark, tmp_path):
    item_inbox = Inbox(spark, tmp_path / "items", "batch_no int, item bigint")
    probe_inbox = Inbox(spark, tmp_path / "probes", PROBE_SCHEMA)
    sketch = sketch_pair(2, 64)["cm_estimate"]
    micro_batches = [
        ([], [(10, 1, 7), (11, 9, 7)]),
        ([(0, 7), (0, 7), (1, 7), (2, 7)], []),
        ([(2, 7)], [(12, 0, 7)]),
    ]
    for new_items, new_probes in micro_batches:
        job = ProbeEstimates(spark, str(tmp_path / "job"), sketch, recent_batches=1)
        job.catch_up(
            union_items_and_probes(
                item_inbox.deliver(new_items), probe_inbox.deliver(new_probes)
            )
        )
    assert_same_rows(job.answers.read(), [(10, 3, 1), (12, 2, 2)])
    job.finish()
    job.finish()
    assert_same_rows(job.answers.read(), [(10, 3, 1), (11, 5, 0), (12, 2, 2)])


def test_net_weights_is_idempotent_under_redelivery(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", UPDATE_SCHEMA)
    job = NetWeights(spark, str(tmp_path / "job"))
    first_batch = [(1, 0, 7, 5), (2, 0, 8, 1), (3, 0, None, 1), (4, 0, 9, None)]
    for rows in (first_batch, first_batch, [(5, 1, 8, -1)]):
        job.catch_up(inbox.deliver(rows))
    assert_same_rows(job.weights.read(), [(7, 5, 0)])
    quarantined_df = job.quarantine.read().select("update_id", "reason")
    assert_same_rows(quarantined_df, [(3, "no_item"), (4, "no_weight")])


def test_point_assignments_are_upserted_by_key(spark, tmp_path):
    inbox = Inbox(
        spark, tmp_path / "in", "id bigint, features array<double>, grp string"
    )
    job = PointAssignments(spark, str(tmp_path / "job"), [[0.0], [10.0]], key="id")
    for rows in ([(1, [1.0], "A"), (2, None, "A")], [(1, [8.0], None)]):
        job.catch_up(inbox.deliver(rows))
    assert_same_rows(job.assignments.read(), [(1, None, 1, 4.0)])
    assert_same_rows(job.quarantine.read(), [(2, '{"id":2,"grp":"A"}')])


def test_compaction_writes_live_rows_and_drops_deleted_rows(spark, tmp_path):
    job = RunningFrequencies(spark, str(tmp_path))
    schema = "key int, value int"
    table = UpsertTable(
        job, "table", schema, ["key"], deleted_when="value = 0", max_parts=2
    )
    for rows in ([(1, 1), (2, 2), (3, 3)], [(2, 0)], [(3, 30)], [(2, 20), (1, 0)]):
        with job.transaction():
            table.write(local_frame(spark, rows, schema))
    assert_same_rows(spark.read.parquet(f"{table.path}/part=2"), [(1, 1), (3, 30)])
    assert_same_rows(table.read(), [(2, 20), (3, 30)])


def test_partial_compaction_retains_tombstone_for_older_row(spark, tmp_path):
    job = RunningFrequencies(spark, str(tmp_path))
    schema = "key int, value int"
    table = UpsertTable(
        job, "table", schema, ["key"], deleted_when="value = 0", max_parts=2
    )
    for row in ((1, 1), (2, 2), (3, 3), (1, 0), (4, 4), (5, 5)):
        with job.transaction():
            table.write(local_frame(spark, [row], schema))
    assert_same_rows(
        spark.read.parquet(f"{table.path}/part=5"), [(1, 0), (4, 4), (5, 5)]
    )
    assert_same_rows(table.read(), [(2, 2), (3, 3), (4, 4), (5, 5)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_uncommitted_rows_are_visible_only_within_their_transaction(spark, tmp_path):
    job = RunningFrequencies(spark, str(tmp_path))
    table = AppendTable(job, "table", "id bigint")
    with pytest.raises(
        InterruptedError
    ), job.transaction(), ThreadPoolExecutor() as executor:
        table.write(spark.range(3))
        assert (table.read().count(), executor.submit(table.read).result().count()) == (
            3,
            0,
        )
        raise InterruptedError
    with job.transaction():
        table.write(spark.range(7, 8))
    assert_same_rows(table.read(), [(7,)])


def test_ingest_separates_items_from_malformed_lines(spark, tmp_path):
    # The malformed input is synthetic.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.txt").write_text(" +7\n\nseven\n")
    stream = read_item_stream(spark, str(tmp_path / "in"))
    job = ItemIngest(spark, str(tmp_path / "job"), "line string")
    job.catch_up(stream)
    job.catch_up(stream)
    assert_same_rows(job.items(), [(7,)])
    assert_same_rows(job.quarantined(), [("seven",)])
    with pytest.raises(StreamingQueryException, match="malformed line: seven"):
        ItemIngest(
            spark, str(tmp_path / "strict"), "line string", strict=True
        ).catch_up(stream)


def test_socket_source_is_planned_without_connecting(spark):
    stream = read_item_stream(spark, "socket://feed.invalid:9000")
    assert stream.isStreaming and stream.columns == ["line"]
    with pytest.raises(ValueError, match="socket://host:port"):
        read_item_stream(spark, "socket://feed.invalid")
