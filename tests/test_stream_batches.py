"""Tests for streaming jobs with batches split across micro-batches, late data and long streams."""

from pyspark.sql import functions as F

from fairsketch.functions.hashing import sketch_pair
from fairsketch.queries import streams
from fairsketch.streaming.counts import UPDATE_SCHEMA, NetWeights
from fairsketch.streaming.leaders import RunningTopK
from fairsketch.streaming.points import StreamingFairKMeans
from fairsketch.streaming.probes import PROBE_SCHEMA, ProbeEstimates
from fairsketch.streaming.replay import replay
from fairsketch.streaming.threshold import ThresholdCounter
from tests.builders import Inbox
from tests.comparing import assert_same_rows, assert_streams_match_sql

LINE_SCHEMA = "port int, batch_no int, line string"


def deliver_batches(job, tmp_path, schema, *micro_batches):
    inbox = Inbox(job.spark, tmp_path / "in", schema)
    for rows in micro_batches:
        job.catch_up(inbox.deliver(rows))
    return inbox


def test_split_batch_that_reaches_threshold_is_counted_in_full(spark, tmp_path):
    # The non-numeric lines are synthetic malformed records.
    job = ThresholdCounter(spark, str(tmp_path / "job"), threshold=2, ports=[1])
    inbox = deliver_batches(
        job, tmp_path, LINE_SCHEMA, [(1, 0, "5"), (1, 1, "6"), (1, 1, "x")]
    )
    assert job.has_reached and not job.is_done
    remaining_rows = [
        (1, 1, "6"),
        (1, 0, "4"),
        (1, 2, "7"),
        (1, 2, "y"),
        (1, None, "3"),
    ]
    job.catch_up(inbox.deliver(remaining_rows))
    assert job.is_done
    assert_same_rows(job.frequencies(), [(1, 5, 1), (1, 6, 2)])
    expected_quarantine = [("x", "malformed"), ("4", "closed_batch"), ("3", "no_batch")]
    assert_same_rows(
        job.quarantine.read().select("line", "reason"), expected_quarantine
    )


def test_lagging_port_is_counted(spark, tmp_path):
    job = ThresholdCounter(spark, str(tmp_path / "job"), threshold=9, ports=[1, 2])
    deliver_batches(
        job,
        tmp_path,
        LINE_SCHEMA,
        [(1, 0, "5"), (1, 1, "5")],
        [(2, 0, "6"), (2, 1, "7")],
    )
    assert_same_rows(job.report(), [(1, 2, 1, 1, False), (2, 2, 2, 1, False)])
    assert job.quarantine.read().isEmpty()


def test_net_weights_applies_late_updates_and_ignores_duplicates(spark, tmp_path):
    job = NetWeights(spark, str(tmp_path / "job"))
    batch0_head = [(1, 0, 7, 5)]
    batch0_tail = [(2, 0, 7, 3), (3, 0, 8, 1)]
    batch1 = [(4, 1, 9, 2)]
    deliver_batches(
        job,
        tmp_path,
        UPDATE_SCHEMA,
        batch0_head,
        batch0_tail + batch1,
        [*batch0_head, *batch0_tail, (5, 0, 9, 2)],
    )
    assert_same_rows(job.weights.read(), [(7, 8, 0), (8, 1, 0), (9, 4, 1)])


def test_top_k_is_updated_for_split_batch_and_items_can_reenter(spark, tmp_path):
    job = RunningTopK(spark, str(tmp_path / "job"), k=1)
    first = [(0, 7), (0, 7), (1, 8)]
    second = [(1, 8), (1, 8), (3, 9), (4, 7)]
    inbox = deliver_batches(job, tmp_path, "batch_no int, item bigint", first, second)
    closed_batch_rows = [(0, 7, 2, True), (1, 8, 3, True), (3, 8, 3, False)]
    assert_same_rows(
        job.history.read(), [*closed_batch_rows, (4, 7, 3, True), (4, 8, 3, False)]
    )

    job.catch_up(inbox.deliver([(0, 9)] * 3))
    assert_same_rows(job.quarantine.read(), [(0, 9, 3, "closed_batch")])
    assert_same_rows(job.history.read(), [*closed_batch_rows, (4, 9, 4, True)])


def test_probes_wait_for_complete_batch_and_handle_missing_batches(spark, tmp_path):
    job = ProbeEstimates(
        spark, str(tmp_path / "job"), sketch_pair(2, 64)["cm_estimate"], 2
    )
    probes = [(100 + batch_no, batch_no, 7) for batch_no in (-1, 0, 1, 2, 5, 6, 900)]
    first = [(None, 0, 7), *probes]
    second = [(None, 0, 7), (None, 5, 7)]
    inbox = deliver_batches(job, tmp_path, PROBE_SCHEMA, first, second)
    job.finish()
    job.catch_up(inbox.deliver([(None, 6, 7 + 8191), (1, 6, 7)]))
    expected = [
        (99, 0, 0),
        (100, 2, 2),
        (101, 2, 2),
        (102, 2, 0),
        (105, 3, 1),
        (106, 3, 1),
    ]
    assert_same_rows(job.answers.read(), [*expected, (1000, 3, 0), (1, 3, 1)])
    assert_same_rows(job.quarantine.read(), [(None, 6, 7 + 8191, 1, "closed_batch")])


def test_split_batch_is_assigned_using_previous_batch_centers(spark, tmp_path):
    job = StreamingFairKMeans(spark, str(tmp_path / "job"), start=[[0.0], [10.0]])
    micro_batches = (
        [(0, [4.0], "A")],
        [(0, [6.0], "A"), (1, [4.5], "A")],
        [(0, [1.0], "B")],
    )
    deliver_batches(
        job,
        tmp_path,
        "batch_no int, features array<double>, grp string",
        *micro_batches
    )
    expected = [(0, 0, [4.0]), (0, 1, [6.0]), (1, 0, [4.25]), (1, 1, [6.0])]
    assert_same_rows(job.history.read().drop("n_a", "n_b"), expected)
    assert_same_rows(job.quarantine.read(), [(0, [1.0], 1, "closed_batch")])


def test_long_stream_with_split_batches_matches_sql(spark, sample_dir, monkeypatch):
    def replay_with_split_batches(recorded_df):
        batch_no = F.col("batch_no")
        lag = F.pmod(F.hash(*recorded_df.columns), F.lit(2))
        delayed_df = recorded_df.withColumns(
            {"own": batch_no, "batch_no": batch_no + lag}
        )
        for stream in replay(delayed_df, deliveries=24):
            yield stream.drop("batch_no").withColumnRenamed("own", "batch_no")

    monkeypatch.setattr(streams, "replay", replay_with_split_batches)
    query_names = [
        "frequency_table_upsert",
        "stream_dedup_frequencies",
        "stream_running_top_k",
    ]
    query_names += ["stream_windowed_heavy_hitters", "stream_probe_estimates"]
    assert_streams_match_sql(spark, sample_dir, query_names)
