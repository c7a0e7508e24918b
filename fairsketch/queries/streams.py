"""Queries that run the streaming jobs over recorded tables.

Each table is replayed in several increments. After each increment, the job resumes from its
checkpoint, processes the available data and stops. Each query returns the job's final output.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.hashing import Sketch
from fairsketch.operators.lags import estimate_shard_count
from fairsketch.operators.ranges import RangeSketch
from fairsketch.plans.storage import new_folder
from fairsketch.queries.tables import (
    CITY_AXES,
    SCHEMAS,
    WIDE_SKETCH_WIDTH,
    Tables,
    pickup_points,
    expand_axes,
)
from fairsketch.sources import item_lines
from fairsketch.sources.item_lines import valid_items
from fairsketch.streaming.counts import (
    MessageFrequencies,
    NetWeights,
    RunningFrequencies,
)
from fairsketch.streaming.ingest import ItemIngest
from fairsketch.streaming.job import StreamJob
from fairsketch.streaming.leaders import RunningTopK, WindowedHeavyHitters
from fairsketch.streaming.points import (
    FairnessMonitor,
    PointAssignments,
    StreamingFairKMeans,
)
from fairsketch.streaming.probes import ProbeEstimates, union_items_and_probes
from fairsketch.streaming.recent import RecentCounts
from fairsketch.streaming.replay import (
    DEFAULT_DELIVERIES,
    batch_end_time,
    replay,
    replay_as_parquet,
)
from fairsketch.streaming.sender_time import FeedEchoes, ItemBursts
from fairsketch.streaming.summaries import (
    BoundedTopK,
    DistinctItems,
    RunningRanges,
    RunningSketch,
)
from fairsketch.streaming.threshold import ThresholdCounter
from fairsketch.streaming.watermarked import (
    BurstSessionizer,
    FeedLagCorrelator,
    LatenessBounds,
    WatermarkedJob,
)

LINES_PER_SHARD = 100_000
DECILES = [i / 10 for i in range(1, 10)]
BATCH_LENGTH = timedelta(hours=6)
# A line is on time if it arrives in the batch in which it was sent, or in the next one.
BY_THE_NEXT_BATCH = LatenessBounds(max_late=2 * BATCH_LENGTH)


def read_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds into typed and quarantine tables; return line counts by feed and status."""
    schema = SCHEMAS["item_lines"]
    job = ItemIngest(spark, new_folder(spark, "item-ingest"), schema)
    for source in replay_as_parquet(Tables(spark, data_dir).read("item_lines")):
        job.catch_up(item_lines.read_item_stream(spark, source, schema))
    return job.accounts(["port"])


def consume_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume each feed in whole batches until its item count reaches 10% of all feeds' lines."""
    tables = Tables(spark, data_dir)
    line_counts = tables.lines_per_port()
    threshold = max(1, math.ceil(sum(line_counts.values()) / 10))
    job = ThresholdCounter(
        spark, new_folder(spark, "consume-until"), threshold, ports=line_counts
    )
    for line_stream in replay(
        tables.read("item_lines").select("port", "batch_no", "line")
    ):
        job.catch_up(line_stream)
        if job.is_done:
            break
    return job.report()


def stream_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact running count of each item."""
    job = RunningFrequencies(spark, new_folder(spark, "running-frequencies"))
    _replay_items(job, Tables(spark, data_dir))
    return job.counts.read()


def stream_dedup_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's running count, deduplicated by ``line_id``, and its duplicate count."""
    job = MessageFrequencies(spark, new_folder(spark, "message-frequencies"))
    _replay_items(job, Tables(spark, data_dir), "line_id")
    return job.counts.read()


def stream_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a Count-Min sketch over the stream and return its populated cells."""
    tables = Tables(spark, data_dir)
    return _maintain_sketch(tables, tables.count_min())


def stream_count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a Count Sketch over the stream and return its populated cells."""
    tables = Tables(spark, data_dir)
    return _maintain_sketch(tables, tables.count_sketch())


def stream_bounded_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 10 items using 2,000 counters, to within 0.05% of the stream length."""
    job = BoundedTopK(spark, new_folder(spark, "bounded-top-k"), capacity=2000)
    _replay_items(job, Tables(spark, data_dir))
    return job.top(10)


def stream_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct item counts per feed and overall (null port)."""
    job = DistinctItems(spark, new_folder(spark, "distinct-items"))
    _replay_items(job, Tables(spark, data_dir), "port")
    return job.totals()


def stream_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's item deciles from a fixed-size range sketch."""
    tables = Tables(spark, data_dir)
    sketch = tables.count_sketch(width=WIDE_SKETCH_WIDTH, family="wide")
    range_sketch = RangeSketch(sketch, level_bits=8, by=["port"])
    job = RunningRanges(
        spark, new_folder(spark, "running-ranges"), range_sketch, "port int"
    )
    _replay_items(job, tables, "port")
    return range_sketch.quantiles(job.summary.read(), DECILES)


def stream_running_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact running top 10 after each batch, keeping ties and flagging new entries."""
    job = RunningTopK(spark, new_folder(spark, "running-top-k"), k=10)
    _replay_items(job, Tables(spark, data_dir))
    return job.history.read()


def stream_windowed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 items per 6-hour event-time window (3-hour slide), including late data."""
    folder = new_folder(spark, "windowed-hitters")
    job = WindowedHeavyHitters(
        spark, folder, "sent_at", span="6 hours", slide="3 hours", k=5
    )
    _replay_items(job, Tables(spark, data_dir), "sent_at")
    return job.hitters.read()


def stream_item_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-item sessions of at least 5 lines (30-minute max gap), including late data."""
    job = ItemBursts(
        spark, new_folder(spark, "bursts"), "sent_at", gap=timedelta(minutes=30)
    )
    _replay_items(job, Tables(spark, data_dir), "sent_at")
    return job.bursts(min_lines=5)


def stream_feed_echoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean delay of items repeated within 10 minutes, per feed pair."""
    job = FeedEchoes(
        spark, new_folder(spark, "echoes"), "sent_at", span=timedelta(minutes=10)
    )
    _replay_items(job, Tables(spark, data_dir), "port", "sent_at")
    return job.report()


def stream_closed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of at least 5 on-time lines, each emitted once as final when it closes."""
    folder = new_folder(spark, "closed-bursts")
    job = BurstSessionizer(spark, folder, BY_THE_NEXT_BATCH, gap=timedelta(minutes=30))
    _replay_and_finish(job, Tables(spark, data_dir))
    return job.bursts(min_lines=5)


def stream_feed_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate the feeds by counting matching on-time lines at lags of 0 to 10 minutes."""
    tables = Tables(spark, data_dir)
    step = timedelta(minutes=1)
    num_shards = estimate_shard_count(tables.read("item_lines"), "sent_at", step)
    folder = new_folder(spark, "feed-lags")
    job = FeedLagCorrelator(
        spark, folder, BY_THE_NEXT_BATCH, step, max_lag=10, shards=num_shards
    )
    _replay_and_finish(job, tables)
    return job.profile().withColumnRenamed("lag", "lag_minutes")


def stream_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's count to within 10% over the last 1, 6 and 24 hours of event time."""
    tables = Tables(spark, data_dir)
    spans = [timedelta(hours=hours) for hours in (1, 6, 24)]
    num_shards = 64 + tables.read("item_lines").count() // LINES_PER_SHARD
    job = RecentCounts(
        spark, new_folder(spark, "recent"), "sent_at", max(spans), shards=num_shards
    )
    _replay_items(job, tables, "sent_at")
    span_hours = F.expr("int(span div INTERVAL 1 HOUR) AS span_hours")
    return job.counts(spans).select("item", span_hours, "estimate", "last_at", "as_of")


def stream_probe_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each probe's frequency as of its batch, overall and over the last 4 batches."""
    tables = Tables(spark, data_dir)
    job = ProbeEstimates(
        spark, new_folder(spark, "probes"), tables.count_min(), recent_batches=4
    )
    lines = tables.read("item_lines").select("batch_no", "line")
    probes = tables.read("item_probes")
    for line_stream, probe_stream in zip(replay(lines), replay(probes), strict=True):
        job.catch_up(union_items_and_probes(valid_items(line_stream), probe_stream))
    job.finish()
    return job.answers.read()


def frequency_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates and retractions into the table of net item weights and return it."""
    job = NetWeights(spark, new_folder(spark, "net-weights"))
    for update_stream in replay(Tables(spark, data_dir).read("item_updates")):
        job.catch_up(update_stream)
    return job.weights.read()


def stream_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming pickup to its nearest deployed hub and return the stored assignments."""
    tables = Tables(spark, data_dir)
    folder = new_folder(spark, "point-assignments")
    job = PointAssignments(spark, folder, tables.centers("hubs_now"), key="pickup_id")
    _replay_pickups(job, tables, on_invalid="keep")
    return job.assignments.read()


def stream_fairness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's hourly mean cost for the deployed hubs, and the higher-cost group."""
    tables = Tables(spark, data_dir)
    folder = new_folder(spark, "fairness-monitor")
    job = FairnessMonitor(spark, folder, tables.centers("hubs_now"), time="picked_at")
    _replay_pickups(job, tables)
    return job.hours.read()


def stream_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming fair k-means (k=8) on the pickups and return the centers after each batch."""
    tables = Tables(spark, data_dir)
    job = StreamingFairKMeans(
        spark, new_folder(spark, "fair-centers"), tables.centers("start_8")
    )
    _replay_pickups(job, tables)
    return expand_axes(job.history.read(), CITY_AXES)


def _maintain_sketch(tables: Tables, sketch: Sketch) -> DataFrame:
    job = RunningSketch(
        tables.spark, new_folder(tables.spark, "running-sketch"), sketch
    )
    _replay_items(job, tables)
    return job.cells.read()


def _replay_items(job: StreamJob, tables: Tables, *columns: str) -> None:
    for line_stream in replay(
        tables.read("item_lines").select("batch_no", "line", *columns)
    ):
        job.catch_up(valid_items(line_stream))


def _replay_and_finish(job: WatermarkedJob, tables: Tables) -> None:
    lines = tables.read("item_lines").select("batch_no", "line", "port", "sent_at")
    arrived_at = batch_end_time(lines, "sent_at", BATCH_LENGTH)
    for delivery_no, line_stream in enumerate(replay(lines), start=1):
        run = job.finish if delivery_no == DEFAULT_DELIVERIES else job.catch_up
        run(valid_items(line_stream).withColumn("arrived_at", arrived_at))


def _replay_pickups(job: StreamJob, tables: Tables, on_invalid: str = "drop") -> None:
    for pickup_stream in replay(tables.read("pickups")):
        job.catch_up(pickup_points(pickup_stream, on_invalid))
