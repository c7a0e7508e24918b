"""Event-time streaming jobs with append-only results and expiring state.

Spark's watermark finalises results and evicts state, and nothing is ever read back or updated.
This suits alerting; use the jobs in ``sender_time`` for metrics that must include every line.

By default, a watermark silently drops late lines and tracks the sender whose clock is furthest
ahead. Each line's event time is therefore first validated against its arrival time. Lines that are
too late or too early are quarantined, and the watermark delay is long enough to drop none of the
rest. Results are thus independent of micro-batch boundaries and restarts, as long as no micro-batch
contains an earlier arrival than the previous one did.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.clock import (
    duration_to_micros,
    datetime_to_micros,
    timestamp_to_micros,
)
from fairsketch.functions.guards import add_pushdown_barrier
from fairsketch.operators.bursts import RUN_SCHEMA, runs_to_bursts, sessionize
from fairsketch.operators.lags import (
    LAG_SCHEMA,
    DEFAULT_SHARDS,
    lag_matches,
    lag_profile,
)
from fairsketch.plans import storage
from fairsketch.plans.frames import local_frame
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached
from fairsketch.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from fairsketch.streaming.tables import AppendTable
from fairsketch.validation import require_at_least

LINE_SCHEMA = "item bigint, port int, sent_at timestamp_ntz, arrived_at timestamp_ntz"
LEDGER_SCHEMA = f"status string, line struct<{LINE_SCHEMA}>, n_lines bigint"
PENDING = "pending"
END_OF_TIME = datetime(9000, 1, 1)


@dataclass(frozen=True)
class LatenessBounds:
    """Inclusive bounds on how far the ``sent`` time may precede or follow the ``arrived`` time."""

    max_late: timedelta
    max_early: timedelta = timedelta(minutes=5)
    sent: str = "sent_at"
    arrived: str = "arrived_at"

    def fault(self) -> Column:
        """Return the rejection reason (untimed, late or early), or null for an on-time line."""
        delay = timestamp_to_micros(self.arrived) - timestamp_to_micros(self.sent)
        return (
            F.when(delay.isNull(), "untimed")
            .when(delay > duration_to_micros(self.max_late), "late")
            .when(-delay > duration_to_micros(self.max_early), "early")
        )


class WatermarkedJob(StreamJob, ABC):
    """Base job for rows with a non-null ``item``, event and arrival times, and optional ``port``."""

    spark_settings = LARGE_STATE_SETTINGS
    result_schema: str
    # SQL predicate for the result rows whose ``n_lines`` include each counted line exactly once.
    counting_rows = "true"

    def __init__(
        self, spark: SparkSession, folder: str, bounds: LatenessBounds, **settings
    ):
        bounds_settings = {name: str(value) for name, value in vars(bounds).items()}
        super().__init__(spark, folder, **bounds_settings, **settings)
        self._punctuality = bounds
        self._clock = f"{folder}/clock"
        self._ledger = AppendTable(self, "ledger", LEDGER_SCHEMA)
        self.results = AppendTable(self, "results", self.result_schema)

    @abstractmethod
    def finalise(self, lines_df: DataFrame) -> DataFrame:
        """Compute results from ``item, port, at, n_lines``; all ``n_...`` outputs must be additive.

        Heartbeat rows (null item, zero lines) only advance the watermark. They must not be filtered
        out before an aggregation, since Spark would push that filter below the watermark.
        """

    def plan(self, stream: DataFrame) -> DataFrame:
        lines_df = self._with_status(stream)
        is_on_time = F.col("status") == PENDING
        on_time_df = lines_df.filter(is_on_time).select("line.*", "n_lines")
        events_df = on_time_df.select(
            "item", "port", timestamp_to_micros("sent_at").alias("tick"), "n_lines"
        )
        bounds = self._punctuality
        # Add a second because Spark also drops rows that fall exactly on the watermark.
        watermark_delay = duration_to_micros(
            bounds.max_late + bounds.max_early + timedelta(seconds=1)
        )
        watermarked_df = (
            events_df.unionByName(self._heartbeats(), allowMissingColumns=True)
            .withColumn("at", F.timestamp_micros("tick"))
            .withWatermark("at", f"{watermark_delay} microseconds")
        )
        ledger_df = lines_df.withColumn("line", F.when(~is_on_time, F.col("line")))
        return self.finalise(watermarked_df).unionByName(
            ledger_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, state: Entry) -> None:
        keys = [name for name in batch_df.columns if not name.startswith("n_")]
        sum_exprs = [
            F.sum(name).alias(name) for name in batch_df.columns if name not in keys
        ]
        with cached(batch_df.groupBy(*keys).agg(*sum_exprs)) as aggregated_df:
            self.results.write(aggregated_df.filter(F.isnull("status")))
            self._ledger.write(aggregated_df.dropna(subset="status"))

    def advance(self, stream: DataFrame, until: datetime) -> None:
        """Catch up, then advance the watermark assuming all arrivals before ``until`` were read.

        This finalises the results of an idle source. Any line read afterwards with an earlier
        arrival time is quarantined as overdue. The job must not be running.
        """
        self.catch_up(stream)
        until_micros = datetime_to_micros(until)
        with self.transaction() as state:
            state["complete_until"] = max(
                until_micros, state.get("complete_until", until_micros)
            )
        max_sent_micros = until_micros + duration_to_micros(self._punctuality.max_early)
        heartbeat_df = local_frame(self.spark, [(max_sent_micros,)], "tick bigint")
        heartbeat_df.write.parquet(self._clock, mode="append")
        self.catch_up(stream)

    def finish(self, stream: DataFrame) -> None:
        """Catch up with a source that has ended, and flush all pending results."""
        self.advance(stream, END_OF_TIME)

    def quarantine(self) -> DataFrame:
        """Return ``LINE_SCHEMA, status, n_lines`` for rejected lines, with duplicates aggregated."""
        rejected_df = self._ledger.read().filter(F.col("status") != PENDING)
        counts_df = rejected_df.groupBy("line", "status").agg(
            F.sum("n_lines").alias("n_lines")
        )
        return counts_df.select("line.*", "status", "n_lines")

    def accounts(self) -> DataFrame:
        """Return ``status, n_lines`` counts that sum to the number of lines the job has read.

        A line that is not quarantined is either counted or pending. Lines still pending after
        ``finish`` are reported as dropped: the source delivered them out of arrival order, after
        the watermark had passed them.
        """
        with self.snapshot() as state:
            ledger_df = self._ledger.read().select("status", "n_lines")
            counted_df = self.results.read().filter(self.counting_rows)
        adjustments_df = counted_df.selectExpr(
            f"stack(2, 'counted', n_lines, '{PENDING}', -n_lines)"
        )
        totals_df = (
            ledger_df.union(adjustments_df)
            .groupBy("status")
            .agg(F.sum("n_lines").alias("n_lines"))
        )
        if state.get("complete_until") == datetime_to_micros(END_OF_TIME):
            totals_df = totals_df.replace(PENDING, "dropped", "status")
        return totals_df.filter("n_lines != 0")

    def _with_status(self, stream: DataFrame) -> DataFrame:
        """Assign a status to every row with a non-null item, returning ``LEDGER_SCHEMA`` rows."""
        bounds = self._punctuality
        port = "port" if "port" in stream.columns else F.lit(None)
        line = F.struct("item", port, bounds.sent, bounds.arrived).cast(
            f"struct<{LINE_SCHEMA}>"
        )
        is_overdue = timestamp_to_micros(bounds.arrived) < F.lit(
            self.state.get("complete_until")
        )
        status = F.coalesce(
            bounds.fault(), F.when(is_overdue, "overdue"), F.lit(PENDING)
        )
        lines_df = stream.dropna(subset="item").select(
            status.alias("status"), line.alias("line"), F.lit(1).alias("n_lines")
        )
        return lines_df.withColumn("status", add_pushdown_barrier(F.col("status")))

    def _heartbeats(self) -> DataFrame:
        storage.make_folder(self.spark, self._clock)
        heartbeats_df = self.spark.readStream.schema("tick bigint").parquet(self._clock)
        return heartbeats_df.withColumn("n_lines", F.lit(0))


class BurstSessionizer(WatermarkedJob):
    """Emits each session of an item once, when no on-time line can extend it any more.

    Consecutive lines in a session are at most ``gap`` apart. Open sessions are session windows in
    the state store. Tasks merge sessions locally before the shuffle, so a hot key costs one row per
    task and session.
    """

    spark_settings = LARGE_STATE_SETTINGS | {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    result_schema = RUN_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, bounds: LatenessBounds, gap: timedelta
    ):
        self._gap = duration_to_micros(gap)
        super().__init__(spark, folder, bounds, gap=self._gap)

    def finalise(self, lines_df: DataFrame) -> DataFrame:
        return sessionize(lines_df, self._gap).filter("n_lines > 0")

    def bursts(self, min_lines: int) -> DataFrame:
        """Return ``item, first_at, last_at, n_lines`` for closed sessions of ``min_lines`` or more."""
        return runs_to_bursts(self.results.read(), min_lines)


class FeedLagCorrelator(WatermarkedJob):
    """Cross-correlates feeds with a stream self-join to find which lags which, and by how much.

    A step's counts enter the join once the watermark has closed the step, and are evicted
    ``max_lag`` steps later. The state holds one row per step for each of the item ``shards``.
    """

    spark_settings = LARGE_STATE_SETTINGS | {
        # This format keeps both sides of the join in one RocksDB store per partition, not in four.
        "spark.sql.streaming.join.stateFormatVersion": "3",
        # Most packed rows are evicted in the micro-batch that adds them. A changelog would still
        # persist them, and leave them in RocksDB's write buffers.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
        # Each store would otherwise preallocate megabytes of disk, however little it holds.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # Packed rows are large, so a row limit alone does not bound the size of an Arrow batch.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    result_schema = LAG_SCHEMA
    counting_rows = "source_port <=> echo_port AND lag = 0"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bounds: LatenessBounds,
        step: timedelta,
        max_lag: int,
        shards: int = DEFAULT_SHARDS,
    ):
        require_at_least(1, shards=shards)
        self._step = step
        self._max_lag = max_lag
        self._shards = shards
        super().__init__(
            spark,
            folder,
            bounds,
            step=duration_to_micros(step),
            max_lag=max_lag,
            shards=shards,
        )

    def finalise(self, lines_df: DataFrame) -> DataFrame:
        return lag_matches(lines_df, self._step, self._max_lag, self._shards)

    def profile(self) -> DataFrame:
        """Return ``source_port, echo_port, lag, n_lines, n_pairs, is_peak`` over the closed steps."""
        return lag_profile(self.results.read())
