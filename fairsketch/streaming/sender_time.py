"""Event-time streaming jobs that count every event, no matter how late or early it arrives.

Each job keeps recent rows separate from a history table, and evicts rows to the history once the
watermark passes them. A micro-batch processes the recent rows and reads the history only around
its late events.

The jobs compute their own watermark for two reasons. Spark's would drop late events that must be
counted. It would also track the sender whose clock is furthest ahead, whereas this one tracks a
quantile of each micro-batch. The watermark affects only where a row is stored, never the results.
"""

import operator
from abc import ABC
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.clock import (
    duration_to_micros,
    time_bucket_index,
    timestamp_to_micros,
)
from fairsketch.operators.bursts import (
    RUN_SCHEMA,
    runs_to_bursts,
    merge_runs,
    build_partial_runs,
)
from fairsketch.operators.echoes import ECHO_SCHEMA, echo_report, echoes_by_item
from fairsketch.plans.frames import collect_bounded
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached
from fairsketch.streaming.job import StreamJob
from fairsketch.streaming.tables import AppendTable, SnapshotTable
from fairsketch.validation import require_at_least

# This quantile of a micro-batch's event times is treated as the current time.
CURRENT_TIME_QUANTILE = 0.95
MAX_PORTS = 65_536


class EventTimeJob(StreamJob, ABC):
    """Base job for rows with a non-null ``item`` and ``time``; ``tick`` is ``time`` in microseconds.

    A row stays in ``recent`` until it is older than ``reach`` microseconds plus ``watermark_delay``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time: str,
        reach: int,
        watermark_delay: timedelta,
    ):
        super().__init__(spark, folder, time=time, reach=reach)
        self._time = time
        self._reach = reach
        self._patience = duration_to_micros(watermark_delay)

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("tick", timestamp_to_micros(self._time)).dropna(
            subset=["item", "tick"]
        )

    def _watermark(self, new_rows: DataFrame, time: str) -> int | None:
        """Return the time before which rows are evicted from ``recent``, or None for empty input."""
        (current_time,) = new_rows.agg(
            F.percentile_approx(time, CURRENT_TIME_QUANTILE, 200)
        ).first()
        return (
            None
            if current_time is None
            else current_time - self._patience - self._reach
        )

    def _near_late_rows(
        self, new_rows: DataFrame, start_col: str, end_col: str, state: Entry
    ) -> Column:
        """Build a pushdown predicate that limits the history scan to time ranges near late rows.

        Late rows are bucketed by the logarithm of their age, so a single very old event adds one
        narrow range, and there are at most 64 ranges.
        """
        if "history_until" not in state:
            return F.lit(False)
        age = state["history_until"] + self._reach - F.col(start_col)
        ranges = (
            new_rows.filter(age > 0)
            .groupBy(F.floor(F.log2(age)))
            .agg(F.min(start_col), F.max(end_col))
        )
        overlaps = [
            (F.col(end_col) >= start - self._reach)
            & (F.col(start_col) <= end + self._reach)
            for _, start, end in ranges.collect()
        ]
        return reduce(operator.or_, overlaps, F.lit(False))

    @staticmethod
    def _note_eviction(watermark: int, state: Entry) -> None:
        state["history_until"] = max(watermark, state.get("history_until", watermark))


class ItemBursts(EventTimeJob):
    """Sessionizes each item's events into runs, with consecutive events at most ``gap`` apart.

    ``recent`` holds open runs and ``history`` holds closed ones. When a late event extends or
    merges closed runs, they are retracted by rows with negative ``n_lines``. Short runs are kept
    too, since late events may still turn them into bursts. History files store single-event runs
    separately from longer runs, each sorted by time, so a scan can skip pages by length or time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time: str,
        gap: timedelta,
        watermark_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder, time, duration_to_micros(gap), watermark_delay)
        self.recent = SnapshotTable(self, "recent", RUN_SCHEMA)
        self.history = AppendTable(self, "history", RUN_SCHEMA)

    def process(self, batch: DataFrame, state: Entry) -> None:
        with cached(build_partial_runs(batch, self._reach)) as new_runs:
            if (watermark := self._watermark(new_runs, "last")) is None:
                return
            with cached(self._reopened(new_runs, state)) as reopened:
                partial_runs = new_runs.union(self.recent.read()).union(reopened)
                with cached(merge_runs(partial_runs, self._reach)) as runs:
                    is_closed = F.col("last") < watermark
                    retractions = reopened.withColumn("n_lines", -F.col("n_lines"))
                    changes = runs.filter(is_closed).union(retractions)
                    self.history.write(_sort_singleton_runs_last(changes, watermark))
                    self.recent.write(runs.filter(~is_closed))
        self._note_eviction(watermark, state)

    def bursts(self, min_lines: int) -> DataFrame:
        """Return all open and closed runs with at least ``min_lines`` events.

        The columns are ``item, first_at, last_at, n_lines``.
        """
        require_at_least(1, min_lines=min_lines)
        # Unlike abs(), plain comparisons are pushed down to the Parquet scan.
        is_burst = (F.col("n_lines") >= min_lines) | (F.col("n_lines") <= -min_lines)
        with self.snapshot():
            closed_runs = _exclude_retracted_runs(self.history.read().filter(is_burst))
            return runs_to_bursts(closed_runs.union(self.recent.read()), min_lines)

    def _reopened(self, new_runs: DataFrame, state: Entry) -> DataFrame:
        """Return the closed runs within ``gap`` of a new event for the same item."""
        candidates = self.history.read().filter(
            self._near_late_rows(new_runs, "first", "last", state)
        )
        # Every run in the history ended before history_until, so only late rows can match one.
        late_runs = new_runs.filter(
            F.col("first") - self._reach < state.get("history_until")
        )
        late_ranges = late_runs.selectExpr(
            "item AS new_item", "first AS new_first", "last AS new_last"
        )
        join_conditions = [
            F.col("item") == F.col("new_item"),
            F.col("first") - self._reach <= F.col("new_last"),
            F.col("last") + self._reach >= F.col("new_first"),
        ]
        return _exclude_retracted_runs(
            candidates.join(late_ranges, join_conditions, "semi")
        )


class FeedEchoes(EventTimeJob):
    """Counts echoes per port pair: events whose item the other port sent at most ``span`` earlier.

    ``recent`` and ``history`` hold the events. Each micro-batch matches the neighboring events
    twice, with and without the new ones, and appends the delta to ``echoes``. A late event can thus
    both add echoes and shorten the delay of published ones. Events with a null port are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time: str,
        span: timedelta,
        watermark_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder, time, duration_to_micros(span), watermark_delay)
        event_schema = "item bigint, port int, tick bigint, n_lines bigint"
        self.recent = SnapshotTable(self, "recent", event_schema)
        self.history = AppendTable(self, "history", event_schema)
        self.echoes = AppendTable(self, "echoes", ECHO_SCHEMA)

    def process(self, batch: DataFrame, state: Entry) -> None:
        valid_events = batch.dropna(subset="port").selectExpr(
            "item", "port", "tick", "1L AS n_lines"
        )
        with cached(valid_events) as new_events:
            if (watermark := self._watermark(new_events, "tick")) is None:
                return
            ports = collect_bounded(
                new_events.select("port").distinct(), MAX_PORTS, "ports"
            )
            state["ports"] = sorted(
                {*state.get("ports", []), *(row.port for row in ports)}
            )
            with cached(self._neighbourhood(new_events, state)) as prior_events:
                self.echoes.write(
                    self._changes(
                        prior_events.drop("is_recent"), new_events, state["ports"]
                    )
                )
                events = new_events.union(
                    prior_events.filter("is_recent").drop("is_recent")
                )
                should_evict = F.col("tick") < watermark
                self.history.write(
                    events.filter(should_evict).sortWithinPartitions("tick")
                )
                self.recent.write(events.filter(~should_evict))
        self._note_eviction(watermark, state)

    def report(self) -> DataFrame:
        """Return the current ``source_port, echo_port, n_echoes, n_distinct, mean_delay``."""
        return echo_report(self.echoes.read())

    def _neighbourhood(self, new_events: DataFrame, state: Entry) -> DataFrame:
        """Return a superset of the stored events within ``span`` of a new event for the same item.

        The result includes all of ``recent``, flagged by ``is_recent``.
        """
        recent = self.recent.read().withColumn("is_recent", F.lit(True))
        if "history_until" not in state:
            return recent
        late_events = new_events.filter(
            F.col("tick") < state["history_until"] + self._reach
        )
        candidates = self.history.read().filter(
            self._near_late_rows(late_events, "tick", "tick", state)
        )
        bucket = time_bucket_index("tick", self._reach)
        join_keys = late_events.select(
            "item", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        matched = candidates.withColumn("slot", bucket).join(
            join_keys.distinct(), ["item", "slot"], "semi"
        )
        return matched.select(
            *new_events.columns, F.lit(False).alias("is_recent")
        ).union(recent)

    def _changes(
        self, prior_events: DataFrame, new_events: DataFrame, ports: list[int]
    ) -> DataFrame:
        """Return the change in echo counts and delays caused by the new events.

        No new event is near the points where ``prior_events`` is truncated, so the two matching
        passes cancel out there.
        """
        # One read serves both passes. A union directly on top of a cached union would miss its cache.
        duplicated = prior_events.withColumn(
            "with_new", F.explode(F.lit([True, False]))
        )
        signed = duplicated.withColumn(
            "n_lines", F.expr("if(with_new, n_lines, -n_lines)")
        )
        events = signed.union(new_events.withColumn("with_new", F.lit(True)))
        changes = echoes_by_item(events, ports, self._reach, ["with_new"])
        return changes.filter("n_echoes != 0 OR delay != 0")


def _sort_singleton_runs_last(runs: DataFrame, watermark: int) -> DataFrame:
    """Sort each partition: multi-event runs oldest first, then single-event runs newest first."""
    # Spark sorts by a single numeric key much faster than by two columns.
    age = watermark - F.col("last").cast("double")
    return runs.sortWithinPartitions(F.when(F.abs("n_lines") > 1, -age).otherwise(age))


def _exclude_retracted_runs(history: DataFrame) -> DataFrame:
    """Return the runs that have not been retracted."""
    net_counts = history.groupBy("item", "first", "last").agg(
        F.sum("n_lines").alias("n_lines")
    )
    return net_counts.filter(F.col("n_lines") > 0)
