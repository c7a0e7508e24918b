"""Approximate per-item counts over trailing event-time windows."""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fairsketch.functions.clock import (
    micros_to_timestamp,
    duration_to_micros,
    timestamp_to_micros,
)
from fairsketch.functions.histograms import MARK, summarize_lines, update_shard
from fairsketch.plans.journal import Entry
from fairsketch.streaming.job import GrowingStateJob
from fairsketch.streaming.tables import UpsertTable
from fairsketch.validation import require_at_least

MARK_SCHEMA = ", ".join(f"{name} bigint" for name in MARK)
SHARD_SCHEMA = ", ".join(["shard bigint", *(f"{name} array<bigint>" for name in MARK)])


class RecentCounts(GrowingStateJob):
    """Maintains an exponential histogram per ``item``, for any span up to ``max_span``.

    Spans end at the latest ``time`` seen, and each count has a relative error of at most ``error``.
    A frequent item's state grows logarithmically with its count. The watermark delay covers
    ``max_span``, so dropped events and expired state cannot affect any count.

    One Python call per rare item would cost more than the counting itself, so the state store
    groups items into ``shards``. Use about one shard per 10,000 items within ``max_span``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time: str,
        max_span: timedelta,
        error: float = 0.1,
        shards: int = 1024,
    ):
        require_at_least(1, shards=shards)
        if not 0 < error < 1:
            raise ValueError(f"error must lie between 0 and 1, got {error}")
        self._time = time
        self._longest = duration_to_micros(max_span)
        self._error, self._shards = error, shards
        super().__init__(
            spark, folder, time=time, span=self._longest, error=error, shards=shards
        )
        self._histograms = UpsertTable(
            self, "histograms", SHARD_SCHEMA, ["shard"], "size(item) = 0"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        error = self._error
        max_span_micros = self._longest

        def update_state(key, pdf_iter, state):
            return update_shard(key[0], pdf_iter, state, error, max_span_micros)

        timestamped = stream.withColumn("tick", timestamp_to_micros(self._time))
        events = timestamped.selectExpr("bigint(item) AS item", "tick").dropna()
        # Tasks use half of the error budget, leaving the rest for merging their histograms.
        buckets = events.mapInArrow(
            partial(summarize_lines, error=error / 2), MARK_SCHEMA
        )
        shard = F.pmod(F.xxhash64("item"), F.lit(self._shards))
        return (
            buckets.withColumns({"shard": shard, "at": F.timestamp_micros("tick")})
            .withWatermark("at", f"{math.ceil(max_span_micros / 1e6) + 1} seconds")
            .groupBy("shard")
            .applyInPandasWithState(
                update_state,
                SHARD_SCHEMA,
                "marks binary",
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def process(self, batch: DataFrame, state: Entry) -> None:
        self._histograms.write(batch)

    def marks(self) -> DataFrame:
        """Return all stored histogram buckets as ``item, tick, least, most``."""
        return self._histograms.read().select(F.inline(F.arrays_zip(*MARK)))

    def counts(self, spans: Sequence[timedelta]) -> DataFrame:
        """Return ``item, span, estimate, last_at, as_of`` for each span in which an item occurs."""
        span_micros = {span: duration_to_micros(span) for span in spans}
        if not span_micros or max(span_micros.values()) > self._longest:
            raise ValueError(
                "expected one or more spans, none beyond the job's longest"
            )
        buckets = self.marks()
        as_of = buckets.agg(F.max("tick")).first()[0] or 0
        windows = [
            F.struct(
                F.lit(span).alias("span"),
                F.lit(as_of - micros).cast("bigint").alias("start"),
            )
            for span, micros in span_micros.items()
        ]
        in_window = buckets.select("*", F.inline(F.array(*windows))).where(
            "tick > start"
        )
        estimates = in_window.groupBy("item", "span").agg(
            F.expr("(sum(least) + sum(most)) div 2 AS estimate"),
            F.max("tick").alias("last_at"),
        )
        timestamp_cols = {
            name: micros_to_timestamp(name) for name in ("last_at", "as_of")
        }
        return estimates.withColumn("as_of", F.lit(as_of).cast("bigint")).withColumns(
            timestamp_cols
        )
