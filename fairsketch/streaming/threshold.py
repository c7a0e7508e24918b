"""Count items per port, in whole batches, until every port reaches a threshold."""

import math
import time
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.frequencies import item_frequencies, item_totals
from fairsketch.plans.frames import collect_bounded, local_frame
from fairsketch.plans.joins import broadcast_if_small, join_on_keys
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached
from fairsketch.sources.item_lines import MALFORMED, classify_lines
from fairsketch.streaming.batches import rejection_reason, with_batch_no
from fairsketch.streaming.job import StreamJob
from fairsketch.streaming.tables import AppendTable
from fairsketch.validation import require_at_least

DEFAULT_PORT = 0
MAX_PORT_BATCHES_PER_MICROBATCH = 1_000_000
POLL_SECONDS = 0.2


class PortProgress(NamedTuple):
    """A port's processed item count, last counted batch, and the batch still open for new lines."""

    port: int
    processed: int = 0
    last_batch_no: int | None = None
    open_batch_no: int | None = None


class _BatchDecision(NamedTuple):
    """The outcome for a port's batch: accepted, or quarantined with the reason in ``refusal``."""

    port: int
    batch_no: int | None
    refusal: str | None
    n_refused: int


_BATCH_DECISION_SCHEMA = "port int, batch_no int, refusal string, n_refused bigint"


class ThresholdCounter(StreamJob):
    """Counts a stream of lines up to ``threshold`` items per ``port``.

    A port's batch is accepted in full if its earlier batches hold fewer items than the threshold,
    so the result does not depend on micro-batch boundaries. Ports advance independently. Malformed
    lines and lines from closed batches are quarantined, and anything after a port's final batch is
    ignored. A stream without a ``port`` column is treated as a single feed on ``DEFAULT_PORT``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int,
        ports: Collection[int] = (DEFAULT_PORT,),
    ):
        require_at_least(1, threshold=threshold)
        super().__init__(spark, folder, threshold=threshold)
        self.threshold = threshold
        self._expected = set(ports)
        self.taken = AppendTable(
            self, "taken", "port int, batch_no int, item bigint, freq bigint"
        )
        quarantine_schema = (
            "port int, batch_no int, line string, freq bigint, reason string"
        )
        self.quarantine = AppendTable(self, "quarantine", quarantine_schema)

    def plan(self, stream: DataFrame) -> DataFrame:
        if "port" not in stream.columns:
            stream = stream.withColumn("port", F.lit(DEFAULT_PORT))
        return classify_lines(stream)

    def process(self, batch_df: DataFrame, state: Entry) -> None:
        keys = ["port", "batch_no"]
        with cached(
            with_batch_no(batch_df, state).select(*keys, "item", "line")
        ) as lines_df:
            batch_counts = lines_df.groupBy(*keys).agg(F.count("item"), F.count("line"))
            batch_counts = collect_bounded(
                batch_counts, MAX_PORT_BATCHES_PER_MICROBATCH, "batches of ports"
            )
            if not (
                decisions := self._advance(
                    batch_counts, state, "batch_no" in batch_df.columns
                )
            ):
                return
            decisions_df = broadcast_if_small(
                local_frame(self.spark, decisions, _BATCH_DECISION_SCHEMA),
                len(decisions),
            )
            joined_df = join_on_keys(lines_df, decisions_df, keys)
            is_accepted = F.col("item").isNotNull() & F.col("refusal").isNull()
            self.taken.write(item_frequencies(joined_df.filter(is_accepted), keys))
            if any(decision.n_refused for decision in decisions):
                self._quarantine(joined_df.filter(~is_accepted))

    @property
    def has_reached(self) -> bool:
        """Whether every expected or observed port has reached the threshold."""
        ports = self._all_ports()
        return bool(ports) and all(
            progress.processed >= self.threshold for progress in ports
        )

    @property
    def is_done(self) -> bool:
        """Whether every port has reached the threshold and closed the batch in which it did so."""
        ports = self._all_ports()
        return bool(ports) and all(
            self._is_past(progress, progress.open_batch_no) for progress in ports
        )

    def run_until_done(
        self, stream: DataFrame, timeout: float | None = None, **trigger
    ) -> None:
        """Run until the job is done, the trigger ends the query or ``timeout`` seconds pass."""
        deadline = time.monotonic() + (math.inf if timeout is None else timeout)
        query = self.start(stream, **trigger)
        try:
            while not self.is_done and time.monotonic() < deadline:
                if query.awaitTermination(POLL_SECONDS):
                    break
        finally:
            query.stop()

    def frequencies(self) -> DataFrame:
        """Return exact counts per port and item over the accepted batches."""
        return (
            self.taken.read().groupBy("port", "item").agg(F.sum("freq").alias("freq"))
        )

    def report(self) -> DataFrame:
        """Return each port's total and distinct item counts, last batch and threshold status."""
        totals_df = item_totals(self.frequencies(), ["port"])
        totals_df = join_on_keys(totals_df, self._last_batches(), ["port"])
        return totals_df.withColumn("reached", F.col("processed") >= self.threshold)

    def _advance(
        self, batch_counts: list[Row], state: Entry, keep_batch_open: bool
    ) -> list[_BatchDecision]:
        """Update each port's progress and return a decision for each batch up to its threshold."""
        progress_by_port, decisions = self._progress(), []
        for port, batch_no, n_items, n_malformed in sorted(
            batch_counts, key=lambda row: row.batch_no or 0
        ):
            progress = progress_by_port.get(port, PortProgress(port))
            if reason := rejection_reason(batch_no, progress.open_batch_no):
                if not self._is_past(progress, batch_no):
                    decisions.append(
                        _BatchDecision(port, batch_no, reason, n_items + n_malformed)
                    )
                continue
            if not self._is_past(progress, batch_no):
                decisions.append(_BatchDecision(port, batch_no, None, n_malformed))
                if n_items:
                    progress = PortProgress(
                        port, progress.processed + n_items, batch_no
                    )
            progress_by_port[port] = progress._replace(
                open_batch_no=batch_no if keep_batch_open else batch_no + 1
            )
        state["ports"] = list(progress_by_port.values())
        return decisions

    def _is_past(self, progress: PortProgress, batch_no: int | None) -> bool:
        threshold_reached = progress.processed >= self.threshold
        return (
            threshold_reached
            and batch_no is not None
            and batch_no > progress.last_batch_no
        )

    def _quarantine(self, rejected_df: DataFrame) -> None:
        line = F.coalesce("line", F.col("item").cast("string")).alias("line")
        reason = F.coalesce("refusal", F.lit(MALFORMED)).alias("reason")
        counts_df = rejected_df.groupBy("port", "batch_no", line, reason).agg(
            F.count("*").alias("freq")
        )
        self.quarantine.write(counts_df.dropna(subset="line"))

    def _all_ports(self) -> list[PortProgress]:
        return list(
            (
                {port: PortProgress(port) for port in self._expected} | self._progress()
            ).values()
        )

    def _progress(self) -> dict[int, PortProgress]:
        return {
            fields[0]: PortProgress(*fields) for fields in self.state.get("ports", [])
        }

    def _last_batches(self) -> DataFrame:
        rows = [
            (progress.port, progress.last_batch_no)
            for progress in self._progress().values()
        ]
        last_batches_df = local_frame(self.spark, rows, "port int, last_batch_no int")
        return broadcast_if_small(last_batches_df, len(rows))
