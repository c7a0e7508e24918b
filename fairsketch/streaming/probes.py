"""Point-in-time frequency estimates from a running sketch for a stream of queries (probes)."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairsketch.functions.hashing import Sketch
from fairsketch.operators.sketches import estimate_requests, build_sketch
from fairsketch.plans.frames import local_frame
from fairsketch.plans.joins import broadcast_if_small
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached
from fairsketch.streaming.batches import (
    admit_batches,
    collect_batch_numbers,
    rejection_reason_column,
)
from fairsketch.streaming.job import StreamJob
from fairsketch.streaming.tables import AppendTable, SnapshotTable
from fairsketch.validation import require_at_least

PROBE_SCHEMA = "probe_id bigint, batch_no int, item bigint"
NEVER = 2**63 - 1


def union_items_and_probes(items: DataFrame, probes: DataFrame) -> DataFrame:
    """Union both streams so that they share one checkpoint. Item rows have a null ``probe_id``."""
    probes = probes.select("probe_id", "batch_no", "item")
    return probes.unionByName(
        items.select("batch_no", "item"), allowMissingColumns=True
    )


class ProbeEstimates(StreamJob):
    """Appends two estimates per probe to ``answers``, from a ``union_items_and_probes`` stream.

    ``total_estimate`` covers all batches up to the probe's own, and ``recent_estimate`` the last
    ``recent_batches`` of them. Every version of a sketch cell is stored with the range of batches
    for which it is valid. A lookup therefore reads two sketches regardless of history length, and
    the inputs need not be synchronized: a late probe is answered as of its own batch, and an early
    one is buffered until its batch of items is closed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sketch: Sketch, recent_batches: int
    ):
        require_at_least(1, recent_batches=recent_batches)
        super().__init__(
            spark, folder, sketch=sketch.fingerprint, recent_batches=recent_batches
        )
        self._sketch = sketch
        self._recent_batches = recent_batches
        cell_schema = (
            "batch_no int, until bigint, hash_row int, bucket_no int, counter bigint"
        )
        self._cells = SnapshotTable(self, "cells", cell_schema)
        self._past_cells = AppendTable(self, "past_cells", cell_schema)
        self._early = AppendTable(self, "early_probes", PROBE_SCHEMA)
        answer_schema = "probe_id bigint, total_estimate bigint, recent_estimate bigint"
        self.answers = AppendTable(self, "answers", answer_schema)
        quarantine_schema = f"{PROBE_SCHEMA}, freq bigint, reason string"
        self.quarantine = AppendTable(self, "quarantine", quarantine_schema)

    def process(self, batch: DataFrame, state: Entry) -> None:
        # Hashes depend only on the item modulo the prime, so pre-aggregate by residue to shrink
        # the batch before it is read again.
        residue = F.pmod("item", F.lit(self._sketch.family.prime))
        item = F.when(rejection_reason_column(state).isNull(), residue).otherwise(
            F.col("item")
        )
        grouped = batch.groupBy("probe_id", "batch_no", item.alias("item"))
        is_probe = F.col("probe_id").isNotNull() & F.col("batch_no").isNotNull()
        with cached(grouped.agg(F.count("*").alias("freq"))) as counts:
            if admitted := admit_batches(
                counts.filter(~is_probe), state, self.quarantine
            ):
                self._accumulate(
                    counts.filter(~is_probe & (F.col("batch_no") >= admitted[0]))
                )
            self._answer_or_keep(counts.filter(is_probe).drop("freq"), state)

    def finish(self) -> None:
        """Answer all pending probes and close their batches. Call after the item stream ends."""
        with self.transaction() as state:
            if pending_batches := state.pop("waiting", None):
                self._answer(self._waiting_probes(pending_batches), pending_batches)
                state["open_batch_no"] = pending_batches[-1] + 1

    def _accumulate(self, items: DataFrame) -> None:
        cell_window = Window.partitionBy("hash_row", "bucket_no").orderBy("batch_no")
        valid_until = F.lead(F.col("batch_no").cast("bigint"), 1, NEVER).over(
            cell_window
        )
        cell_versions = (
            build_sketch(items, self._sketch, ["batch_no"], "freq")
            .unionByName(self._cells.read().drop("until"))
            .withColumns(
                {"counter": F.sum("counter").over(cell_window), "until": valid_until}
            )
            .filter(F.col("batch_no") < F.col("until"))
        )
        with cached(cell_versions):
            self._past_cells.write(cell_versions.filter(F.col("until") < NEVER))
            self._cells.write(cell_versions.filter(F.col("until") == NEVER))

    def _answer_or_keep(self, probes: DataFrame, state: Entry) -> None:
        pending = state.get("waiting", [])
        requested = set(collect_batch_numbers(probes))
        open_batch_no = state.get("open_batch_no", -math.inf)
        ready = sorted(
            batch_no
            for batch_no in requested.union(pending)
            if batch_no < open_batch_no
        )
        state["waiting"] = sorted(requested.union(pending).difference(ready))
        if ready:
            self._answer(probes.unionByName(self._waiting_probes(pending)), ready)
        if requested.difference(ready):
            self._early.write(probes.filter(~F.col("batch_no").isin(ready)))

    def _waiting_probes(self, batch_nos: list[int]) -> DataFrame:
        return self._early.read().filter(F.col("batch_no").isin(batch_nos))

    def _answer(self, probes: DataFrame, batch_nos: list[int]) -> None:
        """Write the estimates for the probes in the given batches.

        The total uses the sketch as of the probe's batch. The recent estimate subtracts the sketch
        from ``recent_batches`` earlier.
        """
        terms = [
            ("total_estimate", 0, 1),
            ("recent_estimate", 0, 1),
            ("recent_estimate", self._recent_batches, -1),
        ]
        rows = [
            (b - lag, b, name, sign) for b in batch_nos for name, lag, sign in terms
        ]
        terms_df = local_frame(
            self.spark, rows, "after bigint, batch_no int, sketch string, sign int"
        )
        cells = (
            self._sketches_after(row[0] for row in rows)
            .join(broadcast_if_small(terms_df, len(rows)), "after")
            .groupBy("batch_no", "sketch", "hash_row", "bucket_no")
            .agg(F.sum(F.col("sign") * F.col("counter")).alias("counter"))
        )
        sketches = {name: self._sketch for name, _, _ in terms}
        probes = probes.filter(F.col("batch_no").isin(batch_nos))
        self.answers.write(
            estimate_requests(probes, cells, sketches, ["batch_no"], len(batch_nos))
        )

    def _sketches_after(self, batch_nos: Iterable[int]) -> DataFrame:
        """Return the cells as of each batch, keyed by ``after``, reading only those versions."""
        requested = set(batch_nos)
        starts, ends = (
            sorted(b for b in requested if b + step not in requested)
            for step in (-1, 1)
        )
        ranges_sql = ", ".join(
            f"({start}L AS lo, {end}L AS hi)" for start, end in zip(starts, ends)
        )
        overlap_template = "(until > {} AND batch_no <= {})"
        matching_ranges = f"filter(array({ranges_sql}), r -> {overlap_template.format('r.lo', 'r.hi')})"
        as_of_expr = (
            "explode(sequence(greatest(lo, batch_no), least(hi, until - 1))) AS after"
        )
        return (
            self._past_cells.read()
            .union(self._cells.read())
            .filter(" OR ".join(map(overlap_template.format, starts, ends)))
            .selectExpr("*", f"inline({matching_ranges})")
            .selectExpr("hash_row", "bucket_no", "counter", as_of_expr)
        )
