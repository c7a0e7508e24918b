"""Summaries of an unbounded stream using fixed-size state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairsketch.functions.frequent_items import SUMMARY_SCHEMA, summarize_items
from fairsketch.functions.hashing import Sketch
from fairsketch.operators.ranges import CELL_SCHEMA, RangeSketch
from fairsketch.operators.sketches import build_sketch
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached
from fairsketch.streaming.job import StreamJob
from fairsketch.streaming.tables import SnapshotTable
from fairsketch.validation import require_at_least

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14


class RunningSketch(StreamJob):
    """Maintains a Count-Min sketch or Count Sketch of ``item``, with one state row per cell."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, sketch: Sketch):
        super().__init__(spark, folder, sketch=sketch.fingerprint)
        self._sketch = sketch
        self.cells = SnapshotTable(
            self, "cells", "hash_row int, bucket_no int, counter bigint"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return build_sketch(stream, self._sketch)

    def process(self, batch: DataFrame, state: Entry) -> None:
        self.cells.write(batch)


class RunningRanges(StreamJob):
    """Maintains a hierarchical range sketch in ``summary``. Items may arrive in any order.

    ``key_schema`` declares the columns in ``range_sketch.by``, e.g. ``"port int"``. Each row adds 1
    or its ``weight``; a negative weight is a retraction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        range_sketch: RangeSketch,
        key_schema: str = "",
        weight: str | None = None,
    ):
        sketch_config = {
            "sketch": range_sketch.sketch.fingerprint,
            "level_bits": range_sketch.level_bits,
        }
        super().__init__(
            spark, folder, **sketch_config, by=list(range_sketch.by), weight=weight
        )
        self._ranges, self._weight = range_sketch, weight
        self.summary = SnapshotTable(
            self, "summary", ", ".join(filter(None, [key_schema, CELL_SCHEMA]))
        )

    def process(self, batch: DataFrame, state: Entry) -> None:
        batch_summary = self._ranges.summarize(batch, self._weight)
        self.summary.write(self._ranges.merge(self.summary.read(), batch_summary))


class DistinctItems(StreamJob):
    """Tracks the row count and a HyperLogLog estimate of distinct items per ``port``."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ports = SnapshotTable(
            self, "ports", "port int, processed bigint, registers binary"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        registers = F.hll_sketch_agg("item", HLL_PRECISION).alias("registers")
        return stream.groupBy("port").agg(F.count("*").alias("processed"), registers)

    def process(self, batch: DataFrame, state: Entry) -> None:
        self._ports.write(batch)

    def totals(self) -> DataFrame:
        """Return one row per port, plus a grand total row with a null port."""
        agg_exprs = [
            F.sum("processed").alias("processed"),
            F.hll_sketch_estimate(F.hll_union_agg("registers")).alias(
                "distinct_estimate"
            ),
        ]
        ports = self._ports.read()
        grand_total = ports.agg(*agg_exprs).fillna(0)
        return (
            ports.groupBy("port")
            .agg(*agg_exprs)
            .unionByName(grand_total, allowMissingColumns=True)
        )


class BoundedTopK(StreamJob):
    """Maintains a Misra-Gries summary of at most ``capacity`` items.

    Each task summarizes its own items, and only those summaries are shuffled and merged. A merge
    keeps the ``capacity`` largest counters and, if the summary is full, decrements them all by the
    smallest (Agarwal et al., 2012). Each decrement removes ``capacity`` times its amount from the
    N items counted, so a counter underestimates the true count by at most ``N / capacity``.
    """

    def __init__(self, spark: SparkSession, folder: str, capacity: int):
        require_at_least(2, capacity=capacity)
        super().__init__(spark, folder, capacity=capacity)
        self._capacity = capacity
        schema = "item bigint, estimate bigint, processed bigint"
        self.summary = SnapshotTable(self, "summary", schema)

    def process(self, batch: DataFrame, state: Entry) -> None:
        items = batch.select(F.col("item").cast("bigint")).dropna()
        merged = (
            items.mapInArrow(
                partial(summarize_items, capacity=self._capacity), SUMMARY_SCHEMA
            )
            .union(self.summary.read().selectExpr("item", "estimate", "0L AS seen"))
            .groupBy("item")
            .agg(F.sum("estimate").alias("estimate"), F.sum("seen").alias("seen"))
        )
        global_window = Window.partitionBy()
        is_full = F.count("*").over(global_window) == self._capacity
        decremented = F.col("estimate") - F.when(
            is_full, F.min("estimate").over(global_window)
        ).otherwise(0)
        with cached(merged):
            (item_count,) = merged.agg(F.sum("seen")).first()
            state["processed"] = state.get("processed", 0) + (item_count or 0)
            top_counters = merged.orderBy(F.desc("estimate"), "item").limit(
                self._capacity
            )
            processed = F.lit(state["processed"])
            self.summary.write(
                top_counters.withColumns(
                    {"estimate": decremented, "processed": processed}
                )
            )

    def top(self, k: int) -> DataFrame:
        """Return the top ``k`` items by ``estimate``, with the exact ``processed`` count."""
        if not 1 <= k <= self._capacity:
            raise ValueError(
                f"k must lie between 1 and the capacity {self._capacity}, got {k}"
            )
        return self.summary.read().orderBy(F.desc("estimate"), "item").limit(k)
