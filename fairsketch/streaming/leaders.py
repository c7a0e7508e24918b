"""Exact streaming heavy hitters, after each batch and per event-time window.

Counts are kept in Spark's state store. They never decrease, so only the previous heavy hitters and
the items whose counts just changed need to be ranked.
"""

import math
from collections import Counter
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairsketch.functions.clock import (
    micros_to_timestamp,
    time_bucket_index,
    timestamp_to_micros,
)
from fairsketch.operators.frequencies import heavy_hitters, item_frequencies
from fairsketch.operators.ranking import first_k_rows, partition_top_k_with_ties
from fairsketch.plans.frames import collect_bounded, local_frame
from fairsketch.plans.joins import broadcast_if_small
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached
from fairsketch.plans.settings import default_settings
from fairsketch.streaming.batches import admit_batches, with_batch_no
from fairsketch.streaming.job import CATCH_UP_SETTINGS, GrowingStateJob
from fairsketch.streaming.tables import (
    AppendTable,
    PartitionOverwriteTable,
    SnapshotTable,
)
from fairsketch.validation import require_at_least

MAX_TOP_K_ROWS_AT_ONCE = 2_000_000
MAX_WINDOWS_PER_ROW = 16


class RunningTopK(GrowingStateJob):
    """Writes the cumulative heavy hitters to ``history`` after each batch, flagging new entries.

    Late items do not revise the top-k list of a closed batch. They are counted from the open batch
    onward and recorded in ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int):
        require_at_least(1, k=k)
        super().__init__(spark, folder, k=k)
        self._k = k
        schema = "batch_no int, item bigint, freq bigint"
        self.history = PartitionOverwriteTable(
            self, "history", f"{schema}, is_new boolean", "batch_no"
        )
        self.quarantine = AppendTable(self, "quarantine", f"{schema}, reason string")

    def plan(self, stream: DataFrame) -> DataFrame:
        """Union the updated item totals with the input rows that changed them."""
        totals = item_frequencies(stream).withColumn("is_total", F.lit(True))
        key_cols = [name for name in ("batch_no", "item") if name in stream.columns]
        increments = stream.selectExpr(*key_cols, "1L AS freq", "false AS is_total")
        return totals.unionByName(increments, allowMissingColumns=True)

    def process(self, batch: DataFrame, state: Entry) -> None:
        grouped = with_batch_no(batch, state).groupBy("is_total", "batch_no", "item")
        with cached(grouped.agg(F.sum("freq").alias("freq"))) as changes:
            prev_closed_no, prev_open_no = state.get("last_listed", (None, None))
            admitted = admit_batches(
                changes.filter(~F.col("is_total")), state, self.quarantine
            )
            if not (batch_nos := sorted({prev_open_no, *admitted} - {None})):
                return
            state["last_listed"] = [prev_closed_no, *batch_nos][-2:]
            counts = _counts_after_each_batch(changes, batch_nos[0]).union(
                self._list(prev_open_no)
            )
            with cached(counts):
                top_k = _build_top_k_lists(
                    counts, self._cutoffs(counts), self._list(prev_closed_no)
                )
                self.history.write(top_k)

    def _list(self, batch_no: int | None) -> DataFrame:
        return self.history.read().filter(F.col("batch_no") == batch_no).drop("is_new")

    def _cutoffs(self, counts: DataFrame) -> dict[int, int]:
        """Return the k-th highest count after each batch. An item has at most two rows per batch."""
        candidates = first_k_rows(
            counts, [F.desc("freq"), "item"], 2 * self._k, ["batch_no"]
        )
        rows = sorted(
            collect_bounded(candidates, MAX_TOP_K_ROWS_AT_ONCE, "leaders of batches")
        )
        top_k, cutoffs = [], {}
        for batch_no, updates in groupby(rows, lambda row: row.batch_no):
            top_k = Counter(
                dict(top_k) | {row.item: row.freq for row in updates}
            ).most_common(self._k)
            cutoffs[batch_no] = top_k[-1][1] if len(top_k) == self._k else 0
        return cutoffs


def _counts_after_each_batch(changes: DataFrame, first_batch_no: int) -> DataFrame:
    """Return each item's count after each batch it appears in: its total minus later increments."""
    latest_first = Window.partitionBy("item").orderBy(
        F.desc("is_total"), F.desc("batch_no")
    )
    signed_freq = F.when(F.col("is_total"), F.col("freq")).otherwise(-F.col("freq"))
    running_freq = F.sum(signed_freq).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    batch_no = F.greatest("batch_no", F.lit(first_batch_no)).alias("batch_no")
    counts = changes.withColumn("freq", running_freq).filter(~F.col("is_total"))
    return counts.select(batch_no, "item", "freq")


def _build_top_k_lists(
    counts: DataFrame, cutoffs: dict[int, int], previous_top_k: DataFrame
) -> DataFrame:
    """Build each batch's top-k list, carrying a count forward until it changes or misses the cutoff."""
    cutoffs_df = local_frame(
        counts.sparkSession, cutoffs.items(), "batch_no int, cutoff bigint"
    )
    cutoffs_sql = ", ".join(
        f"({index} AS turn, {batch_no} AS batch_no, {cutoff}L AS cutoff)"
        for index, (batch_no, cutoff) in enumerate(cutoffs.items())
    )
    in_top_k = "t.batch_no >= batch_no AND coalesce(t.batch_no < until, true) AND freq >= t.cutoff"
    item_window = Window.partitionBy("item")
    return (
        counts.withColumn(
            "until", F.lead("batch_no").over(item_window.orderBy("batch_no", "freq"))
        )
        .join(broadcast_if_small(cutoffs_df, len(cutoffs)), "batch_no")
        .filter(F.col("freq") >= F.col("cutoff"))
        .selectExpr(
            "item", "freq", f"inline(filter(array({cutoffs_sql}), t -> {in_top_k}))"
        )
        .unionByName(
            previous_top_k.withColumn("turn", F.lit(-1)), allowMissingColumns=True
        )
        .withColumn("last_turn", F.lag("turn").over(item_window.orderBy("turn")))
        .withColumn("is_new", ~F.col("last_turn").eqNullSafe(F.col("turn") - 1))
        .filter(F.col("turn") >= 0)
    )


class WindowedHeavyHitters(GrowingStateJob):
    """Writes to ``hitters`` the top-k items of each sliding window over the timestamp ``time``.

    There is no watermark, so an event updates its windows no matter how late it arrives.

    State store cost depends on the row count. When windows overlap, an item's counts for several
    consecutive windows are therefore packed into the columns of one row.
    """

    def __init__(
        self, spark: SparkSession, folder: str, time: str, span: str, slide: str, k: int
    ):
        require_at_least(1, k=k)
        self._slide = _parse_duration_micros(spark, slide)
        overlap = math.ceil(_parse_duration_micros(spark, span) / self._slide)
        # Wide enough that most events have all their windows in one row; 1 if windows don't overlap.
        windows_per_row = min(overlap**2, MAX_WINDOWS_PER_ROW)
        super().__init__(
            spark,
            folder,
            time=time,
            span=span,
            slide=slide,
            k=k,
            per_row=windows_per_row,
        )
        self._window = F.window(time, span, slide)
        self._freqs = [f"freq_{offset}" for offset in range(windows_per_row)]
        self._k = k
        counts_schema = "window_start timestamp_ntz, item bigint, freq bigint"
        self._leaders = SnapshotTable(self, "leaders", counts_schema)
        self.hitters = PartitionOverwriteTable(
            self, "hitters", f"{counts_schema}, window_items bigint", "window_start"
        )

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        with default_settings(
            self.spark, CATCH_UP_SETTINGS if trigger.get("availableNow") else {}
        ):
            return super().start(stream, **trigger)

    def plan(self, stream: DataFrame) -> DataFrame:
        """Return the updated item counts, each row covering the windows from ``first_start`` on.

        Rows with a null item hold the window totals.
        """
        window_start = self._window.start.cast("timestamp_ntz").alias("window_start")
        item_and_total = F.explode(F.array("item", F.lit(None)))
        windowed = (
            stream.select(window_start, "item")
            .withColumn("start", timestamp_to_micros("window_start"))
            .withColumn(
                "place",
                F.pmod(
                    time_bucket_index("start", self._slide), F.lit(len(self._freqs))
                ),
            )
            .withColumn("first_start", F.col("start") - F.col("place") * self._slide)
            .withColumn("item", item_and_total)
        )
        offset_filters = {
            name: F.col("place") == offset for offset, name in enumerate(self._freqs)
        }
        return item_frequencies(windowed, ["first_start"], split=offset_filters)

    def process(self, batch: DataFrame, state: Entry) -> None:
        # Each read of the batch reruns the stateful aggregation, and a self-join misses its cache.
        # Read it once and keep only the top rows. Use k + 1 because the window total takes one rank.
        top_rows = partition_top_k_with_ties(
            self._per_window(batch), "freq", self._k + 1, ["start"]
        )
        self._leaders.write(
            top_rows.withColumn("window_start", micros_to_timestamp("start"))
        )
        top_counts = self._leaders.read()
        totals = top_counts.filter(F.isnull("item")).selectExpr(
            "window_start", "freq AS window_items"
        )
        bound_exprs = [
            agg_fn("window_start").cast("string") for agg_fn in (F.min, F.max)
        ]
        bounds = totals.agg(*bound_exprs).first()
        in_range = F.col("window_start").between(
            *(F.lit(t).cast("timestamp_ntz") for t in bounds)
        )
        previous_hitters = (
            self.hitters.read().filter(in_range).join(totals, "window_start", "semi")
        )
        candidates = (
            top_counts.dropna(subset="item")
            .unionByName(previous_hitters, allowMissingColumns=True)
            .groupBy("window_start", "item")
            .agg(
                F.max("freq").alias("freq"), F.max("window_items").alias("listed_size")
            )
        )
        # Skip windows that only share state rows with an updated one; their results are unchanged.
        total_changed = ~F.col("window_items").eqNullSafe(F.col("listed_size"))
        with cached(candidates):
            hitters = heavy_hitters(candidates, self._k, ["window_start"])
            self.hitters.write(
                hitters.join(totals, "window_start").filter(total_changed)
            )

    def _per_window(self, batch: DataFrame) -> DataFrame:
        """Unpivot the output of ``plan`` to ``start, item, freq``, dropping zero counts."""
        counts = batch.select(
            "*", F.posexplode(F.array(*self._freqs)).alias("place", "freq")
        )
        window_start = (
            F.col("first_start") + F.col("place").cast("bigint") * self._slide
        )
        return counts.filter(F.col("freq") > 0).select(
            window_start.alias("start"), "item", "freq"
        )


def _parse_duration_micros(spark: SparkSession, duration: str) -> int:
    """Parse a window duration such as "6 hours" into microseconds, using Spark's interval syntax."""
    end_expr = (
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + try_cast(duration AS interval) AS until"
    )
    end_df = local_frame(spark, [(duration,)], "duration string").selectExpr(end_expr)
    (micros,) = end_df.select(timestamp_to_micros("until")).first()
    if micros is None or micros <= 0:
        raise ValueError(f"expected a positive span of time, got {duration!r}")
    return micros
