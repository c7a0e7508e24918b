"""Gap-based sessionization: a run is a series of an item's lines, each within ``gap`` of the last.

Runs computed on any split of the lines merge into the runs of the full input, so the same operation
handles batch, streaming and late-arriving data. Times are in microseconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.clock import (
    micros_to_seconds,
    micros_to_timestamp,
    time_bucket_index,
)

RUN_SCHEMA = "item bigint, first bigint, last bigint, n_lines bigint"


def build_partial_runs(lines: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate ``item, tick`` to one row per item and time bucket of width ``gap``.

    A run cannot break within such a bucket. Map-side aggregation leaves few rows to shuffle, even
    for the most frequent item.
    """
    buckets = lines.groupBy("item", time_bucket_index("tick", gap).alias("slot"))
    bounds = [F.min("tick").alias("first"), F.max("tick").alias("last")]
    return buckets.agg(*bounds, F.count("*").alias("n_lines")).drop("slot")


def merge_runs(runs: DataFrame, gap: int) -> DataFrame:
    """Merge the runs of an item that overlap or are at most ``gap`` apart."""
    gap_duration = F.make_interval(
        secs=micros_to_seconds(F.col("last") - F.col("first") + gap)
    )
    sessions = runs.groupBy(
        "item", F.session_window(F.timestamp_micros("first"), gap_duration)
    )
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    return sessions.agg(*bounds, F.sum("n_lines").alias("n_lines")).drop(
        "session_window"
    )


def sessionize(lines: DataFrame, gap: int) -> DataFrame:
    """Build runs from ``item, at, n_lines`` in one aggregation, as a watermarked stream requires."""
    sessions = lines.groupBy("item", F.session_window("at", f"{gap} microseconds"))
    event_micros = F.unix_micros("at")
    bounds = [F.min(event_micros).alias("first"), F.max(event_micros).alias("last")]
    return sessions.agg(*bounds, F.sum("n_lines").alias("n_lines")).drop(
        "session_window"
    )


def runs_to_bursts(runs: DataFrame, min_lines: int) -> DataFrame:
    """Return ``item, first_at, last_at, n_lines`` for runs with at least ``min_lines`` lines."""
    timestamps = [
        micros_to_timestamp(bound).alias(f"{bound}_at") for bound in ("first", "last")
    ]
    return runs.filter(F.col("n_lines") >= min_lines).select(
        "item", *timestamps, "n_lines"
    )
