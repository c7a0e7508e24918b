"""Exact item counts and heavy hitters.

``items`` has one row per occurrence of ``item bigint``; ``freqs`` has one row per item with its
``freq``. Counts use map-side partial aggregation, so a hot item shuffles only one row per task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.functions.hashing import DEFAULT_PRIME
from fairsketch.operators.ranking import top_k_with_ties
from fairsketch.plans.joins import broadcast_if_small, join_on_keys

# The count error of Spark's frequent-items summary is at most this factor * N / capacity.
SUMMARY_ERROR_FACTOR = 3.5
SUMMARY_MERGE_PARTITIONS = 512


def item_frequencies(
    items: DataFrame, by: Sequence[str] = (), split: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the exact ``freq`` of each item, overall or per key.

    ``split`` maps column names to conditions and replaces ``freq`` with a conditional count for each.
    """
    counts = [
        F.count_if(condition).alias(name) for name, condition in (split or {}).items()
    ]
    return items.groupBy(*by, "item").agg(*(counts or [F.count("*").alias("freq")]))


def item_totals(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total (``processed``) and distinct (``n_distinct``) item counts."""
    processed = F.coalesce(F.sum("freq"), F.lit(0)).alias("processed")
    return freqs.groupBy(*by).agg(processed, F.count("*").alias("n_distinct"))


def running_totals(items: DataFrame, batch_col: str = "batch_no") -> DataFrame:
    """Count total and first-seen items per batch, with a running sum of each."""
    counts = item_frequencies(items, [batch_col])
    batch_sizes = counts.groupBy(batch_col).agg(F.sum("freq").alias("n_items"))
    # This no-op filter stops the optimizer from pruning the count column in this branch, so that
    # both branches reuse one shuffle and the items are scanned only once.
    first_seen = (
        counts.filter(F.col("freq") > 0)
        .groupBy("item")
        .agg(F.min(batch_col).alias(batch_col))
    )
    new_item_counts = first_seen.groupBy(batch_col).agg(F.count("*").alias("n_new"))
    running_window = Window.orderBy(batch_col)
    return (
        join_on_keys(batch_sizes, new_item_counts, [batch_col], "left")
        .fillna(0, "n_new")
        .withColumn("processed", F.sum("n_items").over(running_window))
        .withColumn("n_distinct", F.sum("n_new").over(running_window))
    )


def heavy_hitters(freqs: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent items including ties, or all items if there are fewer.

    Adds ``freq_rank`` and the per-key totals ``processed``, ``n_distinct`` and ``n_hitters``.
    """
    renames = {"score_total": "processed", "n_rows": "n_distinct", "n_top": "n_hitters"}
    top_k = top_k_with_ties(freqs, "freq", k, by).withColumnsRenamed(renames)
    return top_k.withColumn("freq_rank", F.col("rank").cast("int")).drop("rank")


def frequent_items_by_share(
    items: DataFrame, share: float, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find items that make up at least ``share`` of their key's N rows, using approximate counts.

    Each key has one fixed-size mergeable summary, sized for half the allowed error. ``estimate``
    is within ``error * N`` of the true count, so no item at or above ``share`` is missed and none
    below ``share - 2 * error`` is reported. ``processed`` is N.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError("expected 0 < 2 * error < share <= 1")
    capacity = math.ceil(2 * SUMMARY_ERROR_FACTOR / error)
    max_results = min(math.ceil(1 / (share - 2 * error)), capacity)
    summary = F.expr(f"approx_top_k_accumulate(item, {capacity}) AS summary")
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(summary, {capacity}), {max_results})"
    # Aggregate in two stages so that no single task receives all of a key's partial summaries.
    return (
        items.withColumn("_merger", F.spark_partition_id() % SUMMARY_MERGE_PARTITIONS)
        .groupBy(*by, "_merger")
        .agg(summary, F.count("*").alias("processed"))
        .groupBy(*by)
        .agg(F.expr(top_k_sql).alias("leaders"), F.sum("processed").alias("processed"))
        .select(*by, F.inline("leaders").alias("item", "estimate"), "processed")
        .filter(F.col("estimate") >= (share - error) * F.col("processed"))
    )


def hash_alias_report(
    freqs: DataFrame, k: int, prime: int = DEFAULT_PRIME
) -> DataFrame:
    """Count each heavy hitter's aliases: the other items congruent to it modulo ``prime``.

    Aliases collide with it in every row of every sketch. ``error_floor``, their total count divided
    by its own, is therefore a relative error that increasing depth or width cannot remove.
    """
    residue = F.pmod("item", F.lit(prime)).alias("residue")
    residue_totals = freqs.groupBy(residue).agg(
        F.count("*").alias("members"), F.sum("freq").alias("mass")
    )
    hitters = heavy_hitters(freqs, k).select("item", "freq", residue)
    alias_freq = F.col("mass") - F.col("freq")
    return join_on_keys(
        hitters, broadcast_if_small(residue_totals, prime), ["residue"]
    ).select(
        "item",
        "freq",
        (F.col("members") - 1).alias("n_aliases"),
        alias_freq.alias("alias_freq"),
        (alias_freq / F.col("freq")).alias("error_floor"),
    )
