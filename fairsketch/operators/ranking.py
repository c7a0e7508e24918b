"""Skew-resistant top-K selection that never shuffles all rows of a key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.plans.joins import broadcast_if_small, join_on_keys, mark_hot_keys
from fairsketch.validation import require_at_least

# Up to this K, Spark applies a rank filter inside each map task, before the shuffle.
MAP_SIDE_RANK_LIMIT = 1000


def top_k_with_ties(
    df: DataFrame, score: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per key by ``score``, including ties.

    Adds ``rank`` and three per-key statistics: ``n_rows``, ``score_total`` and ``n_top``.

    Ranks are computed on a histogram of scores rather than on the rows. Counts that sum to N have
    fewer than sqrt(2N) distinct values, so the histogram stays small regardless of ties, and the
    rows themselves are only filtered, never ranked.
    """
    require_at_least(1, k=k)
    key_window = Window.partitionBy(*by)
    running_window = key_window.orderBy(F.desc(score)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    tie_count = F.col("_ties")
    top_scores = (
        df.groupBy(*by, score)
        .agg(F.count("*").alias("_ties"))
        .select(
            "*",
            (F.sum(tie_count).over(running_window) - tie_count + 1).alias("rank"),
            F.sum(tie_count).over(key_window).alias("n_rows"),
            F.sum(tie_count * F.col(score)).over(key_window).alias("score_total"),
        )
        .filter(F.col("rank") <= k)
        .withColumn("n_top", F.sum(tie_count).over(key_window))
        .drop("_ties")
    )
    if not by:
        return join_on_keys(df, broadcast_if_small(top_scores, k), [score])

    cutoffs = top_scores.groupBy(*by).agg(
        F.min(score).alias("_cutoff"), F.max("n_rows").alias("_size")
    )
    candidates = (
        mark_hot_keys(df, cutoffs, by, "_size")
        .filter(F.col("_cutoff").isNull() | (F.col(score) >= F.col("_cutoff")))
        .drop("_cutoff")
    )
    return join_on_keys(candidates, top_scores, [*by, score])


def partition_top_k_with_ties(
    df: DataFrame, score: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per key and input partition by ``score``, including ties.

    The result is a superset of the rows from ``top_k_with_ties`` and scans ``df`` only once.
    Tied rows stay distributed across as many tasks as in the input.
    """
    require_at_least(1, k=k)
    rank = F.rank().over(Window.partitionBy(*by, "_partition").orderBy(F.desc(score)))
    ranked = df.withColumn("_partition", F.spark_partition_id()).withColumn(
        "_rank", rank
    )
    return ranked.filter(F.col("_rank") <= k).drop("_partition", "_rank")


def first_k_rows(
    df: DataFrame, order: Sequence[str | Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per key in a total ``order``, numbered from 1 in ``place_no``.

    Each input partition is first reduced to its own first ``k`` rows per key.
    """
    require_at_least(1, k=k)
    if k > MAP_SIDE_RANK_LIMIT:
        df = _first_k_per_partition(df, order, k, by)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place_no", row_number).filter(F.col("place_no") <= k)


def first_k_distinct_rows(
    df: DataFrame, order: Sequence[str | Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``first_k_rows`` to distinct rows, deduplicating only each partition's top rows."""
    return first_k_rows(
        _first_k_per_partition(df, order, k, by).distinct(), order, k, by
    )


def _first_k_per_partition(
    df: DataFrame, order: Sequence[str | Column], k: int, by: Sequence[str]
) -> DataFrame:
    rank = F.dense_rank().over(Window.partitionBy(*by, "_partition").orderBy(*order))
    return (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn("_place", rank)
        .filter(F.col("_place") <= k)
        .drop("_partition", "_place")
    )
