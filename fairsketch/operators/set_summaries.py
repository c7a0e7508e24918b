"""Approximate distinct counts of unions, intersections and differences of feeds.

A theta sketch keeps the smallest hashes of a set. Unlike HyperLogLog it supports intersection and
difference, with an error relative to the union. Duplicates and row order do not affect accuracy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.plans.frames import collect_bounded

# 2 ** 16 hashes take 512 kB, count smaller sets exactly and give a standard error of 0.4%.
PRECISION = 16
MAX_FEEDS = 4096


def build_item_sets(
    items: DataFrame, feed: str, precision: int = PRECISION
) -> DataFrame:
    """Build an ``item_set`` theta sketch per ``feed``, of up to about ``2 ** precision`` hashes."""
    sketch = F.theta_sketch_agg(F.col("item").cast("bigint"), precision)
    return items.dropna(subset="item").groupBy(feed).agg(sketch.alias("item_set"))


def merge_item_sets(
    item_sets: DataFrame, feed: str, precision: int = PRECISION
) -> DataFrame:
    """Merge partial sketches, such as daily ones, into one ``item_set`` per feed."""
    return item_sets.groupBy(feed).agg(
        F.theta_union_agg("item_set", precision).alias("item_set")
    )


def estimate_set_overlap(
    item_sets: DataFrame, feed: str, precision: int = PRECISION
) -> DataFrame:
    """Return ``low, high, n_either, n_both, n_only_low, n_only_high`` for each pair of feeds.

    ``item_sets`` must have one row per feed. Null feeds are excluded.
    """
    feed_rows = collect_bounded(item_sets.select(feed).dropna(), MAX_FEEDS, "feeds")
    feeds = F.lit([name for (name,) in feed_rows]).cast(
        f"array<{dict(item_sets.dtypes)[feed]}>"
    )
    left = item_sets.select(F.col(feed).alias("low"), F.col("item_set").alias("of_low"))
    right = item_sets.select(
        F.col(feed).alias("high"), F.col("item_set").alias("of_high")
    )
    pairs = (
        left.withColumn("high", F.explode(feeds))
        .filter("low < high")
        .join(right, "high")
    )
    set_operations = {
        "n_either": F.theta_union("of_low", "of_high", precision),
        "n_both": F.theta_intersection("of_low", "of_high"),
        "n_only_low": F.theta_difference("of_low", "of_high"),
        "n_only_high": F.theta_difference("of_high", "of_low"),
    }
    estimates = [
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in set_operations.items()
    ]
    return pairs.select("low", "high", *estimates)
