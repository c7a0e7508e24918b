"""Frequency and heavy-hitter queries over the recorded feeds. Non-integer lines are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators import frequencies
from fairsketch.queries.tables import Tables


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact frequency of each item per feed."""
    return frequencies.item_frequencies(Tables(spark, data_dir).items(), ["port"])


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of items and distinct items by batch."""
    return frequencies.running_totals(Tables(spark, data_dir).items())


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items across all feeds, including ties, with their rank and share."""
    top_items = frequencies.heavy_hitters(Tables(spark, data_dir).frequencies(), 100)
    share = F.col("freq") / F.col("processed")
    return top_items.select("item", "freq", "freq_rank", share.alias("freq_share"))


def frequent_items_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least a 1% share of a feed, using fixed memory and a 0.1% error bound."""
    items = Tables(spark, data_dir).items()
    frequent_df = frequencies.frequent_items_by_share(
        items, share=0.01, error=0.001, by=["port"]
    )
    return frequent_df.withColumnRenamed("processed", "port_items")


def hash_alias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error on the top 30 items caused by hash collisions modulo the default prime."""
    return frequencies.hash_alias_report(Tables(spark, data_dir).frequencies(), 30)
