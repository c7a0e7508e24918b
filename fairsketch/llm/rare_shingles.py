"""Exact candidate buckets for texts that collide on boilerplate (prefix filtering; Xiao, 2008).

All shingle sets are sorted in the same global order, rarest first. Two sets can overlap only from
their first shared shingle onward, so both need enough remaining shingles at that position to reach
the threshold. Boilerplate sorts last, so it only groups texts that contain little else.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.llm.tables import SaveFunction, skew_safe_left_join
from fairsketch.llm.words import shingle_sets, text_chunks


def build_rare_shingle_buckets(
    texts: DataFrame, shingle_words: int, threshold: Fraction, save: SaveFunction
) -> DataFrame:
    """Return ``bucket, doc_id, leader`` rows; any two texts meeting the threshold share a bucket.

    A bucket's leader is its smallest set with enough remaining shingles, which is the most likely
    to be similar to the other members.
    """

    def can_reach_threshold(other_size: Column) -> Column:
        scaled_min_overlap = threshold.numerator * (F.col("size") + other_size)
        return (
            F.col("left") * (threshold.numerator + threshold.denominator)
            >= scaled_min_overlap
        )

    prefixes = save(_select_prefix_shingles(texts, shingle_words, threshold, save))
    # The smaller set of a similar pair passes the positional filter even against its own size.
    smallest_eligible = F.min(
        F.when(can_reach_threshold(F.col("size")), F.struct("size", "doc_id"))
    )
    leaders = prefixes.groupBy("shingle").agg(
        smallest_eligible.alias("head"), F.count("*").alias("n")
    )
    leaders = save(leaders.filter("n > 1 AND head IS NOT NULL"))
    members = skew_safe_left_join(prefixes, leaders, ["shingle"], "n").filter(
        can_reach_threshold(F.col("head.size"))
    )
    members = save(
        members.selectExpr("shingle", "doc_id", "variant", "head.doc_id AS leader")
    )

    # Shingles from one passage usually have identical members and so collapse into one bucket.
    bucket_ids = members.groupBy("shingle").agg(
        F.expr("bit_xor(variant) bucket"), F.expr("count(*) n")
    )
    members = skew_safe_left_join(
        members, save(bucket_ids.filter("n > 1")), ["shingle"], "n"
    ).dropna(subset="bucket")
    return save(
        members.groupBy("bucket", "doc_id").agg(F.min("leader").alias("leader"))
    )


def _select_prefix_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction, save: SaveFunction
) -> DataFrame:
    """Select the shingles that could be a set's first match with a similar set.

    ``left`` counts the shingles from that position onward, and ``variant`` distinguishes different
    texts with the same id.
    """
    variants = texts.distinct().withColumn("variant", F.xxhash64("doc_id", "text"))
    schema = "doc_id long, variant long, size long, shingle long"
    shingles = save(variants).mapInArrow(
        partial(_explode_shingles, words=shingle_words), schema
    )
    shared_shingles = save(
        shingles.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    )
    rarest_first = Window.partitionBy("variant").orderBy(
        F.asc_nulls_first("n"), "shingle"
    )
    n_remaining = F.col("size") + 1 - F.row_number().over(rarest_first)
    ranked = skew_safe_left_join(
        shingles, shared_shingles, ["shingle"], "n"
    ).withColumn("left", n_remaining)
    in_prefix = (
        F.col("left") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return ranked.filter(in_prefix & F.col("n").isNotNull()).drop("n")


def _explode_shingles(
    texts: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(texts):
        sets = shingle_sets(chunk["text"], words)
        docs = chunk.select(["doc_id", "variant"]).append_column(
            "size", pa.array(sets.lengths)
        )
        yield docs.take(sets.owners()).append_column(
            "shingle", pa.array(sets.values.view("i8"))
        )
