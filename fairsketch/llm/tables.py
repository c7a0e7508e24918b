"""Helpers for materializing intermediate tables in shared storage and joining against them."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.plans.joins import join_on_keys, salted_join
from fairsketch.plans.settings import default_settings
from fairsketch.plans.storage import new_folder, scratch_folder

MAX_BROADCAST_ROWS = 250_000
# Keep Arrow batches small: each batch sent to Python is held in several off-heap copies.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

SaveFunction = Callable[[DataFrame], DataFrame]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by the empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_id_and_utf8_text(docs: DataFrame) -> DataFrame:
    """Select id and text for character-level processing, replacing invalid UTF-8 with U+FFFD."""
    return select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    return write_and_reload(df, f"{new_folder(df.sparkSession, purpose)}/table")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[SaveFunction]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits."""
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: write_and_reload(df, f"{folder}/{next(table_ids)}")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def skew_safe_left_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Left join to a narrow, materialized table with one row per key, tolerating key skew.

    If ``table`` is too large to broadcast, its hot keys are salted. ``size`` names the column of
    ``table`` that holds the number of rows in ``df`` with each key.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return join_on_keys(df, F.broadcast(table), keys, "left")
    return salted_join(df, table, keys, size, "left")


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path`` using small batches, and read it back."""
    with default_settings(df.sparkSession, SMALL_BATCHES):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
