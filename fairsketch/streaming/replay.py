"""Replay a recorded table as a stream, for backfills and for testing jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.clock import (
    duration_to_micros,
    time_bucket_index,
    time_bucket_start,
    timestamp_to_micros,
)
from fairsketch.functions.parsing import escape_leading_bom
from fairsketch.plans import storage
from fairsketch.validation import require_at_least

DEFAULT_DELIVERIES = 3
# Small row groups let many tasks read a delivery in parallel even if few tasks wrote it.
ROW_GROUP_BYTES = 4 * 2**20


def replay(
    recorded: DataFrame, deliveries: int = DEFAULT_DELIVERIES
) -> Iterator[DataFrame]:
    """Deliver the rows to a folder in ``batch_no`` order, yielding its stream after each delivery.

    A delivery is a contiguous range of complete batches. A job that catches up after each delivery
    is stopped and resumed between them, as it would be under a scheduler.
    """
    for source_dir in replay_as_parquet(recorded, deliveries):
        reader = recorded.sparkSession.readStream.schema(recorded.schema)
        yield reader.parquet(source_dir, recursiveFileLookup=True)


def replay_as_parquet(
    recorded: DataFrame, deliveries: int = DEFAULT_DELIVERIES
) -> Iterator[str]:
    """Deliver the rows as Parquet files in subfolders, yielding the folder each time."""
    with _stage_deliveries(recorded, deliveries) as (deliveries_df, folder):
        writer = deliveries_df.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.partitionBy("delivery").parquet(f"{folder}/staged")
        yield from _deliver(recorded.sparkSession, folder, deliveries)


def replay_as_text(
    recorded: DataFrame, deliveries: int = DEFAULT_DELIVERIES
) -> Iterator[str]:
    """Deliver ``line`` as text files in ``batch_no=`` subfolders, yielding the folder each time."""
    lines = recorded.select("batch_no", escape_leading_bom(F.col("line")).alias("line"))
    with _stage_deliveries(lines, deliveries) as (deliveries_df, folder):
        deliveries_df.write.partitionBy("delivery", "batch_no").text(f"{folder}/staged")
        yield from _deliver(recorded.sparkSession, folder, deliveries)


def batch_end_time(
    recorded: DataFrame, event_time_col: str, length: timedelta
) -> Column:
    """Return the end time of each row's batch, as a proxy for an unrecorded arrival time.

    Batches are consecutive intervals of ``length``. They are aligned so that ``event_time_col``
    falls within the row's own batch for as many rows as possible. Ties use the earliest alignment.
    """
    events = recorded.select(
        "batch_no", timestamp_to_micros(event_time_col).alias("tick")
    ).dropna()
    offsets = events.groupBy(
        (
            time_bucket_index("tick", duration_to_micros(length)) - F.col("batch_no")
        ).alias("by")
    )
    best_offset = offsets.count().orderBy(F.desc("count"), "by").first()
    return time_bucket_start(
        F.col("batch_no").cast("bigint") + (best_offset.by if best_offset else 0) + 1,
        length,
    )


@contextmanager
def _stage_deliveries(
    recorded: DataFrame, deliveries: int
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the rows with a ``delivery`` number added, and a temporary folder to write them to."""
    require_at_least(1, deliveries=deliveries)
    min_batch, max_batch = (
        recorded.agg(F.min("batch_no"), F.max("batch_no")).fillna(0).first()
    )
    delivery = F.expr(
        f"(bigint(batch_no) - {min_batch}) * {deliveries} div {max_batch - min_batch + 1}"
    )
    with storage.scratch_folder(recorded.sparkSession, "replay") as folder:
        yield recorded.withColumn("delivery", delivery), folder


def _deliver(spark: SparkSession, folder: str, deliveries: int) -> Iterator[str]:
    """Move each staged delivery into the source folder and yield it, unchanged for an empty delivery."""
    staging_dir = f"{folder}/staged"
    source_dir = f"{folder}/inbox"
    storage.make_folder(spark, source_dir)
    staged_partitions = storage.list_names(spark, staging_dir)
    for delivery_no in range(deliveries):
        if (partition := f"delivery={delivery_no}") in staged_partitions:
            storage.move(
                spark, f"{staging_dir}/{partition}", f"{source_dir}/{partition}"
            )
        yield source_dir
