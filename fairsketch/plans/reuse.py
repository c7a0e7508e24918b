"""Cache, checkpoint or materialize DataFrames that are reused across Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from fairsketch.plans.storage import shared_folder


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context; do nothing if it is already cached.

    Lineage is preserved, so partitions on a lost executor can be recomputed.
    """
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, truncating its lineage."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return frame.checkpoint()


def materialize(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path`` as Parquet and read it back with the same schema."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
