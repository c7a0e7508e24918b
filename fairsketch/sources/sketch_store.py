"""Persisted sketches that can be rolled up later without rereading the source items."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.hashing import Sketch
from fairsketch.operators.sketches import build_sketches
from fairsketch.plans.frames import local_frame

SKETCH_METADATA_SCHEMA = (
    "sketch string, sketch_kind string, sketch_depth int, sketch_width int, "
    "family_name string, prime bigint, fingerprint string"
)


class IncompatibleSketchesError(ValueError):
    """Raised when merging sketches with different shapes or hash families."""


def store_sketches(
    items: DataFrame, sketches: Sequence[Sketch], by: Sequence[str], path: str
) -> None:
    """Build the sketches for each key and write their cells with shape and hash family metadata."""
    by_name = {f"sketch_{i}": sketch for i, sketch in enumerate(sketches)}
    with_sketch_metadata(build_sketches(items, by_name, by), by_name).drop(
        "sketch"
    ).write.parquet(path)


def with_sketch_metadata(cells: DataFrame, sketches: Mapping[str, Sketch]) -> DataFrame:
    """Join the cells of named sketches with the metadata that ``merge_sketches`` requires."""
    rows = [
        (name, s.kind, s.depth, s.width, s.family.name, s.family.prime, s.fingerprint)
        for name, s in sketches.items()
    ]
    return cells.join(
        local_frame(cells.sparkSession, rows, SKETCH_METADATA_SCHEMA), "sketch"
    )


def load_sketches(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the cells of one or more stored sketch tables."""
    return spark.read.parquet(*paths)


def merge_sketches(cells: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Sum stored sketch cells, grouped by sketch kind and ``by``, dropping cells that sum to zero.

    Raises ``IncompatibleSketchesError`` if sketches of the same kind differ in shape or in any hash
    coefficient.
    """
    shape = F.struct("sketch_depth", "sketch_width", "family_name", "fingerprint")
    conflict = (
        cells.select("sketch_kind", shape.alias("shape"))
        .distinct()
        .groupBy("sketch_kind")
        .agg(F.min("shape").alias("one"), F.max("shape").alias("other"))
        .filter(F.col("one") != F.col("other"))
        .first()
    )
    if conflict:
        raise IncompatibleSketchesError(
            f"cannot merge {conflict.one} with {conflict.other}"
        )
    return (
        cells.groupBy("sketch_kind", *by, "hash_row", "bucket_no")
        .agg(F.sum("counter").alias("counter"))
        .filter(F.col("counter") != 0)
    )
