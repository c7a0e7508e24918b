"""Parquet tables written by streaming jobs.

Every write adds a numbered part, and the job's state records which parts make up the table. Files
are never overwritten or deleted, so reads are safe while a job is running.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairsketch.plans import storage
from fairsketch.plans.frames import local_frame
from fairsketch.streaming.job import StreamJob

MAX_PARTS = 16


class _Part(NamedTuple):
    """A partition directory of the table and its compaction level."""

    number: int
    level: int


class AppendTable:
    """An append-only table with tiered compaction.

    Once the latest ``max_parts`` parts share a level, the next write compacts them into one part at
    the next level. Both the number of parts and the write amplification therefore grow only
    logarithmically with the number of writes.
    """

    def __init__(
        self, job: StreamJob, name: str, schema: str, max_parts: int = MAX_PARTS
    ):
        self.path = f"{job.folder}/{name}"
        self._job = job
        self._state_key = f"parts of {name}"
        self._schema = schema
        self._columns = StructType.fromDDL(schema)
        self._max_parts = max_parts

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as a new part within the job's active transaction."""
        retained_parts, parts_to_compact, level = self._make_room(self._parts)
        candidate_numbers = itertools.count(
            self._parts[-1].number + 1 if self._parts else 0
        )
        # Skip existing directories, since a crash may have left an uncommitted part behind.
        part_number = next(
            n
            for n in candidate_numbers
            if not storage.exists(self._job.spark, self._folder(n))
        )
        df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self._columns]
        )
        if parts_to_compact:
            versioned_df = df.withColumn("part", F.lit(part_number)).union(
                self._read_parts(parts_to_compact)
            )
            df = self._resolve(versioned_df, is_whole=not retained_parts).select(
                df.columns
            )
        df.write.parquet(self._folder(part_number))
        self._job.state[self._state_key] = [*retained_parts, _Part(part_number, level)]

    def read(self) -> DataFrame:
        """Read the committed table; inside a transaction, also include that transaction's writes."""
        return self._resolve(self._read_parts(self._parts), is_whole=True)

    def _make_room(self, parts: list[_Part]) -> tuple[list[_Part], list[_Part], int]:
        """Return the parts to retain, the parts to compact, and the level of the new part."""
        split_index, level = len(parts), 0
        while (
            split_index >= self._max_parts
            and parts[split_index - self._max_parts].level == level
        ):
            split_index = split_index - self._max_parts
            level = level + 1
        return parts[:split_index], parts[split_index:], level

    def _resolve(self, versioned_df: DataFrame, is_whole: bool) -> DataFrame:
        """Resolve row versions across the latest parts, or across all parts if ``is_whole``."""
        return versioned_df.drop("part")

    @property
    def _parts(self) -> list[_Part]:
        return [_Part(*fields) for fields in self._job.state.get(self._state_key, [])]

    def _folder(self, part_number: int) -> str:
        return f"{self.path}/part={part_number}"

    def _read_parts(self, parts: list[_Part]) -> DataFrame:
        spark = self._job.spark
        schema = f"{self._schema}, part int"
        if not parts:
            return local_frame(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self._folder(part.number) for part in parts))


class SnapshotTable(AppendTable):
    """A small table that is fully replaced by each write."""

    def _make_room(self, parts: list[_Part]) -> tuple[list[_Part], list[_Part], int]:
        return [], [], 0


class PartitionOverwriteTable(AppendTable):
    """A table in which each write replaces all earlier rows for the ``key`` values it contains."""

    def __init__(self, job: StreamJob, name: str, schema: str, key: str):
        super().__init__(job, name, schema)
        self._key = key

    def _resolve(self, versioned_df: DataFrame, is_whole: bool) -> DataFrame:
        with_latest_part_df = versioned_df.withColumn(
            "last", F.max("part").over(Window.partitionBy(self._key))
        )
        return with_latest_part_df.filter(F.col("part") == F.col("last")).drop(
            "part", "last"
        )


class UpsertTable(AppendTable):
    """A table with one row per key, where each write upserts only the changed rows.

    The latest row for a key takes precedence. A row that satisfies ``deleted_when`` is a tombstone
    and deletes the key.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        keys: Sequence[str],
        deleted_when: str = "false",
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(job, name, schema, max_parts)
        self._keys = keys
        self._is_live = ~F.expr(deleted_when)

    def _resolve(self, versioned_df: DataFrame, is_whole: bool) -> DataFrame:
        value_cols = [name for name in self._columns.names if name not in self._keys]
        latest_df = versioned_df.groupBy(*self._keys).agg(
            *(F.max_by(c, "part").alias(c) for c in value_cols)
        )
        # Retain tombstones as long as older parts may still contain the deleted key.
        return latest_df.filter(self._is_live) if is_whole else latest_df
