"""Base classes for streaming jobs that keep a checkpoint, journal and result tables in a folder."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fairsketch.plans.journal import Entry, Journal
from fairsketch.plans.settings import default_settings
from fairsketch.plans.storage import is_local

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Use RocksDB to keep unbounded state on executor disks rather than on the JVM heap.
LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": _ROCKSDB_PROVIDER,
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# An availableNow run ends before Spark takes a background snapshot. With changelog checkpointing,
# each run would first have to replay the changelogs of all previous runs.
CATCH_UP_SETTINGS = {f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "false"}


class StreamJob(ABC):
    """A streaming query with exactly-once micro-batch semantics.

    A micro-batch writes new parts to the job's tables, then commits one journal entry that lists
    those parts and holds the job's small ``state``. Nothing is visible before the commit, so an
    interrupted micro-batch is safe to retry, and one that Spark replays after its commit is
    skipped. ``folder`` must be on shared storage.
    """

    output_mode = "append"
    spark_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str, **settings):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(
            spark, f"{folder}/journal", {"job": type(self).__name__} | settings
        )
        self._running = threading.local()

    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including stateful ones."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, state: Entry) -> None:
        """Write one micro-batch of ``plan`` output to the tables and update ``state``."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.plan(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_micro_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = dict(self.spark_settings)
        if is_local(self.spark):
            # Each shuffle partition has its own state store, so avoid hundreds in local mode.
            settings["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        # The query copies the session config on start, so the settings can be restored afterwards.
        with default_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    @property
    def state(self) -> Entry:
        """The last committed state, or the pending state inside a transaction."""
        pending = getattr(self._running, "state", None)
        return self._journal.last() if pending is None else pending

    @contextmanager
    def snapshot(self) -> Iterator[Entry]:
        """Pin all table reads in the block to a single commit, even while the job is running."""
        self._running.state = self._journal.last()
        try:
            yield self._running.state
        finally:
            self._running.state = None

    @contextmanager
    def transaction(self) -> Iterator[Entry]:
        """Atomically commit the block's table writes and state changes."""
        with self.snapshot() as state:
            yield state
            self._journal.append(state)

    def _run_micro_batch(self, batch: DataFrame, epoch: int) -> None:
        last_epoch = self.state.get("epoch", -1)
        if epoch not in (last_epoch, last_epoch + 1):
            raise RuntimeError(
                f"the checkpoint and the journal in {self.folder} do not match"
            )
        if epoch == last_epoch:
            # Already committed, but the replayed batch must still run to update the state stores.
            batch.write.format("noop").mode("append").save()
            return
        with self.transaction() as state:
            state["epoch"] = epoch
            self.process(batch, state)


class GrowingStateJob(StreamJob, ABC):
    """A job whose ``plan`` keeps one row per key in the state store and emits only updated rows."""

    output_mode = "update"
    spark_settings = LARGE_STATE_SETTINGS
