"""Exact running counts over a stream.

State grows with the data and is kept in Spark's state store, so a micro-batch touches only its own
keys. Results do not depend on row order or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.frequencies import item_frequencies
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached
from fairsketch.streaming.job import GrowingStateJob
from fairsketch.streaming.tables import AppendTable, UpsertTable

UPDATE_SCHEMA = "update_id bigint, batch_no int, item bigint, weight bigint"


class RunningFrequencies(GrowingStateJob):
    """Counts every ``item`` since the start of the stream and upserts the counts that changed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = UpsertTable(self, "counts", "item bigint, freq bigint", ["item"])

    def plan(self, stream: DataFrame) -> DataFrame:
        return item_frequencies(stream)

    def process(self, batch: DataFrame, state: Entry) -> None:
        self.counts.write(batch)


class MessageFrequencies(GrowingStateJob):
    """Counts deduplicated messages, no matter how often or how late they are redelivered.

    The deduplication key is ``line_id`` and ``item``. For each item, ``counts`` holds the number of
    distinct messages (``freq``) and the number of duplicate rows (``n_resent``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "item bigint, freq bigint, n_resent bigint"
        self.counts = UpsertTable(self, "counts", schema, ["item"])

    def plan(self, stream: DataFrame) -> DataFrame:
        messages = stream.select("line_id", "item")
        deduplicated = messages.dropDuplicates().selectExpr(
            "item", "1 AS freq", "-1 AS n_resent"
        )
        deltas = deduplicated.union(
            messages.selectExpr("item", "0 AS freq", "1 AS n_resent")
        )
        return deltas.groupBy("item").agg(
            *(F.sum(name).alias(name) for name in deltas.columns[1:])
        )

    def process(self, batch: DataFrame, state: Entry) -> None:
        self.counts.write(batch)


class NetWeights(GrowingStateJob):
    """Merges weighted updates and retractions into a table of net weights per item.

    Updates are deduplicated by ``update_id``, or by content if the id is null. An item is deleted
    when its net weight is zero. Updates with a null item or weight are quarantined.
    ``last_batch_no`` is null if the source has no ``batch_no``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "item bigint, net_weight bigint, last_batch_no int"
        self.weights = UpsertTable(
            self, "weights", schema, ["item"], deleted_when="net_weight = 0"
        )
        self.quarantine = AppendTable(
            self, "quarantine", f"{UPDATE_SCHEMA}, reason string"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        if "batch_no" not in stream.columns:
            stream = stream.withColumn("batch_no", F.lit(None).cast("int"))
        reason = F.when(F.isnull("item"), "no_item").when(
            F.isnull("weight"), "no_weight"
        )
        payload = F.struct(
            "update_id", "batch_no", "item", "weight", reason.alias("reason")
        )
        extra_dedup_keys = {
            "invalid": F.when(reason.isNotNull(), payload),
            "unnamed": F.when(F.isnull("update_id"), payload),
        }
        return (
            stream.withColumns(extra_dedup_keys)
            .dropDuplicates(["update_id", *extra_dedup_keys])
            .groupBy("item", "invalid")
            .agg(
                F.sum("weight").alias("net_weight"),
                F.max("batch_no").alias("last_batch_no"),
            )
        )

    def process(self, batch: DataFrame, state: Entry) -> None:
        with cached(batch):
            self.weights.write(batch.filter(F.isnull("invalid")))
            self.quarantine.write(batch.dropna(subset="invalid").select("invalid.*"))
