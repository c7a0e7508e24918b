"""Streaming ingestion of item lines that records every line with its parse status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairsketch.plans.storage import make_folder
from fairsketch.sources.item_lines import MALFORMED, OK, classify_lines


class ItemIngest:
    """Routes lines to typed items, quarantined lines and blank lines.

    The three outputs are partitions of one streaming file sink, so a micro-batch commits to all of
    them atomically and exactly once. ``schema`` declares the stream's columns, including ``line``.
    With ``strict``, a malformed line fails the query instead of being quarantined.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, strict: bool = False
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._strict = strict
        make_folder(spark, f"{folder}/lines")

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            classify_lines(lines, self._strict)
            .writeStream.partitionBy("status")
            .option("checkpointLocation", f"{self._folder}/checkpoint")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(f"{self._folder}/lines", format="parquet")

    def catch_up(self, lines: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(lines, availableNow=True).awaitTermination()

    def items(self) -> DataFrame:
        """Return the typed table of valid items."""
        return self._lines().filter(F.col("status") == OK).drop("status", "line")

    def quarantined(self) -> DataFrame:
        """Return the raw malformed lines."""
        return self._lines().filter(F.col("status") == MALFORMED).drop("status", "item")

    def accounts(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the line count and the minimum and maximum valid item per ``by`` and status."""
        return (
            self._lines()
            .groupBy(*by, "status")
            .agg(
                F.count("*").alias("n_lines"),
                F.min("item").alias("min_item"),
                F.max("item").alias("max_item"),
            )
        )

    def _lines(self) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, item bigint, status string")
        return reader.parquet(f"{self._folder}/lines")
