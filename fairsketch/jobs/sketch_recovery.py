"""Streaming job that maintains a fixed-size sketch of updates and retractions for reporting."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.recovery import TABLE_SPECS, RecoverableSketch, Summary
from fairsketch.plans.journal import Entry
from fairsketch.plans.reuse import cached, materialize
from fairsketch.plans.storage import list_names
from fairsketch.streaming.job import StreamJob
from fairsketch.streaming.tables import SnapshotTable

UPDATE_SCHEMA = "item bigint, weight bigint"


class SketchRecoveryJob(StreamJob):
    """Maintains a sketch of an unordered ``item, weight`` stream without storing any items.

    Rows with a null item or weight are dropped. Duplicate rows and zero weights count as updates.
    """

    def __init__(self, spark: SparkSession, folder: str, sketch: RecoverableSketch):
        super().__init__(spark, folder, **asdict(sketch))
        self._sketch = sketch
        self._tables = [
            SnapshotTable(self, spec.name, spec.schema) for spec in TABLE_SPECS
        ]

    def process(self, batch: DataFrame, state: Entry) -> None:
        updates = batch.dropna(subset=["item", "weight"]).groupBy("item")
        with cached(
            updates.agg(F.count("*").alias("n"), F.sum("weight").alias("net"))
        ) as net_df:
            totals = net_df.agg(
                F.sum("n").alias("n_updates"), F.sum("net").alias("total_weight")
            )
            for name, total in totals.first().asDict().items():
                state[name] = state.get(name, 0) + (total or 0)
            merged = self.summary().merge(self._sketch.summarize(net_df))
            for table, cells_df in zip(self._tables, merged):
                table.write(cells_df)

    def summary(self) -> Summary:
        """Read the stored summary of all updates processed so far."""
        return Summary(*(table.read() for table in self._tables))

    def write_report(self, path: str) -> DataFrame:
        """Write the current heavy hitters with the exact ``n_updates`` and ``total_weight``."""
        with self.snapshot() as state:
            summary = self.summary()
        totals = {name: state.get(name, 0) for name in ("n_updates", "total_weight")}
        columns = {name: F.lit(total).cast("bigint") for name, total in totals.items()}
        return materialize(self._sketch.heavy_items(summary).withColumns(columns), path)


def run_sketch_recovery(
    spark: SparkSession, source: str, share: float, output: str, outliers: int = 10
) -> DataFrame:
    """Ingest new files of updates and retractions, and report the cumulative heavy hitters.

    Lines in ``source`` have the format ``item,weight``; malformed lines are skipped. A later run
    with the same ``output`` resumes from the stored summary and writes an additional report.
    """
    job = SketchRecoveryJob(
        spark, f"{output}/state", RecoverableSketch(share, outliers)
    )
    job.catch_up(spark.readStream.csv(source, UPDATE_SCHEMA, mode="DROPMALFORMED"))
    n_reports = sum(name.startswith("report-") for name in list_names(spark, output))
    return job.write_report(f"{output}/report-{n_reports}")
