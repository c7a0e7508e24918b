"""Job that reads an integer stream up to a threshold and reports its heavy hitters."""

import itertools

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.hashing import HashFamily, sketch_pair
from fairsketch.jobs.runs import record_run
from fairsketch.operators.frequencies import heavy_hitters
from fairsketch.operators.sketch_accuracy import summarize_errors, with_errors
from fairsketch.operators.sketches import build_sketches, with_estimates
from fairsketch.plans.joins import broadcast_if_small
from fairsketch.plans.reuse import materialize
from fairsketch.plans.storage import exists
from fairsketch.sources.item_lines import read_item_stream
from fairsketch.sources.sketch_store import with_sketch_metadata
from fairsketch.streaming.threshold import ThresholdCounter
from fairsketch.validation import require_at_least


class HeavyHitterJob:
    """Counts a stream in whole batches up to ``threshold`` items, then evaluates both sketches.

    The counts, quarantine and checkpoint are stored in ``output``/``state``, so a new job with the
    same ``output`` resumes where the previous one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        threshold: int,
        depth: int,
        width: int,
        k: int,
        output: str,
        family: HashFamily | None = None,
    ):
        require_at_least(1, threshold=threshold, depth=depth, width=width, k=k)
        self._spark = spark
        self._pair = sketch_pair(depth, width, family)
        self._k = k
        self._output = output
        self._source: str | None = None
        self.results: str | None = None
        self.counter = ThresholdCounter(spark, f"{output}/state", threshold)

    def consume(
        self,
        source: str,
        follow: bool = False,
        timeout: float | None = None,
        files_per_batch: int | None = None,
    ) -> bool:
        """Read a directory of text files or a socket, and return whether the threshold is reached.

        For a directory, only existing files are read unless ``follow`` is set. A batch consists of
        ``files_per_batch`` consecutive files if given, otherwise one ``batch_no=`` partition if the
        directory is partitioned, otherwise all new files at each trigger. A partition may keep
        receiving files until a higher-numbered one appears.
        """
        self._source = source
        lines = read_item_stream(
            self._spark, source, files_per_batch=files_per_batch
        ).drop("port")
        if files_per_batch:
            lines = lines.drop("batch_no")
        if follow or source.startswith("socket:"):
            self.counter.run_until_done(lines, timeout)
        elif files_per_batch:
            self.counter.run_until_done(lines, timeout, availableNow=True)
        else:
            self.counter.catch_up(lines)
        return self.counter.has_reached

    def publish(self) -> DataFrame:
        """Write ``sketches``, ``hitters``, ``report`` and ``listing`` to a new ``results-<n>``.

        Both sketches are built from the stored counts, so they cover the same batches as those
        counts. The listing contains at most k items, ordered by item. ``run.json`` records the
        source and parameters, and ``self.results`` is set to the new directory. Returns every heavy
        hitter with a ``listed`` flag and the report metrics.
        """
        candidate_dirs = (
            f"{self._output}/results-{index}" for index in itertools.count(1)
        )
        results_dir = next(
            path for path in candidate_dirs if not exists(self._spark, path)
        )

        freqs = self.counter.frequencies().drop("port")
        cells = build_sketches(self.counter.taken.read(), self._pair, weight="freq")
        cells = materialize(
            with_sketch_metadata(cells, self._pair), f"{results_dir}/sketches"
        )
        cells = cells.select("sketch", "hash_row", "bucket_no", "counter")
        estimates = with_estimates(heavy_hitters(freqs, self._k), cells, self._pair)
        hitters = materialize(with_errors(estimates), f"{results_dir}/hitters")

        reached = (F.col("processed") >= self.counter.threshold).alias("reached")
        report = materialize(
            summarize_errors(hitters).select("*", reached), f"{results_dir}/report"
        )
        counts = hitters.select("item", "freq", "cm_estimate")
        top_k = counts.orderBy(F.desc("freq"), "item").limit(self._k)
        listing = materialize(top_k.orderBy("item"), f"{results_dir}/listing")

        metrics = report.first()
        self._record(results_dir, metrics)

        listed = broadcast_if_small(
            listing.selectExpr("item", "true AS listed"), self._k
        )
        metric_names = (
            "processed",
            "n_distinct",
            "n_hitters",
            "reached",
            "cm_error",
            "cs_error",
        )
        metric_cols = {
            name: F.lit(metrics[name]).cast(report.schema[name].dataType)
            for name in metric_names
        }
        return (
            counts.join(listed, "item", "left").fillna(False).withColumns(metric_cols)
        )

    def _record(self, results_dir: str, metrics: Row) -> None:
        sketch, self.results = self._pair["cm_estimate"], results_dir
        record_run(
            self._spark,
            results_dir,
            job_name="stream_heavy_hitters",
            source_path=self._source,
            k=self._k,
            threshold=self.counter.threshold,
            sketch_depth=sketch.depth,
            sketch_width=sketch.width,
            family_name=sketch.family.name,
            n=metrics.processed,
            cm_error=metrics.cm_error,
            cs_error=metrics.cs_error,
        )


def run_heavy_hitters(
    spark: SparkSession,
    source: str,
    threshold: int,
    depth: int,
    width: int,
    k: int,
    output: str,
    follow: bool = False,
    timeout: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume ``source`` until the threshold or end of input, then publish the heavy hitters."""
    job = HeavyHitterJob(spark, threshold, depth, width, k, output)
    job.consume(source, follow, timeout, files_per_batch)
    return job.publish()
