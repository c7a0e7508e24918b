"""Run metadata for individual jobs, and a catalog that indexes multiple runs."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fairsketch.plans import storage

RUN_FILE = "run.json"
RUN_SCHEMA = (
    "job_name string, source_path string, min_partitions int, k int, max_rounds int, seed bigint, "
    "threshold bigint, sketch_depth int, sketch_width int, family_name string, "
    "n bigint, centers string, phi double, cm_error double, cs_error double"
)


def record_run(spark: SparkSession, folder: str, **fields) -> None:
    """Write a run's source, parameters and key metrics next to its report, as its final step."""
    storage.write_text_atomically(spark, f"{folder}/{RUN_FILE}", json.dumps(fields))


class RunCatalog:
    """Stores the reports of numbered runs in one directory, with an index of their metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        storage.make_folder(spark, f"{folder}/index")

    def store(self, run_no: int, job: Callable[[str], str]) -> None:
        """Run ``job`` unless this run is already in the catalog.

        ``job`` receives a new output directory and returns the directory of its report. A run is
        indexed only after it completes, so an interrupted run is rerun from scratch.
        """
        entry_path = f"{self._folder}/index/run_no={run_no}/{RUN_FILE}"
        if not storage.exists(self._spark, entry_path):
            report_path = job(f"{self._folder}/run-{run_no}-{uuid.uuid4().hex}")
            record = json.loads(
                storage.read_text(self._spark, f"{report_path}/{RUN_FILE}")
            )
            storage.write_text_atomically(
                self._spark,
                entry_path,
                json.dumps(record | {"report_path": report_path}),
            )

    def runs(self) -> DataFrame:
        """Return one row per completed run, reading only the index. Unrecorded fields are null."""
        reader = self._spark.read.schema(
            f"{RUN_SCHEMA}, report_path string, run_no int"
        )
        records = reader.json(
            f"{self._folder}/index", pathGlobFilter=RUN_FILE, mode="FAILFAST"
        )
        return records.select("run_no", *records.columns[:-1])
