"""Job that runs a built-in analysis by name and writes its result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fairsketch.plans.reuse import materialize
from fairsketch.queries import (
    audits,
    frequencies,
    point_data,
    sketches,
    streams,
    training,
    whole_jobs,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        point_data,
        audits,
        training,
        frequencies,
        sketches,
        streams,
        whole_jobs,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_analysis(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Run a built-in analysis on the tables in ``data_dir`` and write the result to ``output``."""
    return materialize(ANALYSES[name](spark, data_dir), output)
