"""Job that lists the rows that differ between two stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairsketch.operators.reconciliation import reconcile
from fairsketch.plans.reuse import materialize


def run_reconciliation(
    spark: SparkSession, left: str, right: str, columns: Sequence[str], output: str
) -> DataFrame:
    """Compare two nearly equal Parquet tables by some integer columns, and store the difference."""
    tables = (spark.read.parquet(path).select(*columns) for path in (left, right))
    return materialize(reconcile(*tables).differences, output)
