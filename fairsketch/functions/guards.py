"""Helpers that control where expensive or error-raising expressions run in a query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Spark inlines a projected expression into every filter that references it. Such a filter cannot
    be pushed below the generator, so a wrapped expression (e.g. parsing) runs once per row.
    """
    return F.explode(F.array(value))


def fail_on_invalid_rows(
    df: DataFrame, is_invalid: Column, message: Column
) -> DataFrame:
    """Return ``df`` with a lazy check that raises ``message`` if a query uses an invalid row."""
    check = F.when(F.col("_is_bad"), F.raise_error(message)).otherwise(True)
    return (
        df.withColumn("_is_bad", add_pushdown_barrier(is_invalid))
        .filter(check)
        .drop("_is_bad")
    )
