"""Arrival batch tracking for jobs whose results depend on input order.

A source delivers its batches in ascending ``batch_no``, split arbitrarily across micro-batches. The
latest batch stays open, and its published results are updated, until a higher one arrives. Late
rows for a closed batch go to the job's quarantine. If the source has no ``batch_no`` column, each
micro-batch is one batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.plans.frames import collect_bounded
from fairsketch.plans.journal import Entry
from fairsketch.streaming.tables import AppendTable

MAX_BATCHES_AT_ONCE = 100_000
CLOSED_BATCH = "closed_batch"
NO_BATCH = "no_batch"


def with_batch_no(df: DataFrame, state: Entry) -> DataFrame:
    """Add the micro-batch epoch as ``batch_no`` unless the column already exists."""
    if "batch_no" in df.columns:
        return df
    return df.withColumn("batch_no", F.lit(state["epoch"]))


def collect_batch_numbers(df: DataFrame) -> list[int | None]:
    """Collect the distinct ``batch_no`` values in ``df``."""
    rows = collect_bounded(
        df.select("batch_no").distinct(), MAX_BATCHES_AT_ONCE, "batches"
    )
    return [row.batch_no for row in rows]


def rejection_reason(batch_no: int | None, open_batch_no: int | None) -> str | None:
    """Return the rejection reason for a null or closed batch, or None if the batch is accepted."""
    if batch_no is None:
        return NO_BATCH
    return (
        CLOSED_BATCH if open_batch_no is not None and batch_no < open_batch_no else None
    )


def rejection_reason_column(state: Entry) -> Column:
    """Return the column expression equivalent of ``rejection_reason``."""
    is_closed = F.col("batch_no") < state.get("open_batch_no")
    return F.when(F.isnull("batch_no"), NO_BATCH).when(is_closed, CLOSED_BATCH)


def admit_batches(df: DataFrame, state: Entry, quarantine: AppendTable) -> list[int]:
    """Return the open and new batch numbers in ``df`` in ascending order.

    The highest is recorded in ``state`` as the open batch. All other rows, whose batch is closed or
    null, are written to ``quarantine`` with their ``reason``.
    """
    batch_nos = collect_batch_numbers(df)
    admitted = sorted(
        n for n in batch_nos if not rejection_reason(n, state.get("open_batch_no"))
    )
    if len(admitted) < len(batch_nos):
        quarantine.write(
            df.withColumn("reason", rejection_reason_column(state)).dropna(
                subset="reason"
            )
        )
    if admitted:
        state["open_batch_no"] = admitted[-1]
    return admitted
