"""Exact diff of two nearly identical tables, without shuffling either table in full.

Each side is aggregated into an invertible Bloom lookup table (Eppstein et al., 2011), whose size
depends only on the number of differences it can decode. Subtracting the two cancels all common
rows, and the remainder is decoded by peeling, one hash shard per task.

A shard with too many differences fails to decode, but its cells give an estimate of their number.
Failed shards are retried once with a summary sized for that estimate. If the summaries of all tasks
combined would be larger than the rows, or the retry fails, only those shards fall back to exact row
counts. The result is always complete.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fairsketch.functions.peeling import (
    CELLS,
    LIMB_BITS,
    LIMB_SHIFTS,
    TABLE_BITS,
    TABLES,
    estimate_row_count,
    peel,
)
from fairsketch.plans.joins import broadcast_if_small
from fairsketch.plans.reuse import checkpointed
from fairsketch.validation import require_at_least

# Peeling succeeds up to a load factor of about 0.75; this leaves headroom for skewed shards.
ROWS_PER_SHARD = CELLS // 2
# Capacity for one difference in one task's summary takes as much space as this many input rows.
ROWS_PER_DIFFERENCE = 10
MAX_COLUMNS = 24


class ReconciliationResult(NamedTuple):
    """The ``differences``, each attempt's shard count, and the number of exactly counted shards."""

    differences: DataFrame
    summary_shards: list[int]
    counted_shards: int


def summarize_rows(df: DataFrame, shards: int) -> DataFrame:
    """``shard, cell, sums`` for a table of integer columns, which may hold nulls and repeats.

    Two summaries can be compared if they have equal ``shards``; each lists about ``ROWS_PER_SHARD``
    differences. Tasks aggregate before the shuffle.
    """
    require_at_least(1, shards=shards)
    words = _words(df)
    names = [f"word_{i}" for i in range(len(words) + 1)]
    hashed = df.select(_shard_column(df, shards), *words, F.xxhash64(*words)).toDF(
        "shard", *names
    )
    cells = [
        _extract_bits(names[-1], TABLE_BITS * table, TABLE_BITS) + (table << TABLE_BITS)
        for table in range(TABLES)
    ]
    limbs = [
        F.sum(_extract_bits(name, shift, LIMB_BITS))
        for name in names
        for shift in LIMB_SHIFTS
    ]
    grouped = hashed.withColumn("cell", F.explode(F.array(*cells))).groupBy(
        "shard", "cell"
    )
    return grouped.agg(F.array(F.count("*"), *limbs).alias("sums"))


def compare_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Subtract and decode two summaries, returning ``shard, n_rows, n_differing, peeled``.

    ``peeled`` is the input to ``extract_differing_rows``. It is null if the shard has too many
    differences to decode, in which case ``n_differing`` is an estimate. ``n_rows`` counts the
    shard's rows on both sides.
    """

    def decode_shard(cells: pa.Table) -> pa.Table:
        sums = (
            cells["sums"].combine_chunks().flatten().to_numpy().reshape(len(cells), -1)
        )
        residual = np.zeros((CELLS, sums.shape[1]), np.int64)
        np.add.at(
            residual, cells["cell"].to_numpy(), sums * cells["sign"].to_numpy()[:, None]
        )
        decoded = peel(residual)
        diff_rows = decoded and np.column_stack(decoded).tolist()
        return pa.table(
            {
                "shard": cells["shard"][:1],
                "n_rows": [int(sums[:, 0].sum()) // TABLES],
                "n_differing": [
                    (
                        len(diff_rows)
                        if decoded
                        else round(estimate_row_count(residual[:, 0]))
                    )
                ],
                "peeled": pa.array([diff_rows], pa.list_(pa.list_(pa.int64()))),
            }
        )

    combined = left.withColumn("sign", F.lit(1)).union(
        right.withColumn("sign", F.lit(-1))
    )
    schema = (
        "shard bigint, n_rows bigint, n_differing bigint, peeled array<array<bigint>>"
    )
    return combined.groupBy("shard").applyInArrow(decode_shard, schema)


def extract_differing_rows(comparison: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the differing rows of decoded shards, with ``surplus`` as left minus right count."""
    row = F.col("row")
    null_mask = F.col("row")[len(columns)]
    values = [
        F.when(F.getbit(null_mask, F.lit(i)) == 0, row[i]).alias(name)
        for i, name in enumerate(columns)
    ]
    surplus = row[len(columns) + 1].alias("surplus")
    return comparison.select(F.explode("peeled").alias("row")).select(*values, surplus)


def reconcile(
    left: DataFrame, right: DataFrame, expected: int = 4096
) -> ReconciliationResult:
    """Find the rows whose counts differ between the sides, with ``surplus`` as left minus right.

    Both sides must have the same integer columns, and each is scanned one to three times. The
    comparison is null-safe. ``expected`` is an initial estimate of the number of differing rows
    and only affects performance.
    """
    require_at_least(1, expected=expected)
    if "surplus" in left.columns:
        raise ValueError("the name 'surplus' is taken by the result")
    sides, shards = [left, right.select(left.columns)], math.ceil(
        expected / ROWS_PER_SHARD
    )
    diffs, shard_counts = [], []
    while True:
        comparison = checkpointed(
            compare_summaries(*(summarize_rows(s, shards) for s in sides))
        )
        diffs.append(extract_differing_rows(comparison, left.columns))
        shard_counts.append(shards)
        failed = comparison.filter(F.isnull("peeled"))
        totals = failed.agg(F.count("*"), F.sum("n_rows"), F.sum("n_differing"))
        n_failed, n_rows, n_differing = totals.first()
        if not n_failed:
            break
        failed = broadcast_if_small(failed.select("shard"), n_failed)
        sides = [
            side.join(failed, _shard_column(side, shards) == failed.shard, "semi")
            for side in sides
        ]
        n_tasks = left.rdd.getNumPartitions() + right.rdd.getNumPartitions()
        if (
            len(shard_counts) > 1
            or ROWS_PER_DIFFERENCE * n_differing * n_tasks > n_rows
        ):
            diffs.append(_exact_difference(*sides))
            break
        shards *= max(math.ceil(n_differing / n_failed / ROWS_PER_SHARD), 2)
    return ReconciliationResult(reduce(DataFrame.union, diffs), shard_counts, n_failed)


def _words(df: DataFrame) -> list[Column]:
    """Encode each column as a 64-bit word with nulls as 0, followed by a null bitmask."""
    is_integer = [isinstance(field.dataType, IntegralType) for field in df.schema]
    if not (0 < len(is_integer) <= MAX_COLUMNS and all(is_integer)):
        raise ValueError(
            f"expected 1 to {MAX_COLUMNS} integer columns, got {df.dtypes}"
        )
    columns = [df[name].cast("bigint") for name in df.columns]
    null_mask = sum(
        column.isNull().cast("bigint") * 2**i for i, column in enumerate(columns)
    )
    return [*(F.coalesce(column, F.lit(0)) for column in columns), null_mask]


def _shard_column(df: DataFrame, shards: int) -> Column:
    """Shard on checksum bits not used for cells. A multiple of ``shards`` subdivides each shard."""
    return F.shiftrightunsigned(F.xxhash64(*_words(df)), TABLES * TABLE_BITS) % shards


def _extract_bits(word: str, shift: int, n_bits: int) -> Column:
    return F.shiftrightunsigned(word, shift).bitwiseAND(2**n_bits - 1)


def _exact_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.withColumn("surplus", F.lit(1)).union(
        right.withColumn("surplus", F.lit(-1))
    )
    return (
        combined.groupBy(left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )
