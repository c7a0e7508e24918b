"""Mix sources to target weights by hash-threshold sampling, without Python workers or sorting rows.

A source's target is met by full epochs over it, plus one extra copy of each document whose hash is
below a threshold. A histogram of sizes by hash bucket locates the bucket in which the budget runs
out. Only that bucket is subdivided, level by level, until it contains a single document.

Sources may have high cardinality, as web domains do: they stay in a DataFrame and are never
collected into a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.llm.tables import (
    SaveFunction,
    skew_safe_left_join,
    materialize,
    text_or_empty,
    workspace,
)

LEVEL_BITS = 10
HASH_BITS = 6 * LEVEL_BITS
# monotonically_increasing_id stores the row's position within its partition in this many low bits.
POSITION_BITS = 33

# Maps a source's name and zero-based position (code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def word_count() -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Look up weights by source name; the key ``None`` matches the null source."""

    def get_weight(source: Column, position: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def get_weight(source: Column, position: Column) -> Column:
        return F.lit(list(cycle))[(position % len(cycle)).cast("int")]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target`` and sampling parameters.

    The budget, ``budget_share`` times the total ``size`` (word count by default), is split across
    sources by weight. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources. A source misses its target by at most half a
    document. Mixes with the same seed are nested: a larger budget selects a superset of what a
    smaller one does.

    A null source is treated like any other. Texts are counted in full, whatever their length; a
    null text or size counts as 0, as does a null or negative weight. Rows with the same source and
    ``doc_id``, including null, are sampled together. Other columns are ignored, and empty input
    produces empty output.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    size = F.coalesce(word_count() if size is None else size, F.lit(0)).cast("long")
    with workspace(docs.sparkSession, "mixing") as save:
        rows = save(
            docs.select(
                "source", size.alias("size"), _sampling_hash(F.lit(seed)).alias("draw")
            )
        )
        sources = save(_assign_source_weights(rows, weights, save))
        plan = save(_compute_targets(sources, budget_share, max_epochs))
        for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
            plan = save(_refine_thresholds(plan, rows, shift))
            if plan.filter(F.col("owed") > 0).isEmpty():
                break
            rows = save(_filter_boundary_rows(rows, plan, shift))
        return materialize(
            plan.drop("owed").withColumn("seed", F.lit(seed)), "mix-plan"
        )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, with ``source_size, target`` and its number of ``copies``.

    Rows whose source is missing from the plan get zero copies.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source")
    extra_copy = (_sampling_hash(F.col("seed")) < F.col("threshold")).cast("int")
    copies = F.coalesce(F.col("epochs") + extra_copy, F.lit(0))
    joined = skew_safe_left_join(rows, plan, ["source"], "n_docs")
    return joined.select("doc", "source_size", "target", copies.alias("copies"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mix by emitting each row, unchanged, as many times as the plan specifies."""
    return with_copy_counts(docs, plan).select(
        F.inline(F.array_repeat("doc", F.col("copies")))
    )


def _sampling_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed, "source", "doc_id"), 64 - HASH_BITS)


def _assign_source_weights(
    rows: DataFrame, weights: WeightFunction, save: SaveFunction
) -> DataFrame:
    """Aggregate the rows by source and assign each source its weight.

    Sources are numbered within each range partition, so only one count per partition goes through
    the global window.
    """
    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    ordered = save(sources).orderBy(F.asc_nulls_last("source"))
    ordered = save(ordered.withColumn("id", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("range_no", F.shiftright("id", POSITION_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    offsets = (
        ordered.groupBy("range_no")
        .count()
        .select("range_no", partition_offset.alias("before"))
    )
    position = F.col("before") + F.col("id") % 2**POSITION_BITS
    weight = F.greatest(weights(F.col("source"), position), F.lit(0.0))
    with_offsets = ordered.join(F.broadcast(offsets), "range_no")
    return with_offsets.select(*sources.columns, weight.alias("weight"))


def _solve_size_per_weight(
    sources: DataFrame, budget_share: float, cap: Column
) -> float:
    """Solve for the size per unit of weight by water-filling, with one aggregation per iteration.

    The excess of capped sources is redistributed until no further source reaches its cap.
    """
    weight, level = F.col("weight"), 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if not next_level > level:
            return level
        level = next_level


def _compute_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and the remaining size (``owed``)."""
    size = F.col("source_size")
    cap = size * float(max_epochs)
    uncapped_target = F.col("weight") * _solve_size_per_weight(
        sources, budget_share, cap
    )
    targets = sources.withColumn("target", F.least(cap, uncapped_target))
    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int")
    return targets.select(
        "source",
        "n_docs",
        "source_size",
        "target",
        epochs.alias("epochs"),
        F.lit(0).cast("long").alias("threshold"),
        (F.col("target") - epochs * size).alias("owed"),
    )


def _refine_thresholds(plan: DataFrame, rows: DataFrame, shift: int) -> DataFrame:
    """Move each unresolved threshold to the bucket of ``2 ** shift`` hashes where its budget runs out."""
    histogram = rows.groupBy("source", F.shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("size"),
        (F.min("draw") == F.max("draw")).alias("indivisible"),
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    histogram = histogram.withColumn("before", cumulative_size - F.col("size"))
    remaining = F.col("owed") - F.col("before")
    rounds_up = F.col("indivisible") & (2 * remaining >= F.col("size"))
    refined = (
        skew_safe_left_join(histogram, plan, ["source"], "n_docs")
        .filter((remaining > 0) & (remaining <= F.col("size")))
        .withColumns(
            {
                "threshold": F.shiftleft(
                    F.col("bucket") + rounds_up.cast("long"), shift
                ),
                "owed": F.when(F.col("indivisible"), 0.0).otherwise(remaining),
            }
        )
    )
    return plan.filter(F.col("owed") <= 0).unionByName(refined.select(plan.columns))


def _filter_boundary_rows(rows: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    in_boundary_bucket = F.shiftright("draw", shift) == F.shiftright("threshold", shift)
    joined = skew_safe_left_join(rows, plan, ["source"], "n_docs")
    return joined.filter((F.col("owed") > 0) & in_boundary_bucket).select(rows.columns)
