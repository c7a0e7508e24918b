"""Accuracy reports that compare sketch estimates with exact counts.

Sketches are linear, so building one from exact counts is equivalent to building it item by item.
These reports therefore aggregate the counts once and derive every sketch and metric from them.
A ``pair`` argument is the result of ``sketch_pair``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.functions.hashing import (
    COUNT_MIN,
    COUNT_SKETCH,
    HashFamily,
    Sketch,
    sketch_pair,
)
from fairsketch.operators.frequencies import heavy_hitters, item_frequencies
from fairsketch.operators.ranking import first_k_rows
from fairsketch.operators.sketches import build_sketches, with_estimates
from fairsketch.plans.frames import local_frame
from fairsketch.plans.joins import broadcast_if_small
from fairsketch.validation import require_at_least

SketchPair = Mapping[str, Sketch]


def sketch_errors(
    freqs: DataFrame, pair: SketchPair, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the heavy hitters with both sketch estimates and their relative errors."""
    return with_errors(_estimated(heavy_hitters(freqs, k, by), freqs, pair, by))


def with_errors(estimates_df: DataFrame) -> DataFrame:
    """Add ``cm_error`` and ``cs_error``: each estimate's absolute error divided by ``freq``."""
    error_cols = {
        f"{kind}_error": _absolute_error(kind) / F.col("freq") for kind in ("cm", "cs")
    }
    return estimates_df.withColumns(error_cols)


def with_mean_errors(errors_df: DataFrame) -> DataFrame:
    """Add the global averages ``mean_cm_error`` and ``mean_cs_error`` to every row."""
    mean_cols = [F.avg(name).alias(f"mean_{name}") for name in ("cm_error", "cs_error")]
    with_means_df = errors_df.withColumn(
        "_means", errors_df.agg(F.struct(*mean_cols)).scalar()
    )
    return with_means_df.select(*errors_df.columns, "_means.*")


def summarize_errors(errors_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``sketch_errors`` output to one row per key, with totals and mean errors."""
    total_cols = [
        F.max(name).alias(name) for name in ("processed", "n_distinct", "n_hitters")
    ]
    report_df = errors_df.groupBy(*by).agg(*total_cols, *_mean_errors())
    return report_df.fillna(0, report_df.columns[len(by) :])


def heavy_hitter_report(
    freqs: DataFrame, pair: SketchPair, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Report total, distinct and heavy-hitter counts and mean heavy-hitter errors per key."""
    return summarize_errors(sketch_errors(freqs, pair, k, by), by)


def top_k_listing(
    freqs: DataFrame, sketch: Sketch, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` items per key with their ``estimate``, numbered by item in ``list_no``.

    Unlike ``heavy_hitters``, this breaks ties at the cutoff in favor of the smaller item.
    """
    top_k_df = first_k_rows(freqs, [F.desc("freq"), "item"], k, by)
    numbered_df = first_k_rows(top_k_df, ["item"], k, by).withColumnRenamed(
        "place_no", "list_no"
    )
    return _estimated(numbered_df, freqs, {"estimate": sketch}, by)


def sketch_shape_sweep(
    freqs: DataFrame,
    family: HashFamily,
    depths: Sequence[int],
    widths: Sequence[int],
    k: int,
) -> DataFrame:
    """Compute both sketches' mean heavy-hitter error for each combination of depth and width."""
    trials = {shape: sketch_pair(*shape, family) for shape in product(depths, widths)}
    report_df = _compare_trials(
        freqs, trials, "sketch_depth int, sketch_width int", [k]
    )
    return report_df.drop("k", "n_hitters")


def hash_family_trials(
    freqs: DataFrame,
    families: Sequence[HashFamily],
    depth: int,
    width: int,
    ks: Sequence[int],
) -> DataFrame:
    """Compute both sketches' mean heavy-hitter error for each combination of hash family and k."""
    trials = {(family.name,): sketch_pair(depth, width, family) for family in families}
    return _compare_trials(freqs, trials, "family_name string", ks)


def sketch_error_by_frequency(freqs: DataFrame, pair: SketchPair) -> DataFrame:
    """Compute mean relative and max absolute error of all items per power-of-two frequency bin."""
    band_low = F.expr("shiftleft(1L, length(bin(freq)) - 1) AS band_low")
    max_errors = [
        F.max(_absolute_error(kind)).alias(f"{kind}_max_miss") for kind in ("cm", "cs")
    ]
    return (
        with_errors(_estimated(freqs, freqs, pair))
        .groupBy(band_low)
        .agg(F.count("*").alias("n_items"), *_mean_errors(), *max_errors)
    )


def sketch_top_k_recall(
    freqs: DataFrame, families: Sequence[HashFamily], depth: int, width: int, k: int
) -> DataFrame:
    """Compute top-``k`` precision and recall per hash family and sketch kind, including ties."""
    require_at_least(1, k=k)
    kth_freq = freqs.orderBy(F.desc("freq")).limit(k).agg(F.min("freq")).scalar()
    labeled_df = freqs.withColumn("is_true", F.col("freq") >= kth_freq)
    unpivot_sql = (
        f"stack(2, '{COUNT_MIN}', double(cm_estimate), '{COUNT_SKETCH}', cs_estimate)"
    )
    estimate_dfs = [
        _estimated(labeled_df, freqs, sketch_pair(depth, width, family))
        .selectExpr("is_true", f"{unpivot_sql} AS (sketch_kind, estimate)")
        .withColumn("family_name", F.lit(family.name))
        for family in families
    ]
    # Rank items using a histogram of their estimates, whose size is bounded by the sketch.
    trial_keys = ["family_name", "sketch_kind"]
    rank_window = Window.partitionBy(*trial_keys).orderBy(F.desc("estimate"))
    counts_df = (
        reduce(DataFrame.unionByName, estimate_dfs)
        .groupBy(*trial_keys, "estimate")
        .agg(F.count("*").alias("n"), F.count_if("is_true").alias("n_true"))
        .withColumn("is_reported", F.sum("n").over(rank_window) - F.col("n") < k)
        .groupBy(*trial_keys)
        .agg(
            F.expr("sum(n_true) AS n_true"),
            F.expr("sum(n) FILTER (WHERE is_reported) AS n_reported"),
            F.expr("sum(n_true) FILTER (WHERE is_reported) AS n_both"),
        )
    )
    rows = list(
        product([family.name for family in families], (COUNT_MIN, COUNT_SKETCH))
    )
    return (
        local_frame(freqs.sparkSession, rows, "family_name string, sketch_kind string")
        .join(broadcast_if_small(counts_df, len(rows)), trial_keys, "left")
        .fillna(0)
        .withColumn("hit_precision", F.try_divide("n_both", "n_reported"))
        .withColumn("hit_recall", F.try_divide("n_both", "n_true"))
    )


def threshold_sweep(
    items: DataFrame, thresholds: Sequence[int], pair: SketchPair, k: int
) -> DataFrame:
    """Build a heavy-hitter report per ``threshold``, to help decide how much of a stream to read.

    As on a live stream, whole batches are consumed in ``batch_no`` order until the item count
    reaches the threshold.
    """
    require_at_least(1, threshold=min(thresholds))
    counts_df = item_frequencies(
        items.filter(F.col("batch_no").isNotNull()), ["batch_no"]
    )
    preceding_count = F.sum("n").over(Window.orderBy("batch_no")) - F.col("n")
    cutoffs_df = (
        counts_df.groupBy("batch_no")
        .agg(F.sum("freq").alias("n"))
        .withColumn("earlier", preceding_count)
        .withColumn(
            "threshold", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .filter(F.col("earlier") < F.col("threshold"))
        .groupBy("threshold")
        .agg(F.max("batch_no").alias("last_batch_no"))
        .agg(F.collect_list(F.struct("threshold", "last_batch_no")))
    )
    by = ["threshold", "last_batch_no"]
    freqs = (
        counts_df.withColumn("_stops", cutoffs_df.scalar())
        .select(*counts_df.columns, F.inline_outer("_stops"))
        .filter(F.col("batch_no") <= F.col("last_batch_no"))
        .groupBy(*by, "item")
        .agg(F.sum("freq").alias("freq"))
    )
    return heavy_hitter_report(freqs, pair, k, by)


def _estimated(
    requests: DataFrame,
    freqs: DataFrame,
    sketches: Mapping[str, Sketch],
    by: Sequence[str] = (),
) -> DataFrame:
    return with_estimates(
        requests, build_sketches(freqs, sketches, by, "freq"), sketches, by
    )


def _absolute_error(kind: str) -> Column:
    return F.abs(F.col("freq") - F.col(f"{kind}_estimate"))


def _mean_errors() -> list[Column]:
    return [F.avg(name).alias(name) for name in ("cm_error", "cs_error")]


def _compare_trials(
    freqs: DataFrame,
    trials: Mapping[tuple, SketchPair],
    label_schema: str,
    ks: Sequence[int],
) -> DataFrame:
    """Return one row of mean errors per labeled sketch pair and k, all from the same counts."""
    sketches = {
        f"{name}_{trial_no}": sketch
        for trial_no, pair in enumerate(trials.values())
        for name, sketch in pair.items()
    }
    stack_args = ", ".join(
        f"{n}, cm_estimate_{n}, cs_estimate_{n}" for n in range(len(trials))
    )
    hitters_df = heavy_hitters(freqs, max(ks)).select("item", "freq", "freq_rank")
    estimates_df = _estimated(hitters_df, freqs, sketches).selectExpr(
        "*",
        f"stack({len(trials)}, {stack_args}) AS (trial_no, cm_estimate, cs_estimate)",
    )
    errors = (
        with_errors(estimates_df)
        .withColumn("k", F.explode(F.lit(list(ks))))
        .filter(F.col("freq_rank") <= F.col("k"))
        .groupBy("trial_no", "k")
        .agg(F.count("*").alias("n_hitters"), *_mean_errors())
    )
    rows = [(trial_no, *label, k) for trial_no, label in enumerate(trials) for k in ks]
    grid = local_frame(freqs.sparkSession, rows, f"trial_no int, {label_schema}, k int")
    report = grid.join(
        broadcast_if_small(errors, len(rows)), ["trial_no", "k"], "left"
    ).fillna(0)
    return report.select(*grid.columns[1:], "n_hitters", "cm_error", "cs_error")
