"""Build, query, merge and evaluate sketches of the recorded feeds."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.hashing import Sketch
from fairsketch.operators import feed_statistics, set_summaries, sketch_accuracy
from fairsketch.operators.ranges import HIGHEST_ITEM, LOWEST_ITEM, RangeSketch
from fairsketch.operators.sketches import build_sketch, estimate, densify_cells
from fairsketch.plans.reuse import materialize
from fairsketch.plans.storage import new_folder
from fairsketch.queries.tables import (
    SKETCH_DEPTH,
    SKETCH_WIDTH,
    WIDE_SKETCH_WIDTH,
    Tables,
)
from fairsketch.sources.sketch_store import (
    load_sketches,
    merge_sketches,
    store_sketches,
)

BATCHES_PER_PERIOD = 4
PROBE_RADIUS = 100


def count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense Count-Min sketch from the weighted updates."""
    tables = Tables(spark, data_dir)
    return _build_updates_sketch(tables, tables.count_min())


def count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense Count Sketch from the weighted updates; retractions cancel insertions."""
    tables = Tables(spark, data_dir)
    return _build_updates_sketch(tables, tables.count_sketch())


def estimate_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probe frequencies with a Count-Min sketch of all feeds; never underestimates."""
    tables = Tables(spark, data_dir)
    return _estimate_probes(tables, tables.count_min())


def estimate_count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probe frequencies with a Count Sketch of depth 4; estimates may be negative."""
    tables = Tables(spark, data_dir)
    return _estimate_probes(tables, tables.count_sketch(depth=4))


def sketch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both sketches' estimates, relative errors and mean errors for the top 30 items."""
    tables = Tables(spark, data_dir)
    sketches = tables.sketches(depth=6, width=1000)
    errors = sketch_accuracy.sketch_errors(tables.frequencies(), sketches, 30)
    errors = errors.select("item", "freq", *sketches, "cm_error", "cs_error")
    return sketch_accuracy.with_mean_errors(errors)


def top_k_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's top ten items in numeric order, with exact and estimated frequencies."""
    tables = Tables(spark, data_dir)
    freqs = tables.frequencies("port")
    top_items = sketch_accuracy.top_k_listing(freqs, tables.count_min(), 10, ["port"])
    return top_items.selectExpr(
        "port", "item", "list_no", "freq", "estimate AS cm_estimate"
    )


def heavy_hitter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's size and the accuracy of its two sketches on its top ten items."""
    tables = Tables(spark, data_dir)
    sketches = tables.sketches()
    return sketch_accuracy.heavy_hitter_report(
        tables.frequencies("port"), sketches, 10, ["port"]
    )


def merge_stored_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both sketches per feed and batch, then merge the stored sketches by period."""
    tables = Tables(spark, data_dir)
    sketches = tables.sketches()
    path = f"{new_folder(spark, 'batch-sketches')}/cells"
    store_sketches(tables.items(), list(sketches.values()), ["port", "batch_no"], path)
    period_no = (
        F.floor(F.col("batch_no") / BATCHES_PER_PERIOD).cast("int").alias("period_no")
    )
    return merge_sketches(load_sketches(spark, path), [period_no])


def sketch_shape_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate error on the top 30 items over a grid of depths and widths to size a sketch."""
    tables = Tables(spark, data_dir)
    return sketch_accuracy.sketch_shape_sweep(
        tables.frequencies(),
        tables.families()["base"],
        (1, 3, 4, 9),
        (16, 128, 1024, 8192),
        30,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy on the top ten items after reading 10%, 25%, 50% and 100% of the lines."""
    tables = Tables(spark, data_dir)
    num_lines = tables.read("item_lines").count()
    thresholds = [max(1, math.ceil(num_lines / divisor)) for divisor in (10, 4, 2, 1)]
    sketches = tables.sketches()
    return sketch_accuracy.threshold_sweep(tables.items(), thresholds, sketches, 10)


def hash_family_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the error on the top 5, 10 and 50 items varies across hash families."""
    tables = Tables(spark, data_dir)
    families = list(tables.families().values())
    return sketch_accuracy.hash_family_trials(
        tables.frequencies(), families, SKETCH_DEPTH, SKETCH_WIDTH, (5, 10, 50)
    )


def sketch_error_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both sketches' errors by frequency band to show where estimates become reliable."""
    tables = Tables(spark, data_dir)
    sketches = tables.sketches(width=WIDE_SKETCH_WIDTH, family="wide")
    band_errors = sketch_accuracy.sketch_error_by_frequency(
        tables.frequencies(), sketches
    )
    # The median of an odd number of counters is an integer, so the cast is lossless.
    return band_errors.withColumn("cs_max_miss", F.col("cs_max_miss").cast("bigint"))


def sketch_top_k_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure top-10 recall when ranking by estimate, for the small and large hash primes."""
    tables = Tables(spark, data_dir)
    families = tables.families()
    return sketch_accuracy.sketch_top_k_recall(
        tables.frequencies(),
        [families["base"], families["wide"]],
        SKETCH_DEPTH,
        SKETCH_WIDTH,
        10,
    )


def heavy_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest frequency changes per day, with their Count Sketch estimates."""
    tables = Tables(spark, data_dir)
    changers = feed_statistics.heavy_changers(
        tables.items(), "sent_at", tables.count_sketch(), 10
    )
    return changers.selectExpr(
        "day AS sent_day", "item", "freq_change", "estimate AS cs_change"
    )


def second_moment_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's second frequency moment (F2) and its Count Sketch estimate.

    F2 measures skew and determines the Count Sketch error bound.
    """
    tables = Tables(spark, data_dir)
    sketch = tables.count_sketch(width=WIDE_SKETCH_WIDTH, family="wide")
    return feed_statistics.second_moment_estimate(
        tables.frequencies("port"), sketch, ["port"]
    )


def port_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact join size on item and its Count-Min estimate for each pair of feeds."""
    tables = Tables(spark, data_dir)
    sketch = tables.count_min(width=WIDE_SKETCH_WIDTH, family="wide")
    ports = list(tables.lines_per_port())
    overlap = feed_statistics.feed_overlap(
        tables.frequencies("port"), sketch, "port", ports
    )
    return overlap.withColumnsRenamed({"low": "port_low", "high": "port_high"})


def port_shared_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate set intersection and difference sizes for each feed pair from stored summaries."""
    item_sets = set_summaries.build_item_sets(Tables(spark, data_dir).items(), "port")
    item_sets = materialize(item_sets, f"{new_folder(spark, 'item-sets')}/sets")
    overlap = set_summaries.estimate_set_overlap(item_sets, "port")
    return overlap.withColumnsRenamed({"low": "port_low", "high": "port_high"})


def heavy_item_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items and item ranges above a 1% share of each feed, using only stored sketches."""
    sketch, summary = _materialize_range_sketch(
        Tables(spark, data_dir), level_bits=8, by=["port"]
    )
    return sketch.heavy_ranges(summary, share=0.01)


def probe_range_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many lines have an item within 100 of each probe; never underestimates."""
    tables = Tables(spark, data_dir)
    sketch, summary = _materialize_range_sketch(tables, level_bits=4)
    low = F.coalesce(F.try_subtract("item", F.lit(PROBE_RADIUS)), F.lit(LOWEST_ITEM))
    high = F.coalesce(F.try_add("item", F.lit(PROBE_RADIUS)), F.lit(HIGHEST_ITEM))
    bounds = [F.when(F.col("item").isNotNull(), bound) for bound in (low, high)]
    probes = (
        tables.read("item_probes")
        .select("probe_id", *bounds)
        .toDF("probe_id", "low", "high")
    )
    return sketch.range_sums(probes, summary)


def _materialize_range_sketch(
    tables: Tables, **options
) -> tuple[RangeSketch, DataFrame]:
    sketch = RangeSketch(
        tables.count_min(width=WIDE_SKETCH_WIDTH, family="wide"), **options
    )
    path = f"{new_folder(tables.spark, 'item-ranges')}/summary"
    return sketch, materialize(sketch.summarize(tables.items()), path)


def _build_updates_sketch(tables: Tables, sketch: Sketch) -> DataFrame:
    cells = build_sketch(tables.read("item_updates"), sketch, weight="weight")
    return densify_cells(cells, sketch)


def _estimate_probes(tables: Tables, sketch: Sketch) -> DataFrame:
    probes = tables.read("item_probes").select("probe_id", "item")
    return estimate(probes, build_sketch(tables.items(), sketch), sketch)
