"""Exact values and sketch estimates for feed skew, overlap and day-over-day change.

Products of counts are summed as doubles because they can overflow 64-bit integers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.functions.hashing import COUNT_MIN, COUNT_SKETCH, Sketch
from fairsketch.operators.frequencies import item_frequencies
from fairsketch.operators.ranking import first_k_rows
from fairsketch.operators.sketches import build_sketch, build_sketches, with_estimates
from fairsketch.plans.joins import join_on_keys


def second_moment_estimate(
    freqs: DataFrame, sketch: Sketch, by: Sequence[str]
) -> DataFrame:
    """Compute the exact and estimated second frequency moment (sum of squared counts) per key.

    The estimate is the median, over hash rows, of the sum of squared counters.
    """
    _require_kind(sketch, COUNT_SKETCH)
    exact = freqs.groupBy(*by).agg(F.expr("sum(double(freq) * freq) AS f2_exact"))
    estimated = (
        build_sketch(freqs, sketch, by, "freq")
        .groupBy(*by, "hash_row")
        .agg(F.expr("sum(double(counter) * counter) AS row_f2"))
        .groupBy(*by)
        .agg(F.median("row_f2").alias("f2_estimate"))
    )
    ratio = F.try_divide("f2_estimate", "f2_exact")
    return join_on_keys(exact, estimated, by).withColumn("f2_ratio", ratio)


def feed_overlap(
    freqs: DataFrame, sketch: Sketch, feed_col: str, feeds: Sequence
) -> DataFrame:
    """Compute the size of the join on item for each pair of non-empty ``feeds``.

    Returns ``low``, ``high``, ``pairs_exact`` and ``pairs_estimate``, which is the minimum inner
    product over the hash rows of the two Count-Min sketches.
    """
    _require_kind(sketch, COUNT_MIN)
    freqs = freqs.filter(F.col(feed_col).isin(list(feeds)))
    exact_products = _inner_products(freqs, feed_col, "item", "freq", [])
    cells = build_sketch(freqs, sketch, [feed_col], "freq")
    sketch_products = _inner_products(
        cells, feed_col, "bucket_no", "counter", ["hash_row"]
    )

    # Expand each non-empty feed's self-pair to a zero for every feed, so disjoint pairs get a row.
    all_feeds = F.lit(list(feeds)).cast(
        f"array<{freqs.schema[feed_col].dataType.simpleString()}>"
    )
    is_self_pair = F.col("low") == F.col("high")
    is_exact = F.isnull("hash_row")
    product = F.col("product")
    exact_products = exact_products.select(
        "low",
        F.explode(F.when(is_self_pair, all_feeds).otherwise(F.array("high"))).alias(
            "high"
        ),
        F.when(is_self_pair, 0.0).otherwise(product).alias("product"),
    )
    min_product = F.when(
        F.count("hash_row") == sketch.depth, F.min(F.when(~is_exact, product))
    )
    matrix = (
        exact_products.unionByName(sketch_products, allowMissingColumns=True)
        .groupBy("low", "high")
        .agg(
            F.sum(F.when(is_exact, product)).alias("pairs_exact"),
            min_product.otherwise(0.0).alias("pairs_estimate"),
        )
    )
    has_items = F.max(is_self_pair).over(Window.partitionBy("high"))
    return (
        matrix.withColumn("_kept", has_items)
        .filter("_kept AND low < high")
        .drop("_kept")
    )


def heavy_changers(
    items: DataFrame, time_col: str, sketch: Sketch, k: int
) -> DataFrame:
    """Return the top ``k`` items per ``day`` by absolute change in count from the previous day.

    Both days must have items. ``estimate`` is the change estimated from the difference of the two
    days' Count Sketches, which equals the sketch of the changes.
    """
    _require_kind(sketch, COUNT_SKETCH)
    dated_items = items.select(
        F.col(time_col).cast("date").alias("day"), "item"
    ).dropna()
    counts = item_frequencies(dated_items, ["day"])
    signed_counts = counts.selectExpr(
        "item", "stack(2, day, freq, day + 1, -freq) AS (day, amount)"
    )
    day_coverage = signed_counts.groupBy("day").agg(
        F.expr("min(amount) < 0 AND max(amount) > 0 AS both")
    )
    changes = signed_counts.groupBy("day", "item").agg(
        F.sum("amount").alias("freq_change")
    )

    nonzero_changes = changes.filter(F.col("freq_change") != 0)
    top_k = first_k_rows(
        nonzero_changes, [F.abs("freq_change").desc(), "item"], k, ["day"]
    )
    top_k = join_on_keys(
        top_k.drop("place_no"), day_coverage.filter("both"), ["day"], "left_semi"
    )
    sketches = {"estimate": sketch}
    cells = build_sketches(nonzero_changes, sketches, ["day"], "freq_change")
    return with_estimates(top_k, cells, sketches, ["day"])


def _inner_products(
    df: DataFrame, feed_col: str, index_col: str, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the inner ``product`` for each pair of feeds ``low <= high`` that share an index.

    Vectors are sparse: only feeds present at an index are paired, and products are aggregated as
    they are generated.
    """
    entry = F.struct(
        F.col(feed_col).alias("feed"), F.col(value_col).cast("double").alias("value")
    )
    tail_entries = F.slice("entries", F.col("place") + 1, F.size("entries"))
    return (
        df.groupBy(*by, index_col)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(*by, "entries", F.posexplode("entries").alias("place", "a"))
        .select(*by, "a", F.explode(tail_entries).alias("b"))
        .groupBy(*by, F.col("a.feed").alias("low"), F.col("b.feed").alias("high"))
        .agg(F.sum(F.col("a.value") * F.col("b.value")).alias("product"))
    )


def _require_kind(sketch: Sketch, kind: str) -> None:
    if sketch.kind != kind:
        raise ValueError(
            f"this estimate needs a sketch of kind {kind!r}, got {sketch.kind!r}"
        )
