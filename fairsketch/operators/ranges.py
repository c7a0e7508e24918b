"""Heavy ranges, quantiles and range sums of items, from a dyadic hierarchy of sketches.

A dyadic range contains the ``2 ** bits`` items that share the same high-order bits. Each level of
the hierarchy is one sketch of the ranges of one size, from all 64-bit integers down to single items
(Cormode and Muthukrishnan, 2005). Searches start at the root and expand only the relevant ranges,
so they never need to enumerate the items.

The summary is linear: retractions cancel, and two summaries merge by addition. Searches assume that
no item has a negative net weight; otherwise, use ``RecoverableSketch`` to find heavy hitters.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.functions.hashing import COUNT_MIN, Sketch
from fairsketch.operators.sketches import estimate_requests, build_sketch
from fairsketch.plans.joins import join_on_keys, salted_join
from fairsketch.plans.reuse import cached, checkpointed

ITEM_BITS = 64
LOWEST_ITEM, HIGHEST_ITEM = -(2**63), 2**63 - 1
LIMB_BITS = 22
CELL_SCHEMA = "bits int, hash_row int, bucket_no int, counter bigint"
# The search only prunes light ranges if each averages fewer than one false-positive child.
MAX_FALSE_POSITIVE_CHILDREN = 0.25


@dataclass(frozen=True)
class RangeSketch:
    """A hierarchy with one ``sketch`` per level and ``by`` key, and fan-out ``2 ** level_bits``.

    Fewer bits per level make sums more accurate; more bits make the summary smaller and the search
    shorter. Null is treated as a regular key value.
    """

    sketch: Sketch
    level_bits: int = 4
    by: Sequence[str] = ()

    def __post_init__(self):
        if self.level_bits not in (1, 2, 4, 8):
            raise ValueError(f"level_bits must be 1, 2, 4 or 8, got {self.level_bits}")

    @property
    def levels(self) -> list[int]:
        """The ``bits`` of each level below the root, in descending order."""
        return list(range(ITEM_BITS - self.level_bits, -1, -self.level_bits))

    def summarize(self, items: DataFrame, weight: str | None = None) -> DataFrame:
        """Build a sparse summary. Rows add 1 or their ``weight``; null items or weights add 0."""
        net = (F.sum(weight) if weight else F.count("*")).alias("net")
        items = items.withColumn("item", F.col("item").cast("bigint")).dropna(
            subset="item"
        )
        net_weights = items.groupBy(*self.by, "item").agg(net)
        levels = net_weights.withColumn(
            "bits", F.explode(F.lit([ITEM_BITS, *self.levels]))
        )
        range_id = F.when(F.col("bits") == ITEM_BITS, 0).otherwise(
            self._range_name("item")
        )
        return build_sketch(
            levels.withColumn("item", range_id), self.sketch, self._level, "net"
        )

    def merge(self, *summaries: DataFrame) -> DataFrame:
        """Merge summaries by adding their counters. Key columns not in ``by`` are rolled up."""
        cells = reduce(DataFrame.unionByName, summaries)
        cells = cells.groupBy(*self._level, "hash_row", "bucket_no")
        return cells.agg(F.sum("counter").alias("counter")).filter("counter != 0")

    def heavy_ranges(self, summary: DataFrame, share: float) -> DataFrame:
        """Return the ranges at every level whose weight exceeds ``share`` of their key's ``total``.

        Each row has ``bits, first_item, last_item``, an ``estimate`` that never underestimates, and
        ``spread``: the residual after subtracting the range's heavy children. A large spread
        indicates many light items that are heavy in aggregate. There are no false negatives, but a
        lighter range may be returned if it is within the sketch's error of the threshold.
        """
        self._require_selective(share)
        with cached(summary):
            level, key_count = self._top(summary)
            levels = [level]
            for bits in self.levels:
                children = self._parts(
                    level.withColumnRenamed("estimate", "whole"), bits
                )
                children = self._estimated(children, summary, key_count, bits)
                children = children.withColumn("estimate", F.least("estimate", "whole"))
                heavy = children.filter(F.col("estimate") > share * F.col("total"))
                levels.append(level := checkpointed(heavy.select(level.columns)))
        return self._with_spread(reduce(DataFrame.union, levels))

    def quantiles(self, summary: DataFrame, fractions: Sequence[float]) -> DataFrame:
        """Return approximate weighted quantiles for each key as ``fraction, item, total``.

        ``item`` is the smallest item whose cumulative weight reaches the fraction. Its rank error
        is the sum of the errors of at most ``2 ** level_bits`` estimates per level; with a Count
        Sketch these mostly cancel. Keys with zero total weight are omitted.
        """
        if not fractions or not all(0 <= fraction <= 1 for fraction in fractions):
            raise ValueError(
                f"expected fractions between 0 and 1, got {list(fractions)}"
            )
        window = Window.partitionBy(*self.by, "fraction")
        running_total = F.sum("estimate").over(window.orderBy("first_item"))
        # If estimation error leaves every child below the target rank, pick the closest one.
        priority = F.row_number().over(
            window.orderBy(-F.least("through", "wanted"), "first_item")
        )
        with cached(summary):
            level, key_count = self._top(summary)
            level = level.withColumn(
                "fraction", F.explode(F.lit(sorted({*map(float, fractions)})))
            )
            target_rank = F.greatest(
                F.ceil(F.col("fraction") * F.col("total")), F.lit(1)
            )
            level = level.withColumn("wanted", target_rank).drop("estimate")
            for bits in self.levels:
                children = self._estimated(
                    self._parts(level, bits), summary, key_count, bits
                )
                children = children.withColumn("through", running_total).withColumn(
                    "choice", priority
                )
                children = children.withColumn(
                    "wanted", F.expr("wanted - (through - estimate)")
                )
                level = checkpointed(
                    children.filter("choice = 1").select(level.columns)
                )
        return level.select(
            *self.by, "fraction", F.col("first_item").alias("item"), "total"
        )

    def range_sums(self, requests: DataFrame, summary: DataFrame) -> DataFrame:
        """Add an ``estimate`` of the weight from ``low`` to ``high`` (inclusive) to each request.

        The estimate sums the minimal dyadic cover of the request and never underestimates with
        Count-Min. An empty range gives 0 and a null bound gives null. Duplicate requests are
        evaluated once.
        """
        request_keys = [*self.by, "low", "high"]
        step = self.level_bits
        unique_requests = checkpointed(
            requests.groupBy(*request_keys).agg(F.count("*").alias("_requests"))
        )
        # The cover only uses children of the ranges that contain one of the request's bounds.
        parent_starts = F.array(
            *(
                _range_start(F.col(bound), F.col("bits") + step)
                for bound in ("low", "high")
            )
        )
        parents = unique_requests.select(
            *request_keys, F.explode(F.lit(self.levels)).alias("bits")
        )
        span_sql = f"coalesce(try_subtract(bigint(high), low), {HIGHEST_ITEM})"
        parents = parents.filter(f"low <= high AND ~shiftleft(-1L, bits) <= {span_sql}")
        parents = parents.withColumn(
            "first_item", F.explode(F.array_distinct(parent_starts))
        )
        is_root = F.col("bits") + step == ITEM_BITS
        parents = parents.filter(is_root | ~_is_within_request(F.col("bits") + step))
        cover = self._parts(parents, F.col("bits")).filter(
            _is_within_request(F.col("bits"))
        )
        cover = self._estimated(cover, summary, self._totals(summary).count())
        sums = cover.groupBy(*request_keys).agg(F.sum("estimate").alias("estimate"))
        default_estimate = F.when(
            F.col("low").isNotNull() & F.col("high").isNotNull(), 0
        )
        results = join_on_keys(unique_requests, sums, request_keys, "left")
        results = checkpointed(
            results.withColumn("estimate", F.coalesce("estimate", default_estimate))
        )
        return salted_join(requests, results, request_keys, "_requests").drop(
            "_requests"
        )

    @property
    def _level(self) -> list[str]:
        return [*self.by, "bits"]

    def _range_name(self, item: str) -> Column:
        """Return a range's hash key: its prefix limbs combined using the hash's coefficients.

        With the raw prefix, ranges a multiple of the prime apart would collide, and so would all
        their children. For the prime 2 ** 31 - 1, item 0 would collide with the maximum item.
        """
        hash_row = self.sketch.hash_rows[0]
        mask = 2**LIMB_BITS - 1
        low, middle, high = (
            f"(shiftright({item}, bits) >> {n * LIMB_BITS})" for n in range(3)
        )
        upper = (
            f"{hash_row.bucket_a} * ({middle} & {mask}) + {hash_row.bucket_b} * {high}"
        )
        return F.expr(f"({low} & {mask}) + {upper}")

    def _require_selective(self, share: float) -> None:
        sketch = self.sketch
        if sketch.kind != COUNT_MIN or not 0 < share < 1:
            raise ValueError(
                "heavy ranges need a Count-Min sketch and a share between 0 and 1"
            )
        inverse_fp_rate = min(
            (sketch.width * share) ** sketch.depth, sketch.family.prime * share
        )
        if 2**self.level_bits > MAX_FALSE_POSITIVE_CHILDREN * inverse_fp_rate:
            raise ValueError(
                f"the sketch or its prime is too small for a share of {share}"
            )

    def _totals(self, summary: DataFrame) -> DataFrame:
        """Return each key's total. The root is a single range, so its cells hold +/- the total."""
        cells = summary.filter(f"bits = {ITEM_BITS} AND hash_row = 0 AND counter != 0")
        return cells.select(*self.by, F.abs("counter").alias("total"))

    def _top(self, summary: DataFrame) -> tuple[DataFrame, int]:
        """Return the root range of each key, and the number of keys."""
        root_columns = {"bits": F.lit(ITEM_BITS), "first_item": F.lit(LOWEST_ITEM)}
        roots = self._totals(summary).withColumns(
            root_columns | {"estimate": F.col("total")}
        )
        roots = checkpointed(roots)
        return roots, roots.count()

    def _parts(self, ranges: DataFrame, bits: int | Column) -> DataFrame:
        """Explode each range into its child ranges of ``2 ** bits`` items."""
        child_index = F.explode(F.sequence(F.lit(0), F.lit(2**self.level_bits - 1)))
        children = ranges.withColumn("bits", F.lit(bits)).withColumn(
            "part", child_index
        )
        first_item = F.expr("shiftleft(shiftright(first_item, bits) + part, bits)")
        return children.withColumn("first_item", first_item).drop("part")

    def _estimated(
        self,
        ranges: DataFrame,
        summary: DataFrame,
        key_count: int,
        bits: int | None = None,
    ) -> DataFrame:
        """Add each range's ``estimate``. If ``bits`` is given, only that level's cells are read."""
        levels = self.levels if bits is None else [bits]
        cells = summary.filter(F.col("bits").isin(levels)).withColumn(
            "sketch", F.lit("estimate")
        )
        requests = ranges.withColumn("item", self._range_name("first_item"))
        sketches = {"estimate": self.sketch}
        sketch_count = key_count * len(levels)
        return estimate_requests(
            requests, cells, sketches, self._level, sketch_count
        ).drop("item")

    def _with_spread(self, heavy: DataFrame) -> DataFrame:
        range_keys = [*self._level, "first_item"]
        parent_bits = F.col("bits") + self.level_bits
        parent_columns = {
            "bits": parent_bits,
            "first_item": _range_start(F.col("first_item"), parent_bits),
        }
        children = heavy.filter(F.col("bits") < ITEM_BITS).withColumns(parent_columns)
        child_totals = children.groupBy(*range_keys).agg(
            F.sum("estimate").alias("in_parts")
        )
        last_item = _range_end(F.col("first_item"), F.col("bits")).alias("last_item")
        spread = F.expr("greatest(estimate - coalesce(in_parts, 0), 0) AS spread")
        joined = join_on_keys(heavy, child_totals, range_keys, "left")
        return joined.select(*range_keys, last_item, "estimate", spread, "total")


def _high_bits_mask(bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(-1).cast("bigint"), bits)


def _range_start(item: Column, bits: Column) -> Column:
    return F.when(bits == ITEM_BITS, LOWEST_ITEM).otherwise(
        item.bitwiseAND(_high_bits_mask(bits))
    )


def _range_end(item: Column, bits: Column) -> Column:
    low_bits = F.bitwise_not(_high_bits_mask(bits))
    return F.when(bits == ITEM_BITS, HIGHEST_ITEM).otherwise(item.bitwiseOR(low_bits))


def _is_within_request(bits: Column) -> Column:
    """Check whether the range of ``2 ** bits`` items from ``first_item`` is within the request."""
    first_item = F.col("first_item")
    return (first_item >= F.col("low")) & (
        _range_end(first_item, bits) <= F.col("high")
    )
