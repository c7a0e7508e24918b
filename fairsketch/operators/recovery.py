"""Heavy-hitter recovery from a fixed-size linear summary of updates and retractions.

An item's magnitude is the absolute value of its net weight. The *tail* is the sum of all magnitudes
except the few largest, and an item is a heavy hitter if its magnitude exceeds a share of the tail.
Measuring against the tail prevents one extreme outlier from masking all other items.

The summary has three tables of sums, so retractions cancel and two summaries merge by addition:

- ``locator`` identifies candidates. Alongside each bucket's total it stores, for each of the 64
  bits, the total of the items with that bit set. An item that dominates its bucket is decoded bit
  by bit (group testing; Cormode and Muthukrishnan, 2005). Unlike a prefix-tree search, this does
  not miss neighbouring items whose net weights cancel out.
- ``estimator`` is a Count Sketch that estimates each candidate's net weight.
- ``norm`` holds Cauchy projections (Indyk, 2006). After subtracting the candidates, it estimates
  the L1 norm of the remaining items, which is used to compute the tail.

Hashes cover all 64 bits of an item. The error bounds hold with high probability over ``seed``.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.plans.frames import local_frame
from fairsketch.validation import require_at_least

BIT_COLUMNS = [f"bit_{bit}" for bit in range(64)]
PROJECTION_COLUMNS = [f"projection_{i}" for i in range(5)]
CELL_KEYS = ["hash_row", "bucket_no"]
# Cauchy factors are integer multiples of 1 / CAUCHY_UNITS, so that retractions cancel exactly.
CAUCHY_UNITS = 1024
CAUCHY_LEVELS = 2**20
# At most this many items per 1 / share can exceed a tenth of the heavy-hitter threshold.
CANDIDATES_PER_SHARE = 10


class TableSpec(NamedTuple):
    """The layout of one summary table: its depth, buckets per heavy hitter and counter columns."""

    name: str
    depth: int
    buckets_per_share: int
    counters: list[str]
    counter_type: str

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        counters = [f"{name} {self.counter_type}" for name in self.counters]
        return ", ".join(["hash_row int", "bucket_no int", *counters])


LOCATOR = TableSpec("locator", 5, 32, ["total", *BIT_COLUMNS], "bigint")
ESTIMATOR = TableSpec("estimator", 7, 320, ["total"], "bigint")
NORM = TableSpec("norm", 1, 20, PROJECTION_COLUMNS, "decimal(38)")
TABLE_SPECS = (LOCATOR, ESTIMATOR, NORM)


class Summary(NamedTuple):
    """The three summary tables, each storing only its populated cells."""

    locator: DataFrame
    estimator: DataFrame
    norm: DataFrame

    def merge(self, other: "Summary") -> "Summary":
        """Merge two summaries. Both must come from sketches with identical parameters."""
        return Summary(
            *(_sum_cells(left.union(right)) for left, right in zip(self, other))
        )


@dataclass(frozen=True)
class RecoverableSketch:
    """Finds items above ``share`` of the tail, which excludes the ``outliers`` largest items.

    Items at or below half that threshold are not reported, and estimates are accurate to a fifth of
    the threshold. With at most ``outliers`` items, the tail is 0 and all are recovered exactly.
    """

    share: float = 1 / 200
    outliers: int = 10
    seed: int = 0

    def __post_init__(self):
        require_at_least(0, outliers=self.outliers)
        if not 1e-5 <= self.share <= 1:
            raise ValueError(f"share must lie between 1e-5 and 1, got {self.share}")

    def width(self, spec: TableSpec) -> int:
        """Return the buckets per hash row. The minimum gives large shares enough to average over."""
        return spec.buckets_per_share * (
            max(math.ceil(1 / self.share), 100) + self.outliers
        )

    def summarize(self, updates: DataFrame) -> Summary:
        """Summarize ``item, net`` rows. Items may repeat, but pre-aggregated input is cheaper."""
        updates = updates.filter(F.col("item").isNotNull() & (F.col("net") != 0))
        updates = updates.selectExpr("bigint(item) AS item", "bigint(net) AS net")
        bit_exprs = [
            f"total * getbit(item, {bit}) AS {name}"
            for bit, name in enumerate(BIT_COLUMNS)
        ]
        signed = {"total": F.col("sign") * F.col("net")}
        locator = (
            self._cells(updates, LOCATOR)
            .withColumns(signed)
            .selectExpr(*CELL_KEYS, "total", *bit_exprs)
        )
        estimator = (
            self._cells(updates, ESTIMATOR)
            .withColumns(signed)
            .select(*CELL_KEYS, "total")
        )
        return Summary(*map(_sum_cells, (locator, estimator, self._projected(updates))))

    def heavy_items(self, summary: Summary) -> DataFrame:
        """Recover the heavy hitters from the summary as ``item, estimate, tail_estimate``."""
        limit = math.ceil(CANDIDATES_PER_SHARE / self.share) + self.outliers
        top_rows = self.top_items(summary, limit).collect()
        candidates = local_frame(
            summary.norm.sparkSession, top_rows, "item bigint, estimate bigint"
        )
        tail = sum(abs(row.estimate) for row in top_rows[self.outliers :])
        tail += self._size_of_the_rest(summary.norm, candidates)
        # The cutoff is the geometric mean of the must-report and must-not-report thresholds.
        heavy = candidates.filter(F.abs("estimate") > self.share * tail / math.sqrt(2))
        return heavy.withColumn("tail_estimate", F.lit(float(tail)))

    def top_items(self, summary: Summary, k: int) -> DataFrame:
        """Return the top ``k`` items by absolute ``estimate``. Non-heavy items may be missed."""
        require_at_least(1, k=k)
        estimates = self.estimate(self._candidates(summary.locator), summary)
        return (
            estimates.filter("estimate != 0")
            .orderBy(F.abs("estimate").desc(), "item")
            .limit(k)
        )

    def estimate(self, items: DataFrame, summary: Summary) -> DataFrame:
        """Estimate the net weight of each distinct item, heavy or not, as ``item, estimate``."""
        unique_items = items.selectExpr("bigint(item) AS item").dropna().distinct()
        cells = self._cells(unique_items, ESTIMATOR).join(
            summary.estimator, CELL_KEYS, "left"
        )
        row_estimates = F.sort_array(
            F.collect_list(F.col("sign") * F.coalesce("total", F.lit(0)))
        )
        return cells.groupBy("item").agg(
            row_estimates[ESTIMATOR.depth // 2].alias("estimate")
        )

    def _hash(self, salt: str, *columns: str) -> Column:
        return F.xxhash64("item", F.lit(f"{salt} {self.seed}"), *columns)

    def _bucket(self, spec: TableSpec) -> Column:
        return F.pmod(self._hash(spec.name, "hash_row"), F.lit(self.width(spec))).cast(
            "int"
        )

    def _cells(self, items: DataFrame, spec: TableSpec) -> DataFrame:
        """Explode each item into one row per hash row, with its bucket and sign."""
        exploded = items.withColumn(
            "hash_row", F.explode(F.lit(list(range(spec.depth))))
        )
        sign = F.when(self._hash(f"{spec.name} sign", "hash_row") < 0, -1).otherwise(1)
        return exploded.withColumns({"bucket_no": self._bucket(spec), "sign": sign})

    def _projected(self, updates: DataFrame) -> DataFrame:
        def build_projection(name: str) -> Column:
            uniform = (
                F.pmod(self._hash(name), F.lit(CAUCHY_LEVELS)) + 0.5
            ) / CAUCHY_LEVELS
            cauchy = F.rint(F.tan((uniform - 0.5) * math.pi) * CAUCHY_UNITS).cast("int")
            return (F.col("net").cast("decimal(19)") * cauchy).alias(name)

        return self._cells(updates, NORM).select(
            *CELL_KEYS, *map(build_projection, PROJECTION_COLUMNS)
        )

    def _candidates(self, locator: DataFrame) -> DataFrame:
        """Decode each bucket by weighted bitwise majority, keeping items that hash back to it."""
        bit_exprs = [
            f"if(abs({name}) > abs(total - {name}), shiftleft(1L, {bit}), 0L)"
            for bit, name in enumerate(BIT_COLUMNS)
        ]
        decoded = locator.selectExpr(
            *CELL_KEYS, f"explode(array({' | '.join(bit_exprs)})) AS item"
        )
        return decoded.filter(self._bucket(LOCATOR) == F.col("bucket_no"))

    def _size_of_the_rest(self, norm: DataFrame, candidates: DataFrame) -> float:
        """Estimate the residual L1 norm from each bucket's geometric mean projection (Li, 2008)."""
        retractions = self._projected(
            candidates.select("item", (-F.col("estimate")).alias("net"))
        )
        count = len(PROJECTION_COLUMNS)
        roots = [
            F.abs(F.col(name).cast("double")) ** (1 / count)
            for name in PROJECTION_COLUMNS
        ]
        (total,) = (
            _sum_cells(norm.union(retractions)).agg(F.sum(reduce(mul, roots))).first()
        )
        return (total or 0) * math.cos(math.pi / (2 * count)) ** count / CAUCHY_UNITS


def _sum_cells(cells: DataFrame) -> DataFrame:
    sums = [
        F.expr(f"sum({name}) AS {name}") for name in cells.columns[len(CELL_KEYS) :]
    ]
    return cells.groupBy(*CELL_KEYS).agg(*sums)
