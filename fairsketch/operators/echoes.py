"""Detect echoes: lines that repeat an item sent by another feed within a given time span.

This is an as-of join between all feeds, implemented with running maxima to avoid materializing
pairs of lines. Time is partitioned into blocks that overlap by the span, so one shuffle co-locates
all candidate matches. To handle skew, a block with a hot item is split into short slices, each
seeded with the latest preceding timestamp of every feed. This spreads the lines of a frequent item
over many tasks. Times are in microseconds.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.functions.clock import time_bucket_index

PAIR = ["source_port", "echo_port"]
ECHO_SCHEMA = (
    "source_port int, echo_port int, item bigint, n_echoes bigint, delay decimal(38)"
)
SPANS_PER_BLOCK = 8
MAX_BLOCK_LINES = 500_000
# Hot keys are detected by counting lines per hash bucket of item and block, to minimize shuffle.
BUCKETS = 4096
SLICE = 1_000_000
# Each source feed needs its own column, so feeds beyond this limit are handled in extra passes.
PORTS_AT_ONCE = 32


def echoes_by_item(
    lines: DataFrame, ports: Sequence[int], span: int, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``item, port, tick, n_lines`` rows to ``ECHO_SCHEMA``, with ``ports`` as sources.

    A line counts at most once per source port, and ``delay`` sums the time elapsed since that
    port's latest line. Lines with equal timestamps echo each other. The ``within`` columns are
    additional join keys. ``lines`` is scanned once eagerly to detect hot keys.
    """
    keys = ["item", *within, "block"]
    blocks = _assign_time_blocks(
        lines.select("item", *within, "port", "tick", "n_lines"), span
    )
    is_hot = _is_hot_key(blocks, keys)
    port_batches = [
        ports[i : i + PORTS_AT_ONCE] for i in range(0, len(ports), PORTS_AT_ONCE)
    ]
    matches = reduce(
        DataFrame.union,
        (
            _with_latest_source_time(blocks, is_hot, batch, keys)
            for batch in port_batches
        ),
    )
    delay = F.col("tick") - F.col("latest")
    echoes = matches.filter((F.col("source_port") != F.col("port")) & (delay <= span))
    # Summing the high and low bits separately fits in 64 bits and is much faster than a decimal sum.
    high_sum, low_sum = (
        F.sum(bits * F.col("n_lines")).cast("decimal(20)")
        for bits in (F.shiftright(delay, 20), delay % 2**20)
    )
    return echoes.groupBy("source_port", F.col("port").alias("echo_port"), "item").agg(
        F.sum("n_lines").alias("n_echoes"),
        (high_sum * 2**20 + low_sum).cast("decimal(38)").alias("delay"),
    )


def echo_report(echoes: DataFrame) -> DataFrame:
    """Return ``n_echoes``, ``n_distinct`` items and ``mean_delay`` in seconds per port pair."""
    sums = [F.sum(name).alias(name) for name in ("n_echoes", "delay")]
    per_item = echoes.groupBy(*PAIR, "item").agg(*sums).filter(F.col("n_echoes") > 0)
    return per_item.groupBy(*PAIR).agg(
        F.sum("n_echoes").alias("n_echoes"),
        F.count("*").alias("n_distinct"),
        (F.sum("delay").cast("double") / F.sum("n_echoes") / 1e6).alias("mean_delay"),
    )


def _assign_time_blocks(lines: DataFrame, span: int) -> DataFrame:
    """Add ``block``, copying lines within ``span`` of the next block to it with null ``n_lines``."""
    length = max(SPANS_PER_BLOCK * span, SLICE)
    block_index = time_bucket_index("tick", length)
    overlaps_next = F.pmod("tick", F.lit(length)) >= length - span
    blocks = F.when(overlaps_next, F.array(block_index, block_index + 1)).otherwise(
        F.array(block_index)
    )
    exploded = lines.withColumn("block", F.explode(blocks))
    return exploded.withColumn(
        "n_lines", F.when(F.col("block") == block_index, F.col("n_lines"))
    )


def _is_hot_key(blocks: DataFrame, keys: list[str]) -> Column:
    """Return a predicate for keys with too many lines; hash collisions add a few false positives."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    bucket_counts = blocks.groupBy(bucket.alias("bucket")).count()
    hot_buckets = [
        row.bucket
        for row in bucket_counts.filter(F.col("count") > MAX_BLOCK_LINES).collect()
    ]
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def _split_into_time_slices(
    lines: DataFrame, ports: Sequence[int], keys: list[str]
) -> DataFrame:
    """Merge duplicate lines, add ``slice`` and seed each slice with every port's latest prior time."""
    per_tick = lines.groupBy(*keys, "port", "tick").agg(
        F.sum("n_lines").alias("n_lines")
    )
    sliced = per_tick.withColumn("slice", time_bucket_index("tick", SLICE))
    latest_aggs = _latest_time_aggregates(ports)
    per_slice = sliced.groupBy(*keys, "slice").agg(
        *(latest_aggs[name].alias(name) for name in latest_aggs)
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_times = per_slice.withColumns(
        {name: F.max(name).over(prior_window) for name in latest_aggs}
    )
    return sliced.unionByName(
        _unpivot_ports(prior_times, ports, "port", "tick"), allowMissingColumns=True
    )


def _with_latest_source_time(
    blocks: DataFrame, is_hot: Column, ports: Sequence[int], keys: list[str]
) -> DataFrame:
    """Return one row per line and ``source_port``, with that port's ``latest`` time as of the line."""
    unsliced = blocks.filter(~is_hot).withColumn("slice", F.lit(0))
    lines = unsliced.unionByName(
        _split_into_time_slices(blocks.filter(is_hot), ports, keys)
    )
    window = Window.partitionBy(*keys, "slice").orderBy("tick")
    with_latest = lines.withColumns(
        {name: agg.over(window) for name, agg in _latest_time_aggregates(ports).items()}
    )
    return _unpivot_ports(
        with_latest.dropna(subset="n_lines"), ports, "source_port", "latest"
    )


def _latest_time_aggregates(ports: Sequence[int]) -> dict[str, Column]:
    """Build one aggregate per port for its latest time, keyed by output column name."""
    port_ticks = (F.when(F.col("port") == port, F.col("tick")) for port in ports)
    return {f"latest_{i}": F.max(tick) for i, tick in enumerate(port_ticks)}


def _unpivot_ports(
    df: DataFrame, ports: Sequence[int], port: str, time: str
) -> DataFrame:
    """Unpivot the ``_latest_time_aggregates`` columns to one row per ``port`` with a non-null ``time``."""
    latest_cols = [f"latest_{i}" for i in range(len(ports))]
    unpivoted = df.select(
        "*", F.posexplode(F.array(*latest_cols)).alias("place", time)
    ).dropna(subset=time)
    return unpivoted.withColumn(port, F.lit(list(ports))[F.col("place")]).drop(
        "place", *latest_cols
    )
