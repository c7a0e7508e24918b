"""Lag profiles: how many lines of one feed reappear in another after 0, 1, 2... time steps.

A feed that relays another shows a peak at its delay, while two feeds that only share popular
items have a flat profile. Lines are pre-aggregated by item, feed and step before the join, so a
hot item costs no more than one that occurs once per step. The same plan works for a batch table
and for a watermarked stream, where it runs as a stream-stream join with state eviction.

The state store has a high per-row overhead, and each count can match once per feed and lag. Counts
are therefore stored and joined as packed arrays, one pack per item shard and step, and the matches
between two packs are aggregated in the task that joins them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from fairsketch.functions.clock import (
    duration_to_micros,
    time_bucket_index,
    timestamp_to_micros,
)
from fairsketch.functions.count_packs import PACK, match_packs, merge_counts, pack_lines
from fairsketch.operators.echoes import PAIR
from fairsketch.validation import require_at_least

LAG_SCHEMA = (
    "source_port int, echo_port int, lag int, n_lines bigint, n_pairs decimal(38)"
)
DEFAULT_SHARDS = 16
LINES_PER_PACK = 10_000


def lag_matches(
    lines: DataFrame, step: timedelta, max_lag: int, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Compute partial lag profile counts (``LAG_SCHEMA``) from ``item, port, at, n_lines`` rows.

    For an item's lines in two steps ``lag`` apart, ``n_lines`` is the number of one-to-one matches
    and ``n_pairs`` is the row count a join would produce. Each feed is also matched with itself, so
    all of its lines match at lag 0. Null items and ports are treated as ordinary values.

    ``num_shards`` does not affect the totals. Use about one shard per ``LINES_PER_PACK`` lines in
    the busiest step.
    """
    require_at_least(0, max_lag=max_lag)
    require_at_least(1, shards=num_shards)
    length = duration_to_micros(step)
    if step % timedelta(milliseconds=1):
        raise ValueError(
            f"a step must be whole milliseconds, as a watermark is, got {step}"
        )
    counts = _packed_counts(lines, length, num_shards)

    # The join compares all rows that share a key, so add a time block to the key to keep them few.
    max_delay = max_lag * length
    block_size = (max_lag + 1) * length
    block_range = F.sequence(
        time_bucket_index("source_tick", block_size),
        time_bucket_index(f"source_tick + {max_delay}L", block_size),
    )
    sources = _prepare_join_side(counts, "source").withColumn(
        "source_block", F.explode(block_range)
    )
    echoes = _prepare_join_side(counts, "echo").withColumn(
        "echo_block", time_bucket_index("echo_tick", block_size)
    )
    join_conditions = [
        F.col("source_shard") == F.col("echo_shard"),
        F.col("source_block") == F.col("echo_block"),
        F.col("echo_at") >= F.col("source_at"),
        F.col("echo_at") <= F.col("source_at") + F.lit(max_lag * step),
    ]
    lag = F.expr(f"int((echo_tick - source_tick) div {length}L) AS lag")
    joined = sources.join(echoes, join_conditions).select(
        lag, "source_counts", "echo_counts"
    )
    return joined.mapInArrow(match_packs, LAG_SCHEMA)


def estimate_shard_count(df: DataFrame, time_col: str, step: timedelta) -> int:
    """Estimate the number of shards needed to keep packs small in a table's busiest time step."""
    ticks = df.select(timestamp_to_micros(time_col).alias("tick")).dropna()
    step_counts = ticks.groupBy(
        time_bucket_index("tick", duration_to_micros(step))
    ).count()
    return 1 + (step_counts.agg(F.max("count")).first()[0] or 0) // LINES_PER_PACK


def lag_profile(matches: DataFrame) -> DataFrame:
    """Sum the match counts by feed pair and lag, omitting lags with no matches.

    ``is_peak`` flags the lag with the most matched lines per pair; ties go to the shortest lag.
    """
    sums = [F.sum(name).alias(name) for name in ("n_lines", "n_pairs")]
    rank_window = Window.partitionBy(*PAIR).orderBy(F.desc("n_lines"), "lag")
    profile = matches.groupBy(*PAIR, "lag").agg(*sums)
    return profile.withColumn("is_peak", F.row_number().over(rank_window) == 1)


def _packed_counts(lines: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Return ``shard, window, counts``, pre-aggregating in each task so hot items use few entries."""
    keyed = lines.withColumns(
        {
            "shard": F.pmod(F.xxhash64("item"), F.lit(num_shards)),
            "step": time_bucket_index("unix_micros(at)", length),
            "port": F.col("port").cast("int"),
            "n_lines": F.col("n_lines").cast("bigint"),
        }
    ).select("shard", "step", "at", *PACK)
    schema = keyed.schema
    pack_schema = StructType(
        [StructField(name, ArrayType(schema[name].dataType)) for name in PACK]
    )
    # Reuse the original ``at`` field so that it remains the stream's event-time column.
    partial_counts = keyed.mapInArrow(
        pack_lines,
        StructType([schema["shard"], schema["at"], StructField("counts", pack_schema)]),
    )
    windowed = partial_counts.groupBy("shard", F.window("at", f"{length} microseconds"))
    flattened = F.struct(*(F.flatten(f"parts.{name}").alias(name) for name in PACK))
    return windowed.agg(F.collect_list("counts").alias("parts")).select(
        "shard",
        "window",
        F.arrow_udf(merge_counts, pack_schema)(flattened).alias("counts"),
    )


def _prepare_join_side(counts: DataFrame, prefix: str) -> DataFrame:
    prefixed = counts.select("shard", "counts", F.window_time("window")).toDF(
        *(f"{prefix}_{name}" for name in ("shard", "counts", "at"))
    )
    return prefixed.withColumn(f"{prefix}_tick", F.unix_micros(f"{prefix}_at"))
