"""Exact deduplication in two passes over a Bloom filter, without Python workers.

The first pass inserts each text's hash into a blocked counting Bloom filter. A block is one 64-bit
word of small counters, so insertion is a ``sum`` with map-side aggregation, and a text with a
billion duplicates shuffles only one row per task. Counters of two or more are reduced to single
bits and folded into a filter of bounded size that is broadcast to every executor.

The second pass probes the filter. Rows that miss are unique and skip the shuffle. The remaining
candidates (true duplicates plus false positives, about 1% of unique rows) are grouped by SHA-256.
Beyond roughly ten million duplicated texts the filter stops growing and the false positive rate
rises, which increases runtime but does not affect the result.
"""

import math
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.tables import skew_safe_left_join, materialize, text_or_empty
from fairsketch.validation import require_at_least

# A block has 3 sections of 7 counters of 3 bits. Each hash increments one counter per section.
SECTIONS, COUNTERS, COUNTER_BITS = 3, 7, 3
SECTION_BITS = COUNTERS * COUNTER_BITS
COUNTER_LOW_BIT_MASKS = [
    sum(
        1 << (section * SECTION_BITS + counter * COUNTER_BITS)
        for counter in range(COUNTERS)
    )
    for section in range(SECTIONS)
]
# Once each counter is reduced to one bit, a word holds COUNTER_BITS interleaved blocks.
WORDS_PER_PAGE = 16
BLOCKS_PER_PAGE = WORDS_PER_PAGE * COUNTER_BITS
MAX_FILTER_BYTES = 64_000_000


def find_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Texts are compared in full regardless of length, with null treated as empty. Exactly one row is
    kept per distinct text: one with the largest ``doc_id``, where null sorts lowest. Identical rows
    count as duplicates. Other columns are ignored, and empty input gives empty output.

    The broadcast filter uses at most ``filter_bytes``. Below roughly six bytes per duplicated text,
    more unique rows are shuffled than necessary, but the result is the same.
    """
    hashed = docs.select(
        "doc_id",
        _text_sha256().alias("text_sha256"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    hashed = materialize(hashed, "text-digests")
    unique, candidates = split_by_bloom_filter(hashed, hashed.count(), filter_bytes)
    groups = candidates.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row_no")).alias("winner"),
        F.count("*").alias("group_size"),
    )
    grouped = skew_safe_left_join(
        candidates, materialize(groups, "equal-texts"), ["text_sha256"], "group_size"
    )
    singletons = unique.withColumns(
        {"winner": F.struct("doc_id", "row_no"), "group_size": F.lit(1).cast("long")}
    )
    return singletons.unionByName(grouped).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.row_no") == F.col("row_no")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows ``find_exact_duplicates`` keeps, with all columns regardless of name."""
    hashed = docs.select(
        F.struct("*").alias("doc"), _text_sha256().alias("text_sha256")
    )
    unique, candidates = split_by_bloom_filter(hashed, docs.count(), filter_bytes)
    deduplicated = candidates.groupBy("text_sha256").agg(
        F.max_by("doc", F.struct("doc.doc_id")).alias("doc")
    )
    return unique.unionByName(deduplicated).select("doc.*")


def _text_sha256() -> Column:
    return F.sha2(text_or_empty(), 256)


def split_by_bloom_filter(
    hashed: DataFrame, n_rows: int, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a definitely unique hash and candidate duplicates."""
    require_at_least(8 * WORDS_PER_PAGE, filter_bytes=max_bytes)
    with_blocks = hashed.withColumns(
        {
            "block": F.pmod(F.xxhash64("text_sha256"), F.lit(max(n_rows, 1))),
            "ones": _counter_increment_block(),
        }
    )
    repeated = materialize(_find_repeated_counters(with_blocks), "bloom-filter")
    n_pages = math.ceil((2 * repeated.count() + 1) / BLOCKS_PER_PAGE)
    n_pages = min(n_pages, max_bytes // (8 * WORDS_PER_PAGE))
    words = [
        F.bit_or(F.when(F.col("word") == n, F.col("bits")))
        for n in range(WORDS_PER_PAGE)
    ]
    bloom = (
        _fold_into_pages(repeated, "twice", n_pages)
        .groupBy("page")
        .agg(F.array(*words).alias("words"))
    )
    probed = _fold_into_pages(with_blocks, "ones", n_pages).join(
        F.broadcast(bloom), "page", "left"
    )
    is_hit = F.expr("words[word] & bits <=> bits")
    return probed.filter(~is_hit).select(hashed.columns), probed.filter(is_hit).select(
        hashed.columns
    )


def _fold_into_pages(blocks: DataFrame, bits_col: str, n_pages: int) -> DataFrame:
    """Map each block's bits to ``page``, ``word`` and ``bits`` in a filter of ``n_pages`` pages."""
    return blocks.selectExpr(
        "*",
        f"block div {BLOCKS_PER_PAGE} % {n_pages} AS page",
        f"int(block div {COUNTER_BITS} % {WORDS_PER_PAGE}) AS word",
        f"shiftleft({bits_col}, int(block % {COUNTER_BITS})) AS bits",
    )


def _counter_increment_block() -> Column:
    """Return a block with the counters for the row's hash set to one and all others zero."""

    def section_increment(section: int) -> Column:
        counter = F.pmod(
            F.xxhash64("text_sha256", F.lit(section)), F.lit(COUNTERS)
        ).cast("int")
        bit_offset = counter * COUNTER_BITS + section * SECTION_BITS
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)

    return reduce(add, map(section_increment, range(SECTIONS)))


def _find_repeated_counters(with_blocks: DataFrame) -> DataFrame:
    """Return the blocks a probe can hit, with the low bit set for each counter greater than one."""
    blocks = with_blocks.groupBy("block").agg(
        F.try_sum("ones").alias("counters"), F.count("*").alias("block_rows")
    )
    upper_bits = [F.shiftright("counters", bit) for bit in range(1, COUNTER_BITS)]
    low_bit_mask = F.lit(sum(COUNTER_LOW_BIT_MASKS))
    # A block with more rows than a counter can hold may have overflowed, so let all probes hit it.
    repeated_bits = F.when(
        F.col("block_rows") < 2**COUNTER_BITS,
        reduce(lambda a, b: a.bitwiseOR(b), upper_bits).bitwiseAND(low_bit_mask),
    ).otherwise(low_bit_mask)
    section_has_repeat = [
        F.col("twice").bitwiseAND(F.lit(mask)) != 0 for mask in COUNTER_LOW_BIT_MASKS
    ]
    return blocks.select("block", repeated_bits.alias("twice")).filter(
        reduce(and_, section_has_repeat)
    )
