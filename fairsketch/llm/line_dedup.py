"""Deduplicate lines shared by many documents, sorting line hashes rather than line text.

Occurrences are range-partitioned and sorted by hash, document and position, so a very common line
is spread over multiple tasks instead of causing skew. Each task streams through its partition and
keeps a line only in the first document for its hash. Hashes at a partition boundary may continue in
other partitions, so their first few documents are deferred to a small second pass.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.guards import add_pushdown_barrier
from fairsketch.llm.ragged import run_bounds, run_start_mask
from fairsketch.llm.tables import (
    select_id_and_text,
    materialize,
    text_or_empty,
    workspace,
)
from fairsketch.llm.words import to_python_bytes, text_chunks
from fairsketch.plans.joins import join_on_keys
from fairsketch.validation import require_at_least

OCCURRENCE = (
    "high long, low long, doc_id long, text_hash long, n_lines int, position int"
)
MAX_BROADCAST_BYTES = 16_000_000
BITMAP_ROW_BYTES = 64


def build_line_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``doc_id, text_hash, n_dropped, keep_bitmap`` for each document with lines to drop.

    Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and
    A-Z lowercased; keys are compared by a 128-bit hash. A key of at least ``min_chars`` code points
    that appears in at least ``min_docs`` documents is kept only in the largest ``doc_id``, which
    retains all of its occurrences. Use ``decode_bitmap`` to read a bitmap.

    Texts and lines may be of any length, and a null or empty text counts as one empty line. Rows
    that share a ``doc_id`` count as one document, and ``text_hash`` distinguishes their texts. Null
    is treated as the smallest id. Other columns are ignored, and empty input produces empty output.
    """
    require_at_least(1, min_docs=min_docs)
    sort_keys = ["high", "low", F.desc_nulls_last("doc_id"), "position"]

    def flag_duplicates(rows: DataFrame, whole_keys: bool) -> DataFrame:
        flag_partition = partial(
            _flag_sorted_duplicates, min_docs=min_docs, whole_keys=whole_keys
        )
        return rows.sortWithinPartitions(*sort_keys).mapInArrow(
            flag_partition, f"{OCCURRENCE}, dropped boolean"
        )

    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    with workspace(docs.sparkSession, "line-dedup") as save:
        lines = save(
            texts.mapInArrow(
                partial(_extract_line_occurrences, min_chars=min_chars), OCCURRENCE
            )
        )
        first_pass = save(
            flag_duplicates(lines.repartitionByRange(*sort_keys), whole_keys=False)
        )
        deferred = (
            first_pass.filter(~F.col("dropped"))
            .drop("dropped")
            .repartition("high", "low")
        )
        dropped = first_pass.filter("dropped").unionByName(
            flag_duplicates(deferred, whole_keys=True)
        )
        dropped_per_text = dropped.groupBy("doc_id", "text_hash", "n_lines").agg(
            F.collect_set("position").alias("positions")
        )
        bitmaps = dropped_per_text.select(
            "doc_id",
            "text_hash",
            F.size("positions").cast("long").alias("n_dropped"),
            F.arrow_udf(_encode_bitmaps, "binary")("n_lines", "positions").alias(
                "keep_bitmap"
            ),
        )
        return materialize(bitmaps, "keep-bitmaps")


def apply_keep_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    count_as: str | None = None,
    stub_chars: int | None = None,
) -> DataFrame:
    """Remove the dropped lines from ``text`` in each row of ``docs``, leaving other columns as is.

    A text with no dropped lines is unchanged, even if null. ``count_as`` names a column to add or
    replace with the number of dropped lines. If ``stub_chars`` is set, a row is filtered out when it
    has dropped lines and no remaining line has at least that many code points, as happens to all
    but one copy of a heavily duplicated document.
    """
    (n_bytes,) = bitmaps.agg(F.sum(F.length("keep_bitmap") + BITMAP_ROW_BYTES)).first()
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        bitmaps = F.broadcast(bitmaps)
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", text_hash)
    joined = join_on_keys(rows, bitmaps, ["doc_id", "text_hash"], "left")
    text_to_filter = F.when(F.col("keep_bitmap").isNotNull(), F.col("doc.text"))
    filtered_text = F.arrow_udf(_filter_lines, "binary")(
        text_to_filter, "keep_bitmap"
    ).cast("string")
    doc = F.col("doc").withField("text", F.coalesce(filtered_text, "doc.text"))
    if count_as:
        doc = doc.withField(count_as, F.coalesce("n_dropped", F.lit(0)))
    if stub_chars is None:
        return joined.select(doc.alias("doc")).select("doc.*")
    require_at_least(2, stub_chars=stub_chars)
    has_long_line = F.col("doc.text").rlike(
        rf"(?md)^[^\S\n]*+\S.{{{stub_chars - 2},}}?\S"
    )
    deduplicated = joined.select(add_pushdown_barrier(doc).alias("doc"), "keep_bitmap")
    return deduplicated.filter(F.isnull("keep_bitmap") | has_long_line).select("doc.*")


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a zlib-compressed bitmap (one bit per line, MSB first) into a mask of lines to keep."""
    return (
        np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines)
        == 1
    )


def _encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    def encode(line_count: int, dropped_positions: list[int]) -> bytes:
        keep_mask = np.ones(line_count, bool)
        keep_mask[dropped_positions] = False
        return zlib.compress(np.packbits(keep_mask).tobytes())

    return pa.array(map(encode, n_lines.to_pylist(), dropped.to_pylist()), pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes | None, bitmap: bytes | None) -> bytes | None:
        if text is None:
            return None
        lines = text.split(b"\n")
        return b"\n".join(
            lines[index] for index in np.flatnonzero(decode_bitmap(bitmap, len(lines)))
        )

    return pa.array(
        map(apply_bitmap, to_python_bytes(texts), to_python_bytes(bitmaps)), pa.binary()
    )


def _extract_line_occurrences(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.values)
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, to_python_bytes(keys.take(eligible_indices)))
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        offsets = lines.offsets.to_numpy()
        doc_indices = np.searchsorted(offsets, eligible_indices, side="right") - 1
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "doc_id": chunk["doc_id"].take(doc_indices),
                "text_hash": chunk["text_hash"].take(doc_indices),
                "n_lines": np.diff(offsets)[doc_indices],
                "position": (eligible_indices - offsets[doc_indices]).astype(np.int32),
            }
        )


def _flag_sorted_duplicates(
    batches: Iterator[pa.RecordBatch], min_docs: int, whole_keys: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's dropped occurrences, plus those deferred to the second pass.

    A key's first ``min_docs`` documents determine whether it is a duplicate, and it is always
    dropped from later ones. Only those first documents are therefore carried over between batches
    or deferred.
    """
    carryover, first_key = [], None
    batch = next(batches, None)
    while batch is not None:
        rows = pa.concat_batches([*carryover, batch])
        batch = next(batches, None)
        high = rows["high"].to_numpy()
        low = rows["low"].to_numpy()
        first_key = first_key or (high[0], low[0])
        start, end = run_bounds(run_start_mask(high, low))
        doc_ids = rows["doc_id"].fill_null(0)
        is_null_id = rows["doc_id"].is_null()
        doc_number = np.cumsum(
            run_start_mask(high, low, np.asarray(doc_ids), np.asarray(is_null_id))
        )
        rank = doc_number - doc_number[start]
        n_docs = doc_number[end - 1] - doc_number[start] + 1

        is_leading = rank < min_docs
        is_last_key = end == len(rows)
        is_boundary_key = is_last_key | (high == first_key[0]) & (low == first_key[1])
        is_carried_over = is_leading & is_last_key & (batch is not None)
        is_deferred = is_leading & is_boundary_key & ~is_carried_over & (not whole_keys)
        is_dropped = (rank > 0) & (n_docs >= min_docs) & ~is_carried_over & ~is_deferred
        carryover = [rows.filter(is_carried_over)]
        yield rows.append_column("dropped", pa.array(is_dropped)).filter(
            is_dropped | is_deferred
        )
