"""Pack documents into token sequences using hierarchical best-fit bin packing.

Each partition packs its own pieces as it tokenizes them. Nearly full bins are final, and their
tokens are never shuffled. Underfull bins become the items of further best-fit passes over
progressively fewer groups, forming a merge tree with a bounded number of items per task.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.ragged import Ragged, concat_ranges
from fairsketch.llm.tables import (
    SaveFunction,
    select_id_and_utf8_text,
    materialize,
    workspace,
)
from fairsketch.llm.tokenizing import Encoder, broadcast_encoder_factory
from fairsketch.llm.words import to_binary_array, text_chunks
from fairsketch.validation import require_at_least

PIECE = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
MOVE = "sequence_id long, parent long, shift long, fill long"
LOCAL_TOKENS = 4_000_000
BINS_PER_PARTITION = 2**33


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    nearly_full: float = 0.995,
    fan_in: int = 16,
    group_size: int = 200_000,
) -> DataFrame:
    """Return one row per packed piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into pieces of that length, of which the first may be shorter. ``start``
    is the piece's token offset in the document, and ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers. The pieces of a sequence are contiguous, starting at offset 0.

    A bin is final once it is filled to at least ``nearly_full * capacity``. Each merge pass reduces
    the number of groups by a factor of ``fan_in``, subject to about ``group_size`` bins per group.

    A null or empty text is encoded as ``end_id`` alone. Every row is treated as a separate document,
    even if it is a duplicate or has a null id. Other columns are ignored, and empty input produces
    empty output.
    """
    require_at_least(1, capacity=capacity)
    require_at_least(2, fan_in=fan_in, group_size=group_size)
    encoder = broadcast_encoder_factory(docs.sparkSession, tokenizer_path, end_id)
    pack = partial(_pack_partition, encoder=encoder, capacity=capacity)
    texts = select_id_and_utf8_text(docs)
    pieces = materialize(texts.mapInArrow(pack, f"{PIECE}, fill long"), "packed-pieces")

    min_fill = math.ceil(nearly_full * capacity)
    underfull_pieces = pieces.filter(F.col("fill") < min_fill)
    with workspace(docs.sparkSession, "packing") as save:
        bins = underfull_pieces.filter(F.col("offset") == 0).select(
            "sequence_id", "fill"
        )
        moves = _merge_underfull_bins(
            bins, capacity, min_fill, fan_in, group_size, save
        )
        moves = materialize(moves.drop("fill"), "bin-moves")
    repacked_pieces = underfull_pieces.join(moves, "sequence_id").withColumns(
        {"sequence_id": F.col("parent"), "offset": F.col("offset") + F.col("shift")}
    )
    final_pieces = pieces.filter(F.col("fill") >= min_fill).drop("fill")
    return final_pieces.unionByName(repacked_pieces.select(final_pieces.columns))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id, ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place each item, largest first, into the fullest bin with room for it.

    Returns, for each item, its bin id (the index of the bin's first item), its offset in the bin,
    and the bin's final fill.
    """
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if (index := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], capacity: int
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() * BINS_PER_PARTITION
    for pieces in _iter_piece_tables(batches, encoder, capacity):
        bin_ids, offsets, fills = best_fit_decreasing(
            pieces["length"].to_numpy(), capacity
        )
        placement = {"sequence_id": next_id + bin_ids, "offset": offsets, "fill": fills}
        yield from pa.table(
            dict(zip(pieces.column_names, pieces.columns)) | placement
        ).to_batches()
        next_id += len(pieces)


def _iter_piece_tables(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], capacity: int
) -> Iterator[pa.Table]:
    """Yield the pieces of a partition's documents in tables of about ``LOCAL_TOKENS`` tokens."""
    buffer, n_tokens = [], 0
    for chunk in text_chunks(batches):
        ids = encoder().encode(chunk["text"])
        buffer.append(_split_into_pieces(chunk["doc_id"], ids, capacity))
        n_tokens += len(ids.values)
        if n_tokens >= LOCAL_TOKENS:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_into_pieces(doc_ids: pa.Array, ids: Ragged, capacity: int) -> pa.RecordBatch:
    piece_counts = -(-ids.lengths // capacity)
    doc_index = np.repeat(np.arange(ids.size), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    stop = (
        ids.lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(stop - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": to_binary_array(Ragged.of_lengths(ids.values, stop - start)),
        }
    )


def _merge_underfull_bins(
    bins: DataFrame,
    capacity: int,
    min_fill: int,
    fan_in: int,
    group_size: int,
    save: SaveFunction,
) -> DataFrame:
    """Map each underfull bin to the ``parent`` bin it is merged into and its offset (``shift``) there."""

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("sequence_id")
        parent_indices, shifts, fills = best_fit_decreasing(
            group["fill"].to_numpy(), capacity
        )
        ids = group["sequence_id"]
        return pa.table(
            dict(
                sequence_id=ids,
                parent=ids.take(parent_indices),
                shift=shifts,
                fill=fills,
            )
        )

    def get_next_group_count(bins: DataFrame, n_groups: int) -> int:
        return max(
            math.ceil(n_groups / fan_in), math.ceil(bins.count() / group_size), 1
        )

    def merge(bins: DataFrame, n_groups: int) -> DataFrame:
        grouped = bins.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups)))
        moves = save(grouped.applyInArrow(merge_group, MOVE))
        underfull_bins = moves.filter(
            (F.col("shift") == 0) & (F.col("fill") < min_fill)
        )
        if (
            next_n_groups := get_next_group_count(underfull_bins, n_groups)
        ) >= n_groups:
            return moves
        parent_moves = merge(underfull_bins.select(bins.columns), next_n_groups).select(
            F.col("sequence_id").alias("parent"),
            F.struct("parent", "shift").alias("up"),
        )
        resolved_columns = {
            "parent": F.coalesce("up.parent", "parent"),
            "shift": F.col("shift") + F.coalesce("up.shift", F.lit(0)),
        }
        return (
            moves.join(parent_moves, "parent", "left")
            .withColumns(resolved_columns)
            .drop("up")
        )

    partition_id = F.floor(F.col("sequence_id") / BINS_PER_PARTITION)
    return merge(
        bins, get_next_group_count(bins, bins.select(partition_id).distinct().count())
    )
