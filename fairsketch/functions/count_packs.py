"""Arrow routines for aggregating and joining packed item counts.

A pack stores the counts of many items in one row, as a struct of the parallel lists
``item, port, n_lines``. Null items and ports are treated as regular key values.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACK = ["item", "port", "n_lines"]
LINES_AT_ONCE = 250_000
MATCHES_AT_ONCE = 250_000


def pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's lines by shard and ``step`` into ``shard, at, counts`` rows."""
    for lines in _coalesce_batches(batches):
        keys = (
            _dictionary_encode(lines["step"].chunks).astype(np.int64) << 32
            | lines["shard"].to_numpy()
        )
        _, first_indices, pack_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        counts = _aggregate_entries(lines.append_column("row", pa.array(pack_indices)))
        packs = lines.select(["shard", "at"]).take(first_indices)
        yield from packs.append_column(
            "counts", _pack_entries(counts, len(first_indices))
        ).to_batches()


def merge_counts(packs: pa.Array) -> pa.Array:
    """Sum the counts by item and port within each pack, keeping only positive totals."""
    counts = _aggregate_entries(_unpack_entries(packs))
    return _pack_entries(counts.filter(pc.greater(counts["n_lines"], 0)), len(packs))


def match_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each row's source and echo packs on item and yield partial aggregates.

    The output columns are ``source_port, echo_port, lag, n_lines, n_pairs``.
    """
    for batch in batches:
        sources = _unpack_entries(batch["source_counts"])
        echoes = _unpack_entries(batch["echo_counts"])
        if not len(sources) or not len(echoes):
            continue
        # Dictionary-encode the join key because Arrow joins do not match nulls.
        item_codes = _dictionary_encode(sources["item"].chunks + echoes["item"].chunks)
        sources = sources.set_column(0, "item", pa.array(item_codes[: len(sources)]))
        echoes = echoes.set_column(0, "item", pa.array(item_codes[len(sources) :]))
        sources = sources.append_column("lag", pc.take(batch["lag"], sources["row"]))

        # Each source entry has at most one match per port, which bounds the join output size.
        n_ports = len(pc.unique(echoes["port"]))
        echo_rows = echoes["row"].to_numpy()
        for source_batch in sources.to_batches(max(1, MATCHES_AT_ONCE // n_ports)):
            source_rows = source_batch["row"].to_numpy()
            start, end = np.searchsorted(
                echo_rows, [source_rows[0], source_rows[-1] + 1]
            )
            yield from _count_matched_pairs(
                pa.table(source_batch), echoes[start:end]
            ).to_batches()


def _count_matched_pairs(sources: pa.Table, echoes: pa.Table) -> pa.Table:
    pairs = sources.join(
        echoes,
        ["row", "item"],
        join_type="inner",
        right_suffix="_echo",
        use_threads=False,
    )
    line_counts = pairs["n_lines"], pairs["n_lines_echo"]
    max_pairs = (
        pc.sum(sources["n_lines"]).as_py()
        * pc.sum(echoes["n_lines"], min_count=0).as_py()
    )
    product_type = pa.int64() if max_pairs < 2**63 else pa.decimal256(19)
    keys = {
        "source_port": pairs["port"],
        "echo_port": pairs["port_echo"],
        "lag": pairs["lag"],
    }
    metrics = {
        "n_lines": pc.min_element_wise(*line_counts),
        "n_pairs": pc.multiply(*(counts.cast(product_type) for counts in line_counts)),
    }
    sums = _sums(pa.table(keys | metrics), list(keys), list(metrics))
    return sums.drop_columns("n_pairs").append_column(
        "n_pairs", sums["n_pairs"].cast(pa.decimal128(38))
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= LINES_AT_ONCE:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def _dictionary_encode(chunks: list[pa.Array]) -> np.ndarray:
    """Encode values, including nulls, as integer dictionary indices."""
    return (
        pa.concat_arrays(chunks)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def _aggregate_entries(entries: pa.Table) -> pa.Table:
    return _sums(entries, ["row", "item", "port"], ["n_lines"])


def _sums(table: pa.Table, keys: list[str], value_cols: list[str]) -> pa.Table:
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return sums.select([*keys, *(f"{name}_sum" for name in value_cols)]).rename_columns(
        keys + value_cols
    )


def _pack_entries(entries: pa.Table, n_rows: int) -> pa.StructArray:
    """Collect the entries into one pack per ``row`` index in ``range(n_rows)``."""
    entries = entries.sort_by("row")
    offsets = np.searchsorted(entries["row"].to_numpy(), np.arange(n_rows + 1)).astype(
        np.int32
    )
    lists = [
        pa.ListArray.from_arrays(offsets, entries[name].combine_chunks())
        for name in PACK
    ]
    return pa.StructArray.from_arrays(lists, PACK)


def _unpack_entries(packs: pa.StructArray) -> pa.Table:
    """Explode packs into entries, preserving order and adding the parent ``row`` index."""
    entries = {name: packs.field(name).flatten() for name in PACK}
    return pa.table(entries | {"row": pc.list_parent_indices(packs.field("item"))})
