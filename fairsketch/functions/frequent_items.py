"""Per-partition Misra-Gries summary of frequent items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SUMMARY_SCHEMA = "item bigint, estimate bigint, seen bigint"


def summarize_items(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Summarize a partition in at most ``capacity`` counters; ``seen`` sums to its row count."""
    items = np.empty(0, np.int64)
    counters = np.empty(0, np.int64)
    n_seen = 0
    for batch in batches:
        items, indices = np.unique(np.append(items, batch["item"]), return_inverse=True)
        merged = np.bincount(indices[len(counters) :], minlength=len(items))
        merged[indices[: len(counters)]] += counters
        counters, n_seen = merged, n_seen + len(batch)
        if len(items) > capacity:
            top_k = np.argpartition(-counters, capacity)[:capacity]
            items = items[top_k]
            counters = counters[top_k] - counters[top_k].min()
    if n_seen:
        columns = [items, counters, np.pad([n_seen], (0, len(items) - 1))]
        yield pa.record_batch(columns, names=["item", "estimate", "seen"])
