"""Exponential histograms (Datar et al., 2002) that support out-of-order events.

An item's histogram is a list of marks: timestamped entries with two counts each. The number of
events after any time t is bounded below by the sum of ``least`` over the marks after t, and above
by the sum of ``most``. A single event (input line) is a mark with both counts set to 1, and
histograms are merged by concatenating their marks.

Compaction removes a mark by adding its ``least`` to the next older mark and its ``most`` to the
next newer one, but only if the integer midpoint of the two sums stays within the relative error of
both. Marks therefore become exponentially sparser with age, and the error bound holds for any
arrival order.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

MARK = ["item", "tick", "least", "most"]
MAX_PENDING_MARKS = 500_000


def compact_marks(marks: np.ndarray, error: float) -> np.ndarray:
    """Compact ``MARK`` rows to as few as the relative ``error`` allows.

    The result is sorted by item, then by descending time. Each item's newest and oldest marks are
    always retained, and both have the timestamps of actual events.
    """
    if not len(marks):
        return marks
    marks = marks[np.lexsort((~marks[:, 1], marks[:, 0]))]
    key_starts = _find_run_starts(marks[:, :2])
    keys = marks[key_starts, :2]
    counts = np.add.reduceat(marks[:, 2:], key_starts)
    cum_lower, cum_upper = np.vstack([[0, 0], counts.cumsum(axis=0)]).T.copy()
    starts = _find_run_starts(keys[:, :1])
    ends = np.append(starts[1:], len(keys))

    retained = np.ones(len(keys), bool)
    can_compact = (ends - starts > 2) & (
        error * (cum_lower[ends] - cum_lower[starts]) >= 1
    )
    for start, end in zip(starts[can_compact].tolist(), ends[can_compact].tolist()):
        lower_bounds = cum_lower[start + 1 : end] - cum_lower[start]
        max_upper_bounds = lower_bounds + 2 * (error * lower_bounds).astype(int)
        next_offsets = np.searchsorted(
            cum_upper[start + 1 : end] - cum_upper[start], max_upper_bounds, "right"
        ).tolist()
        retained[start + 1 : end - 1], offset = False, 0
        while offset < len(next_offsets):
            offset = max(next_offsets[offset], offset + 1)
            retained[start + offset] = True
    retained = np.flatnonzero(retained)
    merged_counts = np.diff(cum_lower[retained + 1], prepend=0), np.diff(
        cum_upper[retained], append=cum_upper[-1]
    )
    return np.column_stack([keys[retained], *merged_counts])


def summarize_lines(
    batches: Iterator[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's ``item, tick`` rows into marks to shuffle less for hot keys."""

    def build_marks(line_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        items, timestamps = (
            column.to_numpy() for column in pa.Table.from_batches(line_batches).columns
        )
        marks = compact_marks(
            np.column_stack([items, timestamps, *np.ones((2, len(items)), int)]), error
        )
        return pa.record_batch(list(marks.T), names=MARK)

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= MAX_PENDING_MARKS:
            yield build_marks(pending)
            pending = []
    if pending:
        yield build_marks(pending)


def update_shard(
    shard: int,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    error: float,
    max_window: int,
) -> Iterator[pd.DataFrame]:
    """Merge new marks into a shard's per-item histogram state and evict expired marks.

    An event-time timeout makes Spark call this again once the watermark passes the newest mark,
    even if no new data arrives.
    """
    marks = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, len(MARK)
    )
    pending = []
    for batch in batches:
        pending.append(batch[MARK].to_numpy(np.int64))
        if sum(map(len, pending)) >= max(MAX_PENDING_MARKS, len(marks)):
            marks, pending = compact_marks(np.vstack([marks, *pending]), error), []
    marks = np.vstack([marks, *pending])
    if state.hasTimedOut or not len(marks):
        marks = marks[:0]
        state.remove()
    else:
        latest_micros = int(marks[:, 1].max())
        watermark_ms = state.getCurrentWatermarkMs()
        # The watermark is 0 (unset) until the first micro-batch completes.
        cutoff = (
            max(latest_micros - max_window, 1000 * watermark_ms)
            if watermark_ms
            else latest_micros - max_window
        )
        marks = compact_marks(marks[marks[:, 1] > cutoff], error)
        state.update((marks.tobytes(),))
        state.setTimeoutTimestamp(max(latest_micros // 1000 + 1, watermark_ms, 1))
    yield pd.DataFrame(
        {"shard": [shard]} | {name: [values] for name, values in zip(MARK, marks.T)}
    )


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
