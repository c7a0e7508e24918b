"""Ragged arrays backed by flat NumPy arrays, so tasks can vectorize instead of looping per word."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Ragged(NamedTuple):
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over views of the rows."""
        return map(self.row, range(self.size))

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.size), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per row along its last axis, which has one entry per value."""
        totals = np.zeros((*weights.shape[:-1], self.size), weights.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[..., nonempty_rows] = np.add.reduceat(
            weights, self.offsets[nonempty_rows], axis=-1
        )
        return totals

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return Ragged(
            sorted_rows.values[unique_indices],
            np.searchsorted(unique_indices, self.offsets),
        )


def concat_rowwise(parts: Sequence[Ragged]) -> Ragged:
    """Concatenate row-wise: row ``i`` of the result joins row ``i`` of each part, in order."""
    offsets = sum(part.offsets for part in parts)
    values = np.empty(offsets[-1], parts[0].values.dtype)
    write_offsets = offsets[:-1].copy()
    for part in parts:
        values[concat_ranges(write_offsets, part.lengths)] = part.values
        write_offsets += part.lengths
    return Ragged(values, offsets)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the inclusive ranges ``start .. start + length - 1``."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Mark the first position and every position where any key differs from the previous one."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of the run containing each position."""
    boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    run_ids = np.cumsum(is_run_start) - 1
    return boundaries[run_ids], boundaries[run_ids + 1]


def slices_by_weight(weights: np.ndarray, budget: int) -> list[slice]:
    """Partition into consecutive slices, each weighing at most ``budget`` plus its last weight."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(weights) - weights) // budget)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    ]
