"""Peeling decoder for one shard of an invertible Bloom lookup table (IBLT).

A row consists of a few 64-bit words, and its checksum is Spark's ``xxhash64`` of them. Each row
adds a count of 1, its words and its checksum to one cell in each of four tables. Words are split
into limbs so that the sums stay exact for trillions of rows.
"""

import numpy as np

TABLES = 4
TABLE_BITS = 9
CELLS = TABLES << TABLE_BITS
LIMB_BITS = 22
LIMB_SHIFTS = (0, 22, 44)
# The five XXH64 primes and the seed that Spark uses.
PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
SEED = 42


def compute_checksums(rows: np.ndarray) -> np.ndarray:
    """Compute ``xxhash64`` of each row of unsigned words. Each word's hash seeds the next."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, PRIMES)
    hashes = np.full(len(rows), SEED, np.uint64)
    for words in rows.T:
        hashes = (hashes + prime5 + 8) ^ _rotate_left(words * prime2, 31) * prime1
        hashes = _rotate_left(hashes, 27) * prime1 + prime4
        hashes = (hashes ^ hashes >> 33) * prime2
        hashes = (hashes ^ hashes >> 29) * prime3
        hashes ^= hashes >> 32
    return hashes


def peel(cell_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Decode a shard into rows of signed words and their counts, or return None if overloaded.

    ``cell_sums`` holds the count and limb sums of each cell. A pure cell contains copies of only
    one row, so it can be decoded directly. Subtracting that row from its other cells may make
    those pure in turn.
    """
    cell_sums = cell_sums.copy()
    shifts = np.array(LIMB_SHIFTS, np.uint64)
    decoded = [np.empty((0, cell_sums.shape[1] // len(shifts)), np.int64)]
    while cell_sums.any():
        nonzero_cells = cell_sums[cell_sums[:, 0] != 0]
        limbs, remainders = np.divmod(nonzero_cells[:, 1:], nonzero_cells[:, :1])
        shape = (len(limbs), decoded[0].shape[1], len(shifts))
        words = (limbs.astype(np.uint64).reshape(shape) << shifts).sum(axis=2)
        pure = np.flatnonzero(
            ~remainders.any(axis=1) & (compute_checksums(words[:, :-1]) == words[:, -1])
        )
        if not len(pure):
            return None
        pure = pure[np.unique(words[pure, -1], return_index=True)[1]]
        for table in range(TABLES):
            cells = words[pure, -1] >> TABLE_BITS * table & (1 << TABLE_BITS) - 1
            np.subtract.at(
                cell_sums,
                cells.astype(int) + (table << TABLE_BITS),
                nonzero_cells[pure],
            )
        decoded.append(
            np.column_stack([words[pure, :-1].astype(np.int64), nonzero_cells[pure, 0]])
        )
    rows = np.vstack(decoded)
    return rows[:, :-1], rows[:, -1]


def estimate_row_count(counts: np.ndarray) -> float:
    """Estimate the number of rows in an overloaded shard from the variance of its cell counts.

    Outliers are clipped so that one heavily duplicated row is not mistaken for many distinct rows.
    """
    return float(counts.clip(*np.quantile(counts, [0.01, 0.99])).var()) * (
        1 << TABLE_BITS
    )


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> 64 - bits
