"""Helpers for processing columns of variable-length vectors as matrices."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit on total model size across all vector lengths, equal to one 4,096 x 4,096 matrix.
MAX_MATRIX_VALUES = 2**24
MAX_COORDINATES = 100_000


def all_finite(vector: Column | str) -> Column:
    """Return a predicate that is true if the vector is non-null with no null, NaN or infinity."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def group_vectors_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per distinct vector length, the row indices and a matrix with one vector per row."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, pc.list_flatten(vectors.take(indices)).to_numpy().reshape(
            len(indices), length
        )


def check_square_matrix_budget(lengths: list[int]) -> None:
    """Fail fast if one square matrix per vector length would be too large to broadcast."""
    if sum(length**2 for length in lengths) > MAX_MATRIX_VALUES:
        raise ValueError(
            f"the squared vector lengths must sum to {MAX_MATRIX_VALUES} at most"
        )
