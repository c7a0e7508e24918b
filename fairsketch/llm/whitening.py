"""PCA whitening: project embeddings onto the leading principal components, with unit variance.

The first pass computes the mean and the second sums the outer products of the centred vectors, so a
large offset causes no loss of precision. Each task emits a partial matrix, which Spark sums
element-wise. Only the sum is collected to the driver, and only the components are broadcast back.

Vectors of different lengths lie in different spaces, so each length is whitened separately.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.eigen import EPSILON, leading_eigenpairs
from fairsketch.llm.tables import workspace
from fairsketch.llm.vector_batches import (
    MAX_COORDINATES,
    all_finite,
    group_vectors_by_length,
    check_square_matrix_budget,
)
from fairsketch.plans.frames import collect_bounded
from fairsketch.validation import require_at_least

WHITENED_SCHEMA = (
    "vec_id long, whitened array<double>, explained array<double>, "
    "n long, deviation long, identity_error double"
)


@dataclass(frozen=True)
class Basis:
    """The principal components of ``n`` equal-length vectors with per-coordinate ``sums``."""

    n: int
    sums: list[int] | list[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, n: int, sums: list, covariance: np.ndarray, k: int) -> "Basis":
        """Build a basis from a covariance matrix, setting variances within rounding error to 0."""
        variances, components = leading_eigenpairs(covariance, k)
        total_variance = float(np.trace(covariance))
        variances[variances <= len(sums) * EPSILON * total_variance] = 0
        return cls(n, sums, components, variances, total_variance)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Centre, project and scale rows to unit variance. Zero-variance components map to 0."""
        stddevs = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return (vectors - _mean(self.n, self.sums)) @ self.components.T / stddevs

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return exactly n^2 times each row's squared distance from the mean.

        The result is null for non-integer vectors or if it overflows a long.
        """
        if vectors.dtype.kind != "i" or not all(
            isinstance(total, int) for total in self.sums
        ):
            return pa.nulls(len(vectors), pa.int64())
        max_abs = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
        could_overflow = (
            sum((self.n * max_abs + abs(total)) ** 2 for total in self.sums) >= 2**63
        )
        exact_dtype = object if could_overflow else np.int64
        squared_distances = (
            (self.n * vectors.astype(exact_dtype) - np.array(self.sums, exact_dtype))
            ** 2
        ).sum(axis=1)
        overflows = squared_distances >= 2**63
        return pa.array(
            np.where(overflows, 0, squared_distances).astype(np.int64), mask=overflows
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted basis and its whitening error on the training data, for each vector length."""

    bases: dict[int, Basis]
    identity_errors: dict[int, float]

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Whiten each valid row of ``vec_id, embedding`` without a shuffle.

        ``whitened`` and ``explained`` have one entry per component. ``n`` is the number of training
        vectors, and ``identity_error`` is the largest absolute difference between their whitened
        covariance and the identity matrix. ``deviation`` is n^2 times the squared distance from the
        mean: exact for integer vectors, and null for other vectors or on 64-bit overflow.

        Invalid rows are dropped as in ``fit_whitening``. Duplicate rows and null ids are kept. A
        vector length not seen during fitting fails the query.
        """
        broadcast_params = embeddings.sparkSession.sparkContext.broadcast(
            {
                length: (vars(self.bases[length]), error)
                for length, error in self.identity_errors.items()
            }
        )

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for indices, vectors in group_vectors_by_length(batch["vector"]):
                    if vectors.shape[1] not in broadcast_params.value:
                        raise ValueError(
                            f"no vector of length {vectors.shape[1]} was fitted"
                        )
                    fields, error = broadcast_params.value[vectors.shape[1]]
                    yield _whiten_batch(
                        batch["vec_id"].take(indices), vectors, Basis(**fields), error
                    )

        return _select_valid_vectors(embeddings).mapInArrow(project, WHITENED_SCHEMA)


def fit_whitening(
    embeddings: DataFrame, k: int, distinct: bool = True
) -> WhiteningModel:
    """Fit up to ``k`` principal components on the valid vectors in ``vec_id, embedding``.

    A vector is invalid if it is null or empty, or contains a null or non-finite element. With
    ``distinct``, vectors are deduplicated first so that duplicates do not bias the components.
    Components are orthogonal even when their variances are equal. A zero-variance component whitens
    to 0, has an explained variance of 0 and is excluded from the identity error. Other columns are
    ignored, and empty input produces a model with no bases.
    """
    require_at_least(1, k=k)
    vectors_df = _select_valid_vectors(embeddings).select("vector")
    with workspace(embeddings.sparkSession, "whitening") as save:
        if distinct:
            vectors_df = save(vectors_df.distinct())
        totals = _compute_counts_and_sums(vectors_df)
        check_square_matrix_budget(list(totals))
        means = {length: _mean(*total) for length, total in totals.items()}
        scatter = _sum_outer_products(
            vectors_df, lambda vectors: vectors - means[vectors.shape[1]]
        )
        bases = {
            length: Basis.of(n, sums, scatter[length] / n, k)
            for length, (n, sums) in totals.items()
        }
        return WhiteningModel(bases, _compute_identity_errors(vectors_df, bases))


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select non-empty, finite vectors. Integer vectors are cast to long to keep sums exact."""
    is_integer = dict(embeddings.dtypes)["embedding"].endswith("int>")
    vector = F.col("embedding").cast("array<long>" if is_integer else "array<double>")
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    return vectors_df.filter(all_finite("vector") & (F.size("vector") > 0))


def _mean(n: int, sums: list) -> np.ndarray:
    return np.array([total / n for total in sums])


def _compute_counts_and_sums(vectors_df: DataFrame) -> dict[int, tuple[int, list]]:
    is_integer = ("vector", "array<bigint>") in vectors_df.dtypes
    element, python_type = (
        (F.col("col").cast("decimal(28)"), int) if is_integer else (F.col("col"), float)
    )
    exploded_df = vectors_df.select(
        F.size("vector").alias("length"), F.posexplode("vector")
    )
    sums_df = exploded_df.groupBy("length", "pos").agg(F.count("*"), F.sum(element))
    totals = {}
    for length, _, n, total in sorted(
        collect_bounded(sums_df, MAX_COORDINATES, "coordinates")
    ):
        totals.setdefault(length, (n, []))[1].append(python_type(total))
    return totals


def _sum_outer_products(
    vectors_df: DataFrame, preprocess: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Apply ``preprocess`` to the vectors and sum their outer products, per vector length."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for _, vectors in group_vectors_by_length(batch["vector"]):
                preprocessed = preprocess(vectors)
                sums[vectors.shape[1]] += preprocessed.T @ preprocessed
        for length, matrix in sums.items():
            i, j = np.triu_indices(len(matrix))
            entries = {
                "length": np.full(len(i), length),
                "i": i,
                "j": j,
                "value": matrix[i, j],
            }
            yield pa.record_batch(entries)

    entries_df = vectors_df.mapInArrow(
        compute_partial_sums, "length long, i long, j long, value double"
    )
    summed = entries_df.groupBy("length", "i", "j").sum("value").toArrow()
    lengths, i, j, values = (column.to_numpy() for column in summed.columns)
    matrices = {}
    for length in np.unique(lengths).tolist():
        mask = lengths == length
        matrices[length] = matrix = np.zeros((i[mask].max() + 1,) * 2)
        matrix[i[mask], j[mask]] = matrix[j[mask], i[mask]] = values[mask]
    return matrices


def _compute_identity_errors(
    vectors_df: DataFrame, bases: dict[int, Basis]
) -> dict[int, float]:
    """Measure how far the whitened vectors' empirical covariance is from the identity matrix.

    Prepending a column of ones yields their mean in the same pass.
    """

    def whiten_and_prepend_ones(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(vectors)), bases[vectors.shape[1]].whiten(vectors)]
        )

    errors = {}
    for length, sums in _sum_outer_products(
        vectors_df, whiten_and_prepend_ones
    ).items():
        moments = sums / bases[length].n
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        errors[length] = float(
            np.abs(covariance - np.diag(bases[length].variances > 0)).max()
        )
    return errors


def _whiten_batch(
    ids: pa.Array, vectors: np.ndarray, basis: Basis, error: float
) -> pa.RecordBatch:
    offsets = np.arange(len(ids) + 1) * len(basis.components)
    return pa.record_batch(
        {
            "vec_id": ids,
            "whitened": pa.ListArray.from_arrays(
                offsets, basis.whiten(vectors).ravel()
            ),
            "explained": pa.ListArray.from_arrays(
                offsets, np.tile(basis.explained, len(ids))
            ),
            "n": np.full(len(ids), basis.n),
            "deviation": basis.deviations(vectors),
            "identity_error": np.full(len(ids), error),
        }
    )
