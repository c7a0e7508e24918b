"""Tests for the eigensolver and PCA whitening, compared with NumPy's dense solver."""

import math

import numpy as np
import pytest

from fairsketch.llm import queries
from fairsketch.llm.eigen import leading_eigenpairs, tridiagonalise
from fairsketch.llm.whitening import fit_whitening
from tests.builders import get_query_plan
from tests.comparing import run_sql
from tests.llm.documents import make_docs_df, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "spread": np.arange(40.0),
    "repeated": [5, 5, 5, 5, 2, 2, 1, 0],
    "clustered": [1, 1 + 1e-15, 1 + 1e-12, 1 + 1e-8, 1.001, 0.5, 0.1],
    "rank one": [3, 0, 0, 0, 0, 0, 0],
    "tiny": [4e-200, 2e-200, 1e-200],
    "huge": [4e200, 2e200, 1e200],
    "identity": np.ones(9),
    "zero": [0, 0, 0],
    "scalar": [7],
}


def dense_whitening(train_vectors, vectors, k):
    covariance = np.cov(train_vectors, rowvar=False, bias=True)
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :k] for array in np.linalg.eigh(covariance)
    )
    return (vectors - train_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(
        eigenvalues
    ), eigenvalues / covariance.trace()


def assert_equal_up_to_signs(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    assert actual * signs == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("rotated", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs(name, rotated):
    spectrum = np.array(SPECTRA[name], float)
    random_matrix = np.random.default_rng(0).normal(size=(len(spectrum),) * 2)
    rotation = np.linalg.qr(random_matrix)[0] if rotated else np.eye(len(spectrum))
    matrix = rotation * spectrum @ rotation.T
    scale = spectrum.max() or 1
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 6)
    assert eigenvalues / scale == pytest.approx(
        np.sort(spectrum)[::-1][:6] / scale, abs=1e-14
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-12
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        / scale
        < 1e-13
    )


def test_tridiagonalisation_preserves_sturm_counts():
    random_matrix = np.random.default_rng(1).normal(size=(12, 12))
    tridiagonal, _ = tridiagonalise(random_matrix + random_matrix.T)
    shifts = np.linspace(-12, 12, 50)
    expected = np.searchsorted(
        np.linalg.eigvalsh(random_matrix + random_matrix.T), shifts
    )
    assert tridiagonal.count_below(shifts).tolist() == expected.tolist()


@pytest.mark.parametrize("distinct", [True, False])
def test_whitening_handles_large_offset_and_duplicate_vectors(
    spark, tiny_batches, distinct
):
    vectors = np.random.default_rng(2).normal(size=(300, 10)) * np.arange(1, 11) + 1e8
    vectors[::3] = vectors[0]
    embeddings_df = with_clashing_columns(
        make_docs_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    )
    result_df = fit_whitening(embeddings_df, 3, distinct).transform(embeddings_df)
    rows = sorted(result_df.collect())
    train_vectors = np.unique(vectors, axis=0) if distinct else vectors
    expected, explained_variance_ratio = dense_whitening(train_vectors, vectors, 3)
    assert_equal_up_to_signs(np.array([row.whitened for row in rows]), expected)
    assert rows[0].explained == pytest.approx(explained_variance_ratio) and rows[
        0
    ].n == len(train_vectors)
    assert rows[0].identity_error < 1e-9 and "Exchange" not in get_query_plan(result_df)


def test_whitening_drops_invalid_vectors_and_fits_each_vector_size_separately(spark):
    square_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 1.0]),
        (None, [0.0, -1.0]),
    ]
    collinear_rows = [
        (4, [0.0, 0.0, 0.0]),
        (4, [0.0, -0.0, 0.0]),
        (5, [2.0, 4.0, 4.0]),
        (6, [9.0]),
    ]
    invalid_vectors = [None, [], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    embeddings_df = make_docs_df(
        spark,
        [*square_rows, *collinear_rows, *enumerate(invalid_vectors, 10)],
        EMBEDDING_SCHEMA,
    )
    rows = fit_whitening(embeddings_df, 2).transform(embeddings_df).collect()
    by_id = {row.vec_id: row for row in rows}
    assert len(rows) == 8 and max(row.identity_error for row in rows) < 1e-12
    assert [math.hypot(*by_id[i].whitened) for i, _ in square_rows] == pytest.approx(
        [2**0.5] * 4
    )
    assert by_id[4].whitened + by_id[5].whitened == pytest.approx([-1, 0, 1, 0])
    assert by_id[5].explained == pytest.approx([1, 0]) and by_id[5].n == 2
    assert by_id[6].whitened == by_id[6].explained == [0]


def test_deviations_are_exact_and_null_on_int64_overflow(spark):
    vectors = [[2**62], [2**62 + 1], [2**62 + 5], [0, 0], [2**40, 1]]
    embeddings_df = make_docs_df(
        spark, enumerate(vectors), "vec_id long, embedding array<long>"
    )
    rows = sorted(fit_whitening(embeddings_df, 1).transform(embeddings_df).collect())
    assert [row.deviation for row in rows] == [36, 9, 81, None, None]


def test_empty_input_returns_empty_result(spark):
    embeddings_df = make_docs_df(spark, [], EMBEDDING_SCHEMA)
    assert fit_whitening(embeddings_df, 4).transform(embeddings_df).isEmpty()


def test_whitened_sample_embeddings_match_numpy(spark, sample_dir):
    embedding_rows = run_sql(
        sample_dir, "SELECT embedding FROM embeddings ORDER BY vec_id"
    )[1]
    vectors = np.floor(256 * np.array(embedding_rows)[:, 0]).astype(int)
    train_vectors = np.unique(vectors, axis=0)
    expected, explained_variance_ratio = dense_whitening(train_vectors, vectors, 4)
    rows = sorted(queries.whitened_embeddings(spark, sample_dir).collect())
    assert_equal_up_to_signs(
        np.reshape([row.whitened for row in rows], (-1, 4)), expected
    )
    deviations = np.square(
        len(train_vectors) * vectors - train_vectors.sum(axis=0)
    ).sum(axis=1)
    assert [row.deviation for row in rows] == deviations.repeat(4).tolist()
    assert [row.explained for row in rows[:4]] == pytest.approx(
        explained_variance_ratio
    )
    assert {(row.component, row.n) for row in rows} == {
        (i, len(train_vectors)) for i in (1, 2, 3, 4)
    }
