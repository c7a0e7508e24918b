"""Tests for the binary-quantized vector index, compared with brute-force kNN."""

import math

import numpy as np
import pytest

from fairsketch.llm.neighbours import Quantizer, build_index
from tests.builders import get_query_plan
from tests.comparing import assert_same_rows
from tests.llm.documents import make_docs_df, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = [
            i for i in np.argsort(distances, kind="stable").tolist() if i != query_id
        ][:k]
        rows += [(query_id, rank, i, distances[i]) for rank, i in enumerate(nearest, 1)]
    return rows


def test_distance_estimates_are_unbiased_and_mostly_within_error_bounds():
    vectors, queries = np.split(
        np.random.default_rng(0).normal(3, 1, (2050, 100)), [2000]
    )
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=0)
    codes, *scalars = quantizer.encode(vectors)
    factors = (quantizer.floor_factors(queries, codes, *scalars, n) for n in (0, 1))
    estimates, lower_bounds = (
        query_factors @ code_factors for query_factors, code_factors in factors
    )
    error_bounds = estimates - lower_bounds
    scaled_errors = (
        estimates - np.square(queries[:, None] - vectors).sum(axis=2)
    ) / error_bounds
    assert codes.shape == (2000, 13) and codes.dtype == np.uint8
    assert abs(scaled_errors.mean()) < 0.02 and np.mean(scaled_errors > 1.9) < 0.035


def test_recall_across_multiple_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48))
    vectors[1::3] = rng.normal(size=(10, 48)).repeat(100, axis=0) + 0.01 * vectors[1::3]
    vectors[::3] = vectors[0]
    embeddings_df = make_docs_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 10 = 0"), 10, 1.9, 10_000
    )
    rows = result_df.collect()
    expected = brute_force_knn(vectors, range(0, 3000, 10), 10)

    hits = {(row[0], row[2]) for row in rows} & {(row[0], row[2]) for row in expected}
    assert len(rows) == len(expected) and len(hits) >= 0.99 * len(expected)
    exact_distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(exact_distances, rel=1e-12)
    assert_same_rows(
        *([row for row in results if row[0] % 3 == 0] for results in (rows, expected))
    )


def test_scan_shuffles_only_ids_and_distances(spark):
    index = build_index(
        make_docs_df(spark, [(n, [1.0, n]) for n in range(9)], EMBEDDING_SCHEMA)
    )
    query_block = spark.sparkContext.broadcast(
        index.rows.select("vec_id", "vector").toArrow()
    )
    downstream_plan, upstream_plan = get_query_plan(
        index.scan(query_block, 3, 2.5)
    ).split("MapInArrow")
    assert downstream_plan.count("Exchange") == 1 and "vector" not in downstream_plan
    assert (
        "Exchange" not in upstream_plan
        and "Join" not in downstream_plan + upstream_plan
    )


def test_search_only_matches_vectors_of_same_dimension(spark, tiny_batches):
    rng = np.random.default_rng(3)
    rows = []
    expected = []
    for id_offset, shape in (
        (0, (160, 8)),
        (200, (140, 4)),
        (400, (30, 1)),
        (500, (1, 5)),
    ):
        vectors = rng.normal(size=shape)
        rows += enumerate(vectors.tolist(), id_offset)
        neighbours = brute_force_knn(vectors, range(0, len(vectors), 100), 10)
        expected += [
            (id_offset + query_id, rank, id_offset + i, score)
            for query_id, rank, i, score in neighbours
        ]
    embeddings_df = make_docs_df(
        spark, rng.permutation(np.array(rows, object)).tolist(), EMBEDDING_SCHEMA
    )
    neighbours = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), k=10
    )
    assert_same_rows(neighbours, expected)


def test_float_vectors_are_stored_as_float_and_scored_in_double_precision(spark):
    vectors = (
        np.random.default_rng(2)
        .normal(1000, 1, (300, 16))
        .astype(np.float32)
        .astype(float)
    )
    schema = "vec_id int, embedding array<float>"
    embeddings_df = make_docs_df(spark, enumerate(vectors.tolist()), schema)
    index = build_index(embeddings_df)
    actual = sorted(index.search(embeddings_df.filter("vec_id < 5"), k=3).collect())
    assert ("vector", "array<float>") in index.rows.dtypes
    assert np.array(actual) == pytest.approx(
        np.array(brute_force_knn(vectors, range(5), 3)), rel=1e-13
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (3, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        (3, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_clashing_columns(make_docs_df(spark, rows, EMBEDDING_SCHEMA))
    result_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), k=10
    )
    assert_same_rows(result_df, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 5.0)])


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_search_without_candidates_returns_empty_result(spark, rows):
    embeddings_df = make_docs_df(spark, rows, EMBEDDING_SCHEMA)
    assert build_index(embeddings_df).search(embeddings_df, k=3).isEmpty()
