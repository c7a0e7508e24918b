"""Euclidean nearest neighbours from randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is centered, randomly rotated and quantized to its sign bits. Together with two scalars,
those bits give an unbiased estimate of any inner product and a bound on its error. A search computes
the exact distance to a vector only if, within that bound, it could still be a nearest neighbour.

The index is never shuffled: queries are broadcast in blocks of bounded size. The first scan reranks
the few best estimates by exact distance, giving each query one search radius for the whole index.
The second scan reranks the vectors whose lower bound is within that radius. Only ids and distances
are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.llm.ragged import run_bounds, run_start_mask
from fairsketch.llm.tables import SaveFunction, materialize, workspace
from fairsketch.llm.vector_batches import (
    MAX_COORDINATES,
    all_finite,
    group_vectors_by_length,
    check_square_matrix_budget,
)
from fairsketch.llm.words import utf8_bytes
from fairsketch.plans.frames import collect_bounded
from fairsketch.validation import require_at_least

CODE_SCHEMA = "code binary, norm double, alignment double"
CANDIDATE_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)
MAX_BLOCK_VALUES = 2_000_000
MAX_PAIRS_PER_BATCH = 1_000_000
MAX_VALUES_PER_BATCH = 100_000
# Candidates reranked per requested neighbour in the first scan, which determines the search radius.
INITIAL_CANDIDATE_FACTOR = 8


@dataclass(frozen=True)
class Quantizer:
    """The center and rotation shared by an index and its queries."""

    center: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, center: np.ndarray, seed: int) -> "Quantizer":
        """Create a quantizer with the given center and a uniformly random rotation."""
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(center), len(center)))
        )
        return cls(center, q * np.sign(np.diag(r)))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, distance to the center and cosine with its code."""
        rotated = (vectors - self.center) @ self.rotation
        norms = np.linalg.norm(rotated, axis=1)
        projections = np.abs(rotated).sum(axis=1) / math.sqrt(len(self.center))
        alignments = np.divide(
            projections, norms, out=np.ones_like(norms), where=norms > 0
        )
        return np.packbits(rotated > 0, axis=1), norms, np.minimum(alignments, 1.0)

    def floor_factors(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        norms: np.ndarray,
        alignments: np.ndarray,
        confidence: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two matrices whose product gives the lower bound for each query-code pair.

        The lower bound is the estimated squared distance minus ``confidence`` standard errors.
        """
        dimension = len(self.center)
        signs = 2.0 * np.unpackbits(codes, axis=1, count=dimension) - 1
        scale = 2 * norms / alignments
        error = scale * np.sqrt((1 - alignments**2) / max(dimension - 1, 1))
        scaled_signs = signs.T * (scale / math.sqrt(dimension))
        code_factors = np.vstack(
            [np.ones(len(codes)), norms**2, -scaled_signs, -confidence * error]
        )

        rotated = (queries - self.center) @ self.rotation
        query_norms = np.linalg.norm(rotated, axis=1)
        return (
            np.column_stack(
                [query_norms**2, np.ones(len(queries)), rotated, query_norms]
            ),
            code_factors,
        )


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of vectors and their codes, with one quantizer per vector length."""

    rows: DataFrame
    quantizers: dict[int, Quantizer]

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 2.5,
        block_values: int = MAX_BLOCK_VALUES,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbours found per query.

        The query's own id is excluded. Scores are exact distances in double precision, and ties go
        to the smaller id. A vector is pruned only if its estimate is ``confidence`` standard errors
        beyond the search radius. ``queries`` follows the input rules of ``build_index``, and each
        query is compared with vectors of the same length. The index is scanned twice for every
        ``block_values`` elements in the query vectors.
        """
        require_at_least(1, k=k, block_values=block_values)
        with workspace(queries.sparkSession, "neighbour-search") as save:
            queries = save(_select_valid_vectors(queries))
            (n_values,) = queries.agg(F.sum(F.size("vector"))).first()
            n_blocks = math.ceil((n_values or 1) / block_values)
            block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
            block_results = [
                self._search_block(
                    queries.filter(block == block_id), k, confidence, save
                )
                for block_id in range(n_blocks)
            ]
            return materialize(reduce(DataFrame.union, block_results), "neighbours")

    def scan(self, block: Broadcast, k: int, confidence: float) -> DataFrame:
        """Scan the index once and return the top ``k`` candidates per query.

        ``block`` is a broadcast table of ``vec_id, vector`` and, if known, the search radius ``reach``.
        """
        score_partition = partial(
            _measure, block=block, of=self.quantizers, k=k, confidence=confidence
        )
        return _rank_top_k(
            self.rows.mapInArrow(
                score_partition, "query_id long, vec_id long, score double"
            ),
            k,
        )

    def _search_block(
        self, queries: DataFrame, k: int, confidence: float, save: SaveFunction
    ) -> DataFrame:
        def run_scan(query_df: DataFrame) -> DataFrame:
            block = queries.sparkSession.sparkContext.broadcast(query_df.toArrow())
            try:
                return save(self.scan(block, k, confidence))
            finally:
                block.unpersist()

        initial_results = run_scan(queries)
        radii = initial_results.filter(F.col("rank") == k).selectExpr(
            "query_id vec_id", "score reach"
        )
        queries_with_radius = queries.join(radii, "vec_id", "left").fillna(
            math.inf, "reach"
        )
        # Keep the initial results: the bounds are probabilistic, so the second scan may wrongly prune some.
        combined = initial_results.union(run_scan(queries_with_radius)).dropDuplicates(
            ["query_id", "vec_id"]
        )
        return _rank_top_k(combined, k)


def build_index(embeddings: DataFrame, seed: int = 0) -> VectorIndex:
    """Index ``vec_id, embedding`` rows, centering each vector on the mean of all vectors of its length.

    A row is dropped if its id is null, or if its vector is null, zero or contains a null or
    non-finite value. Rows that share an id are deduplicated by keeping the greatest vector. Other
    columns are ignored, and searching an empty index returns no rows.
    """
    vectors = _select_valid_vectors(embeddings)
    centers = {}
    coordinates = vectors.select(
        F.size("vector").alias("length"), F.posexplode("vector")
    )
    means = coordinates.groupBy("length", "pos").agg(F.avg("col"))
    for length, _, mean in sorted(
        collect_bounded(means, MAX_COORDINATES, "coordinates")
    ):
        centers.setdefault(length, []).append(mean)
    check_square_matrix_budget(list(centers))
    quantizers = {
        d: Quantizer.around(np.array(center), seed) for d, center in centers.items()
    }

    def encode(batches):
        for batch in batches:
            for rows, matrix in group_vectors_by_length(batch["vector"]):
                codes, norms, alignments = quantizers[matrix.shape[1]].encode(matrix)
                input_columns = {
                    name: batch[name].take(rows) for name in ("vec_id", "vector")
                }
                code_columns = {
                    "code": list(map(bytes, codes)),
                    "norm": norms,
                    "alignment": alignments,
                }
                yield pa.record_batch(input_columns | code_columns)

    schema = f"vec_id long, vector {dict(vectors.dtypes)['vector']}, {CODE_SCHEMA}"
    return VectorIndex(
        materialize(vectors.mapInArrow(encode, schema), "vector-index"), quantizers
    )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid vector per id, shuffling the vectors only if there are duplicate ids.

    Single-precision vectors are stored as is; tasks upcast them before any arithmetic.
    """
    is_float32 = ("embedding", "array<float>") in embeddings.dtypes
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    ).dropna(subset="vec_id")
    valid_rows = rows.filter(
        all_finite("vector") & F.exists("vector", lambda x: x != 0)
    )
    if rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_rows
    return valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _measure(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    of: dict[int, Quantizer],
    k: int,
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest reranked candidates within one partition."""
    query_table, top_k = block.value, np.empty(0, CANDIDATE_DTYPE)
    queries_by_length = {
        q.shape[1]: (query_table.take(rows), q)
        for rows, q in group_vectors_by_length(query_table["vector"])
    }
    for batch in batches:
        for rows, vectors in group_vectors_by_length(batch["vector"]):
            if (length := vectors.shape[1]) in queries_by_length:
                rerank_args = (*queries_by_length[length], batch.take(rows), vectors)
                candidates = _rerank_candidates(*rerank_args, of[length], k, confidence)
                top_k = _top_k_per_query(np.concatenate([top_k, *candidates]), k)
    yield pa.record_batch({name: top_k[name] for name in CANDIDATE_DTYPE.names})


def _rerank_candidates(
    query_table: pa.Table,
    queries: np.ndarray,
    rows: pa.RecordBatch,
    vectors: np.ndarray,
    quantizer: Quantizer,
    k: int,
    confidence: float,
) -> Iterator[np.ndarray]:
    """Yield exact distances for vectors whose lower bound is within the search radius.

    If no radius is given, rerank the vectors with the smallest lower bounds instead.
    """
    # Among identical vectors, only the k smallest ids other than the query's own can be returned.
    keep_indices = _limit_duplicate_vectors(vectors, rows["vec_id"].to_numpy(), k + 1)
    vectors, rows = vectors[keep_indices], rows.drop_columns("vector").take(
        keep_indices
    )
    ids, norms, alignments = (
        rows[name].to_numpy() for name in ("vec_id", "norm", "alignment")
    )
    codes = utf8_bytes(rows["code"]).values.reshape(len(ids), -1)
    queries = queries.astype(float)
    query_factors, code_factors = quantizer.floor_factors(
        queries, codes, norms, alignments, confidence
    )

    query_ids = query_table["vec_id"].to_numpy()
    chunk_size = max(MAX_PAIRS_PER_BATCH // len(ids), 1)
    radii = (
        query_table["reach"].to_numpy() * (1 + 1e-9)
        if "reach" in query_table.column_names
        else None
    )
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        lower_bounds = query_factors[chunk] @ code_factors
        if radii is None:
            cutoff_index = min(INITIAL_CANDIDATE_FACTOR * (k + 1), len(ids)) - 1
            cutoffs = np.partition(lower_bounds, cutoff_index, axis=1)[:, cutoff_index]
        else:
            cutoffs = radii[chunk] ** 2 + 1e-12 * query_factors[chunk, 0]
        q, v = np.nonzero(lower_bounds <= cutoffs[:, None])
        scores = _distances(queries[chunk], q, vectors, v)
        mask = (query_ids[chunk][q] != ids[v]) & (
            radii is None or scores <= radii[chunk][q]
        )
        yield np.rec.fromarrays(
            [query_ids[chunk][q[mask]], ids[v[mask]], scores[mask]], CANDIDATE_DTYPE
        )


def _distances(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances between ``left[i]`` and ``right[j]`` in chunks that fit the CPU cache."""
    squared_distances = np.empty(len(i))
    chunk_size = max(MAX_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(i), chunk_size):
        chunk = slice(start, start + chunk_size)
        diffs = left.take(i[chunk], axis=0) - right.take(j[chunk], axis=0)
        squared_distances[chunk] = np.square(diffs, out=diffs).sum(axis=1)
    return np.sqrt(squared_distances)


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the indices of up to ``max_copies`` rows per distinct vector, preferring smaller ids."""
    vector_bytes = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(vectors[0].nbytes), len(vectors), [None, pa.py_buffer(vectors)]
    )
    return _top_n_per_group(
        vector_bytes.dictionary_encode().indices.to_numpy(), max_copies, ids
    )


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[
        _top_n_per_group(
            candidates["query_id"], k, candidates["score"], candidates["vec_id"]
        )
    ]


def _top_n_per_group(groups: np.ndarray, n: int, *sort_keys: np.ndarray) -> np.ndarray:
    sorted_indices = np.lexsort((*sort_keys[::-1], groups))
    group_starts, _ = run_bounds(run_start_mask(groups[sorted_indices]))
    return sorted_indices[np.arange(len(groups)) - group_starts < n]
