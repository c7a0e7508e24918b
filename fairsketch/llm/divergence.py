"""Vocabulary divergence between each source and the other sources in the same language.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A group of documents
assigns each of its language's V terms the smoothed, fixed-point probability

    p = 1 + floor(10 ** 9 * (count + 1) / (N + V)),

where N is the sum of the group's counts. A term adds ``floor((p - q) ** 2 / q)`` to the chi-squared
divergence of p from q. All arithmetic is on integers, so results do not depend on summation order.

Tasks count terms with Arrow kernels, and only those partial counts are shuffled. The merged counts
are hash-partitioned by term into shards of bounded size, so a large source or language cannot skew
one task. When there are many sources, they are also hash-partitioned into bands, and each task
compares only two bands.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.llm.ragged import run_bounds, run_start_mask
from fairsketch.llm.tables import materialize, workspace
from fairsketch.llm.words import text_chunks
from fairsketch.validation import require_at_least

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
GROUP = ["lang", "source"]
COUNTS = "lang string, source string, term string, n long, n_docs long"
TILE = ["lang", "shard", "low_band", "high_band"]
FINDINGS = "lang string, source string, part string, item string, value long"
# A task merges its buffered counts above this size, and flushes them if still above half of it.
PENDING_BYTES = 32_000_000
CELLS_AT_ONCE = 1_000_000


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Return ``lang, source, term, n`` for terms in at least ``min_docs`` documents of a language.

    ``lang_n`` is the term's count across the language. Every group also gets a placeholder row with
    the empty term and n = 0, even if it has no other rows.
    """
    column_names = [*GROUP, "text"]
    non_null_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in column_names
    ]
    texts = docs.select(*map(F.make_valid_utf8, non_null_cols)).toDF(*column_names)
    partial_counts = texts.mapInArrow(_count_terms, COUNTS)
    merged = partial_counts.repartition("lang", "term").groupBy(*GROUP, "term")
    merged = merged.agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    term_window = Window.partitionBy("lang", "term")
    with_totals = merged.withColumns(
        {
            "n_docs": F.sum("n_docs").over(term_window),
            "lang_n": F.sum("n").over(term_window),
        }
    )
    return with_totals.filter(
        (F.col("n_docs") >= min_docs) | (F.col("term") == "")
    ).drop("n_docs")


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    shard_rows: int = 500_000,
    band_sources: int = 500,
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` for every source in every language.

    Rows with part ``pair`` hold the source's divergence from each other source, named in ``item``.
    Rows with part ``term`` hold the ``top_terms`` terms that occur in the source and are
    overrepresented relative to its language; the value is the term's contribution to the source's
    divergence from the language. Ranks start at 1 within each source and part, and ties are broken
    by the UTF-8 bytes of the item.

    A null text, language or source is treated as the empty string. Every row counts as a document,
    including duplicates, and texts are never truncated. A source without terms is still compared
    with the others, and in a language without terms all divergences are 0. Other columns are
    ignored, and empty input gives empty output. Each task holds about ``shard_rows`` counts and
    compares about ``band_sources`` sources with as many others.
    """
    require_at_least(1, min_docs=min_docs, top_terms=top_terms)
    require_at_least(1, shard_rows=shard_rows, band_sources=band_sources)

    def process_tile(counts: pa.Table, groups: pa.Table) -> pa.Table:
        return _compute_tile_divergences(counts, groups, top_terms)

    with workspace(docs.sparkSession, "term-counts") as save:
        counts = save(term_counts(docs, min_docs))
        groups = save(_compute_group_sizes(counts))
        terms, groups = _assign_to_tiles(counts, groups, shard_rows, band_sources)
        cogrouped = terms.groupBy(*TILE).cogroup(groups.groupBy(*TILE))
        partials = cogrouped.applyInArrow(process_tile, FINDINGS).groupBy(
            *GROUP, "part", "item"
        )
        rank_window = Window.partitionBy(*GROUP, "part").orderBy(
            F.desc("value"), "item"
        )
        ranked = partials.agg(F.sum("value").alias("value"))
        ranked = ranked.withColumn("rank", F.row_number().over(rank_window))
        is_reported = (F.col("part") == "pair") | (F.col("rank") <= top_terms)
        return materialize(ranked.filter(is_reported), "source-divergences")


def compute_smoothed_probabilities(
    counts: np.ndarray, totals: np.ndarray | int
) -> np.ndarray:
    """Return p for each count, where ``totals`` is N + V. Long division is exact up to 9e15."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compute_group_sizes(counts: DataFrame) -> DataFrame:
    """Return each group's N as ``total``, and its language's V and N as ``n_terms, lang_total``."""
    lang_stats = counts.groupBy("lang").agg(
        (F.countDistinct("term") - 1).alias("n_terms"), F.sum("n").alias("lang_total")
    )
    return (
        counts.groupBy(*GROUP).agg(F.sum("n").alias("total")).join(lang_stats, "lang")
    )


def _assign_to_tiles(
    counts: DataFrame, groups: DataFrame, shard_rows: int, band_sources: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate rows to tiles: one shard of a language's terms in one or two bands of sources."""
    (max_sources,) = groups.groupBy("lang").count().agg(F.max("count")).first()
    n_bands = math.ceil((max_sources or 1) / band_sources)
    rows_per_band_pair = counts.count() * min(2 / n_bands, 1)
    n_cores = counts.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(
        max(rows_per_band_pair / shard_rows, n_cores / math.comb(n_bands + 1, 2))
    )

    def hash_bucket(col_name: str, count: int) -> Column:
        return F.pmod(F.xxhash64(col_name), F.lit(count)).cast("int")

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def add_tile_keys(df: DataFrame, shard: Column) -> DataFrame:
        df = df.withColumn("shard", shard).withColumn(
            "band", hash_bucket("source", n_bands)
        )
        band_pair = {
            "low_band": F.least("band", "other"),
            "high_band": F.greatest("band", "other"),
        }
        return (
            df.withColumn("other", explode_range(n_bands))
            .withColumns(band_pair)
            .drop("other")
        )

    terms = add_tile_keys(
        counts.filter(F.col("term") != ""), hash_bucket("term", n_shards)
    ).drop("band")
    return terms, add_tile_keys(groups, explode_range(n_shards))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for chunk in text_chunks(batches):
        pending.append(_count_chunk_terms(chunk))
        if sum(table.nbytes for table in pending) > PENDING_BYTES:
            pending = [_merge_counts(pending)]
            if pending[0].nbytes > PENDING_BYTES // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from _merge_counts(pending).to_batches()


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.Table:
    """Count terms by grouping on dictionary indices, decoding only the aggregated rows."""
    langs, sources = (chunk[name].dictionary_encode() for name in GROUP)
    tokens = pc.split_pattern_regex(pc.ascii_lower(chunk["text"]), SEPARATORS)
    terms = tokens.flatten().dictionary_encode()
    occurrences = pa.table(
        {"doc": tokens.value_parent_indices(), "term": terms.indices}
    )
    occurrences = occurrences.filter(pc.not_equal(tokens.flatten(), ""))
    per_doc = occurrences.group_by(["doc", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    encoded = {"lang": langs, "source": sources}
    for name, column in encoded.items():
        per_doc = per_doc.append_column(name, column.indices.take(per_doc["doc"]))
    encoded["term"] = terms
    sums = per_doc.group_by(list(encoded), use_threads=False)
    sums = sums.aggregate([("count_all", "sum"), ("doc", "count")])
    decoded = {
        name: column.dictionary.take(sums[name]) for name, column in encoded.items()
    }
    counts = pa.table(
        decoded | {"n": sums["count_all_sum"], "n_docs": sums["doc_count"]}
    )

    groups = (
        pa.table(chunk.select(GROUP)).group_by(GROUP, use_threads=False).aggregate([])
    )
    placeholders = [pa.repeat(value, len(groups)) for value in ("", 0, 0)]
    return pa.concat_tables(
        [counts, pa.table([*groups.columns, *placeholders], counts.schema)]
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    keys = [*GROUP, "term"]
    sums = pa.concat_tables(counts).group_by(keys, use_threads=False)
    sums = sums.aggregate([("n", "sum"), ("n_docs", "sum")])
    return sums.select([*keys, "n_sum", "n_docs_sum"]).rename_columns(
        counts[0].column_names
    )


def _compute_tile_divergences(
    counts: pa.Table, groups: pa.Table, top_terms: int
) -> pa.Table:
    """Compute a tile's partial pairwise divergences, plus top terms per source if single-band."""
    (tile,) = groups[:1].to_pylist()
    sources = groups["source"].combine_chunks()
    totals = groups["total"].to_numpy()
    n_terms = max(tile["n_terms"], 1)
    terms = counts["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    n = counts["n"].to_numpy()
    source_ids = pc.index_in(counts["source"], sources).to_numpy()
    p = compute_smoothed_probabilities(n, totals[source_ids] + n_terms)

    def build_results(
        part: str, source_idx: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        lang, part = (pa.repeat(value, len(values)) for value in (tile["lang"], part))
        columns = [lang, sources.take(source_idx), part, items, values]
        return pa.table(columns, names=[*GROUP, "part", "item", "value"])

    p_unseen = compute_smoothed_probabilities(np.zeros_like(totals), totals + n_terms)
    sums = _sum_pairwise_divergences(term_ids, source_ids, p, p_unseen)
    if tile["shard"] == 0:
        sums += tile["n_terms"] * _chi_square(p_unseen[:, None], p_unseen)
    is_single_band = tile["low_band"] == tile["high_band"]
    pairing_keys = (
        np.arange(len(sources)) if is_single_band else groups["band"].to_numpy()
    )
    left_idx, right_idx = np.nonzero(pairing_keys[:, None] != pairing_keys)
    pairs = build_results(
        "pair", left_idx, sources.take(right_idx), sums[left_idx, right_idx]
    )
    if not is_single_band:
        return pairs

    q = compute_smoothed_probabilities(
        counts["lang_n"].to_numpy(), tile["lang_total"] + n_terms
    )
    over_idx = np.flatnonzero(p > q)
    overrepresented = build_results(
        "term",
        source_ids[over_idx],
        terms.dictionary.take(term_ids[over_idx]),
        _chi_square(p, q)[over_idx],
    )
    return pa.concat_tables([pairs, _top_n_per_source(overrepresented, top_terms)])


def _sum_pairwise_divergences(
    term_ids: np.ndarray, source_ids: np.ndarray, p: np.ndarray, p_unseen: np.ndarray
) -> np.ndarray:
    """Return the observed terms' adjustment to each pairwise divergence, given their p.

    A term absent from both sources of a pair contributes a constant. The first shard adds that
    baseline for the whole vocabulary, so it is subtracted here for each term in either source.
    """
    n_sources = len(p_unseen)
    n_terms = int(term_ids.max(initial=-1)) + 1
    sums, n_intersection = np.zeros((2, n_sources, n_sources), np.int64)
    block_size = max(CELLS_AT_ONCE // n_sources, 1)
    term_order = np.argsort(term_ids)
    for indices in np.split(
        term_order,
        np.searchsorted(term_ids[term_order], range(block_size, n_terms, block_size)),
    ):
        block = np.zeros((min(block_size, n_terms), n_sources), np.int64)
        block[term_ids[indices] % block_size, source_ids[indices]] = p[indices]
        for source in np.unique(source_ids[indices]):
            observed = block[block[:, source] > 0]
            p_source = observed[:, [source]]
            is_absent = observed == 0
            sums[source] += _chi_square(
                p_source, np.where(is_absent, p_unseen, observed)
            ).sum(axis=0)
            sums[:, source] += (_chi_square(p_unseen, p_source) * is_absent).sum(axis=0)
            n_intersection[source] += len(observed) - is_absent.sum(axis=0)
    n_observed = np.diag(n_intersection)
    n_union = n_observed[:, None] + n_observed - n_intersection
    return sums - n_union * _chi_square(p_unseen[:, None], p_unseen)


def _top_n_per_source(results: pa.Table, count: int) -> pa.Table:
    sort_keys = [
        ("source", "ascending"),
        ("value", "descending"),
        ("item", "ascending"),
    ]
    results = results.sort_by(sort_keys)
    source_ids = (
        results["source"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    run_starts, _ = run_bounds(run_start_mask(source_ids))
    return results.filter(np.arange(len(results)) - run_starts < count)
