"""Test the source audit against a reference implementation using exact Python integer arithmetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fairsketch.llm import divergence
from fairsketch.llm.divergence import audit_sources, compute_smoothed_probabilities
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    ascii_lower,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "lang string, source string, text string"


def reference_audit(rows, min_docs, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_probs(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang, counts_by_source in term_counts.items():
        vocab = [term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_docs]
        probs_by_source = {
            source: smoothed_probs(counts, vocab)
            for source, counts in counts_by_source.items()
        }
        overall_probs = smoothed_probs(sum(counts_by_source.values(), Counter()), vocab)
        for source, p in probs_by_source.items():
            other_probs = {
                other: q for other, q in probs_by_source.items() if other != source
            }
            divergences = {
                o: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for o, q in other_probs.items()
            }
            overrepresented = [
                t
                for t in vocab
                if counts_by_source[source][t] and p[t] > overall_probs[t]
            ]
            terms = {
                t: (p[t] - overall_probs[t]) ** 2 // overall_probs[t]
                for t in overrepresented
            }
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", terms, top_terms),
            ):
                items = sorted(values, key=lambda item: (-values[item], item.encode()))[
                    :limit
                ]
                for rank, item in enumerate(items, 1):
                    yield lang, source, part, item, values[item], rank


def test_matches_reference_with_many_shards_flushes_and_skewed_source(
    spark, tiny_batches, monkeypatch
):
    monkeypatch.setattr(divergence, "PENDING_BYTES", 30_000)
    monkeypatch.setattr(divergence, "CELLS_AT_ONCE", 50)
    rng = random.Random(0)
    rows = [
        (
            rng.choice("xxy"),
            rng.choice("aaaabcdefg"),
            generate_text(rng.randrange(80), seed),
        )
        for seed in range(300)
    ]
    result_df = audit_sources(
        make_docs_df(spark, rows, DOCUMENT_SCHEMA), 3, 15, shard_rows=700
    )
    assert_same_rows(result_df, reference_audit(rows, 3, 15))


def test_sources_in_different_bands_are_compared_exactly_once(spark):
    rng = random.Random(1)
    sources = ["large"] * 20 + [f"site-{i}" for i in range(40)]
    rows = [
        ("x", rng.choice(sources), generate_text(rng.randrange(60), seed))
        for seed in range(200)
    ]
    rows += [("x", "blank", None), ("y", "one", "seen once"), ("y", "two", "")]
    result_df = audit_sources(
        make_docs_df(spark, rows, DOCUMENT_SCHEMA), 3, 5, shard_rows=300, band_sources=9
    )
    assert_same_rows(result_df, reference_audit(rows, 3, 5))


def test_handles_nulls_ties_duplicates_long_texts_and_groups_without_terms(spark):
    rows = [
        *[("en", "ties", "Zebra zebrA É é 🙂 ￮ a_b 12c`d{e")] * 3,
        ("en", "long", LONG_TEXT),
        ("en", "long", "zebra " + "q" * 3_000_000),
        *[("en", None, generate_text(500, seed)) for seed in range(3)],
        ("en", "", "zebra"),
        ("en", "blank", None),
        ("en", "digits", "123 456"),
        (None, "one", "seen once"),
        ("", "two", ""),
        *[("alone", "only", "word word")] * 3,
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows, DOCUMENT_SCHEMA))
    docs_df = docs_df.selectExpr("*", "1 AS term", "2 AS n", "3 AS shard", "4 AS value")
    expected = list(reference_audit(rows, 3, 5))
    assert ("", "one", "pair", "two", 0, 1) in expected
    assert_same_rows(audit_sources(docs_df, top_terms=5), expected)


def test_empty_input_returns_empty_output(spark):
    result_df = audit_sources(make_docs_df(spark, [], DOCUMENT_SCHEMA))
    assert result_df.isEmpty() and result_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]


def test_smoothed_probabilities_are_exact_when_product_exceeds_64_bits():
    counts = [0, 1, 10**12 + 7, 3 * 10**14, 9 * 10**14 + 10]
    total = 9 * 10**14 + 11
    expected = [1 + 10**9 * (count + 1) // total for count in counts]
    assert compute_smoothed_probabilities(np.array(counts), total).tolist() == expected
