"""Test line deduplication against a dictionary-based reference implementation."""

import math
import random
from collections import defaultdict

import pytest

from fairsketch.llm.line_dedup import (
    apply_keep_bitmaps,
    decode_bitmap,
    build_line_keep_bitmaps,
)
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    make_docs_df,
    generate_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)

COMMON_LINE = "Subscribe to our made-up newsletter"


def reference_line_dedup(rows, min_chars, min_docs):
    def dedup_key(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    def doc_rank(doc_id):
        return -math.inf if doc_id is None else doc_id

    def should_keep(line, doc_id):
        doc_ranks = doc_ranks_by_key[dedup_key(line)]
        return (
            len(dedup_key(line)) < min_chars
            or len(doc_ranks) < min_docs
            or doc_rank(doc_id) == max(doc_ranks)
        )

    doc_ranks_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ranks_by_key[dedup_key(line)].add(doc_rank(doc_id))
    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(line, doc_id)
            ),
        )
        for doc_id, text in rows
    ]


def make_corpus():
    rng = random.Random(0)
    lines = [COMMON_LINE] * 30 + [
        f"\t{COMMON_LINE.upper()}\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 3
    lines += [generate_text(5, seed) for seed in range(150)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(120)]
    extra_edge_cases = [
        (None, COMMON_LINE),
        (0, COMMON_LINE),
        (5, COMMON_LINE),
        (5, COMMON_LINE),
        (7, f"{LONG_TEXT}\n{COMMON_LINE}"),
    ]
    return [
        *EDGE_CASE_ROWS,
        *extra_edge_cases,
        *enumerate(texts, 10),
        (500, "\n".join([COMMON_LINE] * 90)),
    ]


@pytest.mark.parametrize(("min_docs", "setting"), [(3, "spark"), (2, "no_broadcasts")])
def test_deduplicates_keys_spanning_partitions_and_batches(
    spark, request, tiny_batches, many_partitions, min_docs, setting
):
    request.getfixturevalue(setting)
    docs_df = with_clashing_columns(make_docs_df(spark, make_corpus()))
    deduped_df = apply_keep_bitmaps(
        docs_df, build_line_keep_bitmaps(docs_df, 20, min_docs)
    )
    assert_same_rows(
        check_and_drop_clashing_columns(deduped_df),
        reference_line_dedup(make_corpus(), 20, min_docs),
    )


def test_builds_compressed_bitmaps_only_for_documents_with_dropped_lines(spark):
    rows = [
        (1, "\n" * 5000 + COMMON_LINE),
        (2, COMMON_LINE),
        (3, f"{COMMON_LINE}\n{COMMON_LINE}"),
        (4, "other"),
    ]
    bitmaps = {
        row.doc_id: row
        for row in build_line_keep_bitmaps(make_docs_df(spark, rows)).collect()
    }
    assert {doc_id: row.n_dropped for doc_id, row in bitmaps.items()} == {1: 1, 2: 1}
    assert decode_bitmap(bitmaps[1].keep_bitmap, 5001).tolist() == [True] * 5000 + [
        False
    ]
    assert len(bitmaps[1].keep_bitmap) < 30


def test_empty_input_returns_empty_output(spark):
    docs_df = make_docs_df(spark, [])
    assert apply_keep_bitmaps(docs_df, build_line_keep_bitmaps(docs_df)).isEmpty()
