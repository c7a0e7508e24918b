"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fairsketch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_by_bloom_filter,
)
from tests.builders import get_query_plan
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)

# Cover every group size around the counter limit of seven, plus a skewed group with a third of all rows.
DUPLICATE_TEXTS = [f"group {size}" for size in (*range(1, 11), 40) for _ in range(size)]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate([*DUPLICATE_TEXTS, "Case", "case", "case ", LONG_TEXT + "."], start=10),
    (None, "case"),
]


def expected_rows():
    group_sizes = Counter(text or "" for _, text in ROWS)
    keep_index_by_text = {}
    for index in sorted(
        range(len(ROWS)), key=lambda i: (ROWS[i][0] is not None, ROWS[i][0] or 0)
    ):
        keep_index_by_text[ROWS[index][1] or ""] = index
    for index, (doc_id, text) in enumerate(ROWS):
        keep_index = keep_index_by_text[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, ROWS[keep_index][0], group_sizes[
            text or ""
        ], index == keep_index, digest


@pytest.mark.parametrize("setting", ["spark", "no_broadcasts"])
def test_keeps_one_row_per_text_without_python_workers(spark, request, setting):
    request.getfixturevalue(setting)
    result_df = find_exact_duplicates(with_clashing_columns(make_docs_df(spark, ROWS)))
    assert_same_rows(result_df, expected_rows())
    assert not any(
        operator in get_query_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_drop_exact_duplicates_returns_kept_rows_with_all_columns(spark):
    deduped_df = drop_exact_duplicates(with_clashing_columns(make_docs_df(spark, ROWS)))
    expected = [
        row for row, dedup_result in zip(ROWS, expected_rows()) if dedup_result[3]
    ]
    assert_same_rows(check_and_drop_clashing_columns(deduped_df), expected)


@pytest.mark.parametrize(("max_bytes", "false_share"), [(10**6, 0.02), (512, 0.3)])
def test_bloom_filter_flags_all_duplicates_with_bounded_false_positive_rate(
    spark, max_bytes, false_share
):
    text_col = (
        F.when(F.col("id") < 1000, F.col("id") % 500)
        .otherwise(F.col("id"))
        .cast("string")
    )
    hashed_df = spark.range(20_000).withColumn("text_sha256", F.sha2(text_col, 256))
    unique_df, candidates_df = split_by_bloom_filter(hashed_df, 20_000, max_bytes)
    assert unique_df.where("id < 1000").isEmpty()
    assert 1000 <= candidates_df.count() < 1000 + false_share * 19_000
    assert "SortMergeJoin" not in get_query_plan(unique_df)


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicates(make_docs_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_docs_df(spark, [])).isEmpty()
