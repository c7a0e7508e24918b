"""Test mix targets against iterative budget reallocation, and sampled sizes against those targets."""

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from fairsketch.llm.mixing import (
    apply_mix,
    cyclic_weights,
    named_weights,
    plan_mix,
    with_copy_counts,
)
from fairsketch.plans.settings import default_settings
from tests.builders import get_query_plan
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    with_clashing_columns,
    check_and_drop_clashing_columns,
    words_of,
)

SIZED_DOC_SCHEMA = "doc_id long, source string, size long"
# Sorted by code point, nulls last. The largest source has several documents in every first-level bucket.
DOCS_PER_SOURCE = {"": 30, "B": 5000, "a": 400, "é": 900, "🙂": 2, None: 2000}


def make_sized_rows():
    sources = [
        source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)
    ]
    rng = random.Random(0)
    return [
        (doc_id, source, rng.randrange(40)) for doc_id, source in enumerate(sources)
    ]


def reference_capped_allocation(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


@pytest.mark.parametrize("setting", ["spark", "no_broadcasts"])
def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, request, setting
):
    request.getfixturevalue(setting)
    docs_df = make_docs_df(spark, make_sized_rows(), SIZED_DOC_SCHEMA)
    plan_df = plan_mix(docs_df, cyclic_weights([3, 1, 2]), 1.5, 2, F.col("size"))
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    rows = with_copy_counts(docs_df, plan_df).collect()
    for row in rows:
        sizes[row.doc.source] += row.doc.size
        sampled_sizes[row.doc.source] += row.doc.size * row.copies
        targets[row.doc.source] = row.target
    weights = dict(zip(DOCS_PER_SOURCE, cycle([3, 1, 2])))
    assert targets == pytest.approx(
        reference_capped_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 39 / 2 for source in targets
    )
    assert len(rows) == len(make_sized_rows()) and {row.copies for row in rows} == {
        1,
        2,
    }


def test_cyclic_weights_follow_source_order_across_range_partitions(spark):
    rng = random.Random(1)
    sources = [*sorted(f"{rng.choice('aZé🙂')}{i}.example" for i in range(3000)), None]
    sizes = {source: int(rng.paretovariate(0.7)) - 1 for source in sources}
    rows = [
        (doc_id, *source_and_size)
        for doc_id, source_and_size in enumerate(sizes.items())
    ]
    docs_df = make_docs_df(spark, rng.sample(rows, len(rows)), SIZED_DOC_SCHEMA)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan_df = plan_mix(
            docs_df, cyclic_weights([3, 1, 2, 7, 5]), 1.5, 2, F.col("size")
        )
    weights = dict(zip(sources, cycle([3, 1, 2, 7, 5])))
    expected = reference_capped_allocation(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(expected)


def test_larger_budget_samples_superset_regardless_of_partitioning(spark):
    docs_df = make_docs_df(spark, make_sized_rows(), SIZED_DOC_SCHEMA)
    weights = named_weights({None: 2, "B": 1, "a": 0})
    mixed_dfs = [
        apply_mix(df, plan_mix(df, weights, budget_share, size=F.col("size")))
        for df, budget_share in ((docs_df, 0.1), (docs_df.repartition(5), 0.2))
    ]
    small_sample, large_sample = (set(mixed_df.collect()) for mixed_df in mixed_dfs)
    assert small_sample < large_sample and {row.source for row in large_sample} == {
        None,
        "B",
    }
    assert not any(
        operator in get_query_plan(mixed_dfs[0])
        for operator in ("Sort", "hashpartitioning", "Python")
    )


def test_edge_case_rows_are_sized_by_word_count_and_upsampled_unchanged(spark):
    rows = [(*row, "blank" if not words_of(row[1]) else None) for row in EDGE_CASE_ROWS]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows, "doc_id long, text string, source string")
    )
    plan_df = plan_mix(docs_df, cyclic_weights([1]), budget_share=5, max_epochs=2)
    total_words = sum(len(words_of(text)) for _, text in EDGE_CASE_ROWS)
    expected = [("blank", 0, 0), (None, total_words, 2 * total_words)]
    assert_same_rows(plan_df.select("source", "source_size", "target"), expected)
    mixed_rows = check_and_drop_clashing_columns(apply_mix(docs_df, plan_df))
    assert_same_rows(mixed_rows, 2 * [row for row in rows if row[2] is None])


def test_empty_input_returns_empty_output(spark):
    docs_df = make_docs_df(spark, [], SIZED_DOC_SCHEMA)
    assert apply_mix(
        docs_df, plan_mix(docs_df, cyclic_weights([1]), size=F.col("size"))
    ).isEmpty()
