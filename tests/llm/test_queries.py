"""Tests for the built-in queries and the corpus pipeline, using sample and synthetic data."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fairsketch.llm import queries, queries_sql
from fairsketch.llm.tables import materialize
from tests.comparing import assert_same_rows, run_sql
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_classifiers import make_labeled_examples, insulting
from tests.llm.test_neighbours import brute_force_knn

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "name",
    [
        "exact_duplicate_groups",
        "deduplicated_lines",
        "near_duplicate_groups",
        "source_divergences",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    columns, expected = run_sql(sample_dir, getattr(queries_sql, name.upper()))
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 1, 3),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_classifier_predicts_held_out_labels(
    spark, sample_dir, query, label, fold, folds
):
    input_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = dict(run_sql(input_dir, f"SELECT doc_id, {label} FROM labels")[1])
    rows = query(spark, input_dir).collect()
    assert len(rows) == queries.read_table(spark, input_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    for label_value in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label_value
        ]
        assert np.mean([row.predicted == label_value for row in held_out_rows]) > 0.9


def test_source_mix_samples_one_and_a_half_times_total_word_count(spark, sample_dir):
    texts = dict(run_sql(sample_dir, "SELECT doc_id, text FROM documents")[1])
    rows = queries.source_mix(spark, sample_dir).collect()
    word_counts = {row.doc_id: row.size for row in rows}
    assert word_counts == {
        doc_id: len(words_of(text)) for doc_id, text in texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.03
    )


def test_nearest_neighbours_match_brute_force(spark, sample_dir):
    vectors = np.array(
        run_sql(sample_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")[1]
    )
    expected = brute_force_knn(vectors[:, 0], range(0, len(vectors), 100), 10)
    assert_same_rows(queries.nearest_neighbours(spark, sample_dir), expected)


def test_packing_and_token_files_have_matching_token_counts(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    token_counts = (
        queries.token_file_index(spark, sample_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert_same_rows(packed_df.groupBy("doc_id").sum("length"), token_counts)
    min_sequences = sum(row.n_tokens for row in token_counts) / queries.SEQUENCE_LENGTH
    assert (
        packed_df.select("sequence_id").distinct().count() <= 1.02 * min_sequences + 1
    )


def test_each_stage_handles_target_rows_and_preserves_edge_case_rows(spark, sample_dir):
    # The smallest sample dataset has too few toxic examples to train the classifier.
    input_dir = str(Path(sample_dir).with_name("sf0.01"))
    footer = "a footer that three documents share"
    target_texts = {
        # Synthetic toxic example.
        100: f"{generate_text(300, 0)} you stupid idiot {generate_text(300, 1)}",
        **{
            doc_id: f"{generate_text(40, doc_id)}\n{footer}"
            for doc_id in (101, 102, 103)
        },
        104: generate_text(200, 2),
        105: f"{generate_text(200, 2)} and a little more",
    }
    rows = [
        (*row, None, None, None) for row in [*EDGE_CASE_ROWS, *target_texts.items()]
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows, DOCUMENT_SCHEMA))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        assert docs_df.dtypes == schema
        outputs[name] = Counter(map(tuple, docs_df.select("doc_id", "text").collect()))

    assert outputs["toxicity"] == Counter(row[:2] for row in rows if row[0] != 100)
    modified_docs = outputs["line_dedup"] - outputs["toxicity"]
    assert set(modified_docs) == {
        (101, generate_text(40, 101)),
        (102, generate_text(40, 102)),
    }
    assert outputs["line_dedup"].total() == outputs["toxicity"].total()
    assert outputs["line_dedup"] - outputs["near_dedup"] == {
        (105, target_texts[105]): 1
    }
    assert (
        outputs["near_dedup"]
        < outputs["mixing"]
        <= outputs["near_dedup"] + outputs["near_dedup"]
    )
    assert docs_df.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()

    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = Counter()
    for (doc_id, text), n_copies in outputs["mixing"].items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            {(doc_id, *indexed_token): n_copies for indexed_token in enumerate(ids)}
        )
    chunks = corpus_pipeline.pack(spark, docs_df, input_dir).collect()
    assert max(row.offset + row.length for row in chunks) <= queries.SEQUENCE_LENGTH
    assert expected == Counter(
        (row.doc_id, *indexed_token)
        for row in chunks
        for indexed_token in enumerate(
            np.frombuffer(row.ids, "<u4").tolist(), row.start
        )
    )


def test_pipeline_deduplicates_documents_before_packing(spark, tmp_path):
    duplicate_text = f"Title\n{generate_text(50, 0)}\n\n{generate_text(50, 1)}"
    texts = [
        *[duplicate_text] * 5,
        *[generate_text(30, 2)] * 2,
        *["short"] * 3,
        f"{generate_text(9, 3)}\n{generate_text(50, 0)}",
    ]
    rows = [(-doc_id, text, "xx", "web", None) for doc_id, text in enumerate(texts)]
    docs_df = make_docs_df(spark, rows, DOCUMENT_SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.selectExpr("doc_id", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed_rows} == {0, -6, -9, -10}


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, label):
    rows = make_labeled_examples(range(200), insulting, 1)
    docs_df = make_docs_df(spark, rows, f"doc_id long, text string, {label} int")

    def compute_scores(run_name, flipped_ids):
        docs_df.drop(label).write.parquet(
            str(tmp_path / run_name / "documents.parquet")
        )
        label_expr = F.when(
            F.col("doc_id").isin(flipped_ids), 1 - F.col(label)
        ).otherwise(F.col(label))
        docs_df.withColumn(label, label_expr).write.parquet(
            str(tmp_path / run_name / "labels.parquet")
        )
        return sorted(query(spark, str(tmp_path / run_name)).collect())

    baseline = compute_scores("before", [])
    assert (
        compute_scores("after", [row.doc_id for row in baseline if row.held_out])
        == baseline
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    docs_df = make_docs_df(spark, [], DOCUMENT_SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.selectExpr("doc_id", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
