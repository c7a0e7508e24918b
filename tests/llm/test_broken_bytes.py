"""Tests for text containing invalid UTF-8, which Spark and Parquet accept without validation."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fairsketch.llm.exact_dedup import find_exact_duplicates
from fairsketch.llm.line_dedup import apply_keep_bitmaps, build_line_keep_bitmaps
from fairsketch.llm.mixing import word_count
from fairsketch.llm.near_dedup import near_duplicates
from fairsketch.llm.packing import pack_documents
from fairsketch.llm.quality import fit_quality
from fairsketch.llm.queries import get_tokenizer_path
from fairsketch.llm.token_files import read_token_files, write_token_files
from fairsketch.llm.tool_calls import format_transcripts
from fairsketch.llm.toxicity import fit_toxicity
from tests.comparing import assert_same_rows
from tests.llm.documents import make_docs_df
from tests.llm.test_tokens import pack_token_ids

# Synthetic, deliberately corrupted texts: Latin-1, an invalid byte and a truncated emoji.
LINE = b"the caf\xe9 line that three documents share"
TEXTS = {
    1: LINE + b"\n\xff",
    2: LINE + b"\n\xff",
    3: LINE + b"\n\xfe",
    4: b"cut off \xf0\x9f\x99",
}
REPAIRED_TEXTS = {
    doc_id: text.decode(errors="replace") for doc_id, text in TEXTS.items()
}


@pytest.fixture
def docs(spark):
    raw_df = make_docs_df(spark, TEXTS.items(), "doc_id long, text binary")
    return raw_df.withColumn("text", F.col("text").cast("string"))


def test_deduplication_and_word_count_use_raw_bytes(docs):
    assert dict(find_exact_duplicates(docs)["doc_id", "keep_id"].collect()) == {
        1: 2,
        2: 2,
        3: 3,
        4: 4,
    }
    components_df = near_duplicates(docs)["doc_id", "component_id"]
    assert dict(components_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4}
    deduped_df = apply_keep_bitmaps(docs, build_line_keep_bitmaps(docs)).selectExpr(
        "doc_id", "binary(text)"
    )
    assert dict(deduped_df.collect()) == TEXTS | {1: b"\xff", 2: b"\xff"}
    assert dict(docs.select("doc_id", word_count()).collect()) == {
        1: 8,
        2: 8,
        3: 8,
        4: 3,
    }


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_classifiers_decode_invalid_bytes_as_replacement_characters(spark, docs, fit):
    labels_df = docs.selectExpr("doc_id", "int(doc_id = 4) AS label")
    scores_df, expected_df = (
        df.select("doc_id", fit(df, labels_df, "label").score())
        for df in (docs, make_docs_df(spark, REPAIRED_TEXTS.items()))
    )
    assert_same_rows(scores_df, expected_df.collect())


def test_tokenization_decodes_invalid_bytes_as_replacement_characters(
    spark, docs, tmp_path
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (i, pack_token_ids([*tokenizer.encode(text).ids, 0]))
        for i, text in REPAIRED_TEXTS.items()
    ]
    assert_same_rows(
        pack_documents(docs, get_tokenizer_path())["doc_id", "ids"], expected
    )
    write_token_files(docs, str(tmp_path), get_tokenizer_path(), end_id=0)
    assert_same_rows(read_token_files(spark, str(tmp_path))["doc_id", "ids"], expected)


def test_tool_call_is_matched_to_result_despite_invalid_bytes(spark):
    # Synthetic chat turns with an invalid byte in every string except the roles.
    invalid_sql = "string(X'78FF')"
    call_sql = f"struct({invalid_sql} AS id, {invalid_sql} AS name, {invalid_sql} AS arguments, array({invalid_sql}) AS depends_on)"
    messages_df = spark.sql(
        f"VALUES (1, 1, 'assistant', {invalid_sql}, array({call_sql}), NULL),"
        f" (1, 2, 'tool', {invalid_sql}, NULL, {invalid_sql})"
        " AS log(conv_id, turn, role, text, tool_calls, tool_call_id)"
    )
    (record,) = format_transcripts(messages_df, {}).collect()
    assert record.transcript.count("x\ufffd") == 6
    assert not any("result" in problem for problem in record.problems)
