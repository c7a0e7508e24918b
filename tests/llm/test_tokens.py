"""Tests that sequence packing and token files round-trip token IDs without loss."""

import math
import os
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fairsketch.llm import packing, token_files
from fairsketch.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from fairsketch.llm.queries import get_tokenizer_path
from fairsketch.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)

# " a" is one token, so with the EOS token these texts fill exactly one and two 64-token sequences.
ROWS = [*EDGE_CASE_ROWS, (7, " a" * 63), (8, " a" * 127)]
ROWS += [(doc_id, generate_text(doc_id % 37, doc_id)) for doc_id in range(10, 300)]


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return [
        (i, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for i, text in ROWS
    ]


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_best_fit_chooses_bin_with_least_remaining_capacity():
    first_items, offsets, bin_loads = best_fit_decreasing(np.array([1, 8, 6, 3]), 10)
    assert (first_items.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 6])
    assert bin_loads.tolist() == [10, 8, 10, 10]


def test_chunks_are_packed_intact_and_contiguously_into_few_sequences(
    spark, encoded, monkeypatch
):
    monkeypatch.setattr(packing, "LOCAL_TOKENS", 1000)
    docs_df = with_clashing_columns(make_docs_df(spark, ROWS)).repartition(6)
    chunks_df = pack_documents(docs_df, get_tokenizer_path(), capacity=64, fan_in=2)

    expected = []
    for doc_id, ids in ((doc_id, [*ids, 0]) for doc_id, ids in encoded):
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        spans = enumerate(zip(boundaries, boundaries[1:]))
        expected += [
            (doc_id, n, start, end - start, pack_token_ids(ids[start:end]))
            for n, (start, end) in spans
        ]
    rows = chunks_df.orderBy("offset").collect()
    assert_same_rows([row[:5] for row in rows], expected)

    sequence_bytes = defaultdict(bytes)
    for row in rows:
        assert (
            row.offset == len(sequence_bytes[row.sequence_id]) // 4 <= 64 - row.length
        )
        sequence_bytes[row.sequence_id] += row.ids
    assert len(sequence_bytes) <= math.ceil(sum(row.length for row in rows) / 64) + 15
    assert_same_rows(
        assemble_sequences(chunks_df).select("sequence_id", "ids"),
        sequence_bytes.items(),
    )


def test_underfilled_bins_are_tree_merged_across_partitions(spark):
    docs_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS doc_id", "repeat(' a', 7) AS text"
    )
    chunks = pack_documents(
        docs_df, get_tokenizer_path(), capacity=64, fan_in=2
    ).collect()
    assert len({row.sequence_id for row in chunks}) == 1
    assert sorted(row.offset for row in chunks) == list(range(0, 64, 8))


def test_token_files_round_trip_documents_and_sequences(
    spark, tmp_path, encoded, many_partitions, monkeypatch
):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 640)
    docs_df = with_clashing_columns(make_docs_df(spark, ROWS))
    manifest_df = write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(), 2, sequence_length=64
    )
    # Simulate a partially written shard left by a lost executor.
    (tmp_path / "shard-000000-unfinished.arrow").write_bytes(b"ARROW1")

    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, pack_token_ids([*ids, 2])) for doc_id, ids in encoded]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(i for i, _ in ROWS if i is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in rows[:-1]),
    ]

    sequences = TokenSequences(str(tmp_path))
    unpadded_ids = np.concatenate([ids[np.asarray(mask)] for ids, mask in sequences])
    assert pack_token_ids(unpadded_ids) == b"".join(row.ids for row in rows)
    assert (
        manifest_df.count() > 1
        and len(sequences) < len(unpadded_ids) / 64 + manifest_df.count()
    )
    allocated_before = pa.total_allocated_bytes()
    ids, mask = sequences[len(sequences) // 2]
    assert (len(ids), len(mask), ids.dtype) == (64, 64, np.uint16)
    assert not ids.flags.owndata and pa.total_allocated_bytes() <= allocated_before


def test_shard_count_scales_with_input_size(spark, tmp_path):
    docs_df = spark.range(1200).selectExpr("id AS doc_id", "repeat(' a', 50) AS text")
    manifest_df = write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(), 2, shard_bytes=10_000
    )
    shard_sizes = [shard.n_tokens for shard in manifest_df.collect()]
    assert (
        len(shard_sizes) == 12
        and sum(shard_sizes) == 1200 * 51
        and max(shard_sizes) < 2 * min(shard_sizes)
    )


def test_shards_are_split_by_bytes_when_text_lengths_are_skewed(spark, tmp_path):
    docs_df = spark.range(3000).selectExpr(
        "id doc_id", "repeat(' a', if(id < 60, 2000, 2)) text"
    )
    manifest_df = write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(), 2, shard_bytes=10_000
    )
    shard_sizes = [shard.n_tokens for shard in manifest_df.collect()]
    assert sum(shard_sizes) == 60 * 2001 + 2940 * 3 and max(shard_sizes) <= 7500


def test_path_without_scheme_resolves_against_spark_working_directory(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "with space"
    relative_path = os.path.relpath(output_dir)
    # After this call, Python and the JVM have different working directories.
    monkeypatch.chdir(tmp_path)
    write_token_files(
        make_docs_df(spark, [(1, "")]), relative_path, get_tokenizer_path(), 2
    )
    assert (
        len(list(output_dir.glob("*.arrow")))
        == len(TokenSequences(str(output_dir)))
        == 1
    )
    assert read_token_files(spark, relative_path).count() == 1


def test_large_token_ids_use_uint32_and_overwrite_is_rejected(spark, tmp_path):
    docs_df = make_docs_df(spark, [(1, "")])
    output_uri = tmp_path.as_uri()
    (shard,) = write_token_files(
        docs_df, output_uri, get_tokenizer_path(), 70_000, 3
    ).collect()
    table = pa.ipc.open_file(Path(tmp_path, shard.file)).read_all()
    assert table["input_ids"].type == pa.list_(pa.uint32(), 3)
    assert list(table.to_pylist()[0].values()) == [
        [70_000, 0, 0],
        [True, False, False],
        [1],
        [1],
    ]
    with pytest.raises(Exception, match="already exists"):
        write_token_files(docs_df, output_uri, get_tokenizer_path(), 2)


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert pack_documents(make_docs_df(spark, []), get_tokenizer_path()).isEmpty()
    write_token_files(make_docs_df(spark, []), str(tmp_path), get_tokenizer_path(), 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not TokenSequences(
        str(tmp_path)
    )
