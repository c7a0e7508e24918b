"""Store token ids in Arrow files that give a trainer zero-copy access to any sequence.

A folder holds shards in the Arrow IPC file format: a stream of uncompressed record batches and a
footer that indexes them. Each row is one sequence:

    input_ids       fixed_size_list<uint16 or uint32>   concatenated documents, ordered by doc_id
    attention_mask  fixed_size_list<bool>               false for the padding at the end of a shard
    doc_ids         list<int64>                         the documents that end in this sequence
    doc_ends        list<int32>                         the exclusive end offset of each document

The Parquet table ``manifest`` lists the shards. Each task attempt writes to a unique file name, and
Spark commits only the manifest rows of the successful attempt, so retries are safe.
"""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairsketch.llm.ragged import Ragged
from fairsketch.llm.tables import select_id_and_utf8_text, workspace, write_and_reload
from fairsketch.llm.tokenizing import Encoder, broadcast_encoder_factory
from fairsketch.llm.words import to_binary_array, text_chunks
from fairsketch.plans.frames import local_frame
from fairsketch.plans.storage import qualified_uri
from fairsketch.validation import require_at_least

MANIFEST = "shard int, file string, n_sequences long, n_tokens long"
BATCH_TOKENS = 2**19
SHARDS_PER_CORE = 3


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 128_000_000,
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` in ``doc_id`` order; return the manifest.

    ``folder`` must not already contain a manifest, and must be accessible to both Spark and PyArrow
    on every executor. A path without a scheme resolves against Spark's default file system. Shards
    are range-partitioned by id. Each holds at most ``shard_bytes`` of text, excluding its last
    document and any duplicates of that row, and less if cores would otherwise be idle.

    A null or empty text is encoded as just the end id. Every row is written, including duplicates.
    Null ids sort first, and ties on id are broken by a hash of the text. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    require_at_least(1, sequence_length=sequence_length, shard_bytes=shard_bytes)
    spark = docs.sparkSession
    texts = select_id_and_utf8_text(docs)
    encoder_factory = broadcast_encoder_factory(spark, tokenizer_path, end_id)
    uri = qualified_uri(spark, folder)
    write_shard = partial(
        _write_shard, folder=uri, encoder=encoder_factory, length=sequence_length
    )
    boundaries = _to_record_array(_compute_shard_boundaries(texts, shard_bytes))

    @F.arrow_udf("int")
    def assign_shard(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, _to_record_array(sort_keys), "right"),
            pa.int32(),
        )

    partitioned = texts.withColumn("shard", assign_shard(_place())).repartitionById(
        len(boundaries) + 1, "shard"
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id", _place())
    return write_and_reload(
        sorted_texts.mapInArrow(write_shard, MANIFEST), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in ``folder`` shard by shard as ``doc_id, start, ids`` rows.

    ``start`` is the total token count of all preceding documents. ``ids`` holds the document's
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    shard_offsets = shards.select(
        "file", (cumulative_tokens - F.col("n_tokens")).alias("start")
    )
    return shard_offsets.repartition(max(shards.count(), 1)).mapInArrow(
        partial(_read_shards, folder=qualified_uri(spark, folder)),
        "doc_id long, start long, ids binary",
    )


class TokenSequences:
    """Random access to the token sequences in a folder, for use by a data loader.

    No Spark session is required, so a path without a scheme is treated as local.
    """

    def __init__(self, folder: str):
        self._folder = _to_absolute_path(folder)
        manifest = pq.read_table(f"{self._folder}/manifest").sort_by("shard")
        self._files = manifest["file"].to_pylist()
        self._firsts = np.cumsum([0, *manifest["n_sequences"].to_pylist()])
        self._readers: dict[int, pa.ipc.RecordBatchFileReader] = {}

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's ids and attention mask, as memory-mapped views for local files."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard = int(np.searchsorted(self._firsts, index, side="right")) - 1
        if shard not in self._readers:
            self._readers[shard] = pa.ipc.open_file(
                _open_input_file(f"{self._folder}/{self._files[shard]}")
            )
        reader = self._readers[shard]
        length = reader.schema.field("input_ids").type.list_size
        batch_index, row_index = divmod(
            int(index - self._firsts[shard]), _rows_per_batch(length)
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


def _place() -> Column:
    """Return the sort key that orders rows across shards, as a struct of non-null integers."""
    has_id = F.col("doc_id").isNotNull().cast("long")
    doc_id = F.coalesce("doc_id", F.lit(0))
    return F.struct(
        has_id.alias("has_id"), doc_id.alias("id"), F.xxhash64("text").alias("hash")
    )


def _to_record_array(sort_keys: pa.StructArray) -> np.ndarray:
    return np.rec.fromarrays([field.to_numpy() for field in sort_keys.flatten()])


def _compute_shard_boundaries(texts: DataFrame, shard_bytes: int) -> pa.StructArray:
    """Return the first sort key of each shard except the first, using a running total of bytes.

    Only keys and sizes are sorted. Each range partition computes its own running total, offset by
    the total of the preceding partitions.
    """
    spark = texts.sparkSession
    text_bytes = F.greatest(F.octet_length("text"), F.lit(1))
    sizes = texts.groupBy(_place().alias("place")).agg(F.sum(text_bytes).alias("size"))
    with workspace(spark, "shard-sizes") as save:
        sizes = save(
            sizes.repartitionByRange("place").withColumn(
                "range", F.spark_partition_id()
            )
        )
        range_bytes = dict(sorted(sizes.groupBy("range").sum("size").collect()))
        *range_offsets, total_bytes = accumulate(range_bytes.values(), initial=0)
        n_cores = spark.sparkContext.defaultParallelism
        bytes_per_shard = math.ceil(
            max(total_bytes, 1)
            / max(total_bytes / shard_bytes, SHARDS_PER_CORE * n_cores)
        )

        range_offsets = F.broadcast(
            local_frame(spark, zip(range_bytes, range_offsets), "range int, start long")
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("range").orderBy("place")
        )
        shard = F.floor(
            (F.col("start") + cumulative_bytes - F.col("size")) / bytes_per_shard
        )
        after_first_shard = (
            sizes.join(range_offsets, "range")
            .withColumn("shard", shard)
            .filter("shard > 0")
        )
        boundaries = (
            after_first_shard.groupBy("shard")
            .agg(F.min("place").alias("place"))
            .toArrow()
        )
    return boundaries.sort_by("shard")["place"].combine_chunks()


def _to_absolute_path(folder: str) -> str:
    return folder.rstrip("/") if urlparse(folder).scheme else os.path.abspath(folder)


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else file_system.open_input_file(path)


def _rows_per_batch(length: int) -> int:
    return max(BATCH_TOKENS // length, 1)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Callable[[], Encoder],
    length: int,
) -> Iterator[pa.RecordBatch]:
    if (first_docs := next(batches, None)) is None:
        return
    sequence_batches = _iter_sequence_batches(
        text_chunks(chain([first_docs], batches)), encoder(), length
    )
    first_batch = next(sequence_batches)
    shard = TaskContext.get().partitionId()
    file_name = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
    file_system, path = fs.FileSystem.from_uri(f"{folder}/{file_name}")
    n_sequences = n_tokens = 0
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].values.true_count
    manifest_entry = [
        pa.array([shard], pa.int32()),
        [file_name],
        [n_sequences],
        [n_tokens],
    ]
    yield pa.record_batch(
        manifest_entry, names=["shard", "file", "n_sequences", "n_tokens"]
    )


def _iter_sequence_batches(
    chunks: Iterable[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield fixed-size batches of sequences; the last may be smaller."""
    tokens_per_batch = _rows_per_batch(length) * length
    ids = np.empty(0, encoder.id_type)
    doc_ends = np.empty(0, int)
    doc_ids = pa.array([], pa.int64())
    for chunk in chunks:
        encoded = encoder.encode(chunk["text"])
        doc_ends = np.concatenate([doc_ends, len(ids) + encoded.offsets[1:]])
        ids = np.concatenate([ids, encoded.values.astype(encoder.id_type)])
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        while len(ids) >= tokens_per_batch:
            n_complete = np.searchsorted(doc_ends, tokens_per_batch, side="right")
            yield _build_sequence_batch(
                ids[:tokens_per_batch],
                doc_ends[:n_complete],
                doc_ids[:n_complete],
                length,
            )
            ids = ids[tokens_per_batch:]
            doc_ends = doc_ends[n_complete:] - tokens_per_batch
            doc_ids = doc_ids[n_complete:]
    if len(ids):
        yield _build_sequence_batch(ids, doc_ends, doc_ids, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ends: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    mask = np.arange(len(padded)) < len(ids)
    row_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(row_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                row_offsets, np.int32((doc_ends - 1) % length + 1)
            ),
        }
    )


def _read_shards(
    shards: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in shards):
        with _open_input_file(f"{folder}/{shard['file']}") as file:
            yield from _iter_document_batches(pa.ipc.open_file(file), shard["start"])


def _iter_document_batches(
    reader: pa.ipc.RecordBatchFileReader, start: int
) -> Iterator[pa.RecordBatch]:
    length = reader.schema.field("input_ids").type.list_size
    pending_ids = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        n_tokens = batch["attention_mask"].values.true_count
        row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
        doc_ends = (
            len(pending_ids)
            + row_indices * length
            + batch["doc_ends"].flatten().to_numpy()
        )
        ids = np.concatenate(
            [pending_ids, batch["input_ids"].values.to_numpy()[:n_tokens]]
        )
        docs = Ragged(ids, np.concatenate([[0], doc_ends]))
        columns = [
            batch["doc_ids"].flatten(),
            start + docs.offsets[:-1],
            to_binary_array(docs),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "ids"])
        start = start + docs.offsets[-1]
        pending_ids = ids[docs.offsets[-1] :]
