"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``fairsketch.llm.queries``. Every stage except the last preserves the columns of ``docs``, and all
stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm import queries
from fairsketch.llm.classifiers import DECISION_THRESHOLD
from fairsketch.llm.line_dedup import apply_keep_bitmaps, build_line_keep_bitmaps
from fairsketch.llm.mixing import apply_mix
from fairsketch.llm.near_dedup import drop_near_duplicates
from fairsketch.llm.packing import pack_documents
from fairsketch.llm.tables import materialize, workspace

LONG_LINE_THRESHOLD = 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    The score depends only on the text, so duplicate rows get the same result. Texts are scored
    without truncation, and a score of 0.5 or higher is dropped. Null and empty texts are kept.
    """
    return docs.filter(
        queries.fit_toxicity_model(spark, sf_dir).score() < DECISION_THRESHOLD
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in three or more documents.

    Each such line is kept only in the document with the largest id (nulls sort first). A document
    that loses all its long lines is dropped, because no later stage could match the remaining stub
    to the full text. Null and empty texts are kept unchanged. Texts and lines are compared without
    truncation, and rows with the same id count as one document. If the ``n_chars`` column exists,
    it is recomputed for non-null texts.
    """
    bitmaps = build_line_keep_bitmaps(docs, min_chars=LONG_LINE_THRESHOLD, min_docs=3)
    deduped_df = apply_keep_bitmaps(docs, bitmaps, stub_chars=LONG_LINE_THRESHOLD)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents are linked when their five-word shingles overlap by at least 80%. Texts are compared
    without truncation. Rows with no words or a null id are kept, and rows with the same id are
    kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target source weights, emitting each 0, 1 or 2 times unchanged.

    Null is treated as a separate source, and rows with the same source and id are sampled equally
    often. Texts are never truncated, and null or empty texts have a word count of zero.
    """
    return apply_mix(docs, queries.build_source_mix_plan(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into training sequences.

    A null or empty text yields only the end token. A text is split only if it exceeds the sequence
    length, and all of its chunks are packed. Only the ``doc_id`` and ``text`` columns are used.
    """
    chunks = pack_documents(
        docs, queries.get_tokenizer_path(), queries.SEQUENCE_LENGTH, end_id=0
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as save:
        for _, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "packed-corpus")
