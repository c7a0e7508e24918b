"""Run the corpus operators with production settings on a folder of Parquet tables.

    documents    doc_id, text, lang, source, n_chars
    labels       doc_id, quality, toxic: 0 or 1, for a subset of the documents
    embeddings   vec_id, embedding
    pages        page_id, url, html

Texts and token ids are reported as digests so that runs are cheap to compare. Each operator
documents how it handles nulls, ties and duplicate rows.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.classifiers import TextClassifier
from fairsketch.llm.divergence import audit_sources
from fairsketch.llm.exact_dedup import find_exact_duplicates
from fairsketch.llm.html_extraction import extract_main_text
from fairsketch.llm.line_dedup import apply_keep_bitmaps, build_line_keep_bitmaps
from fairsketch.llm.mixing import cyclic_weights, plan_mix, with_copy_counts, word_count
from fairsketch.llm.near_dedup import near_duplicates
from fairsketch.llm.neighbours import build_index
from fairsketch.llm.packing import pack_documents
from fairsketch.llm.quality import fit_quality
from fairsketch.llm.tables import select_id_and_text, materialize
from fairsketch.llm.token_files import read_token_files, write_token_files
from fairsketch.llm.toxicity import fit_toxicity
from fairsketch.llm.vector_batches import all_finite
from fairsketch.llm.whitening import fit_whitening
from fairsketch.plans.storage import new_folder

SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path() -> str:
    """Return the byte-level BPE file's path under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fit_toxicity_model(spark: SparkSession, folder: str) -> TextClassifier:
    """Fit the toxicity classifier, holding out one fifth of the documents."""
    labels = read_table(spark, folder, "labels").filter(~_is_in_fold(0, 5))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def build_source_mix_plan(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return plan_mix(
        docs, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2, size=size
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; one third are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(1, 3)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _score_documents(model, docs, held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; one fifth are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    return _score_documents(fit_toxicity_model(spark, folder), docs, _is_in_fold(0, 5))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "document-sizes"
    )
    mixed = with_copy_counts(doc_sizes, build_source_mix_plan(doc_sizes, F.col("size")))
    sampled_words = F.col("doc.size") * F.col("copies")
    return mixed.select(
        "doc.doc_id", "doc.size", "source_size", "target", sampled_words.alias("taken")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.8 on 2-word shingles."""
    return near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2, threshold=0.8
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping each in one document."""
    docs = select_id_and_text(read_table(spark, folder, "documents"))
    with_line_counts = docs.withColumn(
        "n_lines", F.size(F.split("text", "\n")).cast("long")
    )
    bitmaps = build_line_keep_bitmaps(docs, min_chars=20, min_docs=3)
    deduped = apply_keep_bitmaps(with_line_counts, bitmaps, count_as="n_dropped")
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return each document segment's position."""
    docs = read_table(spark, folder, "documents")
    segments = pack_documents(docs, get_tokenizer_path(), SEQUENCE_LENGTH, end_id=0)
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to Arrow token files, then read them back to build a document index."""
    docs = read_table(spark, folder, "documents")
    output_folder = new_folder(spark, "token-files")
    write_token_files(
        docs,
        output_folder,
        get_tokenizer_path(),
        end_id=2,
        sequence_length=SEQUENCE_LENGTH,
    )
    n_tokens = (F.length("ids") / 4).cast("long")
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise source divergences by language and each source's top 200 overused terms."""
    return audit_sources(
        read_table(spark, folder, "documents"), min_docs=3, top_terms=200
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize embeddings to 1/256 and whiten on the distinct vectors' top four components."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite_embeddings = read_table(spark, folder, "embeddings").filter(
        all_finite("embedding")
    )
    vectors = materialize(
        finite_embeddings.select("vec_id", quantized.alias("embedding")), "grid-vectors"
    )
    whitened = fit_whitening(vectors, k=4).transform(vectors)
    axes = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "axis")
    component = (F.col("place") + 1).alias("component")
    return whitened.select("*", axes).select(
        "vec_id", component, "n", "deviation", "axis.*", "identity_error"
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _score_documents(
    model: TextClassifier, docs: DataFrame, held_out: Column
) -> DataFrame:
    scored = model.classify(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
