"""Shared text classifier utilities: bounded training samples and shuffle-free scoring."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.llm.tables import select_id_and_utf8_text, text_or_empty, workspace
from fairsketch.llm.words import text_slices

DECISION_THRESHOLD = 0.5


class LabelledSample(NamedTuple):
    """Distinct, untruncated texts and their boolean labels (true for label 1)."""

    texts: pa.Array
    labels: np.ndarray

    def lacks_a_class(self) -> bool:
        """Return whether the sample contains fewer than two classes."""
        return self.labels.all() or not self.labels.any()


class TextClassifier(ABC):
    """A fitted model of bounded size that scores full texts from 0 to 1."""

    @abstractmethod
    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Score a small batch of non-null texts."""

    def score(self) -> Column:
        """Return an expression that scores the ``text`` column, treating null as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = [self.score_texts(texts[rows]) for rows in text_slices(texts)]
            return pa.array(np.concatenate(scores))

        return F.arrow_udf(score_batch, "double")(F.make_valid_utf8(text_or_empty()))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` columns to every row, replacing them if they exist.

        Scores depend only on the text, so duplicate rows get the same score. Other columns pass
        through, null or not. A score of exactly 0.5 predicts 1. Empty input gives empty output.
        """
        predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
        return docs.withColumn("score", self.score()).withColumn("predicted", predicted)


@dataclass(frozen=True)
class ConstantClassifier(TextClassifier):
    """Gives every text the same score. Used when the training data has a single class."""

    value: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.value)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_docs: int,
    max_bytes: int,
    seed: int,
) -> LabelledSample:
    """Sample distinct texts by hash, up to ``max_docs`` texts and ``max_bytes`` total per class.

    Rows with a null label or id are ignored, and a text with both labels is labelled 1. Sampling
    uses only hashes and sizes, so only the selected texts are shuffled or collected.
    """
    texts = select_id_and_utf8_text(docs).withColumn(
        "draw", F.xxhash64(F.lit(seed), "text")
    )
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") != 0).alias("label")
    ).dropna()
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
    labelled = sizes.join(valid_labels, "doc_id")
    deduplicated = labelled.groupBy("draw", "bytes").agg(F.max("label").alias("label"))
    with workspace(docs.sparkSession, "training-sample") as save:
        eligible = save(deduplicated.filter(F.col("bytes") <= max_bytes))
        positives, negatives = (
            eligible.filter(F.col("label") == value).orderBy("draw").limit(max_docs)
            for value in (True, False)
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("label").orderBy("draw")
        )
        sampled = (
            positives.union(negatives)
            .withColumn("so_far", cumulative_bytes)
            .filter(F.col("so_far") <= max_bytes)
        )
        sampled_texts = texts.join(F.broadcast(sampled), "draw").select(
            "draw", "text", "label"
        )
        table = sampled_texts.distinct().toArrow().sort_by("draw")
    return LabelledSample(
        table["text"].combine_chunks(), np.asarray(table["label"], bool)
    )
