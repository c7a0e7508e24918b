"""A quality classifier: a support vector machine on Naive Bayes features (Wang and Manning, 2012).

Each text is represented as the set of its hashed word and word-shape n-grams. Shape features let
the model recognise all-caps text, symbol runs and repetition even in out-of-vocabulary words. Each
indicator is scaled by its log-count ratio between the classes, and the hinge loss is minimised by
dual coordinate descent (Hsieh et al., 2008).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairsketch.llm.classifiers import (
    ConstantClassifier,
    LabelledSample,
    TextClassifier,
    sample_labelled_texts,
    sigmoid,
)
from fairsketch.llm.ragged import Ragged, concat_rowwise, run_start_mask
from fairsketch.llm.words import (
    Words,
    ngram_hashes,
    split_words,
    text_slices,
    utf8_bytes,
)

FEATURE_BITS = 21
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 3)
# Ignore n-grams found in fewer texts than this; their ratios would only memorise those texts' labels.
MIN_DOC_FREQUENCY = 3
# A text on the margin scores sigmoid(2), about 0.88.
MARGIN_SLOPE = 2.0
BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"\x80" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityClassifier(TextClassifier):
    """A linear classifier with one log-count ratio and one SVM weight per hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        features = ngram_indicators(texts)
        contributions = (
            _scale_features(features, self.ratios).values
            * self.weights[features.values]
        )
        return sigmoid(
            MARGIN_SLOPE * (features.sums(contributions).astype(float) + self.bias)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_docs: int = 4000,
    max_bytes: int = 12_000_000,
    cost: float = 1.0,
    seed: int = 0,
) -> TextClassifier:
    """Train a classifier on the 0/1 column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses at most ``max_docs`` untruncated texts and ``max_bytes`` per class; see
    ``sample_labelled_texts`` for how nulls and duplicates are handled. ``cost`` trades off the hinge
    loss against the margin. If the sample has only one class, the model always predicts that label;
    if it is empty, the model predicts 0. Texts of any length are scored without truncation, and a
    text with no words is scored from the bias alone.
    """
    sample = sample_labelled_texts(docs, labels, label, max_docs, max_bytes, seed)
    if sample.lacks_a_class():
        return ConstantClassifier(float(sample.labels.any()))
    return _fit(sample, cost, np.random.default_rng(seed))


def ngram_indicators(texts: pa.Array) -> Ragged:
    """Return the distinct hashed n-gram feature indices of each text."""
    words = split_words(texts)
    hashes = words.hashes()
    shapes = _compute_word_shapes(words)
    word_ngrams = [ngram_hashes(hashes, n) for n in WORD_ORDERS]
    ngrams = concat_rowwise(
        word_ngrams + [ngram_hashes(shapes, n) for n in SHAPE_ORDERS]
    )
    features = (ngrams.values >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return Ragged(features, ngrams.offsets).as_sets()


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-likelihood ratio of class 1 to class 0 from per-class document counts."""
    is_frequent = counts.sum(axis=0) >= MIN_DOC_FREQUENCY
    smoothed = counts[:, is_frequent] + 1.0
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[is_frequent] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
    rng: np.random.Generator,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Minimise ``(|w|^2 + b^2) / 2 + cost * sum of hinge losses`` over sparse (index, value) rows.

    Each step solves exactly for one dual variable in [0, cost]. Passes repeat until no projected
    gradient exceeds ``tolerance``. The method converges at a linear rate.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    curvatures = [float(values @ values) + 1.0 for _, values in rows]
    signs, max_gradient = signs.tolist(), np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = signs[i] * (float(weights.take(indices) @ values) + bias) - 1.0
            dual = min(max(duals[i] - gradient / curvatures[i], 0.0), cost)
            if dual != duals[i]:
                max_gradient = max(max_gradient, abs(gradient))
                step, duals[i] = (dual - duals[i]) * signs[i], dual
                weights[indices] += step * values
                bias += step
    return weights, bias


def _fit(
    sample: LabelledSample, cost: float, rng: np.random.Generator
) -> QualityClassifier:
    chunks = [
        ngram_indicators(sample.texts[rows]) for rows in text_slices(sample.texts)
    ]
    indices = [row for chunk in chunks for row in chunk.rows()]
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for features, label in zip(indices, sample.labels):
        counts[int(label), features] += 1
    ratios = log_count_ratios(counts)
    values = [row for chunk in chunks for row in _scale_features(chunk, ratios).rows()]
    examples = list(zip(indices, values))
    signs = np.where(sample.labels, 1.0, -1.0)
    weights, bias = dual_coordinate_descent(examples, signs, len(ratios), cost, rng)
    return QualityClassifier(ratios, weights.astype(np.float32), bias)


def _scale_features(features: Ragged, ratios: np.ndarray) -> Ragged:
    """Scale indicators by their ratios and L2-normalise them so that text length does not dominate."""
    values = ratios[features.values]
    norms = np.maximum(np.sqrt(features.sums(values * values)), 1e-12)
    return Ragged(values / np.repeat(norms, features.lengths), features.offsets)


def _compute_word_shapes(words: Words) -> Ragged:
    """Encode each word's first, middle and last byte classes, and whether it repeats the previous word."""
    word_bytes = utf8_bytes(words.distinct)
    word_ids = words.of_text.values
    first = word_bytes.offsets[:-1]
    last = word_bytes.offsets[1:] - 1
    # Pad by one entry to keep indices in bounds for the empty string, which may be a distinct word.
    byte_classes = BYTE_CLASSES[np.pad(word_bytes.values, (0, 1))]
    shapes = np.zeros(word_bytes.size, np.uint64)
    for position in (first, (first + last) // 2, last):
        shapes = (shapes | byte_classes[position]) << np.uint64(8)
    is_repeat = ~run_start_mask(word_ids, words.of_text.owners())
    return Ragged(shapes[word_ids] | is_repeat, words.of_text.offsets)
