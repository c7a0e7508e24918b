"""A toxicity classifier: a bidirectional GRU with attention, over overlapping windows of words.

Each word is represented by a word embedding and the pooled embeddings of its character n-grams and
prefixes, which generalise to inflections and misspellings. A text's score is the maximum over its
windows, so a single insult in a long text is not averaged away.

The embeddings and network are randomly initialised and trained jointly. Labels are per text, so the
loss models a text's odds as the sum of its windows' odds (log-sum-exp pooling of the logits). The
gradient is initially spread across all windows and gradually concentrates on the highest-scoring
one. Training stops early once the validation loss stops improving.
"""

import string
from collections.abc import Callable
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fairsketch.llm.classifiers import (
    ConstantClassifier,
    LabelledSample,
    TextClassifier,
    sample_labelled_texts,
    sigmoid,
)
from fairsketch.llm.gru import Adagrad, Adam, Network
from fairsketch.llm.ragged import Ragged, concat_rowwise, concat_ranges
from fairsketch.llm.set_sketch import SetSketch
from fairsketch.llm.words import (
    HASH_MULTIPLIER,
    Words,
    hash_strings,
    ngram_hashes,
    shingle_sets,
    split_words,
    text_slices,
    utf8_bytes,
)

# Trimmed from words: ASCII punctuation, typographic quotes, dashes, ellipsis and inverted marks.
PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„…–—"
CHARACTER_ORDER = 5
# In bytes, including the start-of-word marker. Three-letter prefixes would match too many words.
SHORTEST_PREFIX, LONGEST_PREFIX = 5, 12
COPY_SKETCH = SetSketch(bands=16, band_size=5)
# Minimum document frequency. Rarer features would only memorise the labels of their texts.
MIN_TEXTS = 3
WINDOWS_PER_PASS = 512
MAX_WINDOWS_AT_ONCE = 2048
TOXIC_PER_STEP, CLEAN_PER_STEP = 8, 16
VALIDATION_ONE_IN = 8
STEPS_PER_CHECK = 50
# Stop early after PATIENCE consecutive checks fail to lower the validation loss by MIN_GAIN.
PATIENCE, MIN_GAIN = 5, 1e-3
NETWORK_RATE, RATE_HALVED_AFTER = 0.01, 200
EMBEDDING_RATE = 0.3
EMBEDDING_DAMPING = 0.02
EMBEDDING_SPREAD = 0.01
# Dropout trains a word's remaining features to identify it, which generalises to its inflections.
FEATURE_DROPOUT = 0.15
# Shrink the embeddings towards zero so the model does not overfit to non-toxic words.
SHRINKAGE, STEPS_PER_SHRINK = 0.01, 5


class Embedding(NamedTuple):
    """An embedding table for hashed features. Out-of-vocabulary features are ignored."""

    vocabulary: pd.Index
    vectors: np.ndarray

    def look_up(self, features: Ragged) -> Ragged:
        """Return the column indices in ``vectors`` of each word's in-vocabulary features."""
        columns = self.vocabulary.get_indexer(features.values)
        in_vocab_indices = np.flatnonzero(columns >= 0)
        return Ragged(
            columns[in_vocab_indices],
            np.searchsorted(in_vocab_indices, features.offsets),
        )

    def pool(self, columns: Ragged) -> np.ndarray:
        """Sum each word's feature embeddings and bound the result with tanh."""
        return np.tanh(columns.sums(self.vectors.take(columns.values, axis=1)))


@dataclass(frozen=True)
class ToxicityClassifier(TextClassifier):
    """A model with word and character embeddings, a GRU network, and sliding window settings."""

    embeddings: tuple[Embedding, Embedding]
    network: Network
    window: int
    stride: int

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(_EncodedTexts(self, texts).worst_logits())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_docs: int = 2000,
    max_bytes: int = 6_000_000,
    window: int = 32,
    stride: int = 24,
    embedding_size: int = 8,
    hidden: int = 8,
    max_steps: int = 3000,
    seed: int = 0,
) -> TextClassifier:
    """Train a classifier on the 0/1 column ``label`` of ``labels``, joined to texts on ``doc_id``.

    Training samples at most ``max_docs`` untruncated texts and ``max_bytes`` per class; see
    ``sample_labelled_texts`` for how nulls and duplicates are handled. Blank texts and
    near-duplicates are then removed. The vocabulary contains every feature that occurs in at least
    ``MIN_TEXTS`` sampled texts, so model size is bounded only by the sample. A single-class sample
    yields a constant classifier for that label, and an empty sample yields one that predicts 0.

    A window of ``window`` words starts every ``stride`` words, covering the whole text regardless
    of its length. A text with no words scores 0.
    """
    if not 1 <= stride <= window:
        raise ValueError(
            "stride must be between 1 and window, or words would go unscored"
        )
    sample = _deduplicate_sample(
        sample_labelled_texts(docs, labels, label, max_docs, max_bytes, seed)
    )
    if sample.lacks_a_class():
        return ConstantClassifier(float(sample.labels.any()))
    rng = np.random.default_rng(seed)
    embeddings = tuple(
        Embedding(
            vocab,
            rng.normal(0, EMBEDDING_SPREAD, (embedding_size, len(vocab))).astype("f4"),
        )
        for vocab in _build_vocabularies(sample.texts)
    )
    network = Network.random(1 + 2 * embedding_size, hidden, rng)
    return _train(
        ToxicityClassifier(embeddings, network, window, stride), sample, max_steps, rng
    )


class _EncodedTexts:
    """A batch of texts encoded as embedding indices and split into sliding windows."""

    def __init__(self, model: ToxicityClassifier, texts: pa.Array):
        words, features = _extract_word_features(texts)
        self._model = model
        self._word_ids = words.of_text.values
        self.columns = [
            table.look_up(hashes) for table, hashes in zip(model.embeddings, features)
        ]
        lengths = words.of_text.lengths
        offsets = words.of_text.offsets
        window_counts = (lengths > 0) + -(
            -np.maximum(lengths - model.window, 0) // model.stride
        )
        self.windows = Ragged.of_lengths(np.arange(window_counts.sum()), window_counts)
        self._starts = (
            offsets[:-1].repeat(window_counts)
            + concat_ranges(0, window_counts) * model.stride
        )
        self._text_ends = offsets[1:].repeat(window_counts)

    def worst_logits(self) -> np.ndarray:
        """Return the maximum window logit for each text."""
        max_logits = np.full(self.windows.size, -np.inf)
        logits = self.logits(self.windows.values, self.word_inputs(self.columns))
        np.maximum.at(max_logits, self.windows.owners(), logits)
        return max_logits

    def logits(self, windows: np.ndarray, word_inputs: np.ndarray) -> np.ndarray:
        """Compute the network's logit for each of ``windows``."""
        logits = np.empty(len(windows))
        for batch_slice in _window_batch_slices(len(windows)):
            x = _build_network_input(
                word_inputs, *self.window_words(windows[batch_slice])
            )
            logits[batch_slice] = self._model.network.logits(x)
        return logits

    def window_words(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids and a mask that is False for padding, both indexed by (step, window)."""
        positions = self._starts[windows] + np.arange(self._model.window)[:, None]
        return (
            self._word_ids.take(positions, mode="clip"),
            positions < self._text_ends[windows],
        )

    def word_inputs(self, columns: list[Ragged]) -> np.ndarray:
        """Build one row of network inputs per word, plus a final row of zeros for padding."""
        pooled = [
            table.pool(indices)
            for table, indices in zip(self._model.embeddings, columns)
        ]
        inputs = np.zeros((columns[0].size + 1, 1 + sum(map(len, pooled))), np.float32)
        inputs[:-1, 0], inputs[:-1, 1:] = 1, np.concatenate(pooled).T
        return inputs


class _Trainer:
    """Runs mini-batch gradient steps on whole texts, weighting both classes equally."""

    def __init__(
        self,
        model: ToxicityClassifier,
        sample: LabelledSample,
        rng: np.random.Generator,
    ):
        self._model = model
        self._reading = _EncodedTexts(model, sample.texts)
        self._rng = rng
        self._classes = np.flatnonzero(sample.labels), np.flatnonzero(~sample.labels)
        self._of_network = Adam(model.network, NETWORK_RATE, RATE_HALVED_AFTER)
        self._of_embeddings = [
            Adagrad(table.vectors, EMBEDDING_RATE, EMBEDDING_DAMPING)
            for table in model.embeddings
        ]
        # Initialise the bias so that a text of average length starts at probability 0.5.
        model.network.bias[:] = -np.log(self._reading.windows.lengths.mean())

    def take_steps(self, steps: int) -> None:
        """Run ``steps`` training steps, each on a mini-batch sampled from both classes."""
        for step in range(1, steps + 1):
            self._step()
            if step % STEPS_PER_SHRINK == 0:
                for optimiser in self._of_embeddings:
                    optimiser.shrink(SHRINKAGE)

    def _step(self) -> None:
        class_counts = TOXIC_PER_STEP, CLEAN_PER_STEP
        text_indices = np.concatenate(
            list(map(self._rng.choice, self._classes, class_counts))
        )
        windows = self._reading.windows.take(text_indices)
        labels = np.repeat([True, False], class_counts)
        if len(windows.values) <= MAX_WINDOWS_AT_ONCE:
            self._learn(
                windows.values, partial(_compute_window_gradients, windows, labels)
            )
            return
        # For very long texts, score all windows first and then backpropagate in chunks.
        word_inputs = self._reading.word_inputs(self._reading.columns)
        d_logits = _compute_window_gradients(
            windows, labels, self._reading.logits(windows.values, word_inputs)
        )
        for batch_slice in _window_batch_slices(len(d_logits), MAX_WINDOWS_AT_ONCE):
            self._learn(
                windows.values[batch_slice],
                lambda _, d_batch=d_logits[batch_slice]: d_batch,
            )

    def _learn(
        self, windows: np.ndarray, d_loss: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        ids, mask = self._reading.window_words(windows)
        unique_ids, local_ids = np.unique(ids, return_inverse=True)
        columns = [
            self._with_dropout(indices.take(unique_ids))
            for indices in self._reading.columns
        ]
        inputs = self._reading.word_inputs(columns)
        x = _build_network_input(inputs, local_ids, mask)
        d_weights, d_x = self._model.network.gradients(x, d_loss)
        self._of_network.step(d_weights)
        d_features = (d_x * mask[:, None]).transpose(1, 0, 2)[1:]
        d_pooled = np.stack(
            [np.bincount(local_ids.ravel(), d.ravel()) for d in d_features]
        )
        d_sums = np.split(d_pooled * (1 - inputs[:-1, 1:].T ** 2), len(columns))
        for optimiser, indices, d_words in zip(self._of_embeddings, columns, d_sums):
            optimiser.step(indices.values, d_words.take(indices.owners(), axis=1))

    def _with_dropout(self, columns: Ragged) -> Ragged:
        keep_indices = np.flatnonzero(
            self._rng.random(len(columns.values)) >= FEATURE_DROPOUT
        )
        return Ragged(
            columns.values[keep_indices], np.searchsorted(keep_indices, columns.offsets)
        )


def _train(
    model: ToxicityClassifier,
    sample: LabelledSample,
    max_steps: int,
    rng: np.random.Generator,
) -> ToxicityClassifier:
    """Train with early stopping and return the checkpoint with the lowest validation loss.

    The validation loss is the class-weighted mean absolute error, which is robust to a few
    mislabelled texts.
    """
    training, validation = _train_validation_split(sample)
    trainer = _Trainer(model, training, rng)
    encoded_validation = _EncodedTexts(model, validation.texts)
    best_model = model
    best_loss = np.inf
    checks_without_gain = 0
    for _ in range(0, max_steps, STEPS_PER_CHECK):
        trainer.take_steps(STEPS_PER_CHECK)
        errors = sigmoid(encoded_validation.worst_logits()) - validation.labels
        loss = _class_weights(validation.labels) @ np.abs(errors)
        checks_without_gain = (
            0 if loss < best_loss - MIN_GAIN else checks_without_gain + 1
        )
        if loss < best_loss:
            best_model, best_loss = deepcopy(model), loss
        if checks_without_gain == PATIENCE:
            break
    return best_model


def _train_validation_split(
    sample: LabelledSample,
) -> tuple[LabelledSample, LabelledSample]:
    """Return a stratified train/validation split, or the full sample for both if too small."""
    rank_in_class = np.where(
        sample.labels, sample.labels.cumsum(), (~sample.labels).cumsum()
    )
    is_validation = rank_in_class % VALIDATION_ONE_IN == 0
    splits = [
        LabelledSample(sample.texts.filter(mask), sample.labels[mask])
        for mask in (~is_validation, is_validation)
    ]
    return (sample, sample) if splits[1].lacks_a_class() else tuple(splits)


def _class_weights(labels: np.ndarray) -> np.ndarray:
    return 0.5 / np.where(labels, labels.sum(), (~labels).sum())


def _compute_window_gradients(
    windows: Ragged, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the text-level cross-entropy with respect to each window logit."""
    text_logits = np.logaddexp.reduceat(logits, windows.offsets[:-1])
    text_indices = windows.owners()
    errors = _class_weights(labels) * (sigmoid(text_logits) - labels)
    return errors[text_indices] * np.exp(logits - text_logits[text_indices])


def _window_batch_slices(n_windows: int, size: int = WINDOWS_PER_PASS) -> list[slice]:
    return [slice(start, start + size) for start in range(0, n_windows, size)]


def _build_network_input(
    word_inputs: np.ndarray, ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    rows = word_inputs.take(np.where(mask, ids, -1), axis=0)
    return np.ascontiguousarray(rows.transpose(0, 2, 1))


def _deduplicate_sample(sample: LabelledSample) -> LabelledSample:
    """Remove blank texts and near-duplicates within each class.

    Otherwise every word of a heavily duplicated text would appear predictive of its label.
    """
    seen_buckets = set()
    keep_mask = np.zeros(len(sample.labels), bool)
    for chunk in text_slices(sample.texts):
        sketches = COPY_SKETCH.registers(shingle_sets(sample.texts[chunk], 2))
        for row_index, registers in enumerate(sketches, chunk.start):
            bands = enumerate(map(bytes, registers.reshape(COPY_SKETCH.bands, -1)))
            buckets = {(sample.labels[row_index], *band) for band in bands}
            keep_mask[row_index] = registers.any() and seen_buckets.isdisjoint(buckets)
            seen_buckets |= buckets
    return LabelledSample(sample.texts.filter(keep_mask), sample.labels[keep_mask])


def _prefix_hashes(word_bytes: Ragged) -> Ragged:
    """Hash each word's prefixes, one of which is likely to be its stem."""
    max_lengths = np.minimum(word_bytes.lengths - 1, LONGEST_PREFIX)
    hashes = np.empty((word_bytes.size, LONGEST_PREFIX), np.uint64)
    running_hash = np.uint64(0)
    for position in range(LONGEST_PREFIX):
        byte = word_bytes.values.take(word_bytes.offsets[:-1] + position, mode="clip")
        hashes[:, position] = running_hash = (running_hash + byte) * HASH_MULTIPLIER
    lengths = np.arange(1, LONGEST_PREFIX + 1)
    is_valid = (lengths >= SHORTEST_PREFIX) & (lengths <= max_lengths[:, None])
    return Ragged.of_lengths(hashes[is_valid], is_valid.sum(axis=1))


def _extract_word_features(texts: pa.Array) -> tuple[Words, tuple[Ragged, Ragged]]:
    """Tokenise texts and compute word and subword (n-gram and prefix) hashes per distinct word.

    Words are lowercased and trimmed of punctuation before hashing.
    """
    words = split_words(pc.ascii_lower(texts))
    normalised = pc.utf8_lower(pc.utf8_trim(words.distinct, PUNCTUATION)).cast(
        pa.string()
    )
    word_bytes = utf8_bytes(pc.binary_join_element_wise("<", normalised, ">", ""))
    word_hashes = Ragged(hash_strings(normalised), np.arange(len(normalised) + 1))
    subword_hashes = concat_rowwise(
        [ngram_hashes(word_bytes, CHARACTER_ORDER), _prefix_hashes(word_bytes)]
    )
    return words, (word_hashes, subword_hashes)


def _build_vocabularies(texts: pa.Array) -> list[pd.Index]:
    """Return the word features and subword features found in at least ``MIN_TEXTS`` texts."""
    partial_counts = ([], [])
    for chunk in text_slices(texts):
        words, features = _extract_word_features(texts[chunk])
        word_sets = words.of_text.as_sets()
        for counts, hashes in zip(partial_counts, features):
            word_features = hashes.take(word_sets.values)
            text_features = Ragged(
                word_features.values, word_features.offsets[word_sets.offsets]
            ).as_sets()
            counts.append(pd.Series(text_features.values).value_counts(sort=False))
    doc_frequencies = [
        pd.concat(counts).groupby(level=0).sum() for counts in partial_counts
    ]
    return [doc_freq.index[doc_freq >= MIN_TEXTS] for doc_freq in doc_frequencies]
