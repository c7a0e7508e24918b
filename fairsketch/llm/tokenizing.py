"""Tokenize text with a ``tokenizers`` file, caching the ids of distinct words on each worker."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from fairsketch.llm.ragged import Ragged
from fairsketch.llm.words import (
    to_binary_array,
    hash_strings,
    to_python_bytes,
    utf8_bytes,
)

MAX_REMEMBERED_BYTES = 24_000_000
HASH_TABLE_SIZE = 2**21
WORDS_PER_CALL = 64
TRAILING_PUNCTUATION = b".,"


class Encoder:
    """Encode texts like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level BPE token never spans a word and the whitespace or punctuation that follows it. For
    such tokenizers, texts are split at those boundaries and each word's ids are cached, which gives
    identical ids several times faster. Other tokenizers fall back to encoding whole texts.

    ``id_type`` is uint16 if every token id fits in it, and uint32 otherwise.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        max_id = max(end_id, *vocabulary.values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer, vocabulary)
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([b""])
        self._ids = Ragged.of_lengths(np.empty(0, "<u4"), [0])
        self._last_slot_by_hash = np.zeros(HASH_TABLE_SIZE, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token ids of each text, with the end id appended."""
        ids = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        with_end_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return Ragged.of_lengths(with_end_ids, ids.lengths + 1)

    def _ids_of(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        ids = [self._ids_of(text) for text in texts.to_pylist()]
        return Ragged.of_lengths(np.concatenate(ids), list(map(len, ids)))

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        text_bytes = utf8_bytes(texts)
        boundaries = _find_word_boundaries(text_bytes)
        words = to_binary_array(
            Ragged(text_bytes.values, boundaries)
        ).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _recall(self, words: pa.Array) -> Ragged:
        """Look up the ids of distinct words, encoding and caching any misses.

        Hashes can collide, so a slot counts as a hit only if its cached word matches.
        """
        if (
            self._words.nbytes + sum(array.nbytes for array in self._ids)
            > MAX_REMEMBERED_BYTES
        ):
            self._forget_the_later_half()
        buckets = hash_strings(words) % np.uint64(HASH_TABLE_SIZE)
        slots = np.minimum(self._last_slot_by_hash[buckets], len(self._words) - 1)
        misses = np.flatnonzero(pc.not_equal(self._words.take(slots), words))
        slots[misses] = self._last_slot_by_hash[buckets[misses]] = len(
            self._words
        ) + np.arange(len(misses))
        self._remember(words.take(misses))
        return self._ids.take(slots)

    def _remember(self, words: pa.Array) -> None:
        strings = list(map(bytes.decode, to_python_bytes(words)))
        batch_starts = range(0, len(strings), WORDS_PER_CALL)
        new_ids = [
            self._ids_of(strings[start : start + WORDS_PER_CALL])
            for start in batch_starts
        ]
        n_cached_ids = len(self._ids.values)
        values = np.concatenate([self._ids.values, *new_ids])
        token_ends = np.cumsum(self._token_bytes[values[n_cached_ids:]])
        word_ends = n_cached_ids + np.searchsorted(
            token_ends, utf8_bytes(words).offsets[1:], side="right"
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = Ragged(values, np.concatenate([self._ids.offsets, word_ends]))

    def _forget_the_later_half(self) -> None:
        """Evict the newer half of the cache, since the earliest words tend to be the most common."""
        (values, offsets), n_retained = self._ids, (len(self._words) + 1) // 2
        self._words = self._words[:n_retained]
        self._ids = Ragged(values[: offsets[n_retained]], offsets[: n_retained + 1])


def broadcast_encoder_factory(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return an encoder factory, so executors do not need the file.

    Python workers reuse broadcast values across tasks, which also preserves the word cache.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], end_id
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _is_plain_byte_level_bpe(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Check for a plain byte-level BPE, whose tokens concatenate to exactly the input text."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    non_boundary_bytes = set(range(ord("!"), ord("~") + 1)).difference(
        TRAILING_PUNCTUATION
    )
    return (
        isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            not (token.lstrip or token.rstrip)
            and non_boundary_bytes.issuperset(token.content.encode())
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(text_bytes: Ragged) -> np.ndarray:
    """Return the byte offsets that are guaranteed to be token boundaries.

    These are the start and end of each text, ASCII whitespace after a non-whitespace character, and
    any of ``TRAILING_PUNCTUATION`` after a lowercase ASCII letter.
    """
    data = text_bytes.values
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    after_lowercase = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    for punctuation in TRAILING_PUNCTUATION:
        is_boundary[1:-1] |= after_lowercase & (data[1:] == punctuation)
    is_boundary[text_bytes.offsets] = True
    return np.flatnonzero(is_boundary)
