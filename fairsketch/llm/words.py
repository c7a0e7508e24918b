"""Word tokenisation and n-gram hashing for the texts in an Arrow batch."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fairsketch.llm.ragged import Ragged, concat_ranges, slices_by_weight

# Intermediate arrays are many times larger than their texts, so tasks process text in chunks.
CHUNK_BYTES = 2_000_000
ROW_OVERHEAD_BYTES = 200
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)


class Words(NamedTuple):
    """Dictionary-encoded words: ``of_text`` holds each text's indices into ``distinct``."""

    of_text: Ragged
    distinct: pa.Array

    def hashes(self) -> Ragged:
        """Return the 64-bit hash of each word in each text."""
        return Ragged(
            hash_strings(self.distinct)[self.of_text.values], self.of_text.offsets
        )


def text_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, CHUNK_BYTES
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with a bounded amount of ``text``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def utf8_bytes(strings: pa.Array) -> Ragged:
    """Return a view of each string's bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def to_binary_array(lists: Ragged) -> pa.Array:
    """Return the raw bytes of each list as one Arrow binary value."""
    offsets = pa.py_buffer(lists.offsets * lists.values.itemsize)
    buffers = [None, offsets, pa.py_buffer(lists.values)]
    return pa.Array.from_buffers(pa.large_binary(), lists.size, buffers).cast(
        pa.binary()
    )


def to_python_bytes(strings: pa.Array) -> np.ndarray:
    """Convert each string to a ``bytes`` object, even if it is not valid UTF-8."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(xxhash.xxh3_64_intdigest, to_python_bytes(strings))
    return np.fromiter(hashes, np.uint64, len(strings))


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    # Drop the empty tokens produced by leading or trailing whitespace.
    non_empty_indices = np.flatnonzero(pc.binary_length(tokens.values).to_numpy())
    offsets = np.searchsorted(non_empty_indices, tokens.offsets.to_numpy())
    return Words(
        Ragged(encoded.indices.to_numpy()[non_empty_indices], offsets),
        encoded.dictionary,
    )


def ngram_hashes(tokens: Ragged, n: int) -> Ragged:
    """Hash each n-gram of 64-bit tokens. A non-empty list shorter than ``n`` yields one hash."""
    lengths = tokens.lengths
    starts = tokens.offsets[:-1] + np.arange(tokens.size) * (n - 1)
    n_positions = len(tokens.values) + tokens.size * (n - 1)
    padded = np.zeros(n_positions + n - 1, np.uint64)
    padded[concat_ranges(starts, lengths)] = tokens.values
    hashes = np.full(n_positions, n, np.uint64)
    for shift in range(n):
        hashes += padded[shift : shift + n_positions]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    ngram_counts = np.maximum(lengths - n + 1, lengths > 0)
    return Ragged.of_lengths(hashes[concat_ranges(starts, ngram_counts)], ngram_counts)


def shingle_sets(texts: pa.Array, n: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's word n-grams, after ASCII lowercasing."""
    return ngram_hashes(split_words(pc.ascii_lower(texts)).hashes(), n).as_sets()
