"""Tests for vectorized word splitting, shingling and tokenization, compared with plain Python."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fairsketch.llm.ragged import slices_by_weight
from fairsketch.llm.tokenizing import Encoder
from fairsketch.llm.words import shingle_sets, split_words
from tests.llm.documents import ascii_lower, generate_text, words_of

FRAGMENTS = [
    *"aAb1.,!é€🙂 \t\n\r\x0b\x0c\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    *("'s", "'ll", "  ", " the", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    actual = [words.distinct.take(row).to_pylist() for row in words.of_text.rows()]
    assert actual == list(map(words_of, texts))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, n):
    def get_shingles(text):
        words = words_of(ascii_lower(text))
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    hashed_sets = [set(row) for row in shingle_sets(pa.array(texts), n).rows()]
    reference_sets = list(map(get_shingles, texts))
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    ]
    assert overlaps[0] == overlaps[1]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_within_weight_budget(weights):
    batches = [
        weights[batch_slice]
        for batch_slice in slices_by_weight(np.array(weights, int), 10)
    ]
    assert sum(batches, []) == weights and all(
        sum(batch[:-1]) < 10 for batch in batches
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, end_id=7)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [
            row.tolist() for row in encoder.encode(pa.array(texts)).rows()
        ] == expected

    assert_token_ids_match()


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json, 0)
    texts = pa.array([generate_text(900, seed) for seed in range(3)])
    expected = encoder.encode(texts).values
    monkeypatch.setattr("fairsketch.llm.tokenizing.MAX_REMEMBERED_BYTES", 100)
    ids_per_text = [encoder.encode(texts[i : i + 1]).values for i in range(3)]
    assert np.array_equal(np.concatenate(ids_per_text), expected)
