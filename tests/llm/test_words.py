"""Tests for the vectorised text helpers against pure Python reference implementations."""

import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignal.llm.batches import iter_slices
from shopsignal.llm.shared_keys import _build_bucket_blocks
from shopsignal.llm.words import (
    WordCache,
    letter_words,
    mix64,
    spaced_words,
    hash_words,
)

TEXTS = st.lists(
    st.none() | st.text("abZ \n\t\x00\x1c9.éÉ 日🙂", max_size=30), max_size=8
)
fast_settings = settings(max_examples=150, deadline=None, database=None)


def split_with(tokenizer, texts):
    offsets, words = tokenizer(pa.array(["skipped", *texts])[1:])
    return [words[start:end].to_pylist() for start, end in pairwise(offsets)]


@fast_settings
@given(TEXTS)
def test_spaced_words(texts):
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert split_with(spaced_words, texts) == expected


@fast_settings
@given(TEXTS)
def test_letter_words(texts):
    runs_per_text = (groupby((text or "").lower(), str.isalpha) for text in texts)
    expected = [
        ["".join(run) for is_word, run in runs if is_word] for runs in runs_per_text
    ]
    assert split_with(letter_words, texts) == expected


@fast_settings
@given(st.lists(st.text("a\x00", max_size=20), max_size=40))
def test_hash_words_is_deterministic_and_collision_free(words):
    hashes = hash_words(pa.array(words, pa.string())).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_slices_are_bounded_and_cover_every_row():
    texts = pa.array([None, "ab", "x" * 50, "", "abc", "abcd", "abcde"])
    assert [len(texts[row_slice]) for row_slice in iter_slices(texts, 10)] == [
        2,
        1,
        3,
        1,
    ]


def test_word_cache_returns_all_results_when_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths, capacity=2)
    for _ in range(2):
        assert cache(pa.array(["a", "bb", "a", "ccc"], pa.large_string())).tolist() == [
            1,
            2,
            1,
            3,
        ]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_hot_key_does_not_skew_bucket_sizes():
    keys = mix64(np.ones(1_600, np.uint64))
    assert (
        max(
            map(
                len,
                _build_bucket_blocks(keys, np.arange(1_600) * 16, buckets=16)[
                    "keys"
                ].tolist(),
            )
        )
        < 200
    )
