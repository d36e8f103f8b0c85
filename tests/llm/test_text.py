"""Tests for the NumPy text operations against pure Python references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm import text
from spinledger.llm.text import Ragged

BATCHES = st.lists(
    st.none() | st.text("aaaabbé😀İ\0 \t\n.,\u00a0", max_size=60), max_size=6
)
TOKEN_PATTERNS = [
    (text.KEEP_PUNCTUATION, r"[^ \t\n]+"),
    (text.DROP_PUNCTUATION, r"[^ \t\n.,]+"),
    (text.SPLIT_PUNCTUATION, r"[^ \t\n.,]+|[.,]"),
]


def as_lists(ragged):
    return [
        ragged.values[ragged.span(row)].tolist() for row in range(len(ragged.sizes))
    ]


def apply_in_chunks(texts, transform):
    return Ragged.stack(
        [
            transform(chunk)
            for _, chunk in text.iter_chunks(pa.array(texts, pa.string()), 50)
        ]
    )


def assert_hashes_one_to_one(hashes, expected):
    assert list(map(len, hashes)) == list(map(len, expected))
    pairs = {pair for row in zip(hashes, expected) for pair in zip(*row)}
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@pytest.mark.parametrize(
    "roles, pattern", TOKEN_PATTERNS, ids=["keep", "drop", "split"]
)
@settings(deadline=None)
@given(texts=BATCHES)
def test_words_map_one_to_one_to_hashes(roles, pattern, texts):
    hashes = apply_in_chunks(texts, lambda chunk: text.hash_words(chunk, roles))
    assert_hashes_one_to_one(
        as_lists(hashes), [re.findall(pattern, doc or "") for doc in texts]
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=9), max_size=6), st.integers(1, 5)
)
def test_shingles_cover_each_text_without_crossing_boundaries(texts, width):
    hashes = apply_in_chunks(
        list(map(" ".join, texts)),
        lambda chunk: text.hash_shingles(text.hash_words(chunk), width),
    )
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in texts
    ]
    assert_hashes_one_to_one(as_lists(hashes), expected)
    assert as_lists(hashes.distinct()) == [sorted(set(row)) for row in as_lists(hashes)]


@settings(deadline=None)
@given(BATCHES)
def test_to_code_points_lowercases_and_delimits_words_with_single_spaces(texts):
    code_points = apply_in_chunks(
        texts, lambda chunk: text.to_code_points(chunk, str.isalpha)
    )
    expected = [
        re.sub("[^abéİ]+", " ", f" {doc or ''} ").replace("İ", "i") for doc in texts
    ]
    assert ["".join(map(chr, row)) for row in as_lists(code_points)] == expected


def test_ragged_round_trips_through_binary():
    ragged = Ragged.from_sizes(np.arange(5, dtype=np.uint32), np.array([2, 0, 3]))
    assert as_lists(Ragged.from_binary(ragged.to_binary(), np.uint32)) == [
        [0, 1],
        [],
        [2, 3, 4],
    ]
    assert ragged.sums(ragged.values).tolist() == [1, 0, 9]
