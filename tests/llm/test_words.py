"""Unit tests for the array helpers shared by all operators. These run without Spark."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from poiledger.llm.arrays import HashSet, text_chunks
from poiledger.llm.words import (
    ALPHANUMERIC_TABLE,
    LOWERCASE_TABLE,
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
)
from tests.llm import brute_force

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "\0",
    "-",
    " ",
    " ",
    "\n",
    "\x1f",
    "\xa0",
    "abcdefgh",
    "🥨",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


@settings(max_examples=300)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    for table, split in (
        (CASE_SENSITIVE_TABLE, brute_force.words),
        (ALPHANUMERIC_TABLE, brute_force.normalised_words),
    ):
        tokenized = TokenizedTexts(
            pa.array(["left out", *texts], pa.string())[1:], table
        )
        expected = [[word.encode() for word in split(text)] for text in texts]
        assert [
            tokenized.between(*tokenized.bounds[row : row + 2])
            for row in range(len(texts))
        ] == expected
        all_words = [word for words in expected for word in words]
        hashes = tokenized.hashes().tolist()
        assert (
            len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))
        )


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 6))
def test_shingle_hashes_match_iff_shingles_match(texts, shingle_size):
    hashes, offsets = TokenizedTexts(
        pa.array(texts, pa.string()), LOWERCASE_TABLE
    ).shingles(shingle_size)
    hash_sets = [
        set(hashes[offsets[row] : offsets[row + 1]].tolist())
        for row in range(len(texts))
    ]
    shingle_sets = [brute_force.shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_window_hashes_differ_by_length_even_with_equal_halves():
    texts = [
        " ".join(words)
        for length in range(1, 13)
        for words in product("ab", repeat=length)
    ]
    hashes, _ = TokenizedTexts(pa.array(texts), CASE_SENSITIVE_TABLE).shingles(12)
    assert len(set(hashes.tolist())) == len(texts)


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * 3, None, "b" * 50, "c", "d" * 9, ""])
    chunks = [texts[rows].to_pylist() for rows in text_chunks(texts, 10)]
    assert chunks == [["aaa", None, "b" * 50], ["c", "d" * 9], [""]]


def test_hash_set_lookup_returns_only_members():
    lookup_keys = np.array([0, 5, 6, 2**63, 2**64 - 1], np.uint64)
    matches = HashSet(np.array([5, 5, 2**63], np.uint64)).find(lookup_keys)
    assert [indices.tolist() for indices in matches] == [[1, 3], [0, 2]]
    assert HashSet(lookup_keys[:0]).find(lookup_keys)[0].size == 0
