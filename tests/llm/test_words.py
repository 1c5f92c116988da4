"""Tests comparing vectorised word splitting with a plain Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscan.llm.words import (
    SLICE_BYTES,
    Words,
    pack,
    slice_by_bytes,
    span_hashes,
    unpack,
)

TEXTS = st.lists(
    st.none() | st.text("aAzZ@[éÉ\x00\x08\x0e\xa0 \t\n\r\x0b😀", max_size=40),
    min_size=1,
    max_size=8,
)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_words_and_hashes_match_bytes_split(texts, fold_case):
    words = Words.of(pa.array(["ignored", *texts], pa.string())[1:], fold_case)
    encoded = [(text or "").encode() for text in texts]
    expected = [(text.lower() if fold_case else text).split() for text in encoded]
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    prefix = "x" * 4000
    first = "a" * 8
    second = "b" * 8
    texts = [
        prefix + first + second,
        prefix + second + first,
        prefix + first + second + "\x00",
        prefix + first + second,
    ]
    hashes = Words.of(pa.array(texts)).hashes()
    assert len(set(hashes)) == 3 and hashes[0] == hashes[3]


def test_span_hash_is_position_independent():
    hashes = Words.of(pa.array(["a b c x a b c b a c"])).hashes()
    first, duplicate, reordered = span_hashes(
        hashes, np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert first == duplicate != reordered


def test_slices_cover_each_text_exactly_once():
    texts = pa.array([None, "x" * (3 * SLICE_BYTES), "", "y" * SLICE_BYTES, "z"])
    assert list(slice_by_bytes(texts)) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert not list(slice_by_bytes(texts[:0]))


def test_pack_unpack_round_trip():
    values, offsets = unpack(
        pack(np.arange(5, dtype=np.float32), np.array([0, 2, 2, 5]))[1:], np.float32
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])
