"""Tests for vectorised tokenisation and shingling against regex- and set-based references."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mutuals.llm.batches import add_columns, get_lengths, batch_slices
from mutuals.llm.words import (
    SPLIT_ON_ASCII_SYMBOLS,
    SPLIT_ON_WHITESPACE,
    Words,
    shingle_counts,
)
from tests.llm.support import TEXT_SCHEMA
from tests.support.frames import frame

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "É", " ", " ", "\n", "\x0b", "\x00", "_", "7", "abcdefgh", "😀"]
)
TEXT_LISTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


def ascii_lowercase(text):
    return (text or "").encode().lower().decode()


@given(TEXT_LISTS)
@settings(deadline=None)
def test_splitting_on_ascii_symbols_matches_regex(texts):
    words = Words.split(
        pa.array(["skipped", *texts], pa.string())[1:], SPLIT_ON_ASCII_SYMBOLS
    )
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))
        for text in texts
    ]
    assert words.terms().to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))


@given(TEXT_LISTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_preserve_counts_and_overlap(texts, n):
    words = Words.split(pa.array(texts, pa.string()), SPLIT_ON_WHITESPACE)
    hashes, counts, offsets = shingle_counts(words.hashes(), words.offsets, n)
    actual = [
        dict(zip(hashes[start:end], counts[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]
    token_lists = [
        re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text)) for text in texts
    ]
    expected = [
        Counter(
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        )
        for tokens in token_lists
    ]
    assert [sorted(shingles.values()) for shingles in actual] == [
        sorted(shingles.values()) for shingles in expected
    ]
    assert [[len(a.keys() & b) for a in actual] for b in actual] == [
        [len(a.keys() & b) for a in expected] for b in expected
    ]


def test_batches_respect_size_limit_except_for_single_oversized_items():
    batches = batch_slices(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_add_columns_replaces_matching_columns_and_preserves_dotted_and_duplicate_names(
    spark,
):
    input_df = frame(spark, TEXT_SCHEMA, [(1, "abc")]).selectExpr(
        "*", "1 `a.b`", "2 x", "3 x", "4 SIZE"
    )
    result_df = add_columns(
        input_df, ["text"], lambda texts: [get_lengths(texts)], "size INT"
    )
    assert result_df.columns == ["doc_id", "text", "a.b", "x", "x", "size"]
    assert tuple(result_df.first()) == (1, "abc", 1, 2, 3, 3)
