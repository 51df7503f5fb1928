"""Test vectorised word splitting and hashing against plain Python reference implementations."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from riskflow.llm.words import (
    ALPHANUMERIC_LOWERED,
    WHITESPACE_DELIMITED,
    TokenizedTexts,
    remove_spans,
    merge_spans,
)

TEXTS = st.lists(st.text("aaabA \n\0,é", max_size=40).map(str.encode), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_alphanumeric_tokenization_matches_regex(texts):
    tokenized = TokenizedTexts(texts, ALPHANUMERIC_LOWERED)
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    assert [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == sum(expected, [])
    assert tokenized.counts.tolist() == [len(words) for words in expected]


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_hashes_are_equal_iff_ngrams_are_equal(texts, width, keep_short):
    hashes, text_indices, positions = TokenizedTexts(
        texts, WHITESPACE_DELIMITED
    ).sequences(width, keep_short)
    expected = [
        (text_index, pos, tuple(words[pos : pos + width]))
        for text_index, words in enumerate(map(bytes.split, texts))
        for pos in range(max(len(words) - width + 1, keep_short and bool(words)))
    ]
    assert list(zip(text_indices, positions)) == [entry[:2] for entry in expected]
    ngrams = [entry[2] for entry in expected]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = [b"a" * pos + b"b" + b"a" * (99 - pos) for pos in range(100)]
    assert len(set(TokenizedTexts(variants, WHITESPACE_DELIMITED).hashes())) == 100


def test_remove_spans_preserves_surrounding_whitespace():
    spans = merge_spans([(4, 5), (1, 2), (2, 3)])
    assert spans == [(1, 3), (4, 5)]
    assert remove_spans(b" a\tb c\n\nd e", spans, WHITESPACE_DELIMITED) == b" a\t\n\nd "
