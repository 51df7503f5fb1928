"""Test vectorised byte-pair encoding (BPE) token counts against the tokenizers library."""

import os
import random
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskflow.errors import InvalidModelError
from riskflow.llm.queries import TOKENIZER_FILE, document_token_counts
from riskflow.llm.token_counts import BytePairCounter, with_token_counts
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_tuples

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
COUNTER = BytePairCounter(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *"'''    strevmldS1.-\n\t\x1c\x85\xa0é字😀\0",
    "<|endoftext|>",
    "<|end",
    "'ll",
    "'re",
    "aaa",
    "00",
]


def reference_token_counts(texts):
    return [
        len(encoding)
        for encoding in LIBRARY.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference_for_arbitrary_texts(texts):
    assert COUNTER.count(texts).tolist() == reference_token_counts(texts)


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, "ACGT", "абвгдеё", "的一是不了人", string.digits]
)
def test_counts_match_reference_for_very_long_word(letters):
    texts = ["a", "".join(random.Random(letters).choices(letters, k=100_000)), "b"]
    assert COUNTER.count(texts).tolist() == reference_token_counts(texts)


def test_counts_match_reference_for_edge_cases_and_long_texts(spark):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        " " * 30_001,
        "=" * 30_001,
        prose("long", 250_000),
        "x",
    ]
    counts_df = with_token_counts(
        documents(spark, [(None, text) for text in texts], "n_tokens"), TOKENIZER_PATH
    )
    expected = [
        (len((text or "").encode()), count)
        for text, count in zip(texts, reference_token_counts(texts))
    ]
    assert collect_sorted_tuples(counts_df, "n_bytes", "n_tokens") == sorted(expected)
    assert with_token_counts(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_counts_match_reference_for_sample_corpus(spark, data_dir):
    texts = [
        text
        for _, text in collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    ]
    actual = collect_sorted_tuples(
        document_token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert [row[1:] for row in actual] == [
        (count, count > 512) for count in reference_token_counts(texts)
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(InvalidModelError):
        BytePairCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
