"""Tests for suffix automaton decontamination, using a brute-force n-gram search as the reference."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskflow.llm.decontamination import decontaminate, find_contamination
from riskflow.llm.suffix_automaton import SuffixAutomaton
from riskflow.llm.window_filter import WindowFilter
from riskflow.llm.words import ALPHANUMERIC_LOWERED, TokenizedTexts
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_df, collect_sorted_tuples

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def occurrences(words, items, window_size):
    for item_id, item_words in items:
        width = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        } - {()}
        yield from (
            (pos, pos + width, item_id)
            for pos in range(len(words))
            if tuple(words[pos : pos + width]) in ngrams
        )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 5))
def test_automaton_finds_all_ngrams_and_longest_matches(
    tokenized_items, words, window_size
):
    items = list(enumerate(tokenized_items))
    matches = list(SuffixAutomaton(items, window_size).occurrences(words))
    expected = set(occurrences(words, items, window_size))
    assert {
        (start, end, item_id)
        for start, end, item_ids, _ in matches
        for item_id in item_ids
    } == expected
    for _, end, _, max_length in matches:
        match_lengths = [
            end - pos
            for pos in range(end)
            for item_words in tokenized_items
            if b"".join(words[pos:end]) in b"".join(item_words)
        ]
        assert max_length == max(match_lengths)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(WORDS, max_size=5),
    st.lists(WORDS, max_size=4),
    st.integers(1, 5),
    st.sampled_from([1, 1000]),
)
def test_filter_has_no_false_negatives_even_when_saturated(
    tokenized_items, tokenized_texts, window_size, n_bytes
):
    window_filter = WindowFilter(window_size, n_bytes)
    window_filter.add([b" ".join(words) for words in tokenized_items])
    candidate_mask = window_filter.suspects(
        TokenizedTexts(
            [b" ".join(words) for words in tokenized_texts], ALPHANUMERIC_LOWERED
        )
    )
    for words, is_candidate in zip(tokenized_texts, candidate_mask, strict=True):
        assert is_candidate or not list(
            occurrences(words, enumerate(tokenized_items), window_size)
        )


def test_filter_has_low_false_positive_rate_for_partial_ngram_matches():
    items = [prose(seed, 5 + seed % 40).encode() for seed in range(500)]
    window_filter = WindowFilter(13, sum(map(len, items)))
    window_filter.add(items)
    texts = [
        b" ".join(item.split()[:13][:-1]) + b" and " + prose(item, 200).encode()
        for item in items
    ]
    assert (
        window_filter.suspects(TokenizedTexts(texts, ALPHANUMERIC_LOWERED)).mean()
        < 0.01
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 300])
def test_contamination_matches_brute_force_with_single_or_sharded_automata(
    spark, automaton_bytes
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    passage = prose("item", 30)
    other_passage = prose("other", 13)
    items = [
        (9, passage),
        (9, passage),
        (10, passage[40:]),
        (2, "Short, item"),
        (3, "É"),
    ]
    items += [(None, other_passage), (4, "?"), (5, None)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(passage.split()[:length]) for length in (12, 13, 30)),
        passage.upper().replace(" ", "_\n"),
        *(f"{prose(n, n)} {other_passage}" for n in (247, 248)),
        f"{prose('long', 200_000)} short item É é",
        "short",
        "item short",
    ]
    rows = [*enumerate(texts), (None, passage), (None, passage)]
    expected = []
    for doc_id, text in rows:
        words = tokenize(text)
        matches = list(
            occurrences(
                words,
                [(item_id, tokenize(item_text)) for item_id, item_text in items],
                13,
            )
        )
        n_hit = len({pos for start, end, _ in matches for pos in range(start, end)})
        item_ids = sorted(
            {str(item_id) for *_, item_id in matches if item_id is not None}
        )
        expected.append(
            (
                doc_id,
                len(words),
                n_hit,
                item_ids,
                n_hit > 0 and 20 * n_hit >= len(words),
            )
        )

    docs_df = documents(spark, rows, "items", "spans", "n_hit")
    matches = find_contamination(
        docs_df, benchmark(spark, items), automaton_bytes=automaton_bytes
    )
    assert (
        collect_sorted_tuples(
            matches, "doc_id", "n_words", "n_hit", "items", "contaminated"
        )
        == expected[-2:] + expected[:-2]
    )


def test_drops_contaminated_documents_and_removes_matched_spans_from_others(spark):
    filler = prose("filler", 50)
    docs_df = documents(
        spark,
        [(1, "The answer"), (2, f"{filler} the ANSWER."), (3, filler), (4, None)],
        "row",
        "spans",
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(-1).cast("long"))
    clean_df = decontaminate(docs_df, benchmark(spark, [(1, "the answer")]))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [(2, f"{filler} .", len(filler) + 2), (3, filler, -1), (4, None, -1)]
    assert collect_sorted_tuples(clean_df, "doc_id", "text", "n_chars") == expected


def test_sharded_automata_match_single_automaton(spark):
    benchmark_df = benchmark(
        spark, [(item_id, prose(item_id, 20)) for item_id in range(4)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(0, 20)}, {prose(3, 15)}. {prose('own', 900)} {prose(1, 13)}",
    ]
    docs_df = documents(spark, enumerate(texts), "is_suspect", "n_words").withColumn(
        "nothing", F.lit(None)
    )
    single_df, sharded_df = (
        find_contamination(docs_df, benchmark_df, automaton_bytes=size)
        for size in (1 << 20, 200)
    )
    assert sharded_df.dtypes == single_df.dtypes
    assert (
        sharded_df.orderBy("doc_id").collect() == single_df.orderBy("doc_id").collect()
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark_df, automaton_bytes=300
        ).collect()
        == []
    )


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_tuples(result_df, "n_words", "n_hit", "clean_text") == [
        (2, 0, "a b")
    ]
