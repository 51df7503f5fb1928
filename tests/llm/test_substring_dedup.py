"""Test relative Lempel-Ziv deduplication against a brute-force index of all word windows."""

import random

import pytest

from riskflow.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import execute_and_get_plan


def brute_force_dedup(rows, window):
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for pos in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(words[pos : pos + window], doc_id)
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        removed_positions = {
            pos + offset
            for pos in starts
            if first_doc_by_ngram[words[pos : pos + window]] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, window=13):
    deduped_rows = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.kept_text.encode().split())
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


def test_handles_duplicates_shared_passages_and_edge_cases(spark, any_sizes):
    shared_passage = prose("common", 60)
    original = prose("original", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(n, n % 9)}\n{shared_passage} {prose(-n, n % 4)}" for n in range(70)),
        *(apply_random_edits(original, n, n) for n in range(25)),
        *(
            prose(f"cut {length}", length)
            for length in (12, 13, 14, 44, 45)
            for _ in range(2)
        ),
        shared_passage.upper(),
        "again " * 200,
        "again\t" * 13,
    ]
    doc_ids = random.Random(1).sample(range(-500, 500), len(texts))
    unrelated_text = prose("alone", 20)
    boundary_id_rows = [(-(2**63), original[:400]), (2**63 - 1, original)]
    assert_matches_brute_force(
        spark,
        [
            *zip(doc_ids, texts),
            *boundary_id_rows,
            (None, shared_passage),
            (None, unrelated_text),
            (700, unrelated_text),
            (700, unrelated_text),
        ],
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(13, 2), (3, 12), (1, 900)])
def test_finds_overlapping_matches_across_factor_boundaries(spark, window, vocabulary):
    assert_matches_brute_force(
        spark, [(n, prose(n, 90, vocabulary)) for n in range(40)], window
    )


def test_very_long_text_is_not_truncated(spark):
    long_text = prose("long", 300_000)
    assert_matches_brute_force(
        spark,
        [(1, long_text[-500:]), (2, long_text), (3, long_text[1_000_000:1_001_000])],
    )


def test_factorization_looks_back_across_factor_boundary():
    assert list(
        find_long_factors(b"a b c d e x".split(), [b"a b c d", b"c d e"], 3)
    ) == [(0, 4), (2, 5)]


def test_returns_spans_and_preserves_whitespace_and_extra_columns(spark):
    docs = documents(
        spark,
        [(1, "b c d"), (2, "a\nb c d\ne")],
        "spans",
        "dictionary",
        "later_id",
        "result",
        "block",
    )
    row = remove_repeated_passages(docs, 3).filter("doc_id = 2").first()
    assert (row.spans, row.kept_text) == ([(1, 4)], "a\n\ne")
    assert [
        row[name]
        for name in ("dictionary", "later_id", "result", "block", "extra.note")
    ] == ["mine"] * 5


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, small_blocks, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    plan = execute_and_get_plan(remove_repeated_passages(docs))
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
