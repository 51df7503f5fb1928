"""Detect and remove benchmark contamination in training text without shuffling the corpus."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.arrays import HashFilter, find_runs
from riskflow.llm.batches import (
    SPANS_TYPE,
    unique_column_name,
    to_utf8_bytes,
    map_text_batches,
)
from riskflow.llm.suffix_automaton import SuffixAutomaton
from riskflow.llm.window_filter import WindowFilter
from riskflow.llm.words import (
    ALPHANUMERIC_LOWERED,
    TokenizedTexts,
    remove_spans,
    merge_spans,
)
from riskflow.runtime import materialize
from riskflow.sources.workspace import Workspace

WINDOW_WORDS = 13
MAX_COVERAGE_PERCENT = 5
AUTOMATON_BYTES = 2 << 20

_BYTES_PER_ITEM = 16
_MATCH_SCHEMA = f"n_words long, spans {SPANS_TYPE}, items array<string>, longest_match long, clean_text binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage_percent: int = MAX_COVERAGE_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag spans matching ``window`` consecutive words of an item (``item_id``, ``text``), or an entire shorter item.

    Text is tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. Every row is returned with the
    following columns, which overwrite any existing columns of the same name:

    - ``n_words``, ``n_hit`` and ``spans``: total words, matched words and matched word ranges (end-exclusive).
    - ``items``: sorted ids of the matched items, as strings. ``longest_match``: length in words, or 0 if none.
    - ``contaminated``: whether matches cover at least ``max_coverage_percent`` of the words.
    - ``clean_text``: the text with the matched spans removed.

    Null text is treated as empty, and long texts are never truncated. Rows are processed independently, so
    duplicates and null ids have no effect. Items with a null id still match but are not listed, and duplicate
    items count once. An empty corpus returns no rows, and an empty benchmark produces no matches.

    Each automaton indexes about ``automaton_bytes`` of item text, so larger benchmarks are split into chunks. The
    corpus is then scanned twice regardless of the number of chunks, and only candidate documents that pass a
    prefilter of all benchmark n-grams go through the automata. Chunking does not change the result.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    n_chunks = math.ceil(total_bytes / automaton_bytes)
    annotated = docs.withColumns(_empty_match_columns())
    if n_chunks == 1:
        annotated = _add_matches(annotated, items, window)
    else:
        chunks = [
            items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == i)
            for i in range(n_chunks)
        ]
        annotated = _add_matches_by_chunk(annotated, chunks, window, total_bytes)

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["first"],
    )
    contaminated = (n_hit > 0) & (
        100 * n_hit >= max_coverage_percent * F.col("n_words")
    )
    clean_text = F.col("clean_text").cast("string")
    return annotated.withColumns(
        {"n_hit": n_hit, "contaminated": contaminated, "clean_text": clean_text}
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop documents that ``find_contamination`` flags as contaminated and remove matched spans from the rest.

    All columns are preserved. If present, ``n_chars`` is recomputed for modified texts. Rows without a match,
    including those with null text, are unchanged. Matching runs only on the input text, so any new match formed
    by removing a span is not removed.
    """
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("n_hit") > 0, cleaned_row).otherwise(F.col("row"))
    return (
        annotated.filter(~F.col("contaminated"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _empty_match_columns() -> dict[str, Column]:
    return {
        "spans": F.array().cast(SPANS_TYPE),
        "items": F.array().cast("array<string>"),
        "longest_match": F.lit(0),
    }


def _add_matches(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Match documents against an automaton of ``items`` and merge the results into the existing match columns."""
    matcher = _Matcher(*items.toArrow().to_pydict().values(), window)
    return map_text_batches(
        docs, matcher.add_findings, _MATCH_SCHEMA, more=list(_empty_match_columns())
    )


def _add_matches_by_chunk(
    docs: DataFrame, chunks: Sequence[DataFrame], window: int, total_bytes: int
) -> DataFrame:
    """Match candidate documents against each benchmark chunk in turn. Only the candidates are materialized."""
    window_filter = WindowFilter(window, total_bytes)
    for items in chunks:
        window_filter.add(items.toArrow()["text"].to_pylist())
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(window_filter)

    def screen_texts(texts: list[bytes]) -> Sequence:
        words = TokenizedTexts(texts, ALPHANUMERIC_LOWERED)
        return words.counts, broadcast_filter.value.suspects(words)

    flag_col = unique_column_name(docs, "is_suspect")
    screened = map_text_batches(docs, screen_texts, f"n_words long, {flag_col} boolean")
    with Workspace(docs.sparkSession, "benchmark-suspects") as workspace:
        candidates = workspace.store(screened.filter(flag_col).drop(flag_col))
        for items in chunks[:-1]:
            previous, candidates = candidates, workspace.store(
                _add_matches(candidates, items, window).drop("clean_text")
            )
            workspace.release(previous)
        candidates = materialize(_add_matches(candidates, chunks[-1], window))
    return (
        screened.filter(~F.col(flag_col))
        .drop(flag_col)
        .withColumn("clean_text", to_utf8_bytes("text"))
        .unionByName(candidates)
    )


class _Matcher:
    """Suffix automaton over benchmark items, with a prefilter that skips spans that cannot contain a match."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        item_words = [text.translate(ALPHANUMERIC_LOWERED).split() for text in texts]
        self._automaton = SuffixAutomaton(list(zip(item_ids, item_words)), window)
        self._shortest = min([window, *(len(words) for words in item_words if words)])
        self._pairs = HashFilter(
            TokenizedTexts(texts, ALPHANUMERIC_LOWERED).sequences(2)[0]
        )
        unigram_texts = [
            text
            for text, words in zip(texts, item_words)
            if min(window, len(words)) == 1
        ]
        self._singles = TokenizedTexts(unigram_texts, ALPHANUMERIC_LOWERED).hashes()

    def add_findings(
        self, texts: list[bytes], spans: list, items: list, longest_matches: list[int]
    ) -> Sequence:
        """Merge this automaton's matches with those from previous automata."""
        words = TokenizedTexts(texts, ALPHANUMERIC_LOWERED)
        spans = [
            [(span["first"], span["end"]) for span in previous_spans]
            for previous_spans in spans
        ]
        item_id_sets = [{frozenset(previous_ids)} for previous_ids in items]
        for doc_idx, first, end in self._stretches(words):
            candidate_words = words.data[
                words.starts[first] : words.ends[end - 1]
            ].split()
            offset = first - int(words.offsets[doc_idx])
            for start, stop, matched_ids, match_length in self._automaton.occurrences(
                candidate_words
            ):
                spans[doc_idx].append((offset + start, offset + stop))
                item_id_sets[doc_idx].add(matched_ids)
                longest_matches[doc_idx] = max(longest_matches[doc_idx], match_length)
        spans = [merge_spans(doc_spans) for doc_spans in spans]
        items = [
            sorted(frozenset().union(*id_sets) - {None}) for id_sets in item_id_sets
        ]
        clean_texts = [
            remove_spans(text, doc_spans, ALPHANUMERIC_LOWERED)
            for text, doc_spans in zip(texts, spans)
        ]
        return words.counts, spans, items, longest_matches, clean_texts

    def _stretches(self, words: TokenizedTexts) -> list[list[int]]:
        """Return ``(doc_idx, first, end)`` for word runs that pass the prefilter and are long enough to match."""
        bigrams, bigram_doc_indices, positions = words.sequences(2)
        bigram_starts = (words.offsets[bigram_doc_indices] + positions)[
            self._pairs.passes(bigrams)
        ]
        may_match = (
            np.isin(words.hashes(), self._singles)
            if len(self._singles)
            else np.zeros(len(words.starts), bool)
        )
        may_match[bigram_starts] = may_match[bigram_starts + 1] = True
        doc_indices = words.owners()
        starts, lengths = find_runs(may_match, doc_indices)
        is_candidate = may_match[starts] & (lengths >= self._shortest)
        return np.column_stack((doc_indices[starts], starts, starts + lengths))[
            is_candidate
        ].tolist()
