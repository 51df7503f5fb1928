"""Removing passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Every document is also reference text for those with greater ids, cut into short, overlapping blocks. An index of
all windows of all blocks names, for each window of a document, an earlier block that has it. These blocks form
the document's dictionary, against which it is factored greedily on its real words (Hoobin, Puglisi and Zobel,
2011). Factors of at least one window are the duplicate spans.

The index holds 64-bit hashes. A collision can at worst propose a useless block in place of a useful one; it
never removes a word.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.arrays import mix64, find_runs
from riskflow.llm.batches import SPANS_TYPE, unique_column_name, map_text_batches
from riskflow.llm.packets import Buckets, Records, Slab, as_records, sort_by_first_field
from riskflow.llm.words import (
    WHITESPACE_DELIMITED,
    TokenizedTexts,
    remove_spans,
    merge_spans,
)
from riskflow.runtime import materialize
from riskflow.sources.workspace import Workspace

WINDOW_WORDS = 13

_WINDOWS_PER_BLOCK = 32
# Records are (window hash, doc_id, block, _WINDOW), or (later doc_id, doc_id, block, _LINK) once they are matched.
_WINDOW, _LINK = 0, 1


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut out every run of ``window`` words that a document with a smaller ``doc_id`` also has.

    Words stand between ASCII white space and are compared exactly, always on the input texts. Every row comes
    back with ``n_words``, ``n_removed``, ``spans`` (word positions, the end excluded) and ``kept_text``, in which
    the layout around the cuts is unchanged. These replace input columns of the same names.

    A null text is empty. A text of any length is processed whole, and repeats within it stay. Rows that share an
    id take nothing from each other; a row without an id neither loses words nor takes any. No rows give no rows.
    """
    with Workspace(docs.sparkSession, "passage-links") as work:
        # Storing the links frees the index's shuffle files before the texts are shuffled.
        links = materialize(work.store(_build_reference_links(docs, window)))
    key = unique_column_name(docs, "later_id")
    blocks = unique_column_name(docs, "dictionary")
    dictionaries = (
        links.join(
            _extract_reference_blocks(docs, links, window), ["reference_id", "block"]
        )
        .groupBy(F.col("doc_id").alias(key))
        .agg(F.collect_set("words").alias(blocks))
    )

    def factor_texts(
        texts: list[bytes], dictionary_of: list[list[bytes] | None]
    ) -> Sequence:
        results = []
        for text, dictionary in zip(texts, dictionary_of):
            words = text.split()
            spans = (
                merge_spans(list(find_long_factors(words, dictionary, window)))
                if dictionary
                else []
            )
            n_removed = sum(end - first for first, end in spans)
            results.append(
                (
                    len(words),
                    n_removed,
                    spans,
                    remove_spans(text, spans, WHITESPACE_DELIMITED),
                )
            )
        return list(zip(*results))

    paired = docs.join(dictionaries, F.col("doc_id") == F.col(key), "left")
    returns = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_text binary"
    factored = map_text_batches(paired, factor_texts, returns, more=[blocks])
    return factored.drop(key, blocks).withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def find_long_factors(
    words: list[bytes], dictionary: Sequence[bytes], window: int
) -> Iterator[tuple[int, int]]:
    """Parse the words from left to right and give the factors of at least ``window`` words as ``(first, end)``.

    A factor runs as far as its block agrees with the text. A greedy boundary can cut through another match, so the
    parse resumes with the first window that reaches across it.
    """
    index = {}
    for block in map(bytes.split, dictionary):
        for start, key in enumerate(zip(*(block[step:] for step in range(window)))):
            index.setdefault(key, (block, start + window))
    text, first = tuple(words), 0
    while first + window <= len(text):
        end = first + window
        if found := index.get(text[first:end]):
            block, at = found
            while end < len(text) and at < len(block) and text[end] == block[at]:
                end, at = end + 1, at + 1
            yield first, end
        first = end - window + 1


def _build_reference_links(docs: DataFrame, window: int) -> DataFrame:
    """For each document, earlier blocks that between them hold all of its repeated windows.

    Any earlier holder of a window will do. Each slab therefore settles its own repeats and enters a window into
    the index only once, which keeps a passage that a third of the corpus shares from flooding a bucket.
    """

    def index_slab(slab: Slab) -> Records:
        hashes, owner, position = TokenizedTexts(
            slab.texts, WHITESPACE_DELIMITED
        ).sequences(window)
        earliest, links = _match_windows(
            as_records(
                hashes, slab.doc_ids[owner], position // _WINDOWS_PER_BLOCK, _WINDOW
            )
        )
        return np.hstack((earliest, links))

    def match_bucket(records: Records) -> pa.Table:
        is_link = records[3] == _LINK
        links = np.hstack(
            (records[:, is_link], _match_windows(records.compress(~is_link, axis=1))[1])
        )
        return pa.table(
            {"doc_id": links[0], "reference_id": links[1], "block": links[2]}
        )

    buckets = Buckets.for_texts(docs, _partition_key)
    packets = buckets.scatter(docs, index_slab)
    return buckets.gather(
        packets, match_bucket, "doc_id long, reference_id long, block long"
    ).distinct()


def _partition_key(records: Records) -> np.ndarray:
    return np.where(records[3] == _LINK, mix64(records[0]).view(np.int64), records[0])


def _match_windows(windows: Records) -> tuple[Records, Records]:
    """The earliest holder of each window, and the distinct links from the later holders to its block."""
    hashes, doc_ids, blocks, _ = sort_by_first_field(windows)
    starts, lengths = find_runs(hashes)
    first_doc = np.minimum.reduceat(doc_ids, starts)
    is_later = doc_ids != np.repeat(first_doc, lengths)
    first_block = np.minimum.reduceat(
        np.where(is_later, np.iinfo(np.int64).max, blocks), starts
    )
    held = np.repeat(np.arange(len(starts)), lengths)[is_later]
    links = as_records(doc_ids[is_later], first_doc[held], first_block[held], _LINK)
    links = links.take(np.lexsort(links[2::-1]), axis=1)
    return as_records(hashes[starts], first_doc, first_block, _WINDOW), links.take(
        find_runs(*links)[0], axis=1
    )


def _extract_reference_blocks(
    docs: DataFrame, links: DataFrame, window: int
) -> DataFrame:
    """The words of every block that some link names, cut once however many documents need them."""

    def cut_blocks(texts: list[bytes], wanted_of: list[list[int] | None]) -> Sequence:
        cut = []
        for text, wanted in zip(texts, wanted_of):
            words = text.split() if wanted else []
            starts = {block: block * _WINDOWS_PER_BLOCK for block in wanted or ()}
            cut.append(
                [
                    (block, b" ".join(words[at : at + block_words]))
                    for block, at in starts.items()
                ]
            )
        return [cut]

    block_words = _WINDOWS_PER_BLOCK + window - 1
    wanted = links.groupBy("reference_id").agg(F.collect_set("block").alias("wanted"))
    # As an outer join this needs the same shuffle of the texts as the join with the dictionaries, and shares it.
    references = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id") == F.col("reference_id"), "left"
    )
    returns = "blocks array<struct<block: long, words: binary>>"
    cut = map_text_batches(
        references,
        cut_blocks,
        returns,
        F.when(F.isnotnull("wanted"), F.col("text")),
        ["wanted"],
    )
    return cut.select("reference_id", F.inline("blocks"))
