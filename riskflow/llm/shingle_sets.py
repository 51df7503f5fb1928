"""Build each document's set of word shingles, keeping only those that also occur in other documents.

Document frequencies are counted exactly over 64-bit shingle hashes. A shingle unique to one document counts towards
its set size but cannot be in any intersection, so it is dropped. Each slab pre-aggregates its counts and gets the
global counts back for all its documents, so a bucket receives a shingle once per slab, however frequent it is.
"""

import hashlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskflow.llm.arrays import (
    count_pairs,
    mix64,
    lengths_to_offsets,
    find_runs,
    spread,
    to_list_array,
)
from riskflow.llm.packets import Buckets, Records, Slab, as_records, sort_by_first_field
from riskflow.llm.words import WHITESPACE_DELIMITED_LOWERED, TokenizedTexts

# Minimum number of prefix shingles shared by two distinct sets that meet the similarity threshold.
PREFIX_OVERLAP = 2

# Records are (shingle, doc_id, slab, count). Two record types use a sentinel count and are partitioned by slab to be
# joined with the global counts: additional documents containing a shingle, and set sizes (in the shingle field).
_FURTHER_HOLDER, _SET_SIZE = 0, -1
_SCHEMA = "doc_id long, n_shingles long, shared array<long>, n_prefix long, scan_length long, anchor long, twin_key binary"


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return one row per document with its set size ``n_shingles``. Document ids must be unique.

    Documents with enough shared shingles to reach a similarity of ``threshold_pct`` percent also get:

    - ``shared``: the shingles that also occur in other documents, rarest first.
    - ``n_prefix``: the length of the prefix of ``shared``; 0 for all other documents.
    - ``scan_length``: the sum of the document frequencies of the prefix shingles.
    - ``anchor``: a shingle that the document's near duplicates are likely to select too.
    - ``twin_key``: equal for documents that match each other and compare identically to all others, e.g. duplicates.
    """
    by_shingle = Buckets.for_texts(docs, _shingle_partition_key)
    by_slab = replace(by_shingle, route=_slab_partition_key)
    partial_counts = by_shingle.scatter(
        docs, lambda slab: _count_in_slab(slab, shingle_size)
    )
    global_counts = by_shingle.relay(partial_counts, _count_in_corpus, by_slab)
    return by_slab.gather(
        global_counts, lambda records: _build_set_table(records, threshold_pct), _SCHEMA
    )


def head_lengths(
    n_prefix: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the shorter prefix lengths needed to match sets of equal or larger size, which require more overlap."""
    return n_prefix - (
        _min_overlap(2 * sizes, threshold_pct, 100 + threshold_pct)
        - _min_overlap(sizes, threshold_pct)
    )


def _min_overlap(
    sizes: np.ndarray, numerator: int, denominator: int = 100
) -> np.ndarray:
    return -(-sizes * numerator // denominator)


def _slab_partition_key(records: Records) -> np.ndarray:
    return mix64(records[2]).view(np.int64)


def _shingle_partition_key(records: Records) -> np.ndarray:
    return np.where(records[3] > 0, records[0], _slab_partition_key(records))


def _count_in_slab(slab: Slab, shingle_size: int) -> Records:
    hashes, doc_idx, _ = TokenizedTexts(
        slab.texts, WHITESPACE_DELIMITED_LOWERED
    ).sequences(shingle_size, keep_short=True)
    doc_idx, shingles, _ = count_pairs(doc_idx, hashes)
    postings = sort_by_first_field(
        as_records(shingles, slab.doc_ids[doc_idx], slab.number, _FURTHER_HOLDER)
    )
    starts, lengths = find_runs(postings[0])
    postings[3, starts] = lengths
    sizes = as_records(
        np.bincount(doc_idx, minlength=len(slab.texts)),
        slab.doc_ids,
        slab.number,
        _SET_SIZE,
    )
    return np.hstack((postings, sizes))


def _count_in_corpus(records: Records) -> Records:
    is_partial_count = records[3] > 0
    totals = sort_by_first_field(records.compress(is_partial_count, axis=1))
    starts, lengths = find_runs(totals[0])
    totals[3] = np.repeat(np.add.reduceat(totals[3], starts), lengths)
    return np.hstack(
        (
            totals.compress(totals[3] > 1, axis=1),
            records.compress(~is_partial_count, axis=1),
        )
    )


def _build_set_table(records: Records, threshold_pct: int) -> pa.Table:
    is_size_record = records[3] == _SET_SIZE
    doc_ids, sizes = sort_by_first_field(records[1::-1, is_size_record])
    shingles, posting_doc_ids, _, counts = sort_by_first_field(
        records.compress(~is_size_record, axis=1)
    )
    starts, lengths = find_runs(shingles)
    counts = np.repeat(np.maximum.reduceat(counts, starts), lengths)
    doc_idx = np.searchsorted(doc_ids, posting_doc_ids)

    n_shared = np.bincount(doc_idx, minlength=len(doc_ids))
    min_overlap = _min_overlap(sizes, threshold_pct)
    n_shared[n_shared < min_overlap] = 0
    n_prefix = np.clip(n_shared - min_overlap + PREFIX_OVERLAP, 0, n_shared)
    candidate_idx = np.flatnonzero(n_shared[doc_idx])
    rarest_first = candidate_idx[
        np.lexsort((counts[candidate_idx], doc_idx[candidate_idx]))
    ]
    shingles = shingles[rarest_first]
    counts = counts[rarest_first]

    doc_idx, position = spread(n_shared)
    scan_length = np.bincount(
        doc_idx, counts * (position < n_prefix[doc_idx]), len(doc_ids)
    ).astype(np.int64)
    equivalent_sets_match = 100 * n_shared >= threshold_pct * (2 * sizes - n_shared)
    offsets = lengths_to_offsets(n_shared)
    anchors = np.zeros_like(sizes)
    equivalence_keys = [None] * len(doc_ids)
    for row in np.flatnonzero(n_shared):
        doc_slice = slice(offsets[row], offsets[row + 1])
        anchors[row] = _select_anchor_shingle(shingles[doc_slice], counts[doc_slice])
        signature = (
            np.append(shingles[doc_slice], sizes[row])
            if equivalent_sets_match[row]
            else doc_ids[row]
        )
        equivalence_keys[row] = hashlib.blake2b(
            signature.tobytes(), digest_size=16
        ).digest()
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "shared": to_list_array(shingles, n_shared),
            "n_prefix": n_prefix,
            "scan_length": scan_length,
            "anchor": anchors,
            "twin_key": pa.array(equivalence_keys, pa.binary()),
        }
    )


def _select_anchor_shingle(shingles: np.ndarray, sorted_counts: np.ndarray) -> int:
    """Return the minimum hash among shingles of near-median frequency, to exclude boilerplate and chance matches."""
    median = sorted_counts[len(sorted_counts) // 2]
    low, high = np.searchsorted(sorted_counts, (median // 2, median * 2), side="right")
    return shingles[low:high].min()
