"""Executor-side steps of the Jaccard join: building postings for blocks and verifying block pairs exactly."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskflow.llm.arrays import mix64, lengths_to_offsets, spread
from riskflow.llm.shingle_sets import PREFIX_OVERLAP, head_lengths

POSTINGS_SCHEMA = "list long, group long, block long, evidence long, scans boolean, in_head boolean, repeated boolean"
LINK_SUMMARY_SCHEMA = "node long, root long, n_links long"

_MATRIX_CELLS = 1 << 22
_ROWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Block:
    """Shingle sets in columnar form; the flat ``shingles`` array holds ``lengths[i]`` values for each set ``i``."""

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray


def build_postings(
    batches: Iterator[pa.RecordBatch], boundary: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Build inverted index postings from blocks of prefixes, with one row per posting list and block.

    Every prefix is indexed by its shingles, but only heavy prefixes (longer than ``boundary``) scan those lists.
    Light prefixes match each other through the posting lists of their two-shingle subsets. ``in_head`` indicates
    whether the list's shingles are in the head of any prefix in the block.
    """

    def generate_postings() -> Iterator[tuple]:
        for batch in batches:
            group_ids = batch["group"].to_pylist()
            block_ids = batch["block"].to_pylist()
            for group_id, block_id, block in zip(
                group_ids, block_ids, _blocks(batch["sets"])
            ):
                set_idx, positions = spread(block.lengths)
                is_heavy = block.lengths[set_idx] > boundary
                in_head = (
                    positions
                    < head_lengths(block.lengths, block.sizes, percent)[set_idx]
                )
                keys, inverse, counts = np.unique(
                    block.shingles, return_inverse=True, return_counts=True
                )
                any_heavy = np.bincount(inverse, is_heavy) > 0
                any_in_head = np.bincount(inverse, in_head) > 0
                yield keys, group_id, block_id, 1, any_heavy, any_in_head, counts > 1
                if not is_heavy.all():
                    second_idx, gaps = spread(np.where(is_heavy, 0, positions))
                    subset_hashes = (
                        mix64(block.shingles[second_idx]).view(np.int64)
                        ^ block.shingles[second_idx - gaps - 1]
                    )
                    keys, inverse, counts = np.unique(
                        subset_hashes, return_inverse=True, return_counts=True
                    )
                    any_in_head = np.bincount(inverse, in_head[second_idx]) > 0
                    yield keys, group_id, block_id, PREFIX_OVERLAP, True, any_in_head, counts > 1

    return _to_record_batches(generate_postings(), POSTINGS_SCHEMA)


def compare_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Find matches between the ``sets`` and ``other_sets`` blocks, or within ``sets`` if ``other_sets`` is empty.

    Individual pairs are not emitted. Each matched set gets one row per tile, with the number of documents it matches
    and the smallest set id reachable from it within that tile.
    """

    def generate_link_summaries() -> Iterator[tuple]:
        for batch in batches:
            for left, right in zip(
                _blocks(batch["sets"]), _blocks(batch["other_sets"])
            ):
                is_self_join = not len(right.set_ids)
                right = left if is_self_join else right
                overlap = _intersection_sizes(left, right)
                adjacency = 100 * overlap >= percent * (
                    left.sizes[:, None] + right.sizes - overlap
                )
                left_roots, right_roots = _propagate_min_labels(
                    adjacency, left.set_ids, right.set_ids
                )
                if is_self_join:
                    np.fill_diagonal(adjacency, False)
                else:
                    yield _filter_linked_sets(
                        right.set_ids, right_roots, left.copies @ adjacency
                    )
                yield _filter_linked_sets(
                    left.set_ids, left_roots, adjacency @ right.copies
                )

    return _to_record_batches(generate_link_summaries(), LINK_SUMMARY_SCHEMA)


def _blocks(column: pa.ListArray) -> Iterator[Block]:
    set_ids, sizes, copies, shingle_lists = column.flatten().flatten()
    set_fields = [
        values.to_numpy()
        for values in (set_ids, sizes, copies, shingle_lists.value_lengths())
    ]
    shingles = shingle_lists.flatten().to_numpy()
    shingle_offsets = lengths_to_offsets(set_fields[-1])
    set_offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    for start, end in zip(set_offsets, set_offsets[1:]):
        yield Block(
            *(values[start:end] for values in set_fields),
            shingles[shingle_offsets[start] : shingle_offsets[end]]
        )


def _intersection_sizes(left: Block, right: Block) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, one chunk of shingles at a time."""
    blocks = [left] if left is right else [left, right]
    lengths = np.concatenate([block.lengths for block in blocks])
    shingles, columns = np.unique(
        np.concatenate([block.shingles for block in blocks]), return_inverse=True
    )
    rows = np.repeat(np.arange(len(lengths)), lengths)
    chunk_size = min(len(shingles), _MATRIX_CELLS // len(lengths))
    overlap = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for start in range(0, len(shingles), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(lengths), chunk_size), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (
            incidence[: len(left.lengths)] @ incidence[-len(right.lengths) :].T
        ).astype(np.int64)
    if left is right:
        np.fill_diagonal(overlap, left.sizes)
    return overlap


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if (next_left == left).all():
            return left, right
        left = next_left


def _filter_linked_sets(
    set_ids: np.ndarray, roots: np.ndarray, n_links: np.ndarray
) -> tuple:
    return set_ids[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _to_record_batches(
    chunks: Iterator[tuple], schema: str
) -> Iterator[pa.RecordBatch]:
    """Buffer small column chunks into larger record batches, broadcasting scalars to full columns."""
    names = [field.split()[0] for field in schema.split(",")]
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(np.broadcast_arrays(*chunk))
        n_rows += len(chunk[0]) + 1
        if n_rows >= _ROWS_PER_BATCH:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*buffer)], names
            )
            buffer, n_rows = [], 0
    if buffer:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*buffer)], names
        )
