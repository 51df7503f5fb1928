"""Byte-level BPE token counting with vectorised, rank-ordered merges.

The distinct pre-tokens of a batch are concatenated into a ragged array of symbols. Each iteration processes all
sequences at once, merging every occurrence of each sequence's lowest-ranked pair. A sequence with no mergeable
pair is removed from the array, and its remaining symbols are its tokens.

A sequence needs one iteration per distinct merge, so it is first split between adjacent bytes that no merge can
join. This does not affect the counts and turns most very long words into many short segments.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskflow.errors import InvalidModelError
from riskflow.llm.arrays import lengths_to_offsets, find_runs, spread
from riskflow.llm.batches import map_text_batches
from riskflow.llm.pre_tokens import PreTokenizer

_NO_MERGE = np.iinfo(np.int32).max


class BytePairCounter:
    """Counts byte-level BPE tokens using the merge table from a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pair_keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._byte_symbols = np.array(
            [vocab[char] for char in _byte_characters()], np.int32
        )
        self._byte_pair_ranks = self._ranks(
            np.repeat(self._byte_symbols, 256), np.tile(self._byte_symbols, 256)
        )
        char_to_byte = {char: byte for byte, char in enumerate(_byte_characters())}
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[
            [
                char_to_byte[left[-1]] << 8 | char_to_byte[right[0]]
                for left, right in merges
            ]
        ] = True
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._pre_tokenizer = PreTokenizer()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. Each special token string counts as a single token."""
        split_texts = [self._special.split(text) for text in texts]
        n_parts = np.array([len(parts) for parts in split_texts], np.int64)
        data, offsets, part_offsets = self._pre_tokenizer.split(
            [part for parts in split_texts for part in parts]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        _, distinct_offsets, distinct_data = pre_tokens.dictionary.buffers()
        lengths = np.diff(
            np.frombuffer(distinct_offsets, np.int64, len(pre_tokens.dictionary) + 1)
        )
        token_counts = self.surviving_symbols(
            np.frombuffer(distinct_data, np.uint8, lengths.sum()), lengths
        )
        token_offsets = lengths_to_offsets(token_counts[pre_tokens.indices.to_numpy()])
        return (
            np.diff(token_offsets[part_offsets[lengths_to_offsets(n_parts)]])
            + n_parts
            - 1
        )

    def surviving_symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol count of each concatenated byte sequence after all merges. Lengths must be positive."""
        is_segment_end = ~self._joinable[_byte_pairs(data)]
        is_segment_end[np.cumsum(lengths) - 1] = True
        segment_ends = np.flatnonzero(is_segment_end) + 1
        symbol_offsets = lengths_to_offsets(
            self._merge(data, np.diff(segment_ends, prepend=0))
        )
        return np.diff(
            symbol_offsets[
                np.searchsorted(segment_ends, lengths_to_offsets(lengths), side="right")
            ]
        )

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        symbol_counts = lengths.copy()
        active_ids = np.arange(len(lengths))
        symbols = self._byte_symbols[data]
        # The rank of the pair that starts at each symbol.
        ranks = self._byte_pair_ranks[_byte_pairs(data)]
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(active_ids):
            starts = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, starts[:-1])
            can_merge = min_ranks != _NO_MERGE
            keep = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep)
            )
            seq_ids = np.searchsorted(starts, merge_idx, side="right") - 1

            symbols[merge_idx] = symbols[merge_idx + 1] = self._merged[ranks[merge_idx]]
            keep[merge_idx + 1] = False
            left = merge_idx[merge_idx > starts[seq_ids]] - 1
            right = merge_idx[merge_idx + 2 < starts[seq_ids + 1]]
            ranks[merge_idx] = _NO_MERGE
            ranks[left] = self._ranks(symbols[left], symbols[left + 1])
            ranks[right] = self._ranks(symbols[right], symbols[right + 2])

            lengths = lengths - np.bincount(seq_ids, minlength=len(lengths))
            symbol_counts[active_ids] = lengths
            symbols = symbols[keep]
            ranks = ranks[keep]
            lengths = lengths[can_merge]
            active_ids = active_ids[can_merge]
        return symbol_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], _NO_MERGE
        )


def with_token_counts(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for the full text of each row, without a shuffle.

    Counts match the tokenizer's, with no inserted tokens, padding or truncation. Null text is treated as empty.
    Only ``text`` is read, so duplicate texts get the same counts. Existing columns with the same names are
    replaced, and empty input returns an empty DataFrame. The tokenizer file is read on the driver, and only its
    merge table is sent to the executors.
    """
    counter = BytePairCounter(tokenizer_file)

    def count_tokens(texts: list[bytes]) -> Sequence:
        return [len(text) for text in texts], counter.count(
            [text.decode(errors="replace") for text in texts]
        )

    return map_text_batches(docs, count_tokens, "n_bytes long, n_tokens long")


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data.astype(np.int64) << 8 | np.roll(data, -1)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting from the left, since adjacent pairs overlap."""
    _, run_lengths = find_runs(positions - np.arange(len(positions)))
    return (
        positions
        if len(run_lengths) == len(positions)
        else positions[spread(run_lengths)[1] % 2 == 0]
    )


def _byte_characters() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest in order from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE") or any(
        unsupported_options
    ):
        raise InvalidModelError(
            "only byte-level BPE tokenizers without a normaliser or affixes can be counted"
        )
