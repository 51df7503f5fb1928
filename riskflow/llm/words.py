"""Vectorised word tokenization and hashing of words and n-grams for batches of UTF-8 texts."""

from collections.abc import Sequence

import numpy as np

from riskflow.llm.arrays import mix64, lengths_to_offsets, spread

_ALL_BYTES = bytes(range(256))
_SPACE_BYTE = ord(" ")
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SEQUENCE_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Translation tables for ``bytes.translate`` that map every delimiter to a space.
WHITESPACE_DELIMITED = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_DELIMITED_LOWERED = WHITESPACE_DELIMITED.lower()
ALPHANUMERIC_LOWERED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE_BYTE
    for byte in _ALL_BYTES.lower()
)


class TokenizedTexts:
    """The words of a batch of texts, stored as byte ranges ``starts[i]:ends[i]`` of a shared buffer, ``data``.

    Text ``t`` begins at byte ``text_starts[t]`` and has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        long_word_idx, chunk_idx = spread(n_extra_chunks)
        word_idx = long_words[long_word_idx]
        offsets = 8 * (chunk_idx + 1)
        chunk_hashes = mix64(
            self._load(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunk_hashes + offsets.view(np.uint64)),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``n_bytes`` bytes (at most 7) of each word."""
        return mix64(
            self._load(self.starts, np.minimum(self.ends - self.starts, n_bytes)) << 8
            | n_bytes
        )

    def sequences(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and position of every n-gram of ``width`` words within a text.

        With ``keep_short``, a non-empty text with fewer than ``width`` words counts as a single n-gram.
        """
        padding = width - 1
        padded = np.zeros(
            len(self.starts) + padding * (len(self.counts) + 1), np.uint64
        )
        padded[np.arange(len(self.starts)) + padding * self.owners()] = self.hashes()
        ngram_hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(width):
            ngram_hashes *= _SEQUENCE_HASH_MULTIPLIER
            ngram_hashes += padded[offset : offset + len(ngram_hashes)]
        text_ids, positions = spread(
            np.maximum(self.counts - padding, np.minimum(self.counts, int(keep_short)))
        )
        return (
            ngram_hashes[self.offsets[text_ids] + padding * text_ids + positions],
            text_ids,
            positions,
        )

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first 8 bytes of each range as a little-endian uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]


def remove_spans(
    text: bytes, spans: Sequence[tuple[int, int]], translation_table: bytes
) -> bytes:
    """Remove the sorted ``(start, end)`` word spans from the text, preserving the surrounding bytes."""
    if not spans:
        return text
    words = TokenizedTexts([text], translation_table)
    starts = words.starts - words.text_starts[0]
    ends = words.ends - words.text_starts[0]
    boundaries = [
        0,
        *(offset for start, end in spans for offset in (starts[start], ends[end - 1])),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
