"""A Bloom filter over all benchmark windows, used to rule out texts that cannot contain any of them."""

from collections.abc import Iterator, Sequence

import numpy as np

from riskflow.llm.arrays import mix64, spread
from riskflow.llm.words import ALPHANUMERIC_LOWERED, TokenizedTexts

# Sized for about 100 MB of item text. More text raises the false positive rate but never causes false negatives.
MAX_FILTER_BYTES = 64 << 20

_NUM_PROBES = 8


class WindowFilter:
    """A Bloom filter of windows: ``window_size`` consecutive words of an item, or the entire item if it is shorter."""

    def __init__(self, window_size: int, n_bytes: int):
        self._window, self._widths = window_size, set()
        self._bits = np.zeros(min(n_bytes, MAX_FILTER_BYTES), np.uint8)

    def add(self, items: Sequence[bytes]) -> None:
        """Add the windows of the given items to the filter."""
        words = TokenizedTexts(items, ALPHANUMERIC_LOWERED)
        item_ids, positions = spread(words.counts)
        window_widths = np.minimum(words.counts, self._window)[item_ids]
        in_bounds = positions + window_widths <= words.counts[item_ids]
        for width, hashes in _iter_ngram_hashes(words, self._window):
            window_hashes = hashes[np.flatnonzero(in_bounds & (window_widths == width))]
            if len(window_hashes):
                self._widths.add(width)
                for probe in range(_NUM_PROBES):
                    np.bitwise_or.at(self._bits, *self._places(window_hashes, probe))

    def suspects(self, words: TokenizedTexts) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a window."""
        is_candidate = np.zeros(len(words.counts), bool)
        text_ids = words.owners()
        for width, hashes in _iter_ngram_hashes(words, max(self._widths, default=0)):
            if width in self._widths:
                starts = np.arange(len(hashes))
                for probe in range(_NUM_PROBES):
                    byte_idx, bit_masks = self._places(hashes[starts], probe)
                    starts = starts[(self._bits[byte_idx] & bit_masks) > 0]
                is_candidate[text_ids[starts]] = True
        return is_candidate

    def _places(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        probe_hashes = mix64(hashes + probe)
        return ((probe_hashes >> 32) * len(self._bits) >> 32).view(np.int64), 1 << (
            probe_hashes.astype(np.uint8) & 7
        )


def _iter_ngram_hashes(
    words: TokenizedTexts, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to ``max_width`` with the hashes of the n-grams of that width, by starting word."""
    word_hashes = words.hashes()
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, max_width + 1):
        hashes = mix64(hashes[:-1] + word_hashes[width - 1 :])
        yield width, hashes
