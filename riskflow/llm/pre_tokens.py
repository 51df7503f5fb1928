"""Vectorized pre-tokenization of text batches for byte-level BPE.

A pre-token is an English contraction, a run of letters, digits or other symbols with an optional leading space, or
a run of whitespace. Boundaries depend only on adjacent characters, so all can be found with array comparisons.
"""

from collections.abc import Sequence

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from riskflow.llm.arrays import lengths_to_offsets

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One example per character class: letter, digit, whitespace and other.
_EXAMPLES = "a1\t!"
_WHITE_SPACE, _UNKNOWN = _EXAMPLES.index("\t"), -1
_UTF8_LIMITS = (0x80, 0x800, 0x10000)


class PreTokenizer:
    """Pre-tokenizer that caches character classes from ``tokenizers``, so both use the same Unicode version."""

    def __init__(self):
        self._classes = np.zeros(0, np.int8)

    def split(self, texts: Sequence[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return the texts as one UTF-8 buffer, the pre-token byte offsets, and each text's first pre-token index."""
        joined = "".join(texts)
        code_points = np.frombuffer(f"{joined}\0\0".encode("utf-32-le"), "<u4")
        classes = self._classify(code_points)
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[text_offsets] = True
        is_token_start = is_text_start.copy()
        is_token_start[1:] |= classes[1:] != classes[:-1]

        # Split off the last character of non-trailing whitespace; if it is a space, attach it to the next pre-token.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _WHITE_SPACE) & is_token_start[1:] & ~is_text_start[1:]
        )
        is_token_start[last_whitespace] = True
        is_token_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero(is_token_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~is_text_start[matches + i]
                ]
            is_token_start[matches + 1] = False
            is_token_start[matches + 1 + len(suffix)] = True

        offsets = np.flatnonzero(is_token_start)
        multibyte = np.flatnonzero(code_points >= _UTF8_LIMITS[0])
        extra_bytes = np.searchsorted(
            _UTF8_LIMITS, code_points[multibyte], side="right"
        )
        byte_shifts = np.bincount(
            np.searchsorted(offsets, multibyte, side="right"), extra_bytes, len(offsets)
        ).cumsum()
        return (
            joined.encode(),
            offsets + byte_shifts.astype(np.int64),
            np.searchsorted(offsets, text_offsets),
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        n_missing = max(0, int(code_points.max()) + 1 - len(self._classes))
        self._classes = np.append(self._classes, np.full(n_missing, _UNKNOWN, np.int8))
        classes = self._classes[code_points]
        unknown = np.flatnonzero(classes == _UNKNOWN)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[unknown]).tolist():
            self._classes[code_point] = [
                len(pre_tokenize(example + chr(code_point))) for example in _EXAMPLES
            ].index(1)
        classes[unknown] = self._classes[code_points[unknown]]
        return classes
