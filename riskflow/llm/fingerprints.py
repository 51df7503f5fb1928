"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

A document is a bag of words weighted by term frequency. Each sample selects a term and a quantised weight level,
using random numbers seeded only by the term and the sample index. The probability that two documents' samples
collide equals their generalised Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.arrays import count_pairs, mix64, find_runs
from riskflow.llm.batches import map_text_batches
from riskflow.llm.words import ALPHANUMERIC_LOWERED, TokenizedTexts

N_SAMPLES = 64

_SAMPLE_BYTES = 2
_BATCH_BYTES = 512 << 10


def with_fingerprints(
    docs: DataFrame,
    n_samples: int = N_SAMPLES,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each row's full text, using two bytes per sample, without a shuffle.

    Text is tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. Identical texts get identical
    fingerprints regardless of other columns. Texts that are null, empty or have no words get an all-zero
    fingerprint. ``output_col`` is overwritten if it exists. Empty input returns no rows.
    """

    def sample_texts(texts: list[bytes]) -> Sequence:
        words = TokenizedTexts(texts, ALPHANUMERIC_LOWERED)
        signatures = weighted_minhash(
            *count_pairs(words.owners(), words.hashes()), len(texts), n_samples
        )
        return [[row.tobytes() for row in signatures]]

    return map_text_batches(
        docs, sample_texts, f"`{output_col}` binary", text_col, batch_bytes=_BATCH_BYTES
    )


def similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    positions = F.sequence(F.lit(1), F.length(left), F.lit(_SAMPLE_BYTES))
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, _SAMPLE_BYTES)
        == F.substring(right, pos, _SAMPLE_BYTES),
    )
    return F.size(matches) / F.size(positions)


def weighted_minhash(
    doc_indices: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    n_docs: int,
    n_samples: int,
) -> np.ndarray:
    """Return one row of 16-bit samples per document, given hashed terms with positive weights sorted by document."""
    signatures = np.zeros((n_docs, n_samples), "<u2")
    doc_starts, _ = find_runs(doc_indices)
    # Many documents share a (term, weight) pair, so deduplicate the pairs to compute their random draws only once.
    pair_hashes = terms ^ mix64(weights.astype(np.float64).view(np.uint64))
    _, first_indices, codes = np.unique(
        pair_hashes, return_index=True, return_inverse=True
    )
    terms = terms[first_indices]
    log_weights = np.log(weights[first_indices]).astype(np.float32)
    for sample_idx, seed in enumerate(mix64(np.arange(1, n_samples + 1))):
        min_keys = np.minimum.reduceat(
            _compute_sample_keys(terms + seed, log_weights).take(codes), doc_starts
        )
        signatures[doc_indices[doc_starts], sample_idx] = (
            mix64(min_keys & 0xFFFFFFFF) >> 48
        )
    return signatures


def _compute_sample_keys(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Return a 64-bit key per term: the high 32 bits rank it, and the low 32 bits identify the term and its level."""
    hashes = mix64(seeds)
    uniform16 = _bits_to_uniforms(hashes, np.uint16)
    uniform32 = _bits_to_uniforms(mix64(hashes), np.uint32)
    # The negative log of the product of two uniform variates follows Gamma(2, 1).
    stride = -np.log(uniform16[0] * uniform16[1])
    scale = -np.log(uniform32[0] * uniform32[1])
    phase = uniform16[2]
    level = np.floor(log_weights / stride + phase)
    keys = np.empty((len(seeds), 2), "<u4")
    keys[:, 0] = hashes.astype(np.uint32) + level.astype(np.int32).view(np.uint32)
    keys[:, 1] = np.abs(scale * np.exp(stride * (phase - level - 1))).view(np.uint32)
    return keys.view("<u8").ravel()


def _bits_to_uniforms(bits: np.ndarray, chunk_dtype: type) -> np.ndarray:
    """Split 64-bit values into ``chunk_dtype`` chunks and scale them to positive uniform floats, one row per chunk."""
    dtype_info = np.iinfo(chunk_dtype)
    uniforms = (
        bits.view(chunk_dtype)
        .reshape(len(bits), 64 // dtype_info.bits)
        .T.astype(np.float32, order="C")
    )
    uniforms += 0.5
    uniforms *= 2.0**-dtype_info.bits
    return uniforms
