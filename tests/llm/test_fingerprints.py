"""Tests comparing weighted MinHash collision rates with the exact generalised Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest

from riskflow.llm.arrays import mix64
from riskflow.llm.fingerprints import similarity, weighted_minhash, with_fingerprints
from tests.llm.support import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import create_df, collect_sorted_tuples


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    base_text = prose("base", 400, vocabulary=60)
    pairs = [
        ("a", "a a a a"),
        ("a b", "c"),
        ("a " * 900 + "b", "a " * 100 + "c " * 50),
        ("A, b!", "b a"),
    ]
    pairs += [(base_text, apply_random_edits(base_text, n, n)) for n in (20, 150, 600)]
    pairs_df = create_df(spark, "text string, other string", pairs)
    pairs_df = with_fingerprints(
        with_fingerprints(pairs_df, 4096), 4096, "other", "other_fingerprint"
    )
    for text, other_text, estimate in pairs_df.select(
        "text", "other", similarity("fingerprint", "other_fingerprint")
    ).collect():
        counts, other_counts = (
            Counter(word.strip(",!") for word in doc.lower().split())
            for doc in (text, other_text)
        )
        assert estimate == pytest.approx(
            (counts & other_counts).total() / (counts | other_counts).total(), abs=0.03
        )


def test_weighted_minhash_supports_fractional_weights():
    weights = np.random.default_rng(1).gamma(0.5, size=(2, 50))
    signatures = weighted_minhash(
        np.repeat([0, 1], 50),
        mix64(np.tile(np.arange(50), 2)),
        weights.ravel(),
        2,
        4096,
    )
    exact_similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        exact_similarity, abs=0.03
    )


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = prose("long", 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " end" * 200_000]
    docs_df = documents(
        spark,
        [*enumerate(texts), *((None, text) for text in reversed(texts))],
        "fingerprint",
    )
    rows = collect_sorted_tuples(with_fingerprints(docs_df), "text", "fingerprint")
    fingerprints = dict(rows)
    assert len(rows) == 2 * len(set(rows)) == 2 * len(texts)
    assert (
        fingerprints[None]
        == fingerprints[""]
        == bytes(len(fingerprints["x"]))
        != fingerprints["x"]
    )
    assert fingerprints[texts[-1]] != fingerprints[long_text]
    assert with_fingerprints(documents(spark, [])).collect() == []
