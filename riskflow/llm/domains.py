"""Softmax classifier that predicts a text's domain probabilities from its byte bigrams and length."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.arrays import lists_to_matrix, matrix_to_lists, mix64
from riskflow.llm.batches import map_text_batches
from riskflow.llm.learning import sample_by_label, minimise

ROWS_PER_DOMAIN = 2000

_N_BINS = 256
_N_FEATURES = _N_BINS + 2
_L2, _N_STEPS = 1e-4, 200


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression model with one column of ``weights`` and one entry in ``intercepts`` per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per domain."""
        return _softmax(_extract_features(texts) @ self.weights + self.intercepts)


def fit_domain_classifier(
    docs: DataFrame, domain_labels: DataFrame, rows_per_domain: int = ROWS_PER_DOMAIN
) -> DomainClassifier:
    """Fit a classifier on about ``rows_per_domain`` texts per domain in ``domain_labels`` (``doc_id``, ``domain``).

    Null domains are ignored. If no texts are labelled, the returned classifier has no domains.
    """

    def describe_texts(texts: list[bytes]) -> Sequence:
        return [matrix_to_lists(_extract_features(texts))]

    string_labels = domain_labels.withColumn("domain", F.col("domain").cast("string"))
    sample = sample_by_label(docs, string_labels, "domain", rows_per_domain)
    features_df = map_text_batches(sample, describe_texts, "features array<float>")
    table = (
        features_df.withColumn("text", F.xxhash64("text", "label"))
        .toArrow()
        .sort_by("text")
    )
    if not table.num_rows:
        return DomainClassifier((), np.zeros((_N_FEATURES, 0)), np.zeros(0))

    domains, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    sample_weights = (
        table["weight"].to_numpy()[:, None] / table["weight"].to_numpy().sum()
    )
    features = lists_to_matrix(table["features"].combine_chunks(), _N_FEATURES)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-2
    inputs = np.column_stack(((features - mean) / scale, np.ones(len(features))))
    one_hot_labels = np.eye(len(domains))[labels]

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            inputs.T @ (sample_weights * (_softmax(inputs @ weights) - one_hot_labels))
            + _L2 * weights
        )

    lipschitz_bound = (
        np.linalg.eigvalsh(inputs.T @ (sample_weights * inputs))[-1] / 2 + _L2
    )
    coefficients = minimise(
        gradient,
        np.full((_N_FEATURES + 1, len(domains)), 1 / lipschitz_bound),
        _N_STEPS,
    )
    weights = coefficients[:-1] / scale[:, None]
    return DomainClassifier(tuple(domains), weights, coefficients[-1] - mean @ weights)


def _extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return square roots of hashed byte-bigram relative frequencies, plus two length features, for each full text."""
    bigram_to_bin = (mix64(np.arange(1 << 16)) % _N_BINS).astype(np.uint8)
    features = np.zeros((len(texts), _N_FEATURES), np.float32)
    for row, text in zip(features, texts):
        bigrams = np.ndarray(len(text), "<u2", text + b" ", strides=(1,))
        row[:_N_BINS] = np.sqrt(
            np.bincount(bigram_to_bin.take(bigrams), minlength=_N_BINS)
            / (len(text) or 1)
        )
        row[_N_BINS:] = np.log1p(len(text)), (1 + len(text)) ** -0.5
    return features


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
