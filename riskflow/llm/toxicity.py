"""A toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias.

Abuse often names its target, so a plain classifier learns that the identity term itself is toxic. Each labelled
sentence with an identity term is therefore paired with counterfactuals that name another group, and the squared
logit difference within each pair is added to the loss of a sparse logistic regression (Garg et al., 2019).

Binary features indicate whether a word or stem occurs in the text, and whether it is frequent for the text's length.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.arrays import HashFilter, count_pairs, spread, to_list_array
from riskflow.llm.batches import (
    limit_arrow_batches,
    iter_batch_slices,
    to_utf8_bytes,
    map_text_batches,
)
from riskflow.llm.learning import sample_by_label, minimise
from riskflow.llm.words import ALPHANUMERIC_LOWERED, TokenizedTexts
from riskflow.sources.workspace import Workspace

# Neutral identity terms. Swapping terms within a tuple should not change a sentence's toxicity.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "transgender", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    (
        "black",
        "white",
        "asian",
        "latino",
        "arab",
        "african",
        "european",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
ROWS_PER_LABEL = 10_000
MAX_FEATURES = 2048

_STEM_BYTES = (4, 5, 6, 7)
# A word or stem is recurrent if it occurs at least twice, and at least once per this many words.
_RECURRENCE_WORDS = 200
# Critical value of the G-test at p = 0.001, used for feature selection.
_MIN_CHI_SQUARED = 10.83
_L1, _L2, _N_STEPS = 0.1, 0.01, 600
_OTHER_PUNCTUATION = re.compile(
    r"[\xa0-\xbf\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}\N{IDEOGRAPHIC SPACE}-\N{WAVY DASH}]"
)
_SENTENCE_END = re.compile(rb"[.!?\n]+")


class Vocabulary:
    """A model's features, indexed in hash order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self._filter = HashFilter(hashes)

    def find(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) pairs for the features found in the texts."""
        text_ids, hashes = _extract_features(_tokenize(texts), self._filter)
        in_vocabulary = np.isin(hashes, self.hashes)
        return text_ids[in_vocabulary], np.searchsorted(
            self.hashes, hashes[in_vocabulary]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with at most ``MAX_FEATURES`` features."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_ids, features = self.vocabulary.find(texts)
        return _sigmoid(
            self.intercept + np.bincount(text_ids, self.weights[features], len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalty: float = 1.0,
    rows_per_label: int = ROWS_PER_LABEL,
) -> ToxicityModel:
    """Train a classifier on the texts in ``docs`` that are labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``2 * rows_per_label`` texts are used. ``penalty`` weights the counterfactual loss for swapped identity
    terms, which must be single words; 0 disables it. Null and other label values are ignored. With fewer than two
    classes, all texts get the same score, which is below 0.5 unless every label is toxic.
    """
    if penalty < 0:
        raise ValueError("the penalty must not be negative")
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        valid_labels = labels.withColumn("toxic", F.col("toxic").cast("int")).filter(
            F.col("toxic").isin(0, 1)
        )
        sample = workspace.store(
            sample_by_label(docs, valid_labels, "toxic", rows_per_label)
        )
        vocabulary = _select_features(sample)
        encoded = workspace.store(
            _encode(sample, vocabulary, identity_terms).drop("text")
        )
        examples = encoded.groupBy("features", "label").agg(
            F.sum("weight").alias("weight")
        )
        swaps = encoded.select("weight", F.inline("swaps")).groupBy("lost", "gained")
        swaps = swaps.agg(F.sum(F.col("weight") * F.col("share")).alias("weight"))
        examples, swaps = (
            examples.orderBy("features", "label").toArrow(),
            swaps.orderBy("lost", "gained").toArrow(),
        )
    *weights, intercept = _fit_weights(examples, swaps, len(vocabulary.hashes), penalty)
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        Vocabulary(vocabulary.hashes[nonzero_idx]),
        np.array(weights)[nonzero_idx],
        intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) columns, without a shuffle.

    Existing columns with the same names are replaced. Only ``text`` is read, without truncation, so duplicate texts
    get the same score. Null or empty text is scored like text with no known words. Empty input returns no rows.
    """

    def score_texts(texts: list[bytes]) -> Sequence:
        return [model.scores(texts)]

    scored = map_text_batches(docs, score_texts, "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("predicted = 0").select("row.*")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    normalised = [
        _OTHER_PUNCTUATION.sub(" ", text.decode(errors="replace")).lower().encode()
        for text in texts
    ]
    return TokenizedTexts(normalised, ALPHANUMERIC_LOWERED)


def _extract_features(
    words: TokenizedTexts, hash_filter: HashFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature hash) pairs, sorted by text. Recurrence features flip the low hash bit."""
    text_ids = [words.owners()]
    hashes = [words.hashes()]
    for n_bytes in _STEM_BYTES:
        has_stem = words.ends - words.starts >= n_bytes
        text_ids.append(text_ids[0][has_stem])
        hashes.append(words.stem_hashes(n_bytes)[has_stem])
    text_ids = np.concatenate(text_ids)
    hashes = np.concatenate(hashes)
    candidates = hash_filter.passes(hashes) if hash_filter else slice(None)
    text_ids, hashes, counts = count_pairs(text_ids[candidates], hashes[candidates])
    term_idx, is_recurrent = spread(
        1 + ((counts > 1) & (counts * _RECURRENCE_WORDS >= words.counts[text_ids]))
    )
    return text_ids[term_idx], hashes[term_idx] ^ is_recurrent.view(np.uint64)


def _select_features(sample: DataFrame) -> Vocabulary:
    """Select the features most strongly associated with the label, ranked by G statistic."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                text_ids, hashes = _extract_features(
                    _tokenize(batch["text"][rows].to_pylist())
                )
                distinct_hashes, codes, n_texts = np.unique(
                    hashes, return_inverse=True, return_counts=True
                )
                n_toxic = np.bincount(
                    codes, batch["label"][rows].to_numpy()[text_ids]
                ).astype(np.int64)
                columns = {
                    "feature": distinct_hashes.view(np.int64),
                    "toxic": n_toxic,
                    "clean": n_texts - n_toxic,
                }
                yield pa.record_batch(columns)

    def g_test_term(
        observed: Column, label_total: int, feature_total: Column
    ) -> Column:
        """Return one contingency table cell's contribution to the G statistic."""
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / feature_total * n_all / label_total),
        ).otherwise(0.0)

    limit_arrow_batches(sample.sparkSession)
    n_all, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    texts = sample.select(to_utf8_bytes("text").alias("text"), "label")
    counts = texts.mapInArrow(count_features, "feature long, toxic long, clean long")
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    n_present = F.col("toxic") + F.col("clean")
    g_stat = sum(
        g_test_term(F.col(name), total, n_present)
        + g_test_term(total - F.col(name), total, n_all - n_present)
        for name, total in (("toxic", n_toxic), ("clean", n_all - n_toxic))
    )
    top_features = (
        counts.filter(g_stat >= _MIN_CHI_SQUARED)
        .orderBy(g_stat.desc(), "feature")
        .limit(MAX_FEATURES)
    )
    return Vocabulary(
        np.array([row["feature"] for row in top_features.collect()], np.int64).view(
            np.uint64
        )
    )


def _encode(
    sample: DataFrame, vocabulary: Vocabulary, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Add each text's ``features`` and ``swaps``, the features lost and gained per identity swap in a sentence."""
    groups = [[term.lower().encode() for term in group] for group in identity_terms]
    substitutes = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }

    def iter_swaps(text: bytes) -> Iterator[tuple[list[int], list[int], float]]:
        for sentence in _SENTENCE_END.split(text):
            words = _tokenize([sentence]).data.split()
            for term in substitutes.keys() & words:
                terms = [term, *substitutes[term]]
                variants = [
                    b" ".join(substitute if word == term else word for word in words)
                    for substitute in terms
                ]
                variant_ids, features = vocabulary.find(variants)
                original, *counterfactuals = (
                    set(features[variant_ids == i].tolist()) for i in range(len(terms))
                )
                for counterfactual in counterfactuals:
                    yield sorted(original - counterfactual), sorted(
                        counterfactual - original
                    ), 1 / len(counterfactuals)

    def encode_texts(texts: list[bytes]) -> Sequence:
        text_ids, features = vocabulary.find(texts)
        words = _tokenize(texts)
        ids_with_terms = set(
            words.owners()[
                np.isin(words.hashes(), _tokenize(list(substitutes)).hashes())
            ].tolist()
        )
        swaps = [
            list(iter_swaps(text)) if text_id in ids_with_terms else []
            for text_id, text in enumerate(texts)
        ]
        return (
            to_list_array(
                features.astype(np.int16), np.bincount(text_ids, minlength=len(texts))
            ),
            swaps,
        )

    schema = "features array<short>, swaps array<struct<lost: array<short>, gained: array<short>, share: double>>"
    return map_text_batches(sample, encode_texts, schema)


class _SparseBinaryMatrix:
    """A sparse binary matrix built from a list of nonzero column indices per row."""

    def __init__(self, indices: pa.ChunkedArray, n_columns: int):
        indices = indices.combine_chunks()
        self.row_sums = indices.value_lengths().to_numpy()
        self._rows = spread(self.row_sums)[0]
        self._columns = indices.flatten().to_numpy().astype(np.int64)
        self._n_columns = n_columns

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, vector[self._columns], len(self.row_sums))

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, vector[self._rows], self._n_columns)


def _fit_weights(
    examples: pa.Table, swaps: pa.Table, n_features: int, penalty: float
) -> np.ndarray:
    """Return the fitted weights, then the intercept. An empty, non-toxic pseudo-example keeps the intercept finite."""
    features = _SparseBinaryMatrix(examples["features"], n_features)
    lost = _SparseBinaryMatrix(swaps["lost"], n_features)
    gained = _SparseBinaryMatrix(swaps["gained"], n_features)
    labels = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    swap_weights = 2 * penalty * swaps["weight"].to_numpy()

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        intercept = parameters[-1]
        residuals = sample_weights * (
            _sigmoid(features.times(weights) + intercept) - labels
        )
        weighted_logit_diffs = swap_weights * (
            lost.times(weights) - gained.times(weights)
        )
        penalty_gradient = lost.transposed_times(
            weighted_logit_diffs
        ) - gained.transposed_times(weighted_logit_diffs)
        weight_gradient = (
            features.transposed_times(residuals) + penalty_gradient + _L2 * weights
        )
        return np.append(weight_gradient, residuals.sum() + _sigmoid(intercept))

    loss_bounds = sample_weights * (features.row_sums + 1) / 4
    swap_bounds = swap_weights * (lost.row_sums + gained.row_sums)
    curvature = (
        features.transposed_times(loss_bounds)
        + lost.transposed_times(swap_bounds)
        + gained.transposed_times(swap_bounds)
    )
    step_sizes = 1 / np.append(curvature + _L2, loss_bounds.sum() + 1)
    return minimise(
        gradient, step_sizes, _N_STEPS, np.append(np.full(n_features, _L1), 0)
    )
