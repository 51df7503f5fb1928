"""Resample a corpus to target mixture weights using probabilistic domain assignments.

A document with ``t`` tokens sampled at rate ``r`` contributes ``r * t * p`` expected tokens to a domain with
posterior ``p``, and ``r * t`` to its source. Sampling rates are fitted by least squares on the residuals between
these totals and their targets, using accelerated projected gradient descent. Rates start out uniform and change
only as much as the targets require.

A document's gradient is the dot product of its memberships and a small direction vector, so each step is a single
Spark aggregation. Rates are never persisted or collected: any task can recompute them from the directions.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from types import EllipsisType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.sampling import uniform
from riskflow.llm.arrays import lists_to_matrix, matrix_to_lists
from riskflow.llm.batches import to_utf8_bytes, map_text_batches
from riskflow.llm.domains import DomainClassifier
from riskflow.llm.words import WHITESPACE_DELIMITED, TokenizedTexts
from riskflow.sources.workspace import Workspace

MAX_RATE = 4.0
MAX_SOURCES = 512
# Catch-all key in source weights for sources that have no explicit weight.
OTHER_SOURCES = ...

Source = str | None | EllipsisType

_MAX_STEPS, _TOLERANCE = 60, 1e-3
# Posteriors overlap, so keep the token budget slightly below what the scarcest domain would allow.
_BUDGET_MARGIN = 0.9


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``targets`` and ``expected`` hold token totals per domain, then per source."""

    classifier: DomainClassifier
    sources: tuple[Source, ...]
    max_rate: float
    start_rate: float = 0.0
    directions: tuple[np.ndarray, ...] = ()
    targets: np.ndarray | None = None
    expected: np.ndarray | None = None

    def memberships(
        self, posteriors: np.ndarray, sources: Sequence[str | None]
    ) -> np.ndarray:
        """Return one row per document: its domain posteriors followed by its one-hot encoded source."""
        source_to_index = {source: index for index, source in enumerate(self.sources)}
        default_index = source_to_index.get(OTHER_SOURCES, -1)
        source_indices = np.array(
            [source_to_index.get(source, default_index) for source in sources], np.int64
        )
        return np.hstack(
            (posteriors, source_indices[:, None] == np.arange(len(source_to_index)))
        )

    def replay(self, memberships: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay all gradient steps and return the rates and the lookahead point for the next step."""
        is_eligible = memberships[:, len(self.classifier.domains) :].any(axis=1) | (
            not self.sources
        )
        rates = lookahead = is_eligible * self.start_rate
        for step, direction in enumerate(self.directions):
            previous = rates
            rates = np.clip(
                lookahead + memberships @ direction, 0, is_eligible * self.max_rate
            )
            lookahead = rates + step / (step + 3) * (rates - previous)
        return rates, lookahead


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[Source, float] | None = None,
    n_tokens: float | None = None,
    max_rate: float = MAX_RATE,
) -> Mixture:
    """Fit sampling rates in ``[0, max_rate]`` over all documents to allocate ``n_tokens`` words by the given weights.

    Domain and source weights are each normalized to sum to 1 over the entries that have tokens. A domain or source
    with no weight gets no tokens. Null is a regular source, and without ``source_weights`` sources are unconstrained.
    ``n_tokens`` defaults to the corpus size, or less if the scarcest domain or source cannot fill its share at
    ``max_rate``. Infeasible targets are approximated as closely as possible and logged. Rates stay uniform if the
    corpus is empty or none of the weights apply to it.
    """
    source_weights = source_weights or {}
    if (
        len(source_weights) > MAX_SOURCES
        or min([max_rate, *domain_weights.values(), *source_weights.values()]) < 0
    ):
        raise ValueError(
            f"weights and the rate must not be negative, and at most {MAX_SOURCES} sources may have one"
        )
    mixture = Mixture(classifier, tuple(source_weights), max_rate)
    group_weights = [
        domain_weights.get(domain, 0) for domain in classifier.domains
    ], list(source_weights.values())
    dim = sum(map(len, group_weights)) + 1

    with Workspace(docs.sparkSession, "mixing") as workspace:
        features = _with_rates(docs, mixture).select(
            "n_tokens", "posteriors", _source_column(mixture).alias("source")
        )
        non_empty_df = workspace.store(features.filter("n_tokens > 0"))
        moments = _summed(non_empty_df, mixture, _weighted_moments, dim**2).reshape(
            dim, dim
        )
        total = moments[-1, -1]
        available = moments[-1, :-1]
        overlaps = moments[:-1, :-1]

        group_tokens = np.split(available, [len(classifier.domains)])
        shares, headrooms = zip(
            *(
                _target_shares(w, tokens, total)
                for w, tokens in zip(group_weights, group_tokens)
            )
        )
        shares = np.concatenate(shares)
        has_target = ~np.isnan(shares)
        if n_tokens is None:
            n_tokens = total * min(
                1,
                max_rate
                * math.prod(headrooms)
                * (_BUDGET_MARGIN if has_target.any() else 1),
            )
        start_rate = min(max_rate, n_tokens / total if total else 1)
        mixture = replace(mixture, start_rate=start_rate, targets=n_tokens * shares)
        return _optimise_rates(
            non_empty_df,
            mixture,
            overlaps * np.outer(has_target, has_target),
            _TOLERANCE * n_tokens,
        )


def with_mixing_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, the most likely ``domain``, ``rate`` and ``copies`` without a shuffle.

    ``copies`` is the rate stochastically rounded using a hash of the id and text, so it is unbiased, stable across
    retries and identical for duplicate rows. Null or empty texts have no tokens but still get a rate, and long texts
    are never truncated. Ties between domains go to the first one. Existing columns with the same names are
    overwritten. Empty input produces empty output.
    """
    domains = F.array(*map(F.lit, mixture.classifier.domains)).cast("array<string>")
    top_domain = F.get(
        domains,
        (F.array_position("posteriors", F.array_max("posteriors")) - 1).cast("int"),
    )
    copies = F.floor(
        F.col("rate") + uniform(F.struct("doc_id", "text"), "mixing")
    ).cast("int")
    return _with_rates(docs, mixture).withColumns(
        {"domain": top_domain, "copies": copies}
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the corpus, emitting each row unchanged ``copies`` times as computed by ``with_mixing_rates``."""
    nested_df = docs.select(
        "doc_id",
        "text",
        _source_column(mixture).alias("source"),
        F.struct("*").alias("row"),
    )
    return with_mixing_rates(nested_df, mixture).select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )


def tempered_source_weights(
    docs: DataFrame, exponent: float = 0.5, max_boost: float = 1.5
) -> dict[Source, float]:
    """Weight each source by its size in bytes raised to ``exponent``, so that large sources do not dominate.

    Weights are capped at ``max_boost`` times the source's share of the corpus; otherwise a tiny source would limit
    the size of the whole mixture. All but the largest ``MAX_SOURCES - 1`` sources are grouped as ``OTHER_SOURCES``.
    """
    with Workspace(docs.sparkSession, "source-sizes") as workspace:
        by_source = docs.groupBy(F.col("source").cast("string").alias("source"))
        sizes = workspace.store(
            by_source.agg(F.sum(F.length(to_utf8_bytes("text")) + 1).alias("size"))
        )
        tempered_size = F.pow("size", exponent)
        shares = [
            size_col / sizes.agg(F.sum(size_col)).scalar()
            for size_col in (tempered_size, F.col("size"))
        ]
        weighted_df = sizes.withColumn(
            "weight", F.least(shares[0], max_boost * shares[1])
        )
        largest = (
            weighted_df.orderBy(F.desc("size"), "source")
            .limit(MAX_SOURCES)
            .select("source", "weight")
            .collect()
        )
        weights = dict(largest[: MAX_SOURCES - 1])
        if len(largest) == MAX_SOURCES:
            weights[OTHER_SOURCES] = weighted_df.agg(F.sum("weight")).first()[0] - sum(
                weights.values()
            )
        return weights


def _target_shares(
    weights: Sequence[float], available: np.ndarray, total: float
) -> tuple[np.ndarray, float]:
    """Return the target shares of the domains or sources, and the corpus fraction the scarcest allows at rate 1.

    The shares are NaN, meaning no target, if no weighted entry has any tokens.
    """
    effective_weights = np.where(available > 0, weights, 0.0)
    if not effective_weights.any():
        return np.full(len(effective_weights), np.nan), 1.0
    shares = effective_weights / effective_weights.sum()
    return shares, (available[shares > 0] / shares[shares > 0]).min() / total


def _source_column(mixture: Mixture) -> Column:
    return (F.col("source") if mixture.sources else F.lit(None)).cast("string")


def _with_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    def compute_rates(texts: list[bytes], sources: list[str | None]) -> Sequence:
        posteriors = mixture.classifier.posteriors(texts)
        rates, _ = mixture.replay(mixture.memberships(posteriors, sources))
        return (
            TokenizedTexts(texts, WHITESPACE_DELIMITED).counts,
            matrix_to_lists(posteriors),
            rates,
        )

    output_schema = "n_tokens long, posteriors array<double>, rate double"
    return map_text_batches(
        docs, compute_rates, output_schema, more=[_source_column(mixture)]
    )


def _optimise_rates(
    df: DataFrame, mixture: Mixture, overlaps: np.ndarray, tolerance: float
) -> Mixture:
    """Run gradient descent preconditioned by the inverse overlap matrix, so step size 1 is safe at any corpus size."""
    preconditioner = np.linalg.pinv(overlaps, rcond=1e-10, hermitian=True)
    while True:
        expected, lookahead = np.split(
            _summed(df, mixture, _expected_token_totals, 2 * len(overlaps)), 2
        )
        max_residual = np.abs(np.nan_to_num(mixture.targets - expected)).max(initial=0)
        if max_residual <= tolerance or len(mixture.directions) == _MAX_STEPS:
            break
        mixture = replace(
            mixture,
            directions=(
                *mixture.directions,
                preconditioner @ np.nan_to_num(mixture.targets - lookahead),
            ),
        )
    if max_residual > tolerance:
        logging.getLogger(__name__).warning(
            "the mixture misses a target by %.0f tokens", max_residual
        )
    return replace(mixture, expected=expected)


def _weighted_moments(
    _: Mixture, memberships: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    augmented = np.column_stack((memberships, np.ones(len(tokens))))
    return (augmented.T * tokens) @ augmented


def _expected_token_totals(
    mixture: Mixture, memberships: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    return (np.stack(mixture.replay(memberships)) * tokens) @ memberships


def _summed(
    df: DataFrame,
    mixture: Mixture,
    stats_fn: Callable[[Mixture, np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the ``size`` values returned by ``stats_fn`` over all documents. Each task emits one partial-sum vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            posteriors = lists_to_matrix(
                batch["posteriors"], len(mixture.classifier.domains)
            )
            memberships = mixture.memberships(posteriors, batch["source"].to_pylist())
            sums += stats_fn(mixture, memberships, batch["n_tokens"].to_numpy()).ravel()
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = np.zeros(size)
    partial_sums = df.mapInArrow(sum_partition, "place long, value double")
    for index, value in partial_sums.groupBy("place").sum("value").collect():
        totals[index] = value
    return totals
