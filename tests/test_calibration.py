"""Tests for sigmoid and isotonic calibration against their mathematical definitions."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from riskflow.operators import calibration
from riskflow.plans.catalog import expand_includes
from riskflow.plans.evaluation import queries
from tests.support import connect_duckdb, create_df, collect_sorted_tuples

SCORED_SCHEMA = "model_version string, score double, is_fraud int"


def assert_maximum_likelihood(fit, scores, labels):
    """Assert that the fit is optimal (the Newton step is near zero) and has the expected log loss and row count."""
    logits = fit.intercept + fit.slope * scores
    probs = np.exp(-np.logaddexp(0, -logits))
    design_matrix = np.column_stack([np.ones_like(scores), scores - scores.mean()])
    step = np.linalg.solve(
        design_matrix.T * (probs * (1 - probs)) @ design_matrix,
        design_matrix.T @ (labels - probs),
    )
    assert np.abs(step / (1 + np.abs([fit.intercept, fit.slope]))).max() < 1e-8
    assert fit.log_loss == pytest.approx(
        np.logaddexp(0, np.where(labels == 1, -logits, logits)).mean(), rel=1e-8
    )
    assert fit.row_count == len(scores)


def labelled_scores(data_dir):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(
            expand_includes("WITH\n-- include labelled_scores\nFROM labelled_scores")
        ).df()


def test_sigmoid_maximizes_likelihood_on_sample_tables(spark, data_dir):
    scores_pdf = labelled_scores(data_dir)
    fits = queries.sigmoid_score_calibration(spark, data_dir).collect()
    assert len(fits) == scores_pdf.model_version.nunique()
    for fit in fits:
        model_pdf = scores_pdf[scores_pdf.model_version == fit.model_version]
        assert_maximum_likelihood(
            fit, model_pdf.score.to_numpy(float), model_pdf.is_fraud.to_numpy(float)
        )


def test_sigmoid_converges_on_difficult_score_distributions(spark):
    samples_by_model = {
        "all but separate": [(n / 1000, int(n > 500)) for n in range(1000)]
        + [(0.5015, 0)],
        "clustered": [(0.5 + n / 1e8, int(n % 7 < n / 30)) for n in range(100)],
        "backwards": [(0.1, 1)] * 5 + [(0.1, 0), (0.9, 1)] + [(0.9, 0)] * 9,
        "rare fraud far out": [(0.0, 0)] * 5000 + [(0.0, 1), (1.0, 0)] + [(1.0, 1)] * 3,
    }
    rows = [
        (name, *row) for name, samples in samples_by_model.items() for row in samples
    ]
    fits = {
        fit.model_version: fit
        for fit in calibration.fit_sigmoid_calibration(
            create_df(spark, SCORED_SCHEMA, rows)
        ).collect()
    }
    for name, samples in samples_by_model.items():
        assert_maximum_likelihood(fits[name], *np.array(samples).T)
    assert fits["rare fraud far out"].intercept == pytest.approx(
        -math.log(5000), rel=1e-9
    )


def test_sigmoid_fit_is_null_without_finite_optimum(spark):
    samples_by_model = {
        "one class": [(0.1, 0), (0.9, 0)],
        "one score": [(0.5, 0), (0.5, 1)],
        "separate": [(0.1, 0), (0.9, 1)],
        "touching": [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
    }
    rows = [
        (name, *row) for name, samples in samples_by_model.items() for row in samples
    ]
    fits = collect_sorted_tuples(
        calibration.fit_sigmoid_calibration(create_df(spark, SCORED_SCHEMA, rows))
    )
    assert fits == [
        (name, len(samples), None, None, None)
        for name, samples in samples_by_model.items()
    ]


def compute_isotonic_steps(rows):
    """Yield reference isotonic steps, each the longest prefix of the remaining scores with the lowest fraud rate."""
    scores = sorted({score for score, _ in rows})
    while scores:
        prefixes = [
            [label for score, label in rows if scores[0] <= score <= max_score]
            for max_score in scores
        ]
        end = min(
            range(len(scores)),
            key=lambda n: (Fraction(sum(prefixes[n]), len(prefixes[n])), -n),
        )
        labels = prefixes[end]
        yield scores[0], scores[end], len(labels), sum(labels), sum(labels) / len(
            labels
        )
        scores = scores[end + 1 :]


@pytest.mark.parametrize("fan_in", [2, 64])
def test_isotonic_steps_match_reference_implementation(
    spark, small_blocks, monkeypatch, fan_in
):
    monkeypatch.setattr(calibration, "_MERGE_FAN_IN", fan_in)
    rng = random.Random(2)
    scores = [round(rng.random(), 2) for _ in range(400)]
    samples_by_model = {
        "equal rates": [
            (score / 10, label) for score in range(10) for label in (0, 0, 1)
        ],
        "falling": [(score, int(rng.random() > score)) for score in scores],
        "no fraud": [(score, 0) for score in scores],
        "rising": [(score, int(rng.random() < score)) for score in scores],
        "single": [(0.5, 1)],
    }
    rows = [
        (name, *row) for name, samples in samples_by_model.items() for row in samples
    ]
    assert collect_sorted_tuples(
        calibration.fit_isotonic_calibration(create_df(spark, SCORED_SCHEMA, rows))
    ) == [
        (name, step_no, *step)
        for name, samples in samples_by_model.items()
        for step_no, step in enumerate(compute_isotonic_steps(samples), 1)
    ]


def test_isotonic_steps_cover_all_sample_rows_and_strictly_increase(spark, data_dir):
    scores_pdf = labelled_scores(data_dir)
    for model, steps_pdf in (
        queries.monotone_score_calibration(spark, data_dir)
        .toPandas()
        .groupby("model_version")
    ):
        assert steps_pdf.row_count.sum() == (scores_pdf.model_version == model).sum()
        assert (
            steps_pdf.sort_values("step_no").calibrated_probability.diff().dropna() > 0
        ).all()
