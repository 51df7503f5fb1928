"""Tests for model quality metrics against a worked example and MLlib, and for approximation error bounds."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from riskflow.operators import confusion, curves
from riskflow.plans.catalog import sql_statements
from riskflow.plans.evaluation import queries
from riskflow.plans.monitoring.queries import scoring_latency_percentiles
from tests.support import connect_duckdb, create_df, collect_sorted_tuples

CONFUSION_MATRIX_SCHEMA = "model string, tn bigint, fp bigint, fn bigint, tp bigint"


def make_synthetic_scores(spark, score_expr: str, rows: int = 60_000):
    """Generate labelled scores from a SQL expression over ``u``, which lies in [0, 1] and skews high for fraud."""
    labelled_df = spark.range(0, rows, 1, 4).selectExpr(
        "'m' AS model", "int(rand(1) < 0.05) AS is_fraud", "rand(2) AS r"
    )
    return labelled_df.withColumn(
        "u", F.expr("pow(r, if(is_fraud = 1, 0.1, 1))")
    ).withColumn("score", F.expr(score_expr))


def test_metrics_match_worked_example_with_imbalanced_classes(spark):
    report = confusion.metrics_report(
        create_df(spark, CONFUSION_MATRIX_SCHEMA, [("m", 108_584, 1_909, 130, 293)])
    ).first()
    assert report.row_count == 110_916
    assert [round(value, 4) for value in report[2:]] == [
        0.9816,
        0.9955,
        0.9816,
        0.9878,
        0.1331,
        0.6927,
        0.2232,
    ]


def test_fraud_metrics_are_zero_not_null_without_positive_predictions(spark):
    report_df = confusion.metrics_report(
        create_df(spark, CONFUSION_MATRIX_SCHEMA, [("m", 9, 0, 1, 0)])
    )
    assert collect_sorted_tuples(
        report_df, "accuracy", "fraud_precision", "fraud_recall", "fraud_f1"
    ) == [(0.9, 0.0, 0.0, 0.0)]


def test_metrics_match_mllib(spark, small_blocks):
    scored_df = make_synthetic_scores(spark, "round(u, 2)", rows=3000).withColumn(
        "prediction", F.expr("double(score > 0.5)")
    )
    actual = confusion.metrics_report(
        curves.compute_confusion_and_auc(scored_df, ["model"])
    ).first()
    binary_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_fraud", numBins=0
    )
    multiclass_evaluator = MulticlassClassificationEvaluator(labelCol="is_fraud")
    for name, evaluator, metric in [
        ("auc_roc", binary_evaluator, "areaUnderROC"),
        ("auc_pr", binary_evaluator, "areaUnderPR"),
        ("accuracy", multiclass_evaluator, "accuracy"),
        ("weighted_precision", multiclass_evaluator, "weightedPrecision"),
        ("weighted_recall", multiclass_evaluator, "weightedRecall"),
        ("weighted_f1", multiclass_evaluator, "f1"),
    ]:
        assert actual[name] == pytest.approx(
            evaluator.setMetricName(metric).evaluate(scored_df), abs=1e-12
        ), name


@pytest.mark.parametrize(
    "score", ["u", "0.5 + u / 1e9", "pow(u, 60)", "round(u, 1)", "greatest(u, 0.9)"]
)
def test_binned_auc_approximates_exact_auc_across_score_distributions(spark, score):
    scored_df = make_synthetic_scores(spark, score)
    exact = curves.compute_auc(scored_df, ["model"]).first()
    binned = curves.compute_binned_auc(scored_df, ["model"]).first()
    assert binned[:3] == exact[:3]
    assert binned.auc_roc == pytest.approx(exact.auc_roc, abs=0.001)
    assert binned.auc_pr == pytest.approx(exact.auc_pr, abs=0.005)


def test_binned_auc_is_exact_with_few_fraud_records(spark, awkward_dir):
    exact = collect_sorted_tuples(queries.exact_curve_areas(spark, awkward_dir))
    assert collect_sorted_tuples(queries.binned_curve_areas(spark, awkward_dir)) == [
        pytest.approx(row) for row in exact
    ]


def test_bootstrap_intervals_match_row_level_resampling(spark):
    confusion_df = create_df(
        spark,
        CONFUSION_MATRIX_SCHEMA,
        [("m", 1900, 50, 20, 30), ("no alerts", 10, 0, 0, 0)],
    )
    intervals = collect_sorted_tuples(
        confusion.bootstrap_intervals(confusion_df, ["model"])
    )
    assert intervals == collect_sorted_tuples(
        confusion.bootstrap_intervals(confusion_df.repartition(1), ["model"])
    )
    assert [row[2:] for row in intervals[3:]] == [(0.0, 0.0, 0.0)] * 3

    resamples = np.random.default_rng(0).choice(
        np.repeat(range(4), [1900, 50, 20, 30]), (4000, 2000)
    )
    fp, fn, tp = ((resamples == cell).sum(axis=1) for cell in (1, 2, 3))
    resampled_metrics = {
        "f1": 2 * tp / (2 * tp + fp + fn),
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
    }
    for (_, metric, estimate, *bounds), exact in zip(
        intervals, [60 / 130, 30 / 80, 30 / 50]
    ):
        lower, upper = np.percentile(resampled_metrics[metric], [2.5, 97.5])
        assert estimate == pytest.approx(exact)
        assert bounds == pytest.approx([lower, upper], abs=(upper - lower) / 8)


@pytest.mark.parametrize("folder", ["large_data_dir", "awkward_dir"])
def test_budget_thresholds_are_within_rank_tolerance_with_exact_counts(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    with connect_duckdb(folder) as conn:
        scores_pdf = conn.sql(
            "SELECT model_version, probability[2] AS score, is_fraud FROM holdout_predictions"
        ).df()
    scores_pdf = scores_pdf[scores_pdf.score.between(0, 1)]
    report = collect_sorted_tuples(queries.alert_budget_thresholds(spark, folder))
    assert len(report) == 5 * scores_pdf.model_version.nunique()
    for model, budget, count, threshold, alert_count, true_positives in report:
        model_pdf = scores_pdf[scores_pdf.model_version == model].sort_values(
            "score", ascending=False
        )
        ranks = np.flatnonzero(model_pdf.score == threshold) + 1
        assert np.abs(ranks - count * budget / 1000).min() <= 0.0002 * count + 1
        alerts_pdf = model_pdf[model_pdf.score >= threshold]
        assert (count, alert_count, true_positives) == (
            len(model_pdf),
            len(alerts_pdf),
            (alerts_pdf.is_fraud == 1).sum(),
        )


@pytest.mark.parametrize("folder", ["large_data_dir", "awkward_dir"])
def test_latency_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    with connect_duckdb(folder) as conn:
        latency_rows = conn.sql(sql_statements()["sorted_latencies"]).fetchall()
    latencies_by_group = {
        (hour, model): latencies for hour, model, latencies in latency_rows
    }
    report = collect_sorted_tuples(scoring_latency_percentiles(spark, folder))
    assert len(report) == len(latencies_by_group)
    for hour, model, count, *percentiles, max_latency in report:
        latencies = np.array(latencies_by_group[hour, model])
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert (
                np.abs(np.flatnonzero(latencies == value) + 1 - count * quantile).min()
                <= 0.001 * count + 1
            )
