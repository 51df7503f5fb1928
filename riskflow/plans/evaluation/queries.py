"""Quality, cut-offs and calibration of the models in ``holdout_predictions``.

Repeated rows count each time unless a query says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.decisions import DEFAULT_POLICY
from riskflow.functions.payments import is_labelled
from riskflow.jobs.publishing import publish_rows
from riskflow.operators import calibration, confusion, curves, predictions
from riskflow.operators.predictions import has_score, has_verdict
from riskflow.runtime import new_scratch_dir
from riskflow.schemas import MODEL_COLUMN
from riskflow.sources.tables import read_table
from riskflow.sources.topics import FolderTopic


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.with_score_and_verdict(
        read_table(spark, data_dir, "holdout_predictions")
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions(spark, data_dir).filter(is_labelled() & has_score())


def _read_labelled_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions(spark, data_dir).filter(is_labelled() & has_verdict())


def _confusion_counts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.confusion_counts(
        _read_labelled_verdicts(spark, data_dir), [MODEL_COLUMN]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with each cell's share of its label and of all rows."""
    return confusion.unpivot_confusion_matrix(
        _confusion_counts_by_model(spark, data_dir), [MODEL_COLUMN]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, plus weighted-average and fraud-class precision, recall and F1."""
    return confusion.metrics_report(_confusion_counts_by_model(spark, data_dir))


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the fraud metrics to quantify uncertainty when fraud cases are few."""
    return confusion.bootstrap_intervals(
        _confusion_counts_by_model(spark, data_dir), [MODEL_COLUMN]
    )


def exact_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC for each model."""
    return curves.compute_auc(_read_labelled_scores(spark, data_dir), [MODEL_COLUMN])


def binned_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and precision-recall AUC from about 1000 score bins to avoid sorting the scores."""
    return curves.compute_binned_auc(
        _read_labelled_scores(spark, data_dir), [MODEL_COLUMN]
    )


def roc_pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, using every distinct score as an inclusive threshold."""
    points = curves.curve_points(_read_labelled_scores(spark, data_dir), [MODEL_COLUMN])
    return points.withColumns(confusion.fraud_metrics()).select(
        MODEL_COLUMN,
        "score",
        "tp",
        "fp",
        "fraud_precision",
        "fraud_recall",
        curves.false_positive_rate(),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert count, precision, recall and missed fraud amount at thresholds in 1% steps."""
    return curves.threshold_sweep(
        _read_labelled_scores(spark, data_dir), [MODEL_COLUMN]
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact threshold that maximizes fraud-class F1 for each model."""
    return curves.best_f1_points(_read_labelled_scores(spark, data_dir), [MODEL_COLUMN])


def cheapest_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that minimize total cost for review costs of 1, 5 and 25 per alert."""
    return curves.find_min_cost_thresholds(
        _read_labelled_scores(spark, data_dir), [MODEL_COLUMN], alert_costs=(1, 5, 25)
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by category, gender, state and day to locate false negatives and false positives."""
    return curves.quality_by_segment(
        _read_labelled_scores(spark, data_dir).filter(has_verdict()), [MODEL_COLUMN]
    )


def compare_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the true and false positives that switching models would add or remove, after deduplication."""
    return predictions.compare_verdicts(_read_labelled_verdicts(spark, data_dir))


def risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw model output to a percentage, a risk tier and a recommended action."""
    decision_cols = DEFAULT_POLICY.columns(
        predictions.to_percentage(), F.col("verdict")
    )
    return (
        _read_predictions(spark, data_dir)
        .withColumns(decision_cols)
        .select("sample_id", MODEL_COLUMN, *decision_cols)
    )


def decision_outcomes_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, fraud and amounts per tier and action at thresholds of 50% and 70%."""
    return predictions.outcomes_by_boundary(_read_labelled_scores(spark, data_dir))


def top_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk payments per day and model for analyst review, after deduplication."""
    return predictions.top_scores_per_day(
        _read_predictions(spark, data_dir).filter(has_score())
    )


def alert_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score thresholds for budgets of 1 to 50 alerts per thousand payments."""
    return predictions.budget_thresholds(
        _read_predictions(spark, data_dir).filter(has_score())
    )


def score_reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with observed fraud rates across ten score bins."""
    return calibration.reliability_bins(_read_labelled_scores(spark, data_dir))


def sigmoid_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration that maps each model's scores to fraud probabilities."""
    return calibration.fit_sigmoid_calibration(_read_labelled_scores(spark, data_dir))


def monotone_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration that maps each model's scores to observed fraud rates."""
    return calibration.fit_isotonic_calibration(_read_labelled_scores(spark, data_dir))


def publish_predictions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each prediction as a JSON message and return the messages read back from the topic."""
    topic = FolderTopic(new_scratch_dir(spark, "predictions"))
    publish_rows(read_table(spark, data_dir, "holdout_predictions"), topic)
    payloads = topic.read(spark).select(F.col("value").cast("string"))
    return payloads.withColumn(
        "fields", F.from_json("value", "map<string, string>")
    ).select(
        F.col("fields.sample_id").cast("bigint").alias("sample_id"),
        f"fields.{MODEL_COLUMN}",
        F.size("fields").alias("field_count"),
        "value",
    )
