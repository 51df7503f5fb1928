"""Batch scoring and evaluation of saved models on stored payments."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.decisions import DEFAULT_POLICY, RiskPolicy
from riskflow.functions.payments import is_scorable
from riskflow.functions.times import utc_date
from riskflow.models.evaluation import QUALITY, evaluate_all
from riskflow.models.scoring import Model, score_and_decide
from riskflow.operators.confusion import CONFUSION_CELLS, fraud_metrics, overall_metrics
from riskflow.operators.preparation import filter_usable_payments
from riskflow.runtime import create_small_dataframe
from riskflow.schemas import MODEL_COLUMN
from riskflow.sources.versioned import replace_partitions, write_snapshot

log = logging.getLogger(__name__)


class ScoredHistory(NamedTuple):
    """The full decisions table and the number of payments that this run could not score."""

    decisions: DataFrame
    unscored_count: int


def score_history(
    payments: DataFrame,
    model: Model,
    table_path: str,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> ScoredHistory:
    """Write a decision for every scorable payment, partitioned by UTC day. Reruns overwrite the affected partitions."""
    decisions = score_and_decide(payments, model, policy).select(
        *(name for name in ("row_id", "trans_num") if name in payments.columns),
        utc_date(F.col("unix_time")).alias("trans_day"),
        "amt",
        "fraud_probability",
        "ml_prediction",
        "fraud_status",
        "recommended_action",
    )
    all_decisions = replace_partitions(decisions, table_path, "trans_day")
    unscored_count = payments.filter(~is_scorable()).count()
    log.info(
        "%d payments lack a finite number feature and were not scored", unscored_count
    )
    return ScoredHistory(all_decisions, unscored_count)


def evaluate_models(
    payments: DataFrame, models: Sequence[Model], report_path: str
) -> DataFrame:
    """Write and return each model's confusion matrix, fraud metrics and ROC/PR AUC on labelled payments."""
    rows = [
        (model.version, *result)
        for model, result in zip(
            models, evaluate_all(models, filter_usable_payments(payments))
        )
    ]
    evaluations = create_small_dataframe(
        payments.sparkSession, rows, {MODEL_COLUMN: "string", **QUALITY}
    )
    metrics = {"accuracy": overall_metrics()["accuracy"]} | fraud_metrics()
    report = evaluations.withColumns(metrics).select(
        MODEL_COLUMN, *CONFUSION_CELLS, *metrics, "auc_roc", "auc_pr"
    )
    return write_snapshot(report, report_path)
