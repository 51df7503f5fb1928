"""Retrain on confirmed live payments and promote the new model only if it outperforms the serving model."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.payments import is_labelled, is_scorable
from riskflow.models.evaluation import (
    QUALITY,
    SCORE_DECIMALS,
    evaluate_scores,
    sample_predictions,
)
from riskflow.models.pipeline_model import FraudModel
from riskflow.models.saved_forest import SavedForest
from riskflow.models.scoring import Model, with_scores
from riskflow.models.training import fit_production_forest, pin
from riskflow.operators.grouping import first_per_key, last_per_key
from riskflow.operators.preparation import filter_usable_payments
from riskflow.runtime import materialize, create_small_dataframe, temporary_checkpoints
from riskflow.schemas import (
    FEATURES,
    LABEL_COLUMN,
    MESSAGE_ID_COLUMNS,
    MODEL_COLUMN,
    Schema,
)
from riskflow.sources.messages import parse_decisions
from riskflow.sources.tables import read_parquet
from riskflow.sources.versioned import write_snapshot

log = logging.getLogger(__name__)

_SERVING_RECORD_SCHEMA: Schema = {
    "path": "string",
    MODEL_COLUMN: "string",
    "is_node_table": "boolean",
}
_PROMOTION_REPORT_SCHEMA: Schema = {
    "role": "string",
    MODEL_COLUMN: "string",
    "serves_next": "boolean",
    **QUALITY,
}


class ServingModel(NamedTuple):
    """Reference to the model that scoring jobs load: a trained pipeline or one forest in a node table."""

    path: str
    version: str
    is_node_table: bool = False

    @classmethod
    def recorded(cls, spark: SparkSession, record_path: str) -> "ServingModel":
        """Read the current serving model reference from ``record_path``."""
        return cls(*read_parquet(spark, record_path).first())

    def record(self, spark: SparkSession, record_path: str) -> None:
        """Atomically register this as the serving model. Previous records are retained as table versions."""
        write_snapshot(
            create_small_dataframe(spark, [self], _SERVING_RECORD_SCHEMA), record_path
        )

    def load(self, spark: SparkSession) -> Model:
        """Load the referenced model."""
        if self.is_node_table:
            return SavedForest.load(read_parquet(spark, self.path), self.version)
        return FraudModel.load(spark, self.path, self.version)


def get_confirmed_payments(decisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the first scorable decision for each labelled transaction, joined to its latest 0/1 label."""
    order_cols = ["broker_timestamp", *MESSAGE_ID_COLUMNS]
    parsed = parse_decisions(decisions, ["transaction_id", *FEATURES]).select(
        "transaction_id", *order_cols, *FEATURES
    )
    payments = first_per_key(
        parsed.filter(F.isnotnull("transaction_id") & is_scorable()),
        "transaction_id",
        order_cols,
    )
    labels = last_per_key(
        reports.filter(is_labelled()), "transaction_id", ["confirmed_at", "label_id"]
    )
    confirmed = payments.join(
        labels.select("transaction_id", LABEL_COLUMN), "transaction_id"
    )
    return confirmed.withColumn("row_id", F.xxhash64("transaction_id"))


@temporary_checkpoints()
def retrain_and_promote(
    history: DataFrame,
    decisions: DataFrame,
    reports: DataFrame,
    cutoff: datetime,
    record_path: str,
    models_path: str,
    report_path: str,
) -> DataFrame:
    """Retrain on ``history`` plus live payments before ``cutoff``, and compare both models on the remaining ones.

    The retrained forest is always saved and verified. The serving record is updated last, and only if the new
    ROC AUC is strictly higher, so a failed run does not affect scoring jobs. Writes ``sample_predictions``,
    ``verdict`` and ``test_scores`` under ``report_path`` and returns ``test_scores``.
    """
    spark = history.sparkSession
    columns = ["row_id", LABEL_COLUMN, *FEATURES]
    serving = ServingModel.recorded(spark, record_path).load(spark)
    live = materialize(get_confirmed_payments(decisions, reports))
    before_cutoff = F.col("broker_timestamp") < cutoff
    train = (
        filter_usable_payments(history)
        .select(*columns)
        .union(live.filter(before_cutoff).select(*columns))
    )
    test = live.filter(~before_cutoff)
    train_count = train.count()
    version = f"RandomForest_{cutoff.astimezone(UTC):%Y%m%dT%H%M}"
    retrained = FraudModel(
        fit_production_forest(pin(train, train_count)).pipeline, version
    )
    saved_path = retrained.save(
        spark, models_path, verify_on=train if test.isEmpty() else test
    )

    for row in write_snapshot(
        sample_predictions(retrained, test), f"{report_path}/sample_predictions"
    ).collect():
        log.info("test payment with label %d: predicted %d at %.1f%%", *row)
    models = {"serving_score": serving, "retrained_score": retrained}
    score_cols = [F.round(name, SCORE_DECIMALS).alias(name) for name in models]
    train_count_col = F.lit(train_count).cast("bigint").alias("train_count")
    scored = materialize(
        with_scores(test, models).select(
            "transaction_id", LABEL_COLUMN, train_count_col, *score_cols
        )
    )
    old_metrics, new_metrics = evaluate_scores(scored, list(models))
    is_promoted = (
        new_metrics.auc_roc is not None and new_metrics.auc_roc > old_metrics.auc_roc
    )
    log.info(
        "ROC area %s against the serving model's %s; promoted: %s",
        new_metrics.auc_roc,
        old_metrics.auc_roc,
        is_promoted,
    )

    report_rows = [
        ("serving", serving.version, not is_promoted, *old_metrics),
        ("retrained", version, is_promoted, *new_metrics),
    ]
    write_snapshot(
        create_small_dataframe(spark, report_rows, _PROMOTION_REPORT_SCHEMA),
        f"{report_path}/verdict",
    )
    auc_cols = {
        "serving_auc": F.lit(old_metrics.auc_roc).cast("double"),
        "retrained_auc": F.lit(new_metrics.auc_roc).cast("double"),
    }
    test_scores = scored.withColumns(auc_cols | {"is_promoted": F.lit(is_promoted)})
    result = write_snapshot(test_scores, f"{report_path}/test_scores")
    if is_promoted:
        ServingModel(saved_path, version).record(spark, record_path)
    return result
