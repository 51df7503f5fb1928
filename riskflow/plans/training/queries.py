"""Queries on models trained on ``card_transactions`` or ``export_lines``, or saved in ``forest_nodes``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.decisions import to_percentage
from riskflow.functions.payments import is_labelled, is_scorable
from riskflow.jobs.batch_scoring import evaluate_models, score_history
from riskflow.jobs.promotion import ServingModel, retrain_and_promote
from riskflow.jobs.train import export_forest, train_on_export
from riskflow.models import experiments, impact
from riskflow.models.saved_forest import SERVING_VERSION, SavedForest
from riskflow.models.scoring import with_scores
from riskflow.runtime import new_scratch_dir
from riskflow.schemas import FEATURES, LABEL_COLUMN
from riskflow.sources.exports import restore_export
from riskflow.sources.tables import read_table, table_path

# Live payments that arrived before this time are used for training; later ones are held out for evaluation.
FEEDBACK_CUTOFF = datetime(2024, 8, 1, tzinfo=UTC)


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end training job on the CSV export and return its summary row."""
    scratch_dir = new_scratch_dir(spark, "training")
    restore_export(read_table(spark, data_dir, "export_lines"), f"{scratch_dir}/export")
    return train_on_export(
        spark, f"{scratch_dir}/export", f"{scratch_dir}/model", f"{scratch_dir}/reports"
    )


def tuned_threshold_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the decision threshold that maximizes fraud F1 on the validation set, instead of the default 50%."""
    return experiments.score_with_tuned_threshold(_read_payments(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's feature importance for each input column."""
    return experiments.feature_importance(_read_payments(spark, data_dir))


def imbalance_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class weights, undersampling, oversampling and no balancing on the same test set."""
    return experiments.compare_imbalance_strategies(_read_payments(spark, data_dir))


def engineered_feature_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with and without the time, age, distance and card-activity features."""
    return experiments.compare_engineered_features(_read_payments(spark, data_dir))


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: retrain on past data and evaluate on the following month."""
    return experiments.monthly_backtest(_read_payments(spark, data_dir))


def retrain_and_promote_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEEDBACK_CUTOFF
) -> DataFrame:
    """Retrain with confirmed live payments and promote the new forest if it beats the serving model on later data."""
    scratch_dir = new_scratch_dir(spark, "promotion")
    serving_model = ServingModel(
        table_path(data_dir, "forest_nodes"), SERVING_VERSION, is_node_table=True
    )
    serving_model.record(spark, f"{scratch_dir}/serving")
    table_names = "card_transactions", "scored_messages", "confirmed_labels"
    input_dfs = [read_table(spark, data_dir, name) for name in table_names]
    return retrain_and_promote(
        *input_dfs,
        cutoff,
        f"{scratch_dir}/serving",
        f"{scratch_dir}/models",
        f"{scratch_dir}/reports",
    )


def batch_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all historical payments with the serving forest and write the decisions by day."""
    forest = SavedForest.load(
        read_table(spark, data_dir, "forest_nodes"), SERVING_VERSION
    )
    return score_history(
        _read_payments(spark, data_dir), forest, new_scratch_dir(spark, "decisions")
    ).decisions


def evaluate_saved_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved forest on the labelled payment history."""
    forests = SavedForest.load_all(read_table(spark, data_dir, "forest_nodes"))
    return evaluate_models(
        _read_payments(spark, data_dir), forests, new_scratch_dir(spark, "evaluation")
    )


def fraud_episode_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fraud episode on a card, report when the serving forest first blocks and the loss up to that point."""
    forest = SavedForest.load(
        read_table(spark, data_dir, "forest_nodes"), SERVING_VERSION
    )
    return impact.evaluate_fraud_episodes(_read_payments(spark, data_dir), forest)
