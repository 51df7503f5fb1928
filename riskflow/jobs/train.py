"""Training job: tune, evaluate and publish a model from labelled payments."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.numbers import coalesce_zero
from riskflow.functions.payments import is_fraud, is_legit, is_scorable
from riskflow.jobs.ingest import quarantine
from riskflow.models.evaluation import QUALITY, evaluate, sample_predictions
from riskflow.models.export import forest_nodes
from riskflow.models.pipeline_model import FraudModel
from riskflow.models.saved_forest import SavedForest
from riskflow.models.training import part, training_rows
from riskflow.models.tuning import grid_search
from riskflow.operators.confusion import (
    fraud_metrics,
    unpivot_confusion_matrix,
    overall_metrics,
)
from riskflow.operators.preparation import (
    ClassCounts,
    drop_identifying_columns,
    with_random_split,
)
from riskflow.operators.profiling import training_profile
from riskflow.runtime import (
    materialize,
    run_concurrently,
    create_small_dataframe,
    temporary_checkpoints,
)
from riskflow.schemas import TRAINING_COLUMNS, Schema
from riskflow.sources.exports import RECORD_SCHEMA, parse_valid_records, read_export
from riskflow.sources.versioned import VersionedFolder, write_snapshot

log = logging.getLogger(__name__)

REPORTS = (
    "class_counts",
    "null_counts",
    "size_search",
    "sample_predictions",
    "confusion_matrix",
    "summary",
)

_SUMMARY_SCHEMA: Schema = {
    "record_count": "bigint",
    "legit_count": "bigint",
    "fraud_count": "bigint",
    "class_weight": "double",
    "usable_count": "bigint",
    "train_count": "bigint",
    "test_count": "bigint",
    "num_trees": "int",
    "max_depth": "int",
    **QUALITY,
}


def _anonymise_payments(payments: DataFrame) -> DataFrame:
    """Materialize the payments with a ``row_id``, masking non-null values in identifying columns as True.

    A missing ``row_id`` column is generated by hashing each record, so the split is independent of how files are read.
    """
    identifying_cols = set(payments.columns) - {"row_id", *TRAINING_COLUMNS}
    if "row_id" not in payments.columns:
        payments = payments.withColumn("row_id", F.xxhash64(*payments.columns))
    return materialize(
        payments.withColumns(
            {name: F.when(F.isnotnull(name), True) for name in identifying_cols}
        )
    )


@temporary_checkpoints()
def train_on_export(
    spark: SparkSession, export_path: str, model_path: str, report_path: str
) -> DataFrame:
    """Run ``train_model`` on valid CSV records. Invalid lines are counted and quarantined as ``bad_lines``."""
    lines = read_export(spark, export_path)
    quarantine(lines, report_path)
    return train_model(
        parse_valid_records(lines).select(*RECORD_SCHEMA), model_path, report_path
    )


@temporary_checkpoints()
def train_model(payments: DataFrame, model_path: str, report_path: str) -> DataFrame:
    """Train on labelled payments and return a one-row summary of the run.

    The forest size is tuned on the training set of a random 80/20 split; the test set is only used to
    evaluate the final model. The tables listed in ``REPORTS`` are written under ``report_path``. The
    model replaces the one at ``model_path`` only after its saved copy has reproduced every test score.
    Intermediate data is cleaned up when the job ends.
    """
    spark = payments.sparkSession
    records = _anonymise_payments(payments)
    class_counts, null_counts = training_profile(records.select(*payments.columns))
    write_snapshot(null_counts, f"{report_path}/null_counts")
    count_exprs = [
        coalesce_zero(F.sum(F.when(condition, F.col("row_count"))))
        for condition in (F.lit(True), is_legit(), is_fraud())
    ]
    record_count, *label_totals = (
        write_snapshot(class_counts, f"{report_path}/class_counts")
        .agg(*count_exprs)
        .first()
    )
    counts = ClassCounts(*label_totals)
    fraud_weight = counts.fraud_weight()
    log.info(
        "%d records, %d legitimate and %d fraud; fraud weighs %.2f",
        record_count,
        *counts,
        fraud_weight,
    )

    dataset = with_random_split(training_rows(drop_identifying_columns(records)))
    search = grid_search(part(dataset, "train"), fraud_weight)
    search.counts.require_fraud()
    model = search.model
    test_df = part(dataset, "test")
    with VersionedFolder(spark, model_path).publish() as version:
        tasks = [
            lambda: evaluate(model, test_df),
            lambda: model.store(version, verify_on=test_df),
            lambda: write_snapshot(search.report(spark), f"{report_path}/size_search"),
            lambda: write_snapshot(
                sample_predictions(model, test_df), f"{report_path}/sample_predictions"
            ),
        ]
        test_metrics, *_ = run_concurrently(spark, tasks)
    log.info("test quality: %s", test_metrics)

    split_sizes = (
        search.row_count + test_metrics.row_count,
        search.row_count,
        test_metrics.row_count,
    )
    summary = create_small_dataframe(
        spark,
        [
            (
                record_count,
                *counts,
                fraud_weight,
                *split_sizes,
                *search.best,
                *test_metrics,
            )
        ],
        _SUMMARY_SCHEMA,
    )
    write_snapshot(
        unpivot_confusion_matrix(summary, []), f"{report_path}/confusion_matrix"
    )
    return write_snapshot(
        summary.withColumns(overall_metrics() | fraud_metrics()),
        f"{report_path}/summary",
    )


@temporary_checkpoints()
def export_forest(model: FraudModel, payments: DataFrame, table_path: str) -> DataFrame:
    """Write a trained forest as a node table after verifying that it reproduces the model's scores on ``payments``."""
    nodes = forest_nodes(payments.sparkSession, model)
    model.verify_copy(
        SavedForest.load(nodes, model.version), payments.filter(is_scorable())
    )
    return write_snapshot(nodes, table_path)
