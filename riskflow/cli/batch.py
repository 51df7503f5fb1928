"""CLI commands for batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from riskflow.cli.options import (
    MODEL_OPTIONS,
    CARD_MODEL_OPTIONS,
    EXPORT_PATH,
    POLICY_OPTIONS,
    TRAINED_MODEL_OPTION,
    Command,
    chosen_model,
    policy_from_args,
    open_topic,
    optional,
    required,
    utc_time,
)
from riskflow.jobs import batch_scoring, history, ingest, promotion, publishing, train
from riskflow.models.pipeline_model import FraudModel
from riskflow.plans.catalog import all_queries
from riskflow.sources.exports import read_export
from riskflow.sources.tables import read_parquet
from riskflow.sources.versioned import VersionedTable
from riskflow.streaming.card_scorer import train_card_model
from riskflow.streaming.metrics import report_late_messages

_REPORT_ROWS = 100


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Tune, evaluate and publish a fraud model from labelled CSV files or from a stored history."""
    if args.history is None:
        train.train_on_export(spark, args.export, args.model, args.reports)
    else:
        train.train_model(read_parquet(spark, args.history), args.model, args.reports)
    for name in train.REPORTS:
        read_parquet(spark, f"{args.reports}/{name}").show(
            _REPORT_ROWS, truncate=False, vertical=name == "summary"
        )


def _run_train_with_cards(spark: SparkSession, args: Namespace) -> None:
    """Publish a model that also knows each card's previous 24 hours, and the table that links holders to cards."""
    train_card_model(read_parquet(spark, args.payments), args.model, args.cards)


def _set_serving_model(spark: SparkSession, args: Namespace) -> None:
    """Record which model scorers are to load, at first or to undo a promotion."""
    promotion.ServingModel(args.path, args.model_version, args.node_table).record(
        spark, args.serving
    )


def _run_retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain with confirmed live payments, and promote the new forest if it does better on later ones."""
    inputs = (
        read_parquet(spark, args.payments),
        open_topic(args.archive).read(spark),
        read_parquet(spark, args.labels),
    )
    promotion.retrain_and_promote(
        *inputs, args.cutoff, args.serving, args.models, args.reports
    )
    read_parquet(spark, f"{args.reports}/verdict").show(truncate=False)


def _report_late_messages(spark: SparkSession, args: Namespace) -> None:
    """Count the messages that the event-time metrics have dropped as late, per minute and tier."""
    report_late_messages(spark, args.checkpoint, open_topic(args.metrics)).show(
        _REPORT_ROWS
    )


def _export_forest(spark: SparkSession, args: Namespace) -> None:
    """Store the trained forest as a table of nodes."""
    model = FraudModel.load(spark, args.model, args.model_version)
    train.export_forest(model, read_parquet(spark, args.payments), args.output)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a typed table and set bad lines aside."""
    ingest.ingest_export(read_export(spark, args.export), args.output, args.quarantine)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the payments of CSV files into the stored history."""
    lines = read_export(spark, args.export)
    if args.start_from is not None:
        history.initialize_history(
            read_parquet(spark, args.start_from), args.output, args.quarantine
        )
    history.merge_export(lines, args.output, args.quarantine)


def _score_history(spark: SparkSession, args: Namespace) -> None:
    """Score stored payments and keep the decisions as a table by day."""
    payments = read_parquet(spark, args.payments)
    batch_scoring.score_history(
        payments, chosen_model(spark, args), args.output, policy_from_args(args)
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Assess a model on labelled payments."""
    payments = read_parquet(spark, args.payments)
    batch_scoring.evaluate_models(
        payments, [chosen_model(spark, args)], args.output
    ).show(vertical=True)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the one-minute metrics from archived decisions."""
    publishing.backfill_minute_metrics(
        open_topic(args.archive).read(spark), args.output
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Append every row of a table to a topic as JSON."""
    publishing.publish_rows(read_parquet(spark, args.table), open_topic(args.topic))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables, and show or store its result."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(args.output)


def _list_table_paths(spark: SparkSession, args: Namespace) -> None:
    """List the Parquet folders that a job's table consists of now, for other tools to read or keep."""
    print(*VersionedTable(spark, args.table).current_folders(), sep="\n")


_OUTPUT_OPTION = required("--output", "the table to keep")
_PAYMENTS_OPTION = required("payments", "a Parquet table of payments")
_SERVING_OPTION = required("--serving", "the record of the serving model")
_TABLE_OPTION = required("table", "a Parquet table")
_INGEST_OPTIONS = (
    required("export", "a CSV file, folder or glob")
    | _OUTPUT_OPTION
    | required("--quarantine", "a folder for what cannot be loaded")
)

COMMANDS = {
    "train": Command(
        _run_train,
        optional("export", "a CSV file, folder or glob", EXPORT_PATH, nargs="?")
        | optional(
            "--history",
            "a Parquet table of labelled payments, to use instead of CSV files",
        )
        | TRAINED_MODEL_OPTION
        | optional("--reports", "a folder for the run's tables", "reports/training"),
    ),
    "train-with-cards": Command(
        _run_train_with_cards, _PAYMENTS_OPTION | CARD_MODEL_OPTIONS
    ),
    "serve": Command(
        _set_serving_model,
        required("path", "a trained model, or a table of forest nodes")
        | required(
            "--model-version",
            "the forest to load, or the name to give the trained model",
        )
        | optional(
            "--node-table",
            "the path is a table of forest nodes",
            False,
            action="store_true",
        )
        | _SERVING_OPTION,
    ),
    "retrain": Command(
        _run_retrain,
        _PAYMENTS_OPTION
        | required("--archive", "a topic of decisions")
        | required("--labels", "a Parquet table of label reports")
        | optional(
            "--cutoff",
            "live payments from this time on judge the models",
            type=utc_time,
            required=True,
        )
        | _SERVING_OPTION
        | required("--models", "a folder for the retrained models")
        | optional("--reports", "a folder for the run's tables", "reports/retraining"),
    ),
    "late-messages": Command(
        _report_late_messages,
        required("checkpoint", "that of event-time-metrics")
        | required("metrics", "its output topic"),
    ),
    "export-forest": Command(
        _export_forest,
        required(
            "payments",
            "a Parquet table of payments on which the export must score as the model does",
        )
        | TRAINED_MODEL_OPTION
        | required("--model-version", "the forest's name in the table")
        | _OUTPUT_OPTION,
    ),
    "ingest": Command(_ingest, _INGEST_OPTIONS),
    "merge": Command(
        _merge,
        _INGEST_OPTIONS
        | optional("--start-from", "a Parquet table to begin the history with"),
    ),
    "score-history": Command(
        _score_history,
        _PAYMENTS_OPTION | _OUTPUT_OPTION | MODEL_OPTIONS | POLICY_OPTIONS,
    ),
    "evaluate": Command(_evaluate, _PAYMENTS_OPTION | _OUTPUT_OPTION | MODEL_OPTIONS),
    "backfill": Command(
        _backfill, required("archive", "a topic of decisions") | _OUTPUT_OPTION
    ),
    "publish": Command(
        _publish, _TABLE_OPTION | required("topic", "the topic to write")
    ),
    "query": Command(
        _query,
        {
            "name": {
                "choices": sorted(all_queries()),
                "metavar": "NAME",
                "help": "one of: %(choices)s",
            }
        }
        | required("data_dir", "the folder that holds the tables")
        | optional("--output", "a new Parquet folder for the result"),
    ),
    "locate": Command(_list_table_paths, _TABLE_OPTION),
}
