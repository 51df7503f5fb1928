"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from riskflow.errors import MissingInputError
from riskflow.functions.decisions import DEFAULT_POLICY, RiskPolicy
from riskflow.jobs.promotion import ServingModel
from riskflow.models.pipeline_model import DEFAULT_VERSION, FraudModel
from riskflow.models.saved_forest import SERVING_VERSION, SavedForest
from riskflow.models.scoring import Model
from riskflow.sources.tables import read_parquet
from riskflow.sources.topics import FolderTopic, KafkaTopic, Topic
from riskflow.streaming.runner import StreamRun

# Default locations for a single-node deployment.
EXPORT_PATH = "fraudTest.csv"
MODEL_PATH = "models/fraud_detection_rf_pipeline"
TOPICS = {
    "events": "kafka://localhost:9092/raw-transactions",
    "decisions": "kafka://localhost:9092/processed-transactions",
    "metrics": "kafka://localhost:9092/transaction-metrics",
}

_KAFKA_SCHEME = "kafka://"

# Maps each option name to its ``add_argument`` keyword arguments.
Options = dict[str, dict[str, Any]]


class Command(NamedTuple):
    """A subcommand's handler and options. ``summary`` defaults to the handler's docstring."""

    action: Callable[[SparkSession, Namespace], None]
    options: Options
    summary: str | None = None


def required(name: str, help_text: str) -> Options:
    """Define a required option or a positional argument."""
    return {
        name: (
            {"help": help_text, "required": True}
            if name.startswith("--")
            else {"help": help_text}
        )
    }


def optional(name: str, help_text: str, default: Any = None, **kwargs: Any) -> Options:
    """Define an optional argument. A truthy default is shown in the help text."""
    return {
        name: {
            "help": f"{help_text} (%(default)s)" if default else help_text,
            "default": default,
            **kwargs,
        }
    }


TRAINED_MODEL_OPTION = optional(
    "--model", "where training publishes its model", MODEL_PATH
)
MODEL_OPTIONS = (
    TRAINED_MODEL_OPTION
    | optional(
        "--forest",
        "a Parquet table of forest nodes, to use instead of the trained model",
    )
    | optional(
        "--model-version", "the forest to load, or the name to give the trained model"
    )
    | optional(
        "--serving", "the record of the serving model, to use whichever model it names"
    )
)
CARD_MODEL_OPTIONS = required("--model", "the model with card features") | required(
    "--cards", "its table of cardholders"
)
POLICY_OPTIONS = (
    optional(
        "--fraud-above",
        "block above this percentage",
        DEFAULT_POLICY.fraud_above,
        type=float,
    )
    | optional(
        "--hold-above",
        "else hold for review above this one",
        DEFAULT_POLICY.hold_above,
        type=float,
    )
    | optional(
        "--flag-above",
        "else flag above this one",
        DEFAULT_POLICY.flag_above,
        type=float,
    )
    | optional(
        "--medium-risk-above",
        "the start of medium risk",
        DEFAULT_POLICY.medium_risk_above,
        type=float,
    )
)


def chosen_model(spark: SparkSession, args: Namespace) -> Model:
    """Load the model selected by the ``MODEL_OPTIONS`` arguments."""
    if args.serving is not None:
        return ServingModel.recorded(spark, args.serving).load(spark)
    if args.forest is not None:
        return SavedForest.load(
            read_parquet(spark, args.forest), args.model_version or SERVING_VERSION
        )
    return FraudModel.load(spark, args.model, args.model_version or DEFAULT_VERSION)


def policy_from_args(args: Namespace) -> RiskPolicy:
    """Build a risk policy from the ``POLICY_OPTIONS`` thresholds."""
    return RiskPolicy(
        args.fraud_above, args.medium_risk_above, args.hold_above, args.flag_above
    )


def stream_options(topic: str) -> Options:
    """Return the options for a streaming job that reads the events or decisions topic."""
    return (
        optional(f"--{topic}", "the topic to read", TOPICS[topic], dest="source")
        | required("--checkpoint", "a shared folder for the job's progress and state")
        | optional(
            "--start",
            "latest (Kafka's default), earliest (a folder's) or a time",
            type=_parse_start_position,
        )
        | optional(
            "--batch-limit",
            "messages per batch on Kafka (1000), or files of a folder (all)",
            type=int,
        )
        | optional("--batch-interval", "time between batches", StreamRun.batch_interval)
        | optional(
            "--catch-up",
            "stop once the topic has been read to its end",
            False,
            action="store_true",
        )
    )


def build_run_and_source(
    spark: SparkSession, args: Namespace
) -> tuple[StreamRun, Topic]:
    """Build the run and source topic from ``stream_options``. Every streaming job takes these two arguments first."""
    run = StreamRun(
        spark,
        args.checkpoint,
        live=not args.catch_up,
        batch_interval=args.batch_interval,
    )
    return run, open_topic(args.source, args.start, args.batch_limit)


def open_topic(
    address: str, start: str | datetime | None = None, batch_limit: int | None = None
) -> Topic:
    """Open a Kafka or folder topic, using its default start position and batch limit unless specified."""
    if address.startswith(_KAFKA_SCHEME):
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        return KafkaTopic(
            servers,
            name,
            start or KafkaTopic.start,
            batch_limit or KafkaTopic.messages_per_batch,
        )
    if start == "latest":
        raise MissingInputError(
            f"the folder {address} has no latest position; give --start a time"
        )
    return FolderTopic(address, None if start == "earliest" else start, batch_limit)


def open_intermediate_topic(address: str, source: Topic) -> Topic:
    """Open a topic that a job both writes and reads, matching the source's batch limit to avoid consumer lag.

    File and message limits are not comparable, so no limit is set when the topic and source types differ.
    """
    topic = open_topic(address)
    if isinstance(topic, KafkaTopic):
        return replace(
            topic,
            messages_per_batch=(
                source.messages_per_batch if isinstance(source, KafkaTopic) else None
            ),
        )
    return replace(
        topic,
        files_per_batch=(
            source.files_per_batch if isinstance(source, FolderTopic) else None
        ),
    )


def _parse_start_position(text: str) -> str | datetime:
    return text if text in ("latest", "earliest") else utc_time(text)


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
