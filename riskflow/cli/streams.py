"""CLI commands for streaming jobs."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskflow.cli.options import (
    MODEL_OPTIONS,
    CARD_MODEL_OPTIONS,
    POLICY_OPTIONS,
    TOPICS,
    Command,
    chosen_model,
    policy_from_args,
    stream_options,
    open_intermediate_topic,
    open_topic,
    optional,
    required,
    build_run_and_source,
)
from riskflow.operators.encoding import TextEncoding
from riskflow.schemas import LABEL_REPORT_SCHEMA
from riskflow.sources.tables import read_parquet, stream_parquet
from riskflow.sources.topics import Topic
from riskflow.streaming import (
    card_scorer,
    current_decisions,
    events,
    feeds,
    metrics,
    quality,
    resends,
    velocity,
)
from riskflow.streaming.runner import StreamRun
from riskflow.streaming.scorer import Scorer, publish_metrics, run_scorer

_OUTPUT_TABLE_OPTION = required("--output", "the table to keep")
_OUTPUT_TOPIC_OPTION = required("--output", "the topic to write")
_DECISIONS_TOPIC_OPTION = optional(
    "--decisions", "the topic for the decisions", TOPICS["decisions"]
)
_METRICS_TOPIC_OPTION = optional(
    "--metrics", "the topic for the closed minutes", TOPICS["metrics"]
)
_SCORING_OPTIONS = (
    stream_options("events")
    | MODEL_OPTIONS
    | POLICY_OPTIONS
    | optional(
        "--by-arrival",
        "use the broker's clock as the processing clock",
        False,
        action="store_true",
    )
)


def _build_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    return Scorer(chosen_model(spark, args), policy_from_args(args), args.by_arrival)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score payment events and publish decisions, one-minute metrics and a monitor feed."""
    run, source = build_run_and_source(spark, args)
    extra_sinks = [
        address and open_topic(address) for address in (args.metrics, args.monitor)
    ]
    run_scorer(
        run,
        source,
        _build_scorer(spark, args),
        open_intermediate_topic(args.decisions, source),
        *extra_sinks
    )


def _score_with_cards(spark: SparkSession, args: Namespace) -> None:
    """Score payment events with their cards' previous 24 hours, and keep a table of these features."""
    job_args = (
        args.output,
        args.model,
        args.cards,
        open_topic(args.decisions),
        policy_from_args(args),
    )
    card_scorer.score_with_cards(*build_run_and_source(spark, args), *job_args)


def _track_decision_quality(spark: SparkSession, args: Namespace) -> None:
    """Keep precision and recall of the decisions per day and model, as confirmed labels arrive."""
    label_reports = stream_parquet(spark, args.labels, LABEL_REPORT_SCHEMA)
    quality.refresh_decision_quality(
        *build_run_and_source(spark, args), label_reports, args.output
    )


def _score_metrics(spark: SparkSession, args: Namespace) -> None:
    """Score payment events and publish only the one-minute metrics."""
    publish_metrics(
        *build_run_and_source(spark, args),
        _build_scorer(spark, args),
        open_topic(args.metrics)
    )


def _track_live_metrics(spark: SparkSession, args: Namespace) -> None:
    """Score payment events and keep a table of one-minute metrics that includes the open minutes."""
    run, source = build_run_and_source(spark, args)
    metrics.refresh_live_metrics(
        run, _build_scorer(spark, args).decisions(source.subscribe(spark)), args.output
    )


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the events encoded with the value ranks of the history."""
    encoding = TextEncoding.learn(read_parquet(spark, args.history))
    events.write_encoded_events(
        *build_run_and_source(spark, args), args.output, encoding
    )


def _relay(spark: SparkSession, args: Namespace) -> None:
    """Copy every decision into the feed of each connected dashboard session."""
    feeds.relay_to_viewers(
        *build_run_and_source(spark, args),
        lambda: read_parquet(spark, args.sessions),
        args.output
    )


def _table_sink_command(
    topic: str, job: Callable[[StreamRun, Topic, str], DataFrame], summary: str
) -> Command:
    def run_job(spark: SparkSession, args: Namespace) -> None:
        job(*build_run_and_source(spark, args), args.output)

    return Command(run_job, stream_options(topic) | _OUTPUT_TABLE_OPTION, summary)


def _topic_sink_command(
    topic: str, job: Callable[[StreamRun, Topic, Topic], object], summary: str
) -> Command:
    def run_job(spark: SparkSession, args: Namespace) -> None:
        job(*build_run_and_source(spark, args), open_topic(args.output))

    return Command(run_job, stream_options(topic) | _OUTPUT_TOPIC_OPTION, summary)


COMMANDS = {
    "score": Command(
        _score,
        _SCORING_OPTIONS
        | _DECISIONS_TOPIC_OPTION
        | _METRICS_TOPIC_OPTION
        | optional("--monitor", "a topic for the monitor feed, instead of the console"),
    ),
    "score-with-cards": Command(
        _score_with_cards,
        stream_options("events")
        | CARD_MODEL_OPTIONS
        | POLICY_OPTIONS
        | _DECISIONS_TOPIC_OPTION
        | _OUTPUT_TABLE_OPTION,
    ),
    "decision-quality": Command(
        _track_decision_quality,
        stream_options("decisions")
        | _OUTPUT_TABLE_OPTION
        | required("--labels", "a Parquet folder of label reports"),
    ),
    "score-metrics": Command(_score_metrics, _SCORING_OPTIONS | _METRICS_TOPIC_OPTION),
    "live-metrics": Command(
        _track_live_metrics, _SCORING_OPTIONS | _OUTPUT_TABLE_OPTION
    ),
    "typed-events": _table_sink_command(
        "events",
        events.record_typed_events,
        "Keep a table of the events' declared fields.",
    ),
    "encoded-events": Command(
        _encode,
        stream_options("events")
        | _OUTPUT_TABLE_OPTION
        | required("--history", "a Parquet table of payments"),
    ),
    "dead-letters": _table_sink_command(
        "events", feeds.record_dead_letters, "Keep the events that cannot be scored."
    ),
    "drop-resends": _table_sink_command(
        "events",
        resends.drop_resends,
        "Keep the first scorable event of each transaction.",
    ),
    "merchant-velocity": _table_sink_command(
        "events",
        velocity.record_merchant_velocity,
        "Keep each event's merchant activity of the previous hour.",
    ),
    "relay": Command(
        _relay,
        stream_options("decisions")
        | _OUTPUT_TABLE_OPTION
        | required("--sessions", "a Parquet table of viewer sessions"),
    ),
    "alerts": _topic_sink_command(
        "decisions", feeds.publish_alerts, "Forward the blocked and held payments."
    ),
    "arrival-metrics": _topic_sink_command(
        "decisions",
        metrics.publish_arrival_metrics,
        "Publish one-minute metrics by the broker's clock.",
    ),
    "event-time-metrics": _topic_sink_command(
        "decisions",
        metrics.publish_event_time_metrics,
        "Publish one-minute metrics by the payments' own time.",
    ),
    "running-totals": _table_sink_command(
        "decisions", metrics.refresh_running_totals, "Keep totals per risk tier."
    ),
    "block-bursts": _table_sink_command(
        "decisions",
        metrics.record_block_bursts,
        "Keep the windows in which a merchant had several payments blocked.",
    ),
    "current-decisions": _table_sink_command(
        "decisions",
        current_decisions.upsert_decisions,
        "Keep each transaction's latest decision.",
    ),
}
