"""Streaming job that scores payment events and publishes decisions, metrics and a monitor feed."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.functions.decisions import DEFAULT_POLICY, RiskPolicy
from riskflow.models.scoring import Model, score_and_decide
from riskflow.operators.tier_metrics import METRIC_FIELDS
from riskflow.schemas import (
    DECISION_SCHEMA,
    EVENT_SCHEMA,
    MONITOR_COLUMNS,
    TRAINING_COLUMNS,
)
from riskflow.sources.messages import parse_decisions, parse_events
from riskflow.sources.topics import Topic, to_messages
from riskflow.streaming.metrics import start_minute_metrics
from riskflow.streaming.runner import StreamRun, await_queries

CONSOLE_ROWS = 10

# Event fields that a model may use or that are copied to the decision. Names and addresses are never decoded.
_REQUIRED_FIELDS = [
    name for name in EVENT_SCHEMA if name in TRAINING_COLUMNS or name in DECISION_SCHEMA
]


@dataclass(frozen=True)
class Scorer:
    """Scores events with a model and applies a risk policy.

    ``processing_timestamp`` defaults to the micro-batch timestamp. With ``by_arrival`` it is the broker
    timestamp instead, so backlogged or replayed events fall into their original one-minute windows.
    """

    model: Model
    policy: RiskPolicy = DEFAULT_POLICY
    by_arrival: bool = False

    def decisions(self, messages_df: DataFrame) -> DataFrame:
        """Return a decision for every scorable event."""
        now = F.current_timestamp()
        processing_timestamp = F.col("broker_timestamp") if self.by_arrival else now
        decisions_df = score_and_decide(
            parse_events(messages_df, _REQUIRED_FIELDS), self.model, self.policy
        )
        return decisions_df.withColumns(
            {"prediction_timestamp": now, "processing_timestamp": processing_timestamp}
        )


def _start_decisions(
    run: StreamRun, events: Topic, scorer: Scorer, decisions: Topic
) -> StreamingQuery:
    decisions_df = scorer.decisions(events.subscribe(run.spark))
    return run.publish(
        "decisions", to_messages(decisions_df, DECISION_SCHEMA), decisions
    )


def _start_monitor(
    run: StreamRun, messages_df: DataFrame, monitor: Topic | None
) -> StreamingQuery:
    if monitor is not None:
        monitor_df = parse_decisions(messages_df, MONITOR_COLUMNS)
        return run.publish("monitor", to_messages(monitor_df, MONITOR_COLUMNS), monitor)

    # Avoid Spark's console sink, which would parse and collect the whole batch just to print its first rows.
    def show_preview(batch: DataFrame, _: int) -> None:
        parse_decisions(batch, MONITOR_COLUMNS).select(*MONITOR_COLUMNS).show(
            CONSOLE_ROWS, truncate=False
        )

    return run.start("monitor", messages_df.writeStream.foreachBatch(show_preview))


def publish_decisions(
    run: StreamRun, events: Topic, scorer: Scorer, decisions: Topic
) -> None:
    """Publish one JSON decision per scorable event. To deploy a new model, restart the job with it."""
    await_queries(_start_decisions(run, events, scorer, decisions))


def publish_metrics(
    run: StreamRun, events: Topic, scorer: Scorer, metrics: Topic
) -> None:
    """Score events and publish only the metrics for each risk tier's finalized one-minute windows."""
    decisions_df = scorer.decisions(events.subscribe(run.spark))
    await_queries(
        start_minute_metrics(run, decisions_df, "processing_timestamp", metrics)
    )


def run_scorer(
    run: StreamRun,
    events: Topic,
    scorer: Scorer,
    decisions: Topic,
    metrics: Topic,
    monitor: Topic | None = None,
) -> None:
    """Publish decisions, one-minute metrics and the monitor feed, which goes to the console by default.

    The metrics and monitor queries consume the decisions topic instead of rescoring events, so each event
    is scored once and has the same score and timestamp in every output. Decisions republished after a crash
    are counted once. If any query fails, the job stops the others and raises that error.
    """
    decisions = decisions.from_now()
    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        scoring_query = stop_on_exit(_start_decisions(run, events, scorer, decisions))
        if not run.live:
            scoring_query.awaitTermination()
        messages_df = decisions.subscribe_by_origin(run.spark)
        decisions_df = parse_decisions(
            messages_df, ["processing_timestamp", *METRIC_FIELDS]
        )
        await_queries(
            scoring_query,
            stop_on_exit(
                start_minute_metrics(
                    run,
                    decisions_df,
                    "processing_timestamp",
                    metrics,
                    decisions.may_repeat,
                )
            ),
            stop_on_exit(_start_monitor(run, messages_df, monitor)),
        )
