"""Stateless routing of messages to viewer feeds, analyst alerts and a dead-letter table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.decisions import BLOCK, HOLD_FOR_REVIEW
from riskflow.operators.audits import rejected_events
from riskflow.operators.joins import join_intervals
from riskflow.schemas import MESSAGE_SCHEMA, MONITOR_COLUMNS
from riskflow.sources.messages import IS_OBJECT, parse_decisions
from riskflow.sources.topics import Topic, to_messages
from riskflow.streaming.runner import StreamRun, await_queries
from riskflow.streaming.upserts import CompactingWriter

# Decision fields that let a dashboard list a message without parsing its payload.
SUMMARY_FIELDS = ("transaction_id", "fraud_probability", "recommended_action")


def publish_alerts(run: StreamRun, decisions: Topic, alerts: Topic) -> None:
    """Publish blocked and held payments to the analysts' alert topic, as JSON with the ``MONITOR_COLUMNS`` fields."""
    parsed_df = parse_decisions(decisions.subscribe(run.spark), MONITOR_COLUMNS)
    alerts_df = parsed_df.filter(
        F.col("recommended_action").isin(BLOCK, HOLD_FOR_REVIEW)
    )
    await_queries(
        run.publish("alerts", to_messages(alerts_df, MONITOR_COLUMNS), alerts)
    )


def record_dead_letters(run: StreamRun, events: Topic, table_path: str) -> DataFrame:
    """Append every event the scorer skips, with its raw bytes and rejection reason, and return the table."""
    return run.append_to_folder(
        "dead-letters", rejected_events(events.subscribe(run.spark)), table_path
    )


def relay_to_viewers(
    run: StreamRun,
    decisions: Topic,
    read_sessions: Callable[[], DataFrame],
    feeds_path: str,
) -> DataFrame:
    """Fan out each JSON decision to the feed of every session connected when it arrived, and return all feeds.

    Messages are never load-balanced across sessions. Sessions are reloaded for each batch, so viewers can connect
    and disconnect while the relay runs. Feeds store each message's full ``value`` with its summary fields, and are
    partitioned by ``session_id`` so that a gateway reads only its own. Tasks write their copies directly,
    so the fanned-out stream is never shuffled.
    """
    valid_df = parse_decisions(decisions.subscribe(run.spark), SUMMARY_FIELDS).filter(
        IS_OBJECT
    )
    feeds_table = run.table(feeds_path)
    append_batch = CompactingWriter(feeds_table, partition_by="session_id")

    def fan_out_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = join_intervals(
            batch_df,
            "broker_timestamp",
            read_sessions(),
            "connected_at",
            "disconnected_at",
        )
        append_batch(
            joined_df.select("session_id", "viewer", *MESSAGE_SCHEMA, *SUMMARY_FIELDS),
            batch_id,
        )

    return run.commit_batches("relay", valid_df.writeStream, feeds_table, fan_out_batch)
