"""Run the streaming jobs over ``raw_messages`` or ``scored_messages`` until all available input is processed.

Each query returns its job's output, read back from the sink.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from riskflow.models.saved_forest import NEXT_VERSION, SERVING_VERSION, SavedForest
from riskflow.operators.encoding import TextEncoding
from riskflow.schemas import (
    DECISION_SCHEMA,
    LABEL_REPORT_SCHEMA,
    MESSAGE_ID_COLUMNS,
    MONITOR_COLUMNS,
    WINDOW_METRICS_SCHEMA,
)
from riskflow.sources.messages import parse_decisions, parse_messages
from riskflow.sources.tables import read_table, stream_parquet, table_path
from riskflow.sources.topics import Topic
from riskflow.streaming import card_scorer, feeds, metrics
from riskflow.streaming.current_decisions import upsert_decisions
from riskflow.streaming.events import write_encoded_events, record_typed_events
from riskflow.streaming.quality import refresh_decision_quality
from riskflow.streaming.replay import Replay
from riskflow.streaming.resends import drop_resends
from riskflow.streaming.scorer import (
    Scorer,
    publish_decisions,
    publish_metrics,
    run_scorer,
)
from riskflow.streaming.velocity import record_merchant_velocity

MODEL_SWAP_TIME = datetime(2024, 8, 2, tzinfo=UTC)

# Decision fields whose values are identical across runs.
_DETERMINISTIC_FIELDS = [
    name for name, data_type in DECISION_SCHEMA.items() if data_type != "timestamp"
]


def _replay_events(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(spark, table_path(data_dir, "raw_messages"))


def _replay_decisions(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(spark, table_path(data_dir, "scored_messages"))


def _load_forest(
    spark: SparkSession, data_dir: str, version: str = SERVING_VERSION
) -> SavedForest:
    return SavedForest.load(read_table(spark, data_dir, "forest_nodes"), version)


def _read_published_decisions(
    spark: SparkSession, topic: Topic, fields: Sequence[str]
) -> DataFrame:
    return parse_decisions(topic.read(spark), fields).select(
        *MESSAGE_ID_COLUMNS, *fields
    )


def _read_published_metrics(spark: SparkSession, topic: Topic) -> DataFrame:
    return parse_messages(topic.read(spark), WINDOW_METRICS_SCHEMA).select(
        *WINDOW_METRICS_SCHEMA
    )


def saved_forest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event with a pretrained forest and publish its probability, risk tier and action."""
    replay = _replay_events(spark, data_dir)
    decisions_topic = replay.topic("decisions")
    publish_decisions(
        replay.run,
        replay.archive,
        Scorer(_load_forest(spark, data_dir)),
        decisions_topic,
    )
    return _read_published_decisions(spark, decisions_topic, _DETERMINISTIC_FIELDS)


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the scorer mid-stream without losing or duplicating decisions."""
    replay = _replay_events(spark, data_dir)
    forest = _load_forest(spark, data_dir)
    decisions_topic = replay.topic("decisions")
    for events in replay.instalments():
        publish_decisions(replay.run, events, Scorer(forest), decisions_topic)
    fields = ["transaction_id", "amt", "fraud_probability", "recommended_action"]
    return _read_published_decisions(spark, decisions_topic, fields)


def model_swap_on_restart(
    spark: SparkSession, data_dir: str, swap_at: datetime = MODEL_SWAP_TIME
) -> DataFrame:
    """Deploy the next forest by restarting the scorer. Each decision records its model version."""
    replay = _replay_events(spark, data_dir)
    decisions_topic = replay.topic("decisions")
    for events, version in zip(
        replay.instalments([swap_at]), (SERVING_VERSION, NEXT_VERSION), strict=True
    ):
        publish_decisions(
            replay.run,
            events,
            Scorer(_load_forest(spark, data_dir, version)),
            decisions_topic,
        )
    fields = [
        "transaction_id",
        "model_version",
        "fraud_probability",
        "recommended_action",
    ]
    return _read_published_decisions(spark, decisions_topic, fields)


def stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the events and publish one-minute metrics per risk tier as each window closes."""
    replay = _replay_events(spark, data_dir)
    scorer = Scorer(_load_forest(spark, data_dir), by_arrival=True)
    metrics_topic = replay.topic("metrics")
    for events in replay.instalments():
        publish_metrics(replay.run, events, scorer, metrics_topic)
    return _read_published_metrics(spark, metrics_topic)


def wall_clock_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live one-minute metrics per risk tier by processing time, including open windows."""
    replay = _replay_events(spark, data_dir)
    decisions = Scorer(_load_forest(spark, data_dir)).decisions(
        replay.archive.subscribe(spark)
    )
    return metrics.refresh_live_metrics(
        replay.run, decisions, replay.path("live-metrics")
    )


def window_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the metrics job while windows are open. Each window is published exactly once, with complete totals."""
    replay = _replay_decisions(spark, data_dir)
    metrics_topic = replay.topic("metrics")
    for decisions in replay.instalments():
        metrics.publish_arrival_metrics(replay.run, decisions, metrics_topic)
    return _read_published_metrics(spark, metrics_topic)


def event_time_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-minute metrics per risk tier by event time, with a five-minute watermark delay."""
    replay = _replay_decisions(spark, data_dir)
    metrics_topic = replay.topic("metrics")
    for decisions in replay.instalments():
        metrics.publish_event_time_metrics(replay.run, decisions, metrics_topic)
    return _read_published_metrics(spark, metrics_topic).select(
        "window_start",
        "window_end",
        "fraud_status",
        "transaction_count",
        "predicted_fraud_count",
        "total_amount",
    )


def running_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per risk tier, updated every micro-batch and preserved across restarts."""
    replay = _replay_decisions(spark, data_dir)
    return metrics.refresh_running_totals(
        replay.run, replay.archive, replay.path("totals")
    )


def merchant_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible attacks on merchants: three or more blocked payments in a ten-minute sliding window."""
    return _replay_decisions(spark, data_dir).in_order(metrics.record_block_bursts)


def stream_merchant_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's payment count and total amount over the trailing hour for each incoming event."""
    return (
        _replay_events(spark, data_dir)
        .in_order(record_merchant_velocity)
        .drop("out_of_order")
    )


def card_feature_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each event to its card and score it with a forest that also uses trailing 24-hour card features."""
    replay = _replay_events(spark, data_dir)
    model_path = replay.path("model")
    cards_path = replay.path("cards")
    card_scorer.train_card_model(
        read_table(spark, data_dir, "card_transactions"), model_path, cards_path
    )
    decisions_topic = replay.topic("decisions")
    scored = replay.in_order(
        card_scorer.score_with_cards,
        model_path=model_path,
        cards_path=cards_path,
        decisions=decisions_topic,
    )
    return scored.drop("out_of_order")


def drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction, keeping the first scorable message even if duplicates arrive late or differ."""
    return _replay_events(spark, data_dir).in_order(
        drop_resends, fields=("transaction_id", "merchant", "amt")
    )


def latest_decision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest decision per transaction from a topic containing duplicate and rescored decisions."""
    replay = _replay_decisions(spark, data_dir)
    return upsert_decisions(
        replay.run, replay.archive, replay.path("current-decisions")
    )


def live_decision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track precision and recall of published decisions per day and model, updating as confirmed labels arrive."""
    replay = _replay_decisions(spark, data_dir)
    labels_path = table_path(data_dir, "confirmed_labels")
    labels = stream_parquet(
        spark, labels_path, LABEL_REPORT_SCHEMA, replay.archive.files_per_batch
    )
    return refresh_decision_quality(
        replay.run, replay.archive, labels, replay.path("quality")
    )


def parse_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw message bytes into typed event columns. Malformed messages are kept with null fields."""
    replay = _replay_events(spark, data_dir)
    return record_typed_events(replay.run, replay.archive, replay.path("events"))


def encode_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode live events with indexes fitted on the history. Null and unseen values encode as all zeros."""
    replay = _replay_events(spark, data_dir)
    encoding = TextEncoding.learn(read_table(spark, data_dir, "card_transactions"))
    return write_encoded_events(
        replay.run, replay.archive, replay.path("encoded"), encoding
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unscorable events to a dead-letter sink with a reason, so they can be fixed and resent."""
    replay = _replay_events(spark, data_dir)
    return feeds.record_dead_letters(
        replay.run, replay.archive, replay.path("dead-letters")
    ).drop("value")


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish blocked and held payments to the analyst alert feed."""
    replay = _replay_decisions(spark, data_dir)
    alerts_topic = replay.topic("alerts")
    feeds.publish_alerts(replay.run, replay.archive, alerts_topic)
    return _read_published_decisions(spark, alerts_topic, MONITOR_COLUMNS)


def relay_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each decision to all dashboard sessions that were connected when it arrived."""
    replay = _replay_decisions(spark, data_dir)
    deliveries = feeds.relay_to_viewers(
        replay.run,
        replay.archive,
        lambda: read_table(spark, data_dir, "viewer_sessions"),
        replay.path("feeds"),
    )
    return deliveries.select(
        "session_id", *MESSAGE_ID_COLUMNS, "viewer", *feeds.SUMMARY_FIELDS
    )
