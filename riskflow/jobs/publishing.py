"""Batch counterparts of the streaming outputs, for backfills and ad hoc publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.times import utc_date
from riskflow.operators.tier_metrics import (
    METRIC_FIELDS,
    minute_metrics,
    filter_tiered_decisions,
)
from riskflow.sources.messages import parse_decisions
from riskflow.sources.topics import Topic, to_messages
from riskflow.sources.versioned import replace_partitions


def backfill_minute_metrics(messages: DataFrame, table_path: str) -> DataFrame:
    """Recompute the one-minute metrics from archived decisions and return the full stored table.

    Every window is emitted. The table is partitioned by UTC day and each run overwrites the partitions it
    covers, so the input must contain complete days.
    """
    decisions = filter_tiered_decisions(
        parse_decisions(messages, ["processing_timestamp", *METRIC_FIELDS])
    )
    metrics = minute_metrics(
        decisions.filter(F.isnotnull("processing_timestamp")), "processing_timestamp"
    )
    metrics_with_day = metrics.withColumn(
        "day", utc_date(F.unix_seconds("window_start"))
    )
    return replace_partitions(metrics_with_day, table_path, "day").drop("day")


def publish_rows(df: DataFrame, topic: Topic) -> None:
    """Append every row to the topic as one JSON message without a key."""
    topic.append(to_messages(df, df.columns))
