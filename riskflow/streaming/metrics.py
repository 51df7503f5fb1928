"""Stateful aggregations over a stream of decisions.

Tasks pre-aggregate before the shuffle, so even a heavily skewed tier or merchant shuffles only one row
per task and window. Watermarks close windows and evict their state.
"""

import logging
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.functions.numbers import coalesce_zero
from riskflow.functions.times import MINUTE, parse_iso_instant, period_start
from riskflow.operators.grouping import last_per_key
from riskflow.operators.tier_metrics import (
    ALLOWED_LATENESS_SECONDS,
    METRIC_FIELDS,
    block_bursts,
    minute_metrics,
    tier_totals,
    filter_tiered_decisions,
)
from riskflow.schemas import MESSAGE_ID_COLUMNS, WINDOW_METRICS_SCHEMA
from riskflow.sources.messages import parse_decisions, parse_messages
from riskflow.sources.topics import Topic, to_messages
from riskflow.sources.versioned import VersionedTable, write_snapshot
from riskflow.streaming.runner import RETAINED_BATCHES, StreamRun, await_queries
from riskflow.streaming.upserts import CompactingWriter, upsert_batches

log = logging.getLogger(__name__)

ALLOWED_LATENESS = f"{ALLOWED_LATENESS_SECONDS} seconds"
LATE_REPORT = "late-messages"

_ARRIVAL_COUNTS = "arrival-tallies"
_MINUTE_KEY = ["window_start", "fraud_status"]

# Per-tier state is only a few rows regardless of traffic, and each state partition writes files in every batch.
_TIER_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def start_minute_metrics(
    run: StreamRun,
    decisions: DataFrame,
    time_col: str,
    metrics: Topic,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Publish each tier's one-minute window once, as JSON, when the watermark on ``time_col`` passes its end.

    With ``deduplicate``, messages with the same partition, offset and timestamp are counted once. Their IDs stay
    in state only until the watermark passes them.
    """
    tiered_df = filter_tiered_decisions(decisions).withWatermark(
        time_col, ALLOWED_LATENESS
    )
    if deduplicate:
        tiered_df = tiered_df.select(
            *MESSAGE_ID_COLUMNS, time_col, *METRIC_FIELDS
        ).dropDuplicates([*MESSAGE_ID_COLUMNS, time_col])
    messages = to_messages(minute_metrics(tiered_df, time_col), WINDOW_METRICS_SCHEMA)
    return run.publish(
        "metrics", messages, metrics, None if deduplicate else _TIER_STATE_SETTINGS
    )


def publish_arrival_metrics(run: StreamRun, decisions: Topic, metrics: Topic) -> None:
    """Publish per-minute metrics by broker timestamp, so no message is late and replays are deterministic."""
    parsed_df = parse_decisions(decisions.subscribe(run.spark), METRIC_FIELDS)
    await_queries(start_minute_metrics(run, parsed_df, "broker_timestamp", metrics))


def publish_event_time_metrics(run: StreamRun, decisions: Topic, metrics: Topic) -> int:
    """Publish per-minute metrics by event time and return the number of late messages dropped so far.

    Event time is capped at the broker timestamp so that producer clock skew cannot close windows early. Arrival
    counts are stored alongside the checkpoint, as is the output of ``report_late_messages`` when the run ends.
    """
    parsed_df = parse_decisions(
        decisions.subscribe(run.spark), ["timestamp", *METRIC_FIELDS]
    )
    timestamped_df = parsed_df.withColumn(
        "event_time", F.least(parse_iso_instant(F.col("timestamp")), "broker_timestamp")
    )
    window_start = period_start("event_time", MINUTE).alias("window_start")
    arrivals = filter_tiered_decisions(timestamped_df).select(
        window_start, "fraud_status", "event_time", F.lit(1).alias("arrived_count")
    )
    counts_table = run.table(f"{run.checkpoint}/{_ARRIVAL_COUNTS}")
    with ExitStack() as stack:
        counts_query = run.start_committing(
            "arrivals",
            arrivals.writeStream,
            counts_table,
            CompactingWriter(counts_table, _aggregate_arrivals),
        )
        stack.callback(counts_query.stop)
        await_queries(
            start_minute_metrics(run, timestamped_df, "event_time", metrics),
            counts_query,
        )
    report_df = report_late_messages(run.spark, run.checkpoint, metrics)
    dropped_count = report_df.agg(coalesce_zero(F.sum("dropped_count"))).first()[0]
    log.info("%d messages have been dropped as late", dropped_count)
    return dropped_count


def report_late_messages(
    spark: SparkSession, checkpoint: str, metrics: Topic
) -> DataFrame:
    """Store and return ``dropped_count`` (arrival count minus published count) per closed window and tier."""
    counts_df = _aggregate_arrivals(
        VersionedTable(spark, f"{checkpoint}/{_ARRIVAL_COUNTS}").read()
    )
    closed_cutoff = counts_df.agg(F.max("event_time")).scalar() - timedelta(
        seconds=ALLOWED_LATENESS_SECONDS + MINUTE
    )
    published_df = (
        parse_messages(metrics.read(spark), WINDOW_METRICS_SCHEMA)
        .select(*_MINUTE_KEY, "transaction_count")
        .distinct()
    )
    dropped_count = (F.col("arrived_count") - coalesce_zero("transaction_count")).alias(
        "dropped_count"
    )
    closed_windows_df = counts_df.filter(F.col("window_start") <= closed_cutoff).join(
        published_df, _MINUTE_KEY, "left"
    )
    report_df = closed_windows_df.select(*_MINUTE_KEY, dropped_count).filter(
        "dropped_count > 0"
    )
    return write_snapshot(report_df, f"{checkpoint}/{LATE_REPORT}")


def _aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
    agg_exprs = F.max("event_time").alias("event_time"), F.sum("arrived_count").alias(
        "arrived_count"
    )
    return arrivals.groupBy(*_MINUTE_KEY).agg(*agg_exprs)


def _get_latest_revisions(minutes: DataFrame) -> DataFrame:
    """Return the latest revision per window and tier, which is the one with the highest ``transaction_count``."""
    return last_per_key(minutes, F.struct(*_MINUTE_KEY), ["transaction_count"])


def refresh_live_metrics(
    run: StreamRun, decisions: DataFrame, table_path: str
) -> DataFrame:
    """Upsert per-minute metrics by scorer processing time on every batch, so open windows appear immediately."""
    time_col = "processing_timestamp"
    metrics_df = minute_metrics(
        decisions.withWatermark(time_col, ALLOWED_LATENESS), time_col
    )
    writer = metrics_df.writeStream.outputMode("update")
    upsert_batches(
        run,
        "live-metrics",
        writer,
        table_path,
        _get_latest_revisions,
        _TIER_STATE_SETTINGS,
    )
    return read_live_metrics(run.spark, table_path)


def read_live_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current totals for each minute and tier."""
    return _get_latest_revisions(VersionedTable(spark, table_path).read())


def refresh_running_totals(
    run: StreamRun, decisions: Topic, table_path: str
) -> DataFrame:
    """Overwrite the stored per-tier totals after every batch and return the final totals."""
    totals_df = tier_totals(
        filter_tiered_decisions(
            parse_decisions(decisions.subscribe(run.spark), METRIC_FIELDS)
        )
    )
    table = run.table(table_path)

    def overwrite_totals(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df, batch_id)
        table.keep_only(range(batch_id - RETAINED_BATCHES, batch_id + 1))

    return run.commit_batches(
        "totals",
        totals_df.writeStream.outputMode("complete"),
        table,
        overwrite_totals,
        _TIER_STATE_SETTINGS,
    )


def record_block_bursts(run: StreamRun, decisions: Topic, table_path: str) -> DataFrame:
    """Append each closed window in which a merchant had several payments blocked, and return the table."""
    parsed_df = parse_decisions(
        decisions.subscribe(run.spark), ["merchant", "recommended_action", "amt"]
    )
    valid_df = parsed_df.dropna(subset=["merchant", "recommended_action"])
    bursts_df = block_bursts(
        valid_df.withWatermark("broker_timestamp", ALLOWED_LATENESS), "broker_timestamp"
    )
    return run.append_to_folder("bursts", bursts_df, table_path)
