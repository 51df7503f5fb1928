"""Ingestion of raw payment events into typed or feature-encoded tables for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.payments import is_scorable
from riskflow.operators.encoding import TextEncoding
from riskflow.schemas import EVENT_SCHEMA, FEATURES, MESSAGE_ID_COLUMNS
from riskflow.sources.messages import parse_events
from riskflow.sources.topics import Topic
from riskflow.streaming.runner import StreamRun


def record_typed_events(run: StreamRun, events: Topic, table_path: str) -> DataFrame:
    """Append every message with its schema fields as columns. Malformed messages are kept with null fields."""
    typed_df = parse_events(events.subscribe(run.spark)).select(
        *MESSAGE_ID_COLUMNS, "broker_timestamp", *EVENT_SCHEMA
    )
    return run.append_to_folder("events", typed_df, table_path)


def write_encoded_events(
    run: StreamRun, events: Topic, table_path: str, encoding: TextEncoding
) -> DataFrame:
    """Append each scorable event's category indexes and the active positions of its one-hot feature vector."""
    scorable_df = parse_events(events.subscribe(run.spark), FEATURES).filter(
        is_scorable()
    )
    encoded_df = encoding.with_indexes(scorable_df).select(
        *MESSAGE_ID_COLUMNS,
        *(f"{name}_index" for name in encoding.sizes),
        F.lit(encoding.vector_size).alias("vector_size"),
        encoding.hot_positions().alias("hot_positions"),
    )
    return run.append_to_folder("encoded", encoded_df, table_path)
