"""A table of each transaction's latest decision, built from a topic with duplicate and rescored decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.schemas import MESSAGE_ID_COLUMNS
from riskflow.sources.messages import parse_decisions
from riskflow.sources.topics import Topic
from riskflow.sources.versioned import VersionedTable
from riskflow.streaming.runner import StreamRun
from riskflow.streaming.upserts import upsert_batches

_DECISION_FIELDS = (
    "amt",
    "fraud_probability",
    "fraud_status",
    "recommended_action",
    "model_version",
    "processing_timestamp",
)
_ARRIVAL_ORDER = ("broker_timestamp", *MESSAGE_ID_COLUMNS)


def _get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision and total message count for each transaction."""
    latest_decision = F.max_by(
        F.struct(*_DECISION_FIELDS, *_ARRIVAL_ORDER),
        F.struct("processing_timestamp", *_ARRIVAL_ORDER),
    )
    return (
        decisions.groupBy("transaction_id")
        .agg(
            latest_decision.alias("winner"),
            F.sum("message_count").alias("message_count"),
        )
        .select("transaction_id", "winner.*", "message_count")
    )


def upsert_decisions(run: StreamRun, decisions: Topic, table_path: str) -> DataFrame:
    """Upsert decisions and return the table, keeping the latest by processing time regardless of arrival order."""
    parsed_df = parse_decisions(
        decisions.subscribe(run.spark), ["transaction_id", *_DECISION_FIELDS]
    )
    stream_df = parsed_df.dropna(
        subset=["transaction_id", "recommended_action"]
    ).select(
        "transaction_id",
        *_DECISION_FIELDS,
        *_ARRIVAL_ORDER,
        F.lit(1).alias("message_count")
    )
    upsert_batches(
        run,
        "current-decisions",
        stream_df.writeStream,
        table_path,
        _get_latest_decisions,
    )
    return read_current_decisions(run.spark, table_path)


def read_current_decisions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read each transaction's current decision and its cumulative ``message_count``."""
    return _get_latest_decisions(VersionedTable(spark, table_path).read()).drop(
        *_ARRIVAL_ORDER
    )
