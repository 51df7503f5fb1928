"""Health checks for ``raw_messages`` and ``scored_messages``, and model monitoring on live events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.payments import is_scorable
from riskflow.jobs.publishing import backfill_minute_metrics
from riskflow.models import impact
from riskflow.models.saved_forest import NEXT_VERSION, SERVING_VERSION, SavedForest
from riskflow.operators import audits, drift, tier_metrics
from riskflow.runtime import new_scratch_dir
from riskflow.schemas import FEATURES, MESSAGE_ID_COLUMNS
from riskflow.sources.messages import parse_decisions, parse_events
from riskflow.sources.tables import read_table


def _read_scorable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(read_table(spark, data_dir, "raw_messages"), FEATURES).filter(
        is_scorable()
    )


def message_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit messages against the declared event schema for missing, null, mistyped and unknown fields."""
    return audits.audit_fields(read_table(spark, data_dir, "raw_messages"))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in both topics, which indicate lost messages that consumers silently skip."""
    raw_gaps, scored_gaps = (
        audits.find_offset_gaps(
            read_table(spark, data_dir, f"{topic}_messages")
        ).select(F.lit(topic).alias("topic"), "*")
        for topic in ("raw", "scored")
    )
    return raw_gaps.unionByName(scored_gaps)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order events per partition to assess the watermark delay."""
    return audits.measure_event_lateness(read_table(spark, data_dir, "raw_messages"))


def scoring_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring latency percentiles per hour and model."""
    return audits.latency_percentiles(read_table(spark, data_dir, "scored_messages"))


def minute_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one-minute metrics from archived decisions, including the final windows a stream never closes."""
    messages = read_table(spark, data_dir, "scored_messages")
    return backfill_minute_metrics(messages, new_scratch_dir(spark, "minute-metrics"))


def hourly_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily dashboard metrics per risk tier and overall, deduplicated by transaction."""
    fields = ["transaction_id", "processing_timestamp", *tier_metrics.METRIC_FIELDS]
    decisions = tier_metrics.filter_tiered_decisions(
        parse_decisions(read_table(spark, data_dir, "scored_messages"), fields)
    )
    return tier_metrics.hourly_and_daily_metrics(
        decisions.filter(F.isnotnull("processing_timestamp"))
    )


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live categorical values not seen in the history, which the model silently treats as missing."""
    history = read_table(spark, data_dir, "card_transactions")
    return drift.find_unseen_values(history, _read_scorable_events(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift (PSI) between the history and live events as a retraining signal."""
    history = read_table(spark, data_dir, "card_transactions").filter(is_scorable())
    return drift.compute_psi(history, _read_scorable_events(spark, data_dir))


def shadow_forest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow-score live events with the candidate forest to count how many actions deploying it would change."""
    nodes = read_table(spark, data_dir, "forest_nodes")
    serving, candidate = (
        SavedForest.load(nodes, version) for version in (SERVING_VERSION, NEXT_VERSION)
    )
    return impact.compare_model_actions(
        _read_scorable_events(spark, data_dir), serving, candidate
    )


def blocked_event_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each event blocked by the serving forest with feature contributions in percentage points."""
    forest = SavedForest.load(
        read_table(spark, data_dir, "forest_nodes"), SERVING_VERSION
    )
    contribution_cols = [f"{name}_points" for name in ("base", *FEATURES)]
    explanations = impact.explain_blocked_payments(
        _read_scorable_events(spark, data_dir), forest
    )
    return explanations.select(
        *MESSAGE_ID_COLUMNS, "fraud_probability", "main_reason", *contribution_cols
    )
