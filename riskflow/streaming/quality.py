"""Precision and recall of the published decisions per day and model, updated incrementally as labels arrive.

A label may arrive months after its decision, or before it, and may be corrected. The job therefore stores two
kinds of facts per transaction: its first decision from each model, and its current label. Each micro-batch retracts
its transactions' previous contributions from the published metrics and adds their updated ones. Only the stored
facts for the batch's transactions are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.payments import is_labelled
from riskflow.functions.times import utc_date
from riskflow.operators.confusion import CONFUSION_CELLS, fraud_metrics
from riskflow.operators.joins import broadcast_if_small
from riskflow.schemas import LABEL_COLUMN, MESSAGE_ID_COLUMNS, MODEL_COLUMN
from riskflow.sources.messages import parse_decisions
from riskflow.sources.topics import Topic
from riskflow.streaming.runner import RETAINED_BATCHES, StreamRun, cached
from riskflow.streaming.upserts import CompactingWriter

_GROUP_KEYS = ("decision_day", MODEL_COLUMN)
_COUNT_COLUMNS = ("decision_count", "unlabelled_count", *CONFUSION_CELLS)


def refresh_decision_quality(
    run: StreamRun, decisions: Topic, label_reports: DataFrame, table_path: str
) -> DataFrame:
    """Consume decisions and a ``schemas.LABEL_REPORT_SCHEMA`` stream, and return the metrics after the last batch."""
    required_cols = ["transaction_id", "processing_timestamp", "ml_prediction"]
    parsed_df = parse_decisions(
        decisions.subscribe(run.spark), [*required_cols, MODEL_COLUMN]
    )
    decisions_df = parsed_df.dropna(subset=required_cols).filter(
        F.col("ml_prediction").isin(0, 1)
    )
    labels_df = label_reports.filter(
        F.isnotnull("transaction_id") & is_labelled()
    ).withColumn(MODEL_COLUMN, F.lit(None))
    stream_df = _to_fact_rows(
        decisions_df,
        False,
        "processing_timestamp",
        F.array(*MESSAGE_ID_COLUMNS),
        "ml_prediction",
    ).union(
        _to_fact_rows(
            labels_df, True, "confirmed_at", F.array("label_id"), LABEL_COLUMN
        )
    )
    facts_table = run.table(f"{run.checkpoint}/decision-facts")
    metrics_table = run.table(table_path)
    store_facts = CompactingWriter(facts_table, _deduplicate_facts)

    def compute_updated_counts(new_facts: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return _aggregate_quality_counts(new_facts)
        affected_ids_df = broadcast_if_small(new_facts.select("transaction_id"))
        existing_facts = _deduplicate_facts(
            facts_table.read().join(affected_ids_df, "transaction_id", "left_semi")
        )
        retractions_df = _aggregate_quality_counts(existing_facts).withColumns(
            {name: -F.col(name) for name in _COUNT_COLUMNS}
        )
        return (
            metrics_table.read()
            .select(*_GROUP_KEYS, *_COUNT_COLUMNS)
            .union(retractions_df)
            .union(
                _aggregate_quality_counts(
                    _deduplicate_facts(existing_facts.union(new_facts))
                )
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_deduplicate_facts(batch_df)) as new_facts:
            if metrics_table.last_version() < batch_id:
                totals_df = (
                    compute_updated_counts(new_facts, batch_id)
                    .groupBy(*_GROUP_KEYS)
                    .agg(*(F.sum(n).alias(n) for n in _COUNT_COLUMNS))
                )
                metrics_table.write(
                    totals_df.filter("decision_count > 0").withColumns(fraud_metrics()),
                    batch_id,
                )
            store_facts(new_facts, batch_id)
        metrics_table.keep_only(range(batch_id - RETAINED_BATCHES, batch_id + 1))

    run.require_progress_of("quality", metrics_table.path)
    run.commit_batches("quality", stream_df.writeStream, facts_table, process_batch)
    return metrics_table.read()


def _to_fact_rows(
    df: DataFrame,
    is_label: bool,
    time_col: str,
    tiebreaker: Column,
    fraud_flag_col: str,
) -> DataFrame:
    fact_struct = F.struct(
        F.col(time_col).alias("time"),
        tiebreaker.alias("place"),
        F.col(fraud_flag_col).alias("says_fraud"),
    )
    return df.select(
        "transaction_id",
        F.lit(is_label).alias("is_label"),
        MODEL_COLUMN,
        fact_struct.alias("statement"),
    )


def _deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep each transaction's latest label and its first decision from each model."""
    selected_fact = F.when(F.col("is_label"), F.max("statement")).otherwise(
        F.min("statement")
    )
    return facts.groupBy("transaction_id", "is_label", MODEL_COLUMN).agg(
        selected_fact.alias("statement")
    )


def _aggregate_quality_counts(current_facts: DataFrame) -> DataFrame:
    labels_df = current_facts.filter("is_label").select(
        "transaction_id", F.col("statement.says_fraud").alias(LABEL_COLUMN)
    )
    joined_df = current_facts.filter("NOT is_label").join(
        labels_df, "transaction_id", "left"
    )
    confusion_counts = [
        F.count_if(
            (F.col(LABEL_COLUMN) == label)
            & (F.col("statement.says_fraud") == prediction)
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    by_day_and_model = joined_df.groupBy(
        utc_date(F.unix_seconds("statement.time")).alias("decision_day"), MODEL_COLUMN
    )
    unlabelled_count = F.count_if(F.isnull(LABEL_COLUMN)).alias("unlabelled_count")
    return by_day_and_model.agg(
        F.count("*").alias("decision_count"), unlabelled_count, *confusion_counts
    )
