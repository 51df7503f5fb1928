"""Evaluation of stored model output, where each row has a ``probability`` pair and a ``prediction``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.decisions import DEFAULT_POLICY, RiskPolicy, to_percentage
from riskflow.functions.numbers import finite_sum
from riskflow.functions.payments import is_fraud
from riskflow.functions.times import utc_date
from riskflow.operators.grouping import coalesce_for_sketching
from riskflow.operators.joins import broadcast_if_small
from riskflow.runtime import materialize
from riskflow.schemas import LABEL_COLUMN, MODEL_COLUMN

REVIEW_BUDGETS_PER_THOUSAND = (1, 5, 10, 20, 50)

_BUDGET_QUANTILE_ACCURACY = 20_000


def with_score_and_verdict(predictions_df: DataFrame) -> DataFrame:
    """Add ``score`` (the fraud probability) and ``verdict`` (the prediction if it is 0 or 1, otherwise null)."""
    verdict = F.when(F.col("prediction") == 1, 1).when(F.col("prediction") == 0, 0)
    return predictions_df.withColumns(
        {"score": F.get("probability", 1), "verdict": verdict}
    )


def has_score() -> Column:
    """Check whether ``score`` is a valid probability. Null and NaN do not match."""
    return F.col("score").between(0, 1)


def has_verdict() -> Column:
    """Check whether ``verdict`` is non-null."""
    return F.isnotnull("verdict")


def outcomes_by_boundary(
    scored_df: DataFrame,
    thresholds: Sequence[int] = (50, 70),
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate transaction and fraud counts and amounts by model, risk tier and action for each fraud threshold."""

    def build_outcome(threshold: int) -> Column:
        decision_cols = replace(policy, fraud_above=threshold).columns(to_percentage())
        outcome_cols = (
            decision_cols[name].alias(name)
            for name in ("fraud_status", "recommended_action")
        )
        return F.struct(F.lit(threshold).alias("boundary_pct"), *outcome_cols)

    return (
        scored_df.select(
            MODEL_COLUMN,
            LABEL_COLUMN,
            "amt",
            F.inline(F.array(*map(build_outcome, thresholds))),
        )
        .groupBy(MODEL_COLUMN, "boundary_pct", "fraud_status", "recommended_action")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            finite_sum("amt").alias("total_amount"),
            finite_sum("amt", where=is_fraud()).alias("fraud_amount"),
        )
    )


def top_scores_per_day(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring payments per model and UTC day, ignoring duplicate rows.

    Spark applies the rank limit within each task before the shuffle. Each task first emits its local top
    payments, including duplicates, so neither high-volume days nor heavy duplication overload a single task.
    """
    day = utc_date(F.unix_seconds("trans_time")).alias("trans_day")
    detail_cols = ["sample_id", "category", "amt", LABEL_COLUMN]
    risk_window = Window.partitionBy(MODEL_COLUMN, "trans_day").orderBy(
        F.desc("score"), "sample_id"
    )
    return (
        scored_df.select(
            MODEL_COLUMN,
            day,
            "score",
            *detail_cols,
            F.spark_partition_id().alias("task"),
        )
        .withColumn(
            "rank_in_task",
            F.dense_rank().over(
                risk_window.partitionBy(MODEL_COLUMN, "trans_day", "task")
            ),
        )
        .filter(F.col("rank_in_task") <= top_n)
        .drop("task", "rank_in_task")
        .distinct()
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= top_n)
        .select(
            MODEL_COLUMN,
            "trans_day",
            "risk_rank",
            *detail_cols,
            to_percentage().alias("fraud_probability"),
        )
    )


def budget_thresholds(
    scored_df: DataFrame, budgets: Sequence[int] = REVIEW_BUDGETS_PER_THOUSAND
) -> DataFrame:
    """Estimate a score threshold per model and review budget, with exact alert and fraud counts at or above it."""
    negated_thresholds = F.percentile_approx(
        -F.col("score"),
        [budget / 1000 for budget in budgets],
        _BUDGET_QUANTILE_ACCURACY,
    )
    thresholds_df = materialize(
        coalesce_for_sketching(scored_df)
        .groupBy(MODEL_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(budgets)), negated_thresholds).alias("at"),
        )
        .select(
            MODEL_COLUMN,
            "row_count",
            F.explode("at").alias("alerts_per_thousand", "threshold"),
        )
        .withColumn("threshold", F.abs("threshold"))
    )
    return (
        scored_df.join(broadcast_if_small(thresholds_df), MODEL_COLUMN)
        .filter(F.col("score") >= F.col("threshold"))
        .groupBy(MODEL_COLUMN, "alerts_per_thousand", "row_count", "threshold")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if(is_fraud()).alias("caught_frauds"),
        )
    )


def compare_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Aggregate payment counts and amounts by label and verdict combination for each pair of models.

    Payments are pre-aggregated by verdict pattern, so only the few distinct patterns are exploded into
    model pairs. Assumes at most one row per payment and model after deduplication.
    """
    model_window = Window.partitionBy("sample_id").orderBy(F.desc(MODEL_COLUMN))
    model_window = model_window.rowsBetween(Window.unboundedPreceding, -1)
    other_prediction = F.struct(
        F.col(MODEL_COLUMN).alias("model_b"), F.col("verdict").alias("prediction_b")
    )
    patterns_df = (
        verdicts_df.select("sample_id", MODEL_COLUMN, LABEL_COLUMN, "verdict", "amt")
        .distinct()
        .withColumn("rivals", F.collect_list(other_prediction).over(model_window))
        .groupBy(
            F.col(MODEL_COLUMN).alias("model_a"),
            LABEL_COLUMN,
            F.col("verdict").alias("prediction_a"),
            "rivals",
        )
        .agg(
            F.count("*").alias("sample_count"), finite_sum("amt").alias("total_amount")
        )
    )
    return (
        patterns_df.select("*", F.inline("rivals"))
        .groupBy("model_a", "model_b", LABEL_COLUMN, "prediction_a", "prediction_b")
        .agg(*(F.sum(name).alias(name) for name in ("sample_count", "total_amount")))
    )
