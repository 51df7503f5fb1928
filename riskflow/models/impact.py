"""Business impact analysis: reasons for blocked payments, time to detection and the effect of changing models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.decisions import (
    BLOCK,
    DEFAULT_POLICY,
    RiskPolicy,
    to_percentage,
)
from riskflow.functions.numbers import finite_sum
from riskflow.functions.payments import is_fraud, is_scorable
from riskflow.functions.times import DAY
from riskflow.models.saved_forest import SavedForest
from riskflow.models.scoring import Model, score_and_decide, with_scores
from riskflow.operators.joins import join_lookup
from riskflow.runtime import materialize
from riskflow.schemas import FEATURES


def compare_model_actions(
    payments: DataFrame,
    serving: Model,
    candidate: Model,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate payment count, amount and score shift by serving and candidate action. Labels are not required."""
    models = {"serving": serving, "candidate": candidate}
    action_cols = [
        policy.columns(to_percentage(name))["recommended_action"].alias(
            f"{name}_action"
        )
        for name in models
    ]
    return (
        with_scores(payments.filter(is_scorable()), models)
        .groupBy(*action_cols)
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amt").alias("total_amount"),
            F.avg(to_percentage("candidate") - to_percentage("serving")).alias(
                "mean_shift_points"
            ),
        )
    )


def explain_blocked_payments(
    payments: DataFrame, forest: SavedForest, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return blocked payments with their feature contributions and the top contributor as ``main_reason``."""
    blocked_df = score_and_decide(payments, forest, policy).filter(
        F.col("recommended_action") == BLOCK
    )
    contributions = F.array(*(f"{name}_points" for name in FEATURES))
    main_reason = F.get(
        F.lit(list(FEATURES)),
        (F.array_position(contributions, F.array_max(contributions)) - 1).cast("int"),
    )
    return forest.explain(blocked_df).withColumn("main_reason", main_reason)


def evaluate_fraud_episodes(
    payments: DataFrame, model: Model, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how quickly the model blocks each fraud episode (consecutive UTC days with fraud on a card).

    The first block freezes the card, so only fraudulent payments before ``blocked_at`` count as missed.
    Per-payment recall does not capture this.
    """
    fraud_df = payments.filter(is_fraud()).dropna(subset=["cc_num", "unix_time"])
    decisions_df = score_and_decide(fraud_df, model, policy).unionByName(
        fraud_df.filter(~is_scorable()), allowMissingColumns=True
    )
    event_time = F.col("unix_time").cast("timestamp")
    timeline_df = materialize(
        decisions_df.select(
            "cc_num",
            "amt",
            event_time.alias("time"),
            F.floor(F.col("unix_time") / DAY).alias("day"),
            F.when(F.col("recommended_action") == BLOCK, event_time).alias(
                "block_time"
            ),
        )
    )
    # These windows run on daily aggregates, so partition size depends on the number of days, not card volume.
    daily_df = (
        timeline_df.groupBy("cc_num", "day")
        .agg(F.min("block_time").alias("blocked_at"))
        .withColumn(
            "episode",
            F.col("day")
            - F.row_number().over(Window.partitionBy("cc_num").orderBy("day")),
        )
        .withColumn(
            "blocked_at",
            F.min("blocked_at").over(Window.partitionBy("cc_num", "episode")),
        )
    )
    is_missed = F.isnull("blocked_at") | (F.col("time") < F.col("blocked_at"))
    return (
        join_lookup(timeline_df, daily_df, ["cc_num", "day"])
        .groupBy("cc_num", "episode")
        .agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.min("blocked_at").alias("blocked_at"),
            F.count("*").alias("fraud_count"),
            finite_sum("amt").alias("fraud_amount"),
            F.count_if(is_missed).alias("missed_count"),
            finite_sum("amt", where=is_missed).alias("missed_amount"),
        )
        .drop("episode")
    )
