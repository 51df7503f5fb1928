"""ROC and precision-recall curves, AUC metrics and threshold selection.

Input rows need a 0/1 label and a ``score``. Rows are aggregated by distinct score before sorting, and
cumulative counts use ``running_totals`` to avoid processing all of a model's scores in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.decisions import to_percentage
from riskflow.functions.numbers import finite_sum, coalesce_zero, safe_divide
from riskflow.functions.payments import is_fraud, is_legit
from riskflow.functions.times import utc_date
from riskflow.operators.confusion import CONFUSION_CELLS, fraud_metrics
from riskflow.operators.grouping import coalesce_for_sketching, last_per_key
from riskflow.operators.joins import join_lookup, broadcast_if_small
from riskflow.operators.ordered import running_totals
from riskflow.runtime import materialize
from riskflow.schemas import LABEL_COLUMN, CATEGORICAL_FEATURES


def score_counts(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``frauds`` and ``legits`` counts and any extra aggregates per key and distinct score."""
    class_counts = F.count_if(is_fraud()).alias("frauds"), F.count_if(is_legit()).alias(
        "legits"
    )
    return scored_df.groupBy(*keys, "score").agg(*class_counts, *extra_aggs)


def curve_points(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the score counts plus the confusion counts for alerting at or above each score."""
    counts_df = score_counts(scored_df, keys, *extra_aggs)
    return running_totals(
        counts_df, keys, [F.desc("score")], ["frauds", "legits"]
    ).select(
        *counts_df.columns,
        (F.col("total_legits") - F.col("running_legits")).alias("tn"),
        F.col("running_legits").alias("fp"),
        (F.col("total_frauds") - F.col("running_frauds")).alias("fn"),
        F.col("running_frauds").alias("tp"),
    )


def false_positive_rate() -> Column:
    """Return the fraction of legitimate rows flagged as fraud, computed from ``fp`` and ``tn``."""
    return safe_divide("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate")


def _auc_aggregates() -> tuple[Column, Column]:
    """Build trapezoidal AUC aggregates. Subtracting a curve point's own counts gives the previous point."""
    n_fraud, n_legit, tp, fp = (
        F.col(name).cast("double") for name in ("frauds", "legits", "tp", "fp")
    )
    precision = tp / (tp + fp)
    previous_precision = F.coalesce(
        F.try_divide(tp - n_fraud, tp - n_fraud + fp - n_legit), precision
    )
    auc_roc = F.try_divide(
        F.sum(n_legit * (tp - n_fraud / 2)), F.sum(n_fraud) * F.sum(n_legit)
    )
    auc_pr = F.try_divide(
        F.sum(n_fraud * (precision + previous_precision) / 2), F.sum(n_fraud)
    )
    return auc_roc.alias("auc_roc"), F.when(F.sum(n_legit) > 0, auc_pr).alias("auc_pr")


def _aggregate_class_counts_and_auc(
    points_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    class_counts = F.sum("frauds").alias("fraud_count"), F.sum("legits").alias(
        "legit_count"
    )
    return points_df.groupBy(*keys).agg(*class_counts, *_auc_aggregates())


def compute_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts and exact ``auc_roc`` and ``auc_pr`` per key. AUCs are null if a class is missing."""
    return _aggregate_class_counts_and_auc(curve_points(scored_df, keys), keys)


def compute_confusion_and_auc(
    scored_df: DataFrame, keys: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute confusion counts at a threshold and exact ROC and PR AUC per key in a single pass."""
    verdict = (F.col("score") > threshold).cast("int")
    confusion_aggs = [
        coalesce_zero(
            F.sum(F.when(verdict == predicted, F.col(("legits", "frauds")[label])))
        ).alias(cell)
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        curve_points(scored_df, keys)
        .groupBy(*keys)
        .agg(*confusion_aggs, *_auc_aggregates())
    )


def compute_binned_auc(
    scored_df: DataFrame, keys: Sequence[str], search_steps: int = 9
) -> DataFrame:
    """Approximate ``compute_auc`` using about ``2 ** (search_steps + 1)`` score bins, without a full shuffle.

    Bin edges are quantiles of the fraud rows' scores, and each edge gets its own bin. Scores are only
    merged between edges, where each bin holds at most ``1 / 2 ** search_steps`` of the fraud rows. This
    bounds the error regardless of the score distribution.
    """
    n_intervals = 2**search_steps
    quantiles = F.expr(
        f"array({', '.join(f'{edge / n_intervals}D' for edge in range(1, n_intervals))})"
    )
    fraud_df = coalesce_for_sketching(scored_df.filter(is_fraud()))
    edges_df = materialize(
        fraud_df.groupBy(*keys).agg(
            F.percentile_approx("score", quantiles).alias("edges")
        )
    )

    # Binary search for the number of edges below the score.
    binned_df = join_lookup(scored_df, broadcast_if_small(edges_df), keys).withColumn(
        "below", F.lit(0)
    )
    edges_below = F.col("below")
    score = F.col("score")
    for step in (2**power for power in reversed(range(search_steps))):
        is_above_edge = F.get("edges", edges_below + step - 1) < score
        binned_df = binned_df.withColumn(
            "below", F.when(is_above_edge, edges_below + step).otherwise(edges_below)
        )
    bin_index = 2 * edges_below + F.get("edges", edges_below).eqNullSafe(score).cast(
        "int"
    )

    # Each key has few bins, so a regular window is enough for the cumulative sums.
    score_window = Window.partitionBy(*keys).orderBy(F.desc("score"))
    points_df = score_counts(
        binned_df.withColumn("score", bin_index), keys
    ).withColumns(
        {
            "tp": F.sum("frauds").over(score_window),
            "fp": F.sum("legits").over(score_window),
        }
    )
    return _aggregate_class_counts_and_auc(points_df, keys)


def best_f1_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the curve point with the highest fraud F1 per key, breaking ties by highest score."""
    points_df = (
        curve_points(scored_df, keys)
        .select(*keys, "score", "tp", "fp", "fn")
        .withColumns(fraud_metrics())
    )
    best_df = last_per_key(points_df, F.struct(*keys), ["fraud_f1", "score"])
    return best_df.withColumnRenamed("score", "best_threshold")


def threshold_sweep(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute alert counts, fraud metrics and missed amount when alerting above each integer percent (0-100)."""
    counts_df = score_counts(
        scored_df.withColumn("score", F.ceil(to_percentage())),
        keys,
        finite_sum("amt", is_fraud()).alias("amount"),
    )
    is_alert = F.col("score") > F.col("threshold_pct")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    sweep_df = (
        counts_df.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            (sum_if("frauds", is_alert) + sum_if("legits", is_alert)).alias(
                "alert_count"
            ),
            sum_if("frauds", is_alert).alias("tp"),
            sum_if("legits", is_alert).alias("fp"),
            sum_if("frauds", ~is_alert).alias("fn"),
            sum_if("amount", ~is_alert).alias("missed_amount"),
        )
    )
    metrics = fraud_metrics()
    return sweep_df.withColumns(metrics).select(
        *sweep_df.columns[:-1], *metrics, "missed_amount"
    )


def find_min_cost_thresholds(
    scored_df: DataFrame, keys: Sequence[str], alert_costs: Sequence[float]
) -> DataFrame:
    """Find the integer percent threshold that minimizes alert costs plus missed fraud, per key and alert cost.

    Costs are rounded to cents for comparison, and ties are broken by highest threshold.
    """
    total_cost = F.col("alert_cost") * F.col("alert_count") + F.col("missed_amount")
    candidates_df = (
        threshold_sweep(scored_df, keys)
        .withColumn("alert_cost", F.explode(F.lit(list(map(float, alert_costs)))))
        .select(
            *keys,
            "alert_cost",
            "threshold_pct",
            "alert_count",
            "fraud_recall",
            "missed_amount",
        )
        .withColumns({"total_cost": total_cost, "saving": -F.round(total_cost, 2)})
    )
    return last_per_key(
        candidates_df, F.struct(*keys, "alert_cost"), ["saving", "threshold_pct"]
    ).drop("saving")


def quality_by_segment(verdicts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and metrics for the stored ``verdict`` within each category, gender, state and UTC day."""
    segments_df = verdicts_df.withColumn(
        "day", utc_date(F.unix_seconds("trans_time")).cast("string")
    ).unpivot(
        [*keys, LABEL_COLUMN, "verdict", "score"],
        [*CATEGORICAL_FEATURES, "day"],
        "dimension",
        "segment",
    )
    segment_keys = [*keys, "dimension", "segment"]
    is_alert = F.col("verdict") == 1
    points_df = curve_points(
        segments_df,
        segment_keys,
        F.count_if(is_alert & is_fraud()).alias("caught"),
        F.count_if(is_alert & is_legit()).alias("false_alarms"),
    )
    confusion_df = points_df.groupBy(*segment_keys).agg(
        F.sum(F.col("legits") - F.col("false_alarms")).alias("tn"),
        F.sum("false_alarms").alias("fp"),
        F.sum(F.col("frauds") - F.col("caught")).alias("fn"),
        F.sum("caught").alias("tp"),
        *_auc_aggregates(),
    )
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return confusion_df.withColumns(fraud_metrics()).select(
        *segment_keys,
        (tn + fp + fn + tp).alias("row_count"),
        (fn + tp).alias("fraud_count"),
        (fp + tp).alias("alert_count"),
        "fraud_precision",
        "fraud_recall",
        false_positive_rate(),
        "auc_roc",
    )
