"""Fraud classification metrics, all derived from confusion matrix counts computed in a single pass."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.numbers import safe_divide
from riskflow.functions.sampling import SEED
from riskflow.schemas import LABEL_COLUMN

# Maps each confusion matrix cell to its (label, verdict) pair; fraud is the positive class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(verdicts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per key from the label and ``verdict`` columns."""
    counts = [
        F.count_if(
            (F.col(LABEL_COLUMN) == label) & (F.col("verdict") == verdict)
        ).alias(cell)
        for cell, (label, verdict) in CONFUSION_CELLS.items()
    ]
    return verdicts_df.groupBy(*keys).agg(*counts)


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def fraud_metrics() -> dict[str, Column]:
    """Build ``fraud_precision``, ``fraud_recall`` and ``fraud_f1`` expressions from ``tp``, ``fp`` and ``fn``."""
    return {
        f"fraud_{name}": value
        for name, value in _class_metrics("tp", "fp", "fn").items()
    }


def overall_metrics() -> dict[str, Column]:
    """Build ``accuracy`` and support-weighted precision, recall and F1 expressions from the confusion counts."""
    n_legit, n_fraud = _class_sizes()
    legit = _class_metrics("tn", "fn", "fp")
    fraud = _class_metrics("tp", "fp", "fn")
    weighted_metrics = {
        f"weighted_{name}": safe_divide(
            n_legit * legit[name] + n_fraud * fraud[name], n_legit + n_fraud
        )
        for name in fraud
    }
    return {
        "accuracy": safe_divide(F.col("tn") + F.col("tp"), n_legit + n_fraud)
    } | weighted_metrics


def _class_sizes() -> tuple[Column, Column]:
    return F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp")


def metrics_report(confusion_df: DataFrame) -> DataFrame:
    """Replace the confusion counts with ``row_count`` and the overall and fraud metrics."""
    n_legit, n_fraud = _class_sizes()
    metrics = {"row_count": n_legit + n_fraud} | overall_metrics() | fraud_metrics()
    return confusion_df.withColumns(metrics).drop(*CONFUSION_CELLS)


def unpivot_confusion_matrix(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the confusion counts into four rows per key, with normalized shares for a heat map."""
    class_sizes = _class_sizes()
    cell_structs = [
        F.struct(
            F.lit(label).alias("actual_label"),
            F.lit(verdict).alias("predicted_label"),
            F.col(cell).alias("row_count"),
            safe_divide(cell, class_sizes[label]).alias("share_of_actual"),
            safe_divide(cell, class_sizes[0] + class_sizes[1]).alias("share_of_total"),
        )
        for cell, (label, verdict) in CONFUSION_CELLS.items()
    ]
    return confusion_df.select(*keys, F.inline(F.array(*cell_structs)))


def bootstrap_intervals(
    confusion_df: DataFrame,
    keys: Sequence[str],
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for fraud precision, recall and F1.

    Sampling n rows with replacement is equivalent to a multinomial draw over the four confusion matrix cells,
    so resamples are generated from the counts and their cost is independent of the data size.
    """
    cell_names = list(CONFUSION_CELLS)

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_index, counts in enumerate(batch[cell_names].to_numpy()):
                draws = np.random.default_rng(seed).multinomial(
                    counts.sum(), counts / counts.sum(), n_resamples
                )
                yield batch.iloc[[row_index] * n_resamples].assign(
                    **dict(zip(cell_names, draws.T))
                )

    metrics = _class_metrics("tp", "fp", "fn")
    estimates_df = confusion_df.withColumns(metrics)
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("estimate"),
            value.alias("value"),
        )
        for name, value in metrics.items()
    ]
    tail_probability = (1 - confidence) / 2
    return (
        estimates_df.mapInPandas(resample, estimates_df.schema)
        .select(*keys, F.inline(F.array(*metric_structs)))
        .groupBy(*keys, "metric", "estimate")
        .agg(
            F.percentile("value", tail_probability).alias("lower_bound"),
            F.percentile("value", 1 - tail_probability).alias("upper_bound"),
        )
    )
