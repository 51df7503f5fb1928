"""Shared text classifier utilities: bounded stratified sampling and an optimiser for small convex problems."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.sampling import uniform
from riskflow.operators.joins import broadcast_if_small
from riskflow.runtime import collect_bounded

MAX_LABELS = 64


def sample_by_label(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_label: int
) -> DataFrame:
    """Return a stratified sample of full texts with ``label`` and ``weight`` (labelled rows per sampled row).

    Roughly ``rows_per_label`` rows are sampled per label using a hash of ``doc_id``, with the total capped at
    ``rows_per_label`` times the number of labels. Null labels are ignored, and duplicate texts count once per label.
    """
    labelled = (
        labels.select("doc_id", F.col(label_col).alias("label")).dropna().distinct()
    )
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = collect_bounded(
        labelled.groupBy("label").count(), MAX_LABELS, "different labels"
    )
    weights = [
        F.when(F.col("label") == value, max(1.0, count / rows_per_label))
        for value, count in counts
    ]
    sample_key = uniform("doc_id", "labelled sample") * F.col("weight")
    weighted = labelled.withColumn("weight", F.coalesce(*weights, F.lit(1.0)))
    sampled = (
        weighted.filter(sample_key < 1)
        .orderBy(sample_key, "label")
        .limit(rows_per_label * len(counts))
    )
    texts = docs.select("doc_id", "text").join(broadcast_if_small(sampled), "doc_id")
    return (
        texts.groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    step_sizes: np.ndarray,
    n_steps: int,
    l1: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Run accelerated proximal gradient descent from zero; ``step_sizes`` are the inverses of curvature bounds."""
    current = lookahead = np.zeros_like(step_sizes)
    for step in range(n_steps):
        updated = lookahead - step_sizes * gradient(lookahead)
        previous = current
        current = np.sign(updated) * np.maximum(np.abs(updated) - step_sizes * l1, 0)
        lookahead = current + step / (step + 3) * (current - previous)
    return current
