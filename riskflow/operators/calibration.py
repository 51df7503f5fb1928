"""Calibrate scores to fraud probabilities, correcting the inflation caused by class weights."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskflow.errors import TrainingDataError
from riskflow.functions.payments import is_fraud
from riskflow.operators.curves import score_counts
from riskflow.runtime import (
    collect_bounded,
    materialize,
    create_small_dataframe,
    task_slots,
)
from riskflow.schemas import LABEL_COLUMN, MODEL_COLUMN

MAX_MODELS = 10_000

_MAX_NEWTON_PASSES = 200
_NEWTON_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-12
_MERGE_FAN_IN = 64


def reliability_bins(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per model and equal-width score bin."""
    bin_no = (
        F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1))
        .cast("int")
        .alias("bin_no")
    )
    return scored_df.groupBy(MODEL_COLUMN, bin_no).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_fraud()).alias("fraud_count"),
        F.avg("score").alias("mean_score"),
        F.avg(LABEL_COLUMN).alias("fraud_rate"),
        F.avg(F.pow(F.col("score") - F.col(LABEL_COLUMN), 2)).alias("brier_score"),
    )


@dataclass
class _NewtonFit:
    """Newton's method state for fitting ``logit = intercept + slope * (score - centre)`` for one model.

    Each pass over the data evaluates the ``trial`` coefficients. The step is halved if the loss increases.
    """

    centre: float
    line: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf
    converged: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.line + self.step

    def update(self, sums: Row) -> None:
        hessian = np.array([[sums.h00, sums.h01], [sums.h01, sums.h11]])
        if sums.loss > self.loss * (1 + _LOSS_TOLERANCE) or np.linalg.det(hessian) <= 0:
            self.step = self.step / 2
            return
        self.line, self.loss = self.trial, sums.loss
        self.step = np.linalg.solve(hessian, [sums.g0, sums.g1])
        self.converged = bool(
            np.all(np.abs(self.step) <= _NEWTON_TOLERANCE * (1 + np.abs(self.line)))
        )


def _aggregate_likelihood_terms(
    counts_df: DataFrame, fits: dict[str, _NewtonFit]
) -> list[Row]:
    """Compute the loss, gradient and Hessian at each unconverged model's trial coefficients in a single pass."""
    params_by_model = F.map_from_arrays(
        F.lit(list(fits)),
        F.array(*(F.lit([fit.centre, *fit.trial.tolist()]) for fit in fits.values())),
    )
    params = F.try_element_at(params_by_model, MODEL_COLUMN)
    x, logit, frauds, legits = map(F.col, ("x", "logit", "frauds", "legits"))
    # Numerically stable log loss: avoids overflow for large logits and precision loss for probabilities near 1.
    shared_loss = F.log1p(F.exp(-F.abs(logit)))
    fraud_loss = shared_loss + F.greatest(-logit, F.lit(0.0))
    legit_loss = shared_loss + F.greatest(logit, F.lit(0.0))
    residual = frauds * F.exp(-legit_loss) - legits * F.exp(-fraud_loss)
    weight = (frauds + legits) * F.exp(-fraud_loss - legit_loss)
    terms = {
        "loss": frauds * fraud_loss + legits * legit_loss,
        "g0": residual,
        "g1": residual * x,
        "h00": weight,
        "h01": weight * x,
        "h11": weight * x * x,
    }
    return (
        counts_df.where(params.isNotNull())
        .withColumn("x", F.col("score") - params[0])
        .withColumn("logit", params[1] + params[2] * x)
        .groupBy(MODEL_COLUMN)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .collect()
    )


def fit_sigmoid_calibration(scored_df: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood logistic curve per model; the fit is null if the class score ranges do not overlap."""
    counts_df = materialize(score_counts(scored_df, [MODEL_COLUMN]))
    rows_per_score = F.col("frauds") + F.col("legits")
    fraud_score, legit_score = (
        F.when(F.col(name) > 0, F.col("score")) for name in ("frauds", "legits")
    )
    classes_overlap = (F.min(fraud_score) < F.max(legit_score)) & (
        F.max(fraud_score) > F.min(legit_score)
    )
    summary_df = counts_df.groupBy(MODEL_COLUMN).agg(
        F.sum("frauds").alias("frauds"),
        F.sum("legits").alias("legits"),
        (F.sum(rows_per_score * F.col("score")) / F.sum(rows_per_score)).alias(
            "mean_score"
        ),
        classes_overlap.alias("has_optimum"),
    )
    summaries = collect_bounded(summary_df, MAX_MODELS, "models to calibrate")
    fits = {
        summary[MODEL_COLUMN]: _NewtonFit(
            summary.mean_score,
            np.array([math.log(summary.frauds / summary.legits), 0.0]),
        )
        for summary in summaries
        if summary.has_optimum
    }

    for _ in range(_MAX_NEWTON_PASSES):
        unconverged_fits = {
            name: fit for name, fit in fits.items() if not fit.converged
        }
        if not unconverged_fits:
            break
        for sums in _aggregate_likelihood_terms(counts_df, unconverged_fits):
            fits[sums[MODEL_COLUMN]].update(sums)
    else:
        raise TrainingDataError(
            f"the logistic fit did not converge in {_MAX_NEWTON_PASSES} passes"
        )

    def build_result_row(summary: Row) -> tuple:
        row_count = summary.frauds + summary.legits
        fit = fits.get(summary[MODEL_COLUMN])
        if fit is None:
            return summary[MODEL_COLUMN], row_count, None, None, None
        centred_intercept, slope = fit.trial.tolist()
        return (
            summary[MODEL_COLUMN],
            row_count,
            slope,
            centred_intercept - slope * fit.centre,
            fit.loss / row_count,
        )

    schema = {
        MODEL_COLUMN: "string",
        "row_count": "bigint",
        "slope": "double",
        "intercept": "double",
        "log_loss": "double",
    }
    return create_small_dataframe(
        scored_df.sparkSession,
        [build_result_row(summary) for summary in summaries],
        schema,
    )


def fit_isotonic_calibration(scored_df: DataFrame) -> DataFrame:
    """Fit an exact isotonic regression of label on score, returning an increasing step function per model.

    The pool adjacent violators algorithm (PAVA) can merge in any order, so each score range is pooled
    independently and the remaining steps are combined by tree aggregation. A range of n rows produces
    at most about n ** (2/3) steps, because their fraud rates are all distinct fractions.
    """
    steps_df = score_counts(scored_df, [MODEL_COLUMN]).select(
        MODEL_COLUMN,
        F.col("score").alias("min_score"),
        F.col("score").alias("max_score"),
        (F.col("frauds") + F.col("legits")).alias("row_count"),
        F.col("frauds").alias("fraud_count"),
    )

    def pool_adjacent_violators(steps_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = steps_pdf.sort_values("min_score", ignore_index=True)
        row_counts = sorted_pdf["row_count"].to_numpy()
        fraud_counts = sorted_pdf["fraud_count"].to_numpy()
        # After the first score, only scores with fraud can start a step, which avoids most loop iterations.
        candidate_starts = np.union1d([0], np.flatnonzero(fraud_counts))
        step_sizes = np.add.reduceat(row_counts, candidate_starts).tolist()
        step_frauds = np.add.reduceat(fraud_counts, candidate_starts).tolist()
        pooled_steps: list[tuple[int, int, int]] = []
        for start, size, frauds in zip(
            candidate_starts.tolist(), step_sizes, step_frauds
        ):
            while (
                pooled_steps
                and pooled_steps[-1][2] * size >= frauds * pooled_steps[-1][1]
            ):
                start, prev_size, prev_frauds = pooled_steps.pop()
                size = size + prev_size
                frauds = frauds + prev_frauds
            pooled_steps.append((start, size, frauds))
        step_starts, step_sizes, step_frauds = map(list, zip(*pooled_steps))
        max_scores = np.maximum.reduceat(
            sorted_pdf["max_score"].to_numpy(), step_starts
        )
        return sorted_pdf.iloc[step_starts].assign(
            max_score=max_scores, row_count=step_sizes, fraud_count=step_frauds
        )

    def pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, model_pdf in batch.groupby(MODEL_COLUMN, dropna=False):
                yield pool_adjacent_violators(model_pdf)

    partitioned_df = steps_df.repartitionByRange(
        MODEL_COLUMN, "min_score"
    ).sortWithinPartitions(MODEL_COLUMN, "min_score")
    partitioned_df = partitioned_df.withColumn(
        "range_no", F.spark_partition_id().cast("bigint")
    )
    steps_df = partitioned_df.mapInPandas(pool_batches, partitioned_df.schema)
    for _ in range(
        max(
            1,
            math.ceil(math.log(task_slots(scored_df.sparkSession) + 1, _MERGE_FAN_IN)),
        )
    ):
        merged_ranges_df = steps_df.withColumn(
            "range_no", F.floor(F.col("range_no") / _MERGE_FAN_IN)
        )
        steps_df = merged_ranges_df.groupBy(MODEL_COLUMN, "range_no").applyInPandas(
            pool_adjacent_violators, partitioned_df.schema
        )

    return steps_df.select(
        MODEL_COLUMN,
        F.row_number()
        .over(Window.partitionBy(MODEL_COLUMN).orderBy("min_score"))
        .alias("step_no"),
        "min_score",
        "max_score",
        "row_count",
        "fraud_count",
        (F.col("fraud_count") / F.col("row_count")).alias("calibrated_probability"),
    )
