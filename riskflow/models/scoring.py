"""The common model interface and helpers for scoring payments and applying a risk policy."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.decisions import DEFAULT_POLICY, RiskPolicy, to_percentage
from riskflow.functions.payments import is_scorable
from riskflow.schemas import MODEL_COLUMN


class Model(Protocol):
    """A fitted fraud model."""

    version: str

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``score``, the probability of fraud, to a batch or stream of scorable payments."""


def with_scores(payments: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add one score column per model, named after its key in ``models``, in a single pass over the payments."""
    for name, model in models.items():
        payments = model.score(payments).withColumnRenamed("score", name)
    return payments


def score_and_decide(
    payments: DataFrame, model: Model, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return scorable payments with their fraud percentage, prediction, risk tier, action and model version."""
    scored_df = model.score(payments.filter(is_scorable()))
    return scored_df.withColumns(
        policy.columns(to_percentage()) | {MODEL_COLUMN: F.lit(model.version)}
    ).drop("score")
