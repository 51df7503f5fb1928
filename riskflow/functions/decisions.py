"""Business rules that map a fraud percentage to a risk tier and a recommended action."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published risk tiers and recommended actions, in order of increasing severity.
LOW_RISK = "LOW_RISK"
MEDIUM_RISK = "MEDIUM_RISK"
HIGH_RISK = "HIGH_RISK"
APPROVE = "APPROVE"
FLAG = "FLAG"
HOLD_FOR_REVIEW = "HOLD_FOR_REVIEW"
BLOCK = "BLOCK"


def to_percentage(score_col: str = "score") -> Column:
    """Convert a score to the 0-100 scale used for decisions."""
    return F.col(score_col) * 100


@dataclass(frozen=True)
class RiskPolicy:
    """Decision thresholds in percent. All are exclusive; null exceeds none of them and NaN exceeds all of them.

    A fraud prediction takes precedence over the other thresholds, so payments are only held for review when
    ``fraud_above`` is set higher than ``hold_above``.
    """

    fraud_above: float = 50
    medium_risk_above: float = 40
    hold_above: float = 60
    flag_above: float = 30

    def columns(
        self, fraud_pct: Column, prediction: Column | None = None
    ) -> dict[str, Column]:
        """Build the decision columns. ``prediction`` (1 is fraud) defaults to ``fraud_pct > fraud_above``."""
        if prediction is None:
            prediction = (fraud_pct > self.fraud_above).cast("int")
        is_fraud = prediction == 1
        return {
            "ml_prediction": prediction,
            "fraud_probability": fraud_pct,
            "fraud_score": fraud_pct,
            "fraud_status": (
                F.when(is_fraud, HIGH_RISK)
                .when(fraud_pct > self.medium_risk_above, MEDIUM_RISK)
                .otherwise(LOW_RISK)
            ),
            "recommended_action": (
                F.when(is_fraud, BLOCK)
                .when(fraud_pct > self.hold_above, HOLD_FOR_REVIEW)
                .when(fraud_pct > self.flag_above, FLAG)
                .otherwise(APPROVE)
            ),
        }


DEFAULT_POLICY = RiskPolicy()
