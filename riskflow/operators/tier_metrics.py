"""Dashboard metrics per risk tier. Streaming jobs and batch backfills share these aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.decisions import BLOCK
from riskflow.functions.numbers import finite_or_null, finite_sum
from riskflow.functions.times import DAY, HOUR, MINUTE, period_start
from riskflow.operators.grouping import first_per_key, transaction_key
from riskflow.schemas import MESSAGE_ID_COLUMNS, WINDOW_METRICS_SCHEMA

# Decision fields required to compute the metrics.
METRIC_FIELDS = ("fraud_status", "amt", "fraud_probability", "ml_prediction")

# Watermark delay: how long a streaming window stays open for out-of-order events.
ALLOWED_LATENESS_SECONDS = 5 * MINUTE


def _metric_aggregates() -> list[Column]:
    amount = finite_or_null("amt")
    return [
        F.count("*").alias("transaction_count"),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
        F.min(amount).alias("min_amount"),
        F.avg(finite_or_null("fraud_probability")).alias("avg_fraud_probability"),
        F.count_if(F.col("ml_prediction") == 1).alias("predicted_fraud_count"),
    ]


def _flatten_window(windows: DataFrame) -> DataFrame:
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return windows.select(*bounds, "*").drop("window")


def filter_tiered_decisions(decisions: DataFrame) -> DataFrame:
    """Keep decisions that have a risk tier, which excludes malformed messages."""
    return decisions.filter(F.isnotnull("fraud_status"))


def tier_totals(decisions: DataFrame) -> DataFrame:
    """Aggregate all-time metrics per risk tier."""
    return decisions.groupBy("fraud_status").agg(*_metric_aggregates())


def minute_metrics(decisions: DataFrame, time_col: str) -> DataFrame:
    """Aggregate metrics per risk tier over one-minute tumbling windows (UTC) on ``time_col``."""
    windows = decisions.groupBy(F.window(time_col, "1 minute"), "fraud_status").agg(
        *_metric_aggregates()
    )
    return _flatten_window(windows).select(*WINDOW_METRICS_SCHEMA)


def hourly_and_daily_metrics(decisions: DataFrame) -> DataFrame:
    """Aggregate each transaction's first decision by hour and by day, per tier and overall (null tier)."""
    order_cols = ["processing_timestamp", *MESSAGE_ID_COLUMNS]
    projected = decisions.select("transaction_id", *order_cols, *METRIC_FIELDS)
    grains = {"hour": HOUR, "day": DAY}
    return (
        first_per_key(projected, transaction_key(), order_cols)
        .withColumns(
            {
                grain: period_start("processing_timestamp", seconds)
                for grain, seconds in grains.items()
            }
        )
        .unpivot(list(METRIC_FIELDS), list(grains), "grain", "period_start")
        .groupingSets(
            [["grain", "period_start", "fraud_status"], ["grain", "period_start"]],
            "grain",
            "period_start",
            "fraud_status",
        )
        .agg(*_metric_aggregates())
    )


def block_bursts(
    decisions: DataFrame, time_col: str, min_blocked: int = 3
) -> DataFrame:
    """Find merchants with at least ``min_blocked`` blocked payments in a ten-minute window (five-minute slide)."""
    is_blocked = F.col("recommended_action") == BLOCK
    windows = decisions.groupBy(
        F.window(time_col, "10 minutes", "5 minutes"), "merchant"
    ).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(is_blocked).alias("blocked_count"),
        (F.count_if(is_blocked) / F.count("*")).alias("blocked_share"),
        finite_sum("amt", where=is_blocked).alias("blocked_amount"),
    )
    return _flatten_window(windows).filter(F.col("blocked_count") >= min_blocked)
