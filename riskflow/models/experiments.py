"""Model development experiments on labelled payments. Held-out rows are never used for training."""

from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.decisions import RiskPolicy, to_percentage
from riskflow.functions.times import DAY, utc_month
from riskflow.models.evaluation import QUALITY, evaluate, evaluate_all
from riskflow.models.pipeline_model import FraudModel, shared_encoding
from riskflow.models.scoring import score_and_decide, with_scores
from riskflow.models.training import (
    TrainingSet,
    fit_each,
    fit_production_forest,
    part,
    pin,
    training_rows,
)
from riskflow.models.tuning import best_percent_threshold
from riskflow.operators.behaviour import (
    with_card_velocity,
    with_home_distance,
    with_time_and_age,
)
from riskflow.operators.preparation import (
    ClassCounts,
    oversample,
    undersample,
    filter_usable_payments,
    with_random_split,
)
from riskflow.runtime import cached, create_small_dataframe
from riskflow.schemas import FEATURES, LABEL_COLUMN, NUMERIC_FEATURES, Schema

ENGINEERED_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "age_years",
    "home_km",
    "count_24h",
    "amount_24h",
)
SPLIT_PERCENTAGES = {"fit": 64, "validation": 16, "test": 20}
MAX_BACKTEST_MONTHS = 1200

# Sentinel for missing engineered features. It is below the normal range, so one tree split can isolate it.
_MISSING = -1

_IMPORTANCE_REPORT_SCHEMA: Schema = {
    "feature": "string",
    "importance": "double",
    "importance_rank": "int",
}
_STRATEGY_REPORT_SCHEMA: Schema = {
    "strategy": "string",
    "usable_count": "bigint",
    "fit_count": "bigint",
    **QUALITY,
}
_BACKTEST_REPORT_SCHEMA: Schema = {
    "test_month": "date",
    "train_count": "bigint",
    "train_frauds": "bigint",
    "test_count": "bigint",
    "test_frauds": "bigint",
    "tp": "bigint",
    "fp": "bigint",
    "auc_roc": "double",
    "auc_pr": "double",
}


def score_with_holdout(payments: DataFrame, classifier: Estimator) -> DataFrame:
    """Fit a class-weighted classifier on a random 80% of the usable payments and score all of them."""
    split_df = with_random_split(training_rows(payments))
    train_set = TrainingSet(part(split_df, "train"))
    if not train_set.counts.fraud:
        ClassCounts.of(split_df).require_fraud()
    model = train_set.fit(classifier)
    return score_and_decide(split_df, model).select(
        "row_id", LABEL_COLUMN, "split", "fraud_probability", "ml_prediction"
    )


def score_with_tuned_threshold(payments: DataFrame) -> DataFrame:
    """Score all usable payments and classify them with a threshold tuned on the validation split."""
    split_df = with_random_split(training_rows(payments), SPLIT_PERCENTAGES)
    model = TrainingSet(part(split_df, "fit")).fit()
    threshold = best_percent_threshold(model.score(part(split_df, "validation")))
    return score_and_decide(split_df, model, RiskPolicy(fraud_above=threshold)).select(
        "row_id",
        LABEL_COLUMN,
        "split",
        "fraud_probability",
        F.lit(threshold).alias("threshold_pct"),
        "ml_prediction",
    )


def feature_importance(payments: DataFrame) -> DataFrame:
    """Rank the input features by their importance in a forest fitted on all usable payments."""
    importances = fit_production_forest(training_rows(payments)).importances()
    ranked_features = sorted(FEATURES, key=lambda name: (-importances[name], name))
    report = [
        (name, float(importances[name]), rank)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_small_dataframe(
        payments.sparkSession, report, _IMPORTANCE_REPORT_SCHEMA
    )


def compare_imbalance_strategies(payments: DataFrame) -> DataFrame:
    """Compare test metrics for forests that differ only in how they handle class imbalance."""
    split_df = with_random_split(training_rows(payments))
    train_df = part(split_df, "train")
    test_df = part(split_df, "test")

    def build_unweighted_set(resampled_df: DataFrame) -> TrainingSet:
        return TrainingSet(pin(resampled_df, resampled_df.count()), fraud_weight=1)

    strategies = {
        "none": lambda: weighted_set.unweighted(),
        "class_weight": lambda: weighted_set,
        "undersample": lambda: build_unweighted_set(undersample(train_df)),
        "oversample": lambda: build_unweighted_set(
            oversample(train_df).withColumn("row_id", F.xxhash64("row_id", "copy_no"))
        ),
    }

    def fit_strategy(strategy: str) -> tuple[int, FraudModel]:
        train_set = strategies[strategy]()
        return sum(train_set.counts), train_set.fit()

    with cached(split_df):
        usable_count = split_df.count()
        weighted_set = TrainingSet(train_df)
        with weighted_set.cached():
            fit_counts, models = zip(
                *fit_each(
                    payments.sparkSession, usable_count, fit_strategy, strategies
                ).values()
            )
        test_metrics = evaluate_all(models, test_df)
    report = [
        (strategy, usable_count, fit_count, *metrics)
        for strategy, fit_count, metrics in zip(strategies, fit_counts, test_metrics)
    ]
    return create_small_dataframe(
        payments.sparkSession, report, _STRATEGY_REPORT_SCHEMA
    )


def compare_engineered_features(payments: DataFrame) -> DataFrame:
    """Score the usable payments with a baseline forest and one that also uses the engineered features."""
    # Compute features before filtering, because card velocity must include unusable payments.
    engineered_df = with_home_distance(
        with_time_and_age(with_card_velocity(payments, {"24h": DAY}))
    )
    features_df = filter_usable_payments(engineered_df).select(
        "row_id", LABEL_COLUMN, *FEATURES, *ENGINEERED_FEATURES
    )
    row_count = filter_usable_payments(payments).count()
    split_df = with_random_split(
        pin(features_df.fillna(_MISSING, ENGINEERED_FEATURES), row_count)
    )
    base_set = TrainingSet(part(split_df, "train"))
    train_sets = {
        "base": base_set,
        "engineered": base_set.with_numbers(NUMERIC_FEATURES + ENGINEERED_FEATURES),
    }
    models = fit_each(
        payments.sparkSession,
        row_count,
        lambda name: train_sets[name].fit(),
        train_sets,
    )
    encoder, forests = shared_encoding(models.values())
    scored_df = with_scores(encoder.transform(split_df), dict(zip(models, forests)))
    probability_cols = [
        to_percentage(name).alias(f"{name}_probability") for name in models
    ]
    return scored_df.select("row_id", LABEL_COLUMN, "split", *probability_cols)


def monthly_backtest(payments: DataFrame) -> DataFrame:
    """Run a walk-forward backtest, evaluating each UTC month with a forest trained only on earlier months."""
    month = F.col("month")
    dated_df = payments.withColumn("month", utc_month(F.col("unix_time")))
    usable_df = training_rows(dated_df.filter(month.isNotNull()), "month")
    monthly_counts = ClassCounts.by(usable_df, "month", MAX_BACKTEST_MONTHS)
    train_counts = {
        test_month: ClassCounts.total(
            c for m, c in monthly_counts.items() if m < test_month
        )
        for test_month in monthly_counts
    }

    def evaluate_month(test_month: date) -> tuple:
        metrics = evaluate(
            TrainingSet(usable_df.filter(month < test_month)).fit(),
            usable_df.filter(month == test_month),
        )
        counts = (
            sum(train_counts[test_month]),
            train_counts[test_month].fraud,
            metrics.row_count,
            metrics.fraud_count,
        )
        return (
            test_month,
            *counts,
            metrics.tp,
            metrics.fp,
            metrics.auc_roc,
            metrics.auc_pr,
        )

    months_largest_first = sorted(
        (
            test_month
            for test_month in monthly_counts
            if train_counts[test_month].has_both
        ),
        reverse=True,
    )
    # Each month scans the full dataset several times, and the columnar cache is cheaper to read than the checkpoint.
    with cached(usable_df):
        report = fit_each(
            payments.sparkSession,
            sum(ClassCounts.total(monthly_counts.values())),
            evaluate_month,
            months_largest_first,
        )
    return create_small_dataframe(
        payments.sparkSession, sorted(report.values()), _BACKTEST_REPORT_SCHEMA
    )
