"""Data profiles of ``card_transactions`` and the training tables derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import preparation, profiling
from riskflow.schemas import LABEL_COLUMN, TRAINING_COLUMNS
from riskflow.sources.tables import read_table


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance as the row count and share per label."""
    return profiling.class_distribution(_read_payments(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    return profiling.null_counts(_read_payments(spark, data_dir)).filter(
        F.col("null_count") > 0
    )


def feature_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training column's role and how many dimensions it would add to the feature vector."""
    return profiling.feature_profile(
        _read_payments(spark, data_dir).select(*TRAINING_COLUMNS)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to detect identifiers before they are used as features."""
    return profiling.approximate_cardinality(_read_payments(spark, data_dir))


def training_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training data: class counts, class weight, duplicates, skipped rows and split sizes."""
    return profiling.training_summary(_read_payments(spark, data_dir))


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by category, gender, state and merchant."""
    return profiling.fraud_rate_by_segment(_read_payments(spark, data_dir))


def weighted_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop identifying columns from the history and add weights that balance the two classes."""
    payments = preparation.drop_identifying_columns(_read_payments(spark, data_dir))
    return preparation.with_class_weight(
        payments, preparation.ClassCounts.of(payments).fraud_weight()
    )


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row independently to a seeded random 80/20 train/test split."""
    return preparation.with_random_split(
        _read_payments(spark, data_dir).select("row_id", LABEL_COLUMN)
    )


def stable_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 train/test split that is stable as data grows and keeps duplicate payments together."""
    return preparation.with_stable_split(
        _read_payments(spark, data_dir).select("row_id", "trans_num")
    )


def undersample_legitimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all fraudulent payments and undersample legitimate ones to a ratio of about 10:1."""
    return preparation.undersample(
        _read_payments(spark, data_dir).select("row_id", LABEL_COLUMN, "amt")
    )


def oversample_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each legitimate payment once and oversample fraud until the classes are roughly balanced."""
    oversampled = preparation.oversample(_read_payments(spark, data_dir))
    return oversampled.select("row_id", "copy_no", LABEL_COLUMN, "category", "amt")
