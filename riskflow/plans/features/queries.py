"""Model features for each payment in ``card_transactions``, keyed by ``row_id``."""

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.payments import is_scorable
from riskflow.operators import behaviour
from riskflow.operators.encoding import TextEncoding, rank_values
from riskflow.operators.profiling import bin_edges
from riskflow.schemas import LABEL_COLUMN, PAYMENT_SCHEMA, TRAINING_COLUMNS
from riskflow.sources.tables import read_table


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def index_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each string training column by frequency, including high-cardinality columns."""
    string_cols = [
        name for name in TRAINING_COLUMNS if PAYMENT_SCHEMA[name] == "string"
    ]
    return rank_values(_read_payments(spark, data_dir), string_cols)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each scorable payment's feature vector: four numeric features, then the one-hot encoded categoricals."""
    payments = _read_payments(spark, data_dir)
    encoding = TextEncoding.learn(payments)
    indexed = encoding.with_indexes(payments.filter(is_scorable()))
    return indexed.select(
        "row_id", LABEL_COLUMN, encoding.dense_vector().alias("features")
    )


def numeric_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 approximate quantile bins per numeric feature, the candidate tree splits."""
    return bin_edges(_read_payments(spark, data_dir))


def time_and_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw timestamp and birth date strings with hour, weekday and cardholder age."""
    input_cols = ["trans_date_trans_time", "dob"]
    return behaviour.with_time_and_age(
        _read_payments(spark, data_dir).select("row_id", *input_cols)
    ).drop(*input_cols)


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's payment count and total amount over the trailing hour, day and week."""
    feature_cols = [
        f"{measure}_{window}"
        for measure in ("count", "amount")
        for window in behaviour.CARD_WINDOWS
    ]
    return behaviour.with_card_velocity(_read_payments(spark, data_dir)).select(
        "row_id", *feature_cols
    )


def merchant_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's volume over the trailing hour and day, and its exact 24-hour distinct card count."""
    features = behaviour.with_merchant_velocity(_read_payments(spark, data_dir))
    return features.select("row_id", "count_1h", "count_24h", "amount_24h", "cards_24h")


def card_spending_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the mean and maximum of the card's previous ten payments."""
    payments = _read_payments(spark, data_dir).select(
        "row_id", "cc_num", "unix_time", "amt"
    )
    return behaviour.with_spending_baseline(payments).select(
        "row_id",
        "prior_count",
        "prior_mean_amt",
        "prior_max_amt",
        "amt_ratio",
        "seconds_since_previous",
    )


def distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from home, and the distance and speed since the card's previous payment."""
    input_cols = ["cc_num", "unix_time", "merch_lat", "merch_long"]
    distances = behaviour.with_home_distance(_read_payments(spark, data_dir)).select(
        "row_id", "home_km", *input_cols
    )
    return behaviour.with_travel(distances).drop(*input_cols)


def merchant_prior_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the merchant by its fraud rate, using only earlier days to avoid label leakage."""
    rates = behaviour.with_merchant_fraud_rate(_read_payments(spark, data_dir))
    return rates.select(
        "row_id", "prior_count", "prior_frauds", "overall_rate", "merchant_rate"
    )
