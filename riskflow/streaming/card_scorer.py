"""Scoring with card features for events that have no card number.

Events are joined on cardholder name and street to holders with exactly one card in the history. Training uses the
same join and payment filter, which avoids training-serving skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.decisions import DEFAULT_POLICY, RiskPolicy
from riskflow.functions.payments import is_labelled, is_scorable
from riskflow.functions.times import DAY
from riskflow.models.pipeline_model import FraudModel
from riskflow.models.scoring import score_and_decide
from riskflow.models.training import fit_production_forest, pin
from riskflow.operators.behaviour import with_card_velocity
from riskflow.operators.joins import join_lookup, broadcast_if_small
from riskflow.operators.preparation import filter_usable_payments
from riskflow.runtime import temporary_checkpoints
from riskflow.schemas import (
    DECISION_SCHEMA,
    EVENT_SCHEMA,
    FEATURES,
    LABEL_COLUMN,
    MESSAGE_ID_COLUMNS,
    NUMERIC_FEATURES,
)
from riskflow.sources.messages import parse_events
from riskflow.sources.tables import read_parquet
from riskflow.sources.topics import Topic, to_messages
from riskflow.sources.versioned import write_snapshot
from riskflow.streaming.activity import RecentActivity
from riskflow.streaming.runner import StreamRun, cached
from riskflow.streaming.upserts import CompactingWriter

MODEL_VERSION = "RandomForest_cards_v1.0"

_CARDHOLDER_COLUMNS = ["first", "last", "street"]
_CARD_FEATURES = ("count_24h", "amount_24h")
_STORED_COLUMNS = (
    *MESSAGE_ID_COLUMNS,
    "cc_num",
    *_CARD_FEATURES,
    "fraud_probability",
    "out_of_order",
)
_MODEL_INPUTS = {f"card_{name}": name for name in _CARD_FEATURES}
# Imputed when no card matches. Counts are never negative, so a single tree split isolates these payments.
_NO_CARD_SENTINEL = -1


@temporary_checkpoints()
def train_card_model(history: DataFrame, model_path: str, cards_path: str) -> None:
    """Train and publish a random forest with 24-hour card features, and a lookup table of single-card holders."""
    card_number_bounds = F.min("cc_num").alias("cc_num"), F.max("cc_num").alias(
        "highest"
    )
    cardholders = (
        history.dropna(subset=_CARDHOLDER_COLUMNS)
        .groupBy(*_CARDHOLDER_COLUMNS)
        .agg(*card_number_bounds)
    )
    cards = write_snapshot(
        cardholders.filter("cc_num = highest").drop("highest"), cards_path
    )

    payments = history.filter(is_scorable()).select(
        "row_id", "unix_time", LABEL_COLUMN, *FEATURES, *_CARDHOLDER_COLUMNS
    )
    joined_df = join_lookup(payments, broadcast_if_small(cards), _CARDHOLDER_COLUMNS)
    features_df = _with_model_inputs(
        with_card_velocity(joined_df, {"24h": DAY})
    ).filter(is_labelled())
    train_df = pin(
        features_df.select("row_id", LABEL_COLUMN, *FEATURES, *_MODEL_INPUTS),
        filter_usable_payments(history).count(),
    )
    fit_production_forest(train_df, (*NUMERIC_FEATURES, *_MODEL_INPUTS)).save(
        history.sparkSession, model_path
    )


def score_with_cards(
    run: StreamRun,
    events: Topic,
    table_path: str,
    model_path: str,
    cards_path: str,
    decisions: Topic,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish a JSON decision per scorable event, and store and return its card features and fraud probability.

    Table writes are exactly-once. Topic delivery is at-least-once: after a crash, a decision may be republished
    with the same source partition and offset.
    """
    model = FraudModel.load(run.spark, model_path, MODEL_VERSION)
    cards = broadcast_if_small(read_parquet(run.spark, cards_path))
    fields = [name for name in EVENT_SCHEMA if name in DECISION_SCHEMA]
    scorable_df = parse_events(
        events.subscribe(run.spark), [*fields, *_CARDHOLDER_COLUMNS]
    ).filter(is_scorable())
    activity = RecentActivity(
        run.table(f"{run.checkpoint}/card-activity"), "cc_num", "24h", DAY
    )
    features_table = run.table(table_path)
    append_batch = CompactingWriter(features_table)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Join per batch rather than on the stream so that adaptive query execution can handle skewed cardholders.
        joined_df = join_lookup(batch_df, cards, _CARDHOLDER_COLUMNS).drop(
            *_CARDHOLDER_COLUMNS
        )
        with (
            cached(joined_df),
            activity.enrich(joined_df, batch_id) as enriched_df,
            cached(
                score_and_decide(_with_model_inputs(enriched_df), model, policy)
            ) as scored_df,
        ):
            decisions.append(to_messages(scored_df, DECISION_SCHEMA))
            append_batch(scored_df.select(*_STORED_COLUMNS), batch_id)

    timestamp_cols = dict.fromkeys(
        ("prediction_timestamp", "processing_timestamp"), F.current_timestamp()
    )
    stream_df = scorable_df.select(
        *MESSAGE_ID_COLUMNS, "broker_timestamp", *fields, *_CARDHOLDER_COLUMNS
    ).withColumns(timestamp_cols)
    return run.commit_batches(
        "card-scorer", stream_df.writeStream, features_table, score_batch
    )


def _with_model_inputs(payments: DataFrame) -> DataFrame:
    return payments.withColumns(
        {
            input_col: F.coalesce(feature_col, F.lit(_NO_CARD_SENTINEL))
            for input_col, feature_col in _MODEL_INPUTS.items()
        }
    )
