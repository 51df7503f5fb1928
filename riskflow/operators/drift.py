"""Feature drift detection between live events and the model's historical training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.operators.encoding import value_counts
from riskflow.operators.ordered import running_totals
from riskflow.runtime import materialize
from riskflow.schemas import FEATURES, CATEGORICAL_FEATURES

_MIN_BUCKET_SHARE = 0.0001


def find_unseen_values(history_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Find categorical event values absent from the history, with their share and first and last seen times."""
    live_counts_df = materialize(
        events_df.unpivot(
            "broker_timestamp", list(CATEGORICAL_FEATURES), "feature", "text_value"
        )
        .groupBy("feature", "text_value")
        .agg(
            F.count("*").alias("message_count"),
            F.min("broker_timestamp").alias("first_seen"),
            F.max("broker_timestamp").alias("last_seen"),
        )
    )
    event_count = (
        live_counts_df.filter(F.col("feature") == CATEGORICAL_FEATURES[0])
        .agg(F.sum("message_count"))
        .scalar()
    )
    share = (F.col("message_count") / event_count).alias("message_share")
    known_values_df = value_counts(history_df, CATEGORICAL_FEATURES).withColumnRenamed(
        "column_name", "feature"
    )
    return (
        live_counts_df.filter(F.isnotnull("text_value"))
        .join(known_values_df, ["feature", "text_value"], "anti")
        .select(
            "feature", "text_value", "message_count", share, "first_seen", "last_seen"
        )
    )


def _feature_struct(name: str) -> Column:
    text_value, numeric_value = (
        (F.col(name), None) if name in CATEGORICAL_FEATURES else (None, F.col(name))
    )
    return F.struct(
        F.lit(name).alias("feature"),
        F.lit(text_value).cast("string").alias("text"),
        F.lit(numeric_value).cast("double").alias("number"),
    )


def compute_psi(
    history_df: DataFrame, events_df: DataFrame, n_buckets: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per feature. The result is empty if either input is empty.

    Categorical features get one bucket per value; numeric features are bucketed at exact historical quantiles.
    No edge lookup is needed because a value's bucket is derived from the count of historical values below it.
    """
    unpivoted_dfs = [
        df.select(
            F.lit(is_live).alias("is_live"),
            F.inline(F.array(*map(_feature_struct, FEATURES))),
        )
        for df, is_live in ((history_df, False), (events_df, True))
    ]
    counts_df = (
        unpivoted_dfs[0]
        .unionByName(unpivoted_dfs[1])
        .groupBy("feature", "text", "number")
        .agg(
            F.count_if(~F.col("is_live")).alias("past"),
            F.count_if("is_live").alias("live"),
        )
    )
    cumulative_df = (
        running_totals(counts_df, ["feature"], ["number", "text"], ["past", "live"])
        .withColumnsRenamed(
            {"total_past": "history_count", "total_live": "stream_count"}
        )
        .filter((F.col("history_count") > 0) & (F.col("stream_count") > 0))
    )
    bucket_index = F.least(
        F.expr(f"(running_past - past) * {n_buckets} div history_count"),
        F.lit(n_buckets - 1),
    )
    feature_keys = ["feature", "history_count", "stream_count"]
    bucket_counts_df = cumulative_df.groupBy(
        *feature_keys, "text", F.when(F.isnotnull("number"), bucket_index)
    ).agg(F.sum("past").alias("past"), F.sum("live").alias("live"))
    history_share = F.greatest(
        F.col("past") / F.col("history_count"), F.lit(_MIN_BUCKET_SHARE)
    )
    live_share = F.greatest(
        F.col("live") / F.col("stream_count"), F.lit(_MIN_BUCKET_SHARE)
    )
    return bucket_counts_df.groupBy(*feature_keys).agg(
        F.count("*").alias("bucket_count"),
        F.sum((live_share - history_share) * F.ln(live_share / history_share)).alias(
            "stability_index"
        ),
    )
