"""Audit archived topics for malformed messages, offset gaps, late events and processing latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from riskflow.functions.numbers import is_finite, coalesce_zero
from riskflow.functions.payments import is_scorable
from riskflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    parse_iso_instant,
    period_start,
)
from riskflow.operators.grouping import coalesce_for_sketching
from riskflow.operators.ordered import running_totals, with_lookback
from riskflow.operators.tier_metrics import ALLOWED_LATENESS_SECONDS
from riskflow.runtime import materialize
from riskflow.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, NUMERIC_FEATURES, Schema
from riskflow.sources.messages import (
    IS_OBJECT,
    NUMERIC_TYPES,
    EVENT_QUOTED_DOUBLES,
    parse_object_entries,
    parse_decisions,
    parse_events,
    parse_messages,
)


def rejected_events(messages: DataFrame) -> DataFrame:
    """Return the messages the scorer skips, with their raw payload and the first matching rejection ``reason``."""
    value_bytes = coalesce_zero(F.octet_length("value"))
    reason = F.coalesce(
        F.when(value_bytes == 0, "empty").when(~F.col(IS_OBJECT), "not_an_object"),
        *(F.when(~is_finite(name), f"bad_{name}") for name in NUMERIC_FEATURES),
    )
    rejected_df = parse_events(messages, ["transaction_id", *NUMERIC_FEATURES]).filter(
        ~is_scorable()
    )
    return rejected_df.select(
        *MESSAGE_ID_COLUMNS,
        "broker_timestamp",
        "transaction_id",
        reason.alias("reason"),
        value_bytes.alias("value_bytes"),
        "value",
    )


def audit_fields(
    messages: DataFrame,
    schema: Schema = EVENT_SCHEMA,
    quoted_doubles: Sequence[str] = EVENT_QUOTED_DOUBLES,
) -> DataFrame:
    """Count the JSON objects in which each declared or observed top-level field is absent, null, mistyped or valid."""
    numeric_schema = {
        field: data_type
        for field, data_type in schema.items()
        if data_type in NUMERIC_TYPES
    }
    unparsed_fields = F.array(
        *(F.when(F.isnull(field), field) for field in numeric_schema)
    )
    parsed_df = (
        parse_messages(messages, numeric_schema, quoted_doubles)
        .filter(IS_OBJECT)
        .withColumn("unread", unparsed_fields)
    )

    # Append a null sentinel entry to each object so the objects can be counted in the same pass.
    entry = F.inline(F.array_append("entries", F.lit(None))).alias("field_name", "text")
    field_name = F.col("field_name")
    field_counts_df = materialize(
        parse_object_entries(parsed_df, ["unread"])
        .select("unread", entry)
        .groupBy("field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.isnull("text")).alias("nulls"),
            F.count_if(
                F.isnotnull("text") & F.array_contains("unread", field_name)
            ).alias("mistyped"),
        )
    )
    object_count = (
        field_counts_df.filter(field_name.isNull())
        .agg(coalesce_zero(F.sum("present")))
        .scalar()
    )
    declared_fields_df = messages.sparkSession.range(1).select(
        F.explode(F.lit(list(schema))).alias("field_name")
    )
    present_count, null_count, wrong_type_count = (
        coalesce_zero(F.sum(name)) for name in ("present", "nulls", "mistyped")
    )
    return (
        field_counts_df.filter(field_name.isNotNull())
        .unionByName(declared_fields_df, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            field_name.isin(*schema).alias("is_declared"),
            (object_count - present_count).alias("absent_count"),
            null_count.alias("null_count"),
            wrong_type_count.alias("wrong_type_count"),
            (present_count - null_count - wrong_type_count).alias("valid_count"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition, without reading payloads."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_offset": F.lag("topic_offset").over(window),
            "last_seen_at": F.lag("broker_timestamp").over(window),
        }

    offsets_df = messages.select(*MESSAGE_ID_COLUMNS, "broker_timestamp")
    missing_count = F.col("topic_offset") - F.col("last_offset") - 1
    return (
        with_lookback(
            offsets_df,
            "topic_partition",
            ["topic_offset"],
            1,
            build_lag_columns,
            numbered=True,
        )
        .filter(missing_count > 0)
        .select(
            "topic_partition",
            (F.col("last_offset") + 1).alias("first_missing"),
            (F.col("topic_offset") - 1).alias("last_missing"),
            missing_count.alias("missing_count"),
            "last_seen_at",
            F.col("broker_timestamp").alias("resumed_at"),
        )
    )


def measure_event_lateness(
    messages: DataFrame, allowed_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Measure how far events lag behind each partition's running maximum event time, in offset order.

    Events with a missing or future timestamp are counted but excluded from the lag and the running maximum.
    """
    event_micros = F.col("sent")
    broker_micros = F.unix_micros("broker_timestamp")
    # running_totals reads its input twice, so materialize the required columns to avoid parsing twice.
    timeline_df = materialize(
        parse_events(messages, ["timestamp"])
        .withColumn("sent", F.unix_micros(parse_iso_instant(F.col("timestamp"))))
        .select(
            *MESSAGE_ID_COLUMNS,
            (event_micros > broker_micros).alias("is_ahead"),
            F.when(event_micros <= broker_micros, event_micros).alias("sent"),
        )
    )
    lag_micros = F.col("running_sent") - event_micros
    return (
        running_totals(
            timeline_df,
            ["topic_partition"],
            ["topic_offset"],
            ["sent"],
            F.max,
            numbered=True,
        )
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.isnull("is_ahead")).alias("untimed_count"),
            F.count_if("is_ahead").alias("ahead_count"),
            F.count_if(lag_micros > 0).alias("out_of_order_count"),
            F.count_if(lag_micros > allowed_seconds * MICROS_PER_SECOND).alias(
                "late_count"
            ),
            F.floor(F.max(lag_micros) / 1000).alias("max_lag_ms"),
        )
    )


def latency_percentiles(
    messages: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of event-to-decision latency per hour and model."""
    decisions_df = parse_decisions(
        messages, ["timestamp", "processing_timestamp", "model_version"]
    )
    latency_micros = F.unix_micros("processing_timestamp") - F.unix_micros(
        parse_iso_instant(F.col("timestamp"))
    )
    latencies_df = decisions_df.withColumn("ms", F.floor(latency_micros / 1000)).filter(
        F.col("ms") >= 0
    )
    quantiles = F.percentile_approx(
        "ms", [percentile / 100 for percentile in percentiles]
    )
    return (
        coalesce_for_sketching(latencies_df)
        .groupBy(
            period_start("processing_timestamp", HOUR).alias("hour_start"),
            "model_version",
        )
        .agg(
            F.count("*").alias("message_count"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("ms").alias("max_ms"),
        )
    )
