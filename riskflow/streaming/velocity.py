"""Streaming merchant velocity features: transaction count and amount over the hour before each event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.numbers import is_finite
from riskflow.functions.times import HOUR
from riskflow.schemas import MESSAGE_ID_COLUMNS
from riskflow.sources.messages import parse_events
from riskflow.sources.topics import Topic
from riskflow.streaming.activity import RecentActivity
from riskflow.streaming.runner import StreamRun, cached
from riskflow.streaming.upserts import CompactingWriter


def record_merchant_velocity(
    run: StreamRun, events: Topic, table_path: str
) -> DataFrame:
    """Append ``count_1h``, ``amount_1h`` and ``out_of_order`` for each event as it arrives, and return the table."""
    parsed_df = parse_events(events.subscribe(run.spark), ["merchant", "amt"])
    valid_df = parsed_df.filter(F.isnotnull("merchant") & is_finite("amt"))
    activity = RecentActivity(
        run.table(f"{run.checkpoint}/merchant-activity"), "merchant", "1h", HOUR
    )
    feature_table = run.table(table_path)
    append_batch = CompactingWriter(feature_table)

    def write_features(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), activity.enrich(batch, batch_id) as enriched_df:
            append_batch(
                enriched_df.select(
                    *MESSAGE_ID_COLUMNS,
                    "merchant",
                    "count_1h",
                    "amount_1h",
                    "out_of_order",
                ),
                batch_id,
            )

    projected_df = valid_df.select(
        *MESSAGE_ID_COLUMNS, "broker_timestamp", "merchant", "amt"
    )
    return run.commit_batches(
        "merchant-velocity", projected_df.writeStream, feature_table, write_features
    )
