"""Streaming deduplication of transactions resent by producers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.payments import is_scorable
from riskflow.operators.grouping import transaction_key
from riskflow.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS, NUMERIC_FEATURES
from riskflow.sources.messages import parse_events
from riskflow.sources.topics import Topic
from riskflow.streaming.runner import StreamRun, cached
from riskflow.streaming.upserts import CompactingWriter

# Duplicates can arrive arbitrarily late, so state is never evicted and must be stored off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drop_resends(
    run: StreamRun,
    events: Topic,
    table_path: str,
    fields: Sequence[str] = tuple(EVENT_SCHEMA),
) -> DataFrame:
    """Append the first scorable message of each ``transaction_id`` to a table, and return the table.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all duplicates to one task. An
    aggregation picks the earliest arrival and combines duplicates before the shuffle. It emits every transaction
    updated by a batch; the new ones are those seen with only one batch timestamp. State stores the position of
    each first message rather than its payload, and that position is used to select the message from the batch.
    """
    parsed_df = parse_events(
        events.subscribe(run.spark), ["transaction_id", *NUMERIC_FEATURES, *fields]
    )
    scorable_df = parsed_df.filter(is_scorable())
    arrival_cols = ["broker_timestamp", *MESSAGE_ID_COLUMNS]
    first_arrivals_df = (
        scorable_df.withColumn("batch_clock", F.current_timestamp())
        .groupBy(transaction_key())
        .agg(
            F.min(F.struct(*arrival_cols)).alias("place"),
            (F.min("batch_clock") == F.max("batch_clock")).alias("is_new"),
        )
        .filter("is_new")
        .select("place.*", "is_new")
    )
    combined_df = scorable_df.select(
        *MESSAGE_ID_COLUMNS, "broker_timestamp", *fields
    ).unionByName(first_arrivals_df, allowMissingColumns=True)
    table = run.table(table_path)
    append_batch = CompactingWriter(table)

    def write_deduplicated_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            deduplicated_df = batch_df.filter(F.isnull("is_new")).join(
                batch_df.filter("is_new").select(*arrival_cols),
                arrival_cols,
                "left_semi",
            )
            append_batch(
                deduplicated_df.select(
                    *MESSAGE_ID_COLUMNS, "broker_timestamp", *fields
                ),
                batch_id,
            )

    return run.commit_batches(
        "resends",
        combined_df.writeStream.outputMode("update"),
        table,
        write_deduplicated_batch,
        _ROCKSDB_STATE_SETTINGS,
    )
