"""Message topics. Jobs use the ``Topic`` protocol and run unchanged on Kafka or on a Parquet directory."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import ClassVar, Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskflow.errors import MissingInputError
from riskflow.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS, to_ddl
from riskflow.sources.files import FileSystem
from riskflow.sources.messages import to_json_value
from riskflow.sources.tables import stream_parquet

KAFKA_CONNECTOR = "kafka"

# The low bits of ``monotonically_increasing_id`` hold the zero-based row number within a Spark partition.
_ROW_NUMBER_BITS = 33


class Topic(Protocol):
    """A log of messages with the columns of ``schemas.MESSAGE_SCHEMA``.

    Outgoing messages only require ``value``. If they also carry the partition and offset of their
    source message, these are propagated so that consumers can trace lineage and deduplicate.
    """

    # Whether a stream that restarts after a failure may publish duplicate messages.
    may_repeat: ClassVar[bool]

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream."""

    def subscribe_by_origin(self, spark: SparkSession) -> DataFrame:
        """Like ``subscribe``, but derived messages carry the partition and offset of their source message."""

    def from_now(self) -> "Topic":
        """Return a topic whose subscribers receive everything published from now on, even if they start later."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""

    def append(self, messages: DataFrame) -> None:
        """Append a batch of messages."""


def to_messages(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Convert each row to an outgoing message with the given columns as its JSON payload."""
    id_columns = [name for name in MESSAGE_ID_COLUMNS if name in df.columns]
    return df.select(*id_columns, to_json_value(fields).alias("value"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector."""

    may_repeat: ClassVar[bool] = True

    servers: str
    name: str
    start: Literal["latest", "earliest"] | datetime = "latest"
    messages_per_batch: int | None = 1000
    messages_per_task: int = 250_000

    def read_options(self) -> dict[str, str]:
        """Return options that split large partitions across tasks and skip lost offsets, which the gap audit finds."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "maxRecordsPerPartition": str(self.messages_per_task),
            "failOnDataLoss": "false",
        }

    def stream_options(self) -> dict[str, str]:
        """Return the streaming read options. The start position only applies if the query has no checkpoint yet."""
        if isinstance(self.start, datetime):
            start_millis = str(int(self.start.timestamp() * 1000))
            start_options = {
                "startingTimestamp": start_millis,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": self.start}
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return self.read_options() | start_options | rate_limit_options

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format(KAFKA_CONNECTOR)
            .options(**self.stream_options())
            .load()
        )

    def subscribe_by_origin(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(KAFKA_CONNECTOR).options(
            **self.stream_options(), includeHeaders="true"
        )
        source_ids = {
            column: F.coalesce(_get_origin_header(name), column)
            for column, name in zip(("partition", "offset"), MESSAGE_ID_COLUMNS)
        }
        return from_kafka_records(reader.load().withColumns(source_ids))

    def from_now(self) -> "KafkaTopic":
        return (
            replace(self, start=datetime.now(UTC)) if self.start == "latest" else self
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format(KAFKA_CONNECTOR).options(**self.read_options()).load()
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format(KAFKA_CONNECTOR)
            .options(**self.write_options())
        )

    def append(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format(KAFKA_CONNECTOR).save(
            mode="append", **self.write_options()
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_timestamp"),
        "value",
    )


def _get_origin_header(name: str) -> Column:
    """Return the source partition or offset from the header written by ``to_kafka_records``, or null if absent."""
    headers = F.filter("headers", lambda header: header["key"] == f"source_{name}")
    return F.get(headers, 0)["value"].cast("string").try_cast("bigint")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records, omitting the key to avoid hot partitions."""
    headers = [
        F.struct(
            F.lit(f"source_{name}").alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in MESSAGE_ID_COLUMNS
        if name in messages.columns
    ]
    records_df = (
        messages.withColumn("headers", F.array(*headers)) if headers else messages
    )
    return records_df.select(
        *(name for name in ("value", "headers") if name in records_df.columns)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, such as an archive, with exactly-once writes.

    Reads include all messages, or only those that arrived at or after ``start`` if it is set. A directory
    must be written either by a single stream or by batch appends, never by both.
    """

    may_repeat: ClassVar[bool] = False

    path: str
    start: datetime | None = None
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        self._require_existence(spark)
        return self._from_start(
            stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)
        )

    def subscribe_by_origin(self, spark: SparkSession) -> DataFrame:
        return self.subscribe(spark)

    def from_now(self) -> "FolderTopic":
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        self._require_existence(spark)
        return self._from_start(
            spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            _with_broker_timestamp(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def append(self, messages: DataFrame) -> None:
        _with_broker_timestamp(_with_message_ids(messages)).write.mode(
            "append"
        ).parquet(self.path)

    def _require_existence(self, spark: SparkSession) -> None:
        if not FileSystem(spark, self.path).exists(self.path):
            raise MissingInputError(f"no topic at {self.path}")

    def _from_start(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.start is None
            else messages.filter(F.col("broker_timestamp") >= self.start)
        )


def _with_message_ids(messages: DataFrame) -> DataFrame:
    """Add the message ID columns if missing: each write task gets a new topic partition with contiguous offsets."""
    if set(MESSAGE_ID_COLUMNS) <= set(messages.columns):
        return messages
    partition = F.shiftrightunsigned(
        F.xxhash64(F.lit(uuid.uuid4().hex), F.spark_partition_id()), 1
    )
    offset = F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS
    return messages.withColumns(dict(zip(MESSAGE_ID_COLUMNS, (partition, offset))))


def _with_broker_timestamp(messages: DataFrame) -> DataFrame:
    """Conform messages to ``MESSAGE_SCHEMA``, using the write time if the ``broker_timestamp`` column is missing."""
    columns = {"broker_timestamp": F.current_timestamp()} | {
        name: F.col(name) for name in messages.columns
    }
    return messages.select(
        *(
            columns.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in MESSAGE_SCHEMA.items()
        )
    )
