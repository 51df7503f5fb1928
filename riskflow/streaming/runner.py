"""Utilities for starting, monitoring and stopping streaming queries."""

import logging
import threading
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from riskflow.errors import MissingInputError
from riskflow.sources.files import FileSystem
from riskflow.sources.topics import FolderTopic, Topic
from riskflow.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Superseded versions are retained for this many batches so that in-flight reads can finish.
RETAINED_BATCHES = 20

_POLL_SECONDS = 1.0

# Serializes query startup so that one query cannot pick up another's session settings.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Execution context for a streaming job.

    Each query has its own checkpoint directory under ``checkpoint``. A live run continues until it
    fails or is stopped; otherwise the run ends once all available data has been processed.
    """

    spark: SparkSession
    checkpoint: str
    live: bool = False
    batch_interval: str = "0 seconds"
    _tables: dict[str, VersionedTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def table(self, path: str) -> VersionedTable:
        """Return the cached table handle, which tracks the versions this run wrote and may later delete."""
        return self._tables.setdefault(path, VersionedTable(self.spark, path))

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume a query. ``settings`` overrides session settings for this query only."""
        trigger = (
            {"processingTime": self.batch_interval}
            if self.live
            else {"availableNow": True}
        )
        # Active query names must be unique within a session, even across two instances of the same job.
        named_writer = writer.queryName(
            f"{name}-{zlib.crc32(self.checkpoint.encode()):08x}"
        )
        with _QUERY_START_LOCK, _session_settings(self.spark, settings or {}):
            return (
                named_writer.option("checkpointLocation", self._progress(name))
                .trigger(**trigger)
                .start()
            )

    def publish(
        self,
        name: str,
        messages_df: DataFrame,
        topic: Topic,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume appending a stream of messages to a topic."""
        if isinstance(topic, FolderTopic):
            self.require_progress_of(name, topic.path)
        return self.start(name, topic.publisher(messages_df), settings)

    def append_to_folder(self, name: str, df: DataFrame, path: str) -> DataFrame:
        """Append a stream to a Parquet directory exactly once and return the directory's contents."""
        self.require_progress_of(name, path)
        await_queries(
            self.start(name, df.writeStream.format("parquet").option("path", path))
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def commit_batches(
        self,
        name: str,
        writer: DataStreamWriter,
        table: VersionedTable,
        commit: Callable[[DataFrame, int], None],
        settings: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Call ``start_committing``, wait for the query to terminate and return the table's contents."""
        await_queries(self.start_committing(name, writer, table, commit, settings))
        return table.read()

    def start_committing(
        self,
        name: str,
        writer: DataStreamWriter,
        table: VersionedTable,
        commit: Callable[[DataFrame, int], None],
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume a query that commits micro-batch n as table version n, exactly once.

        ``commit`` must write that version as its last durable step.
        """
        self.require_progress_of(name, table.path)
        last_committed = table.last_version()

        def commit_if_new(batch: DataFrame, batch_id: int) -> None:
            if batch_id > last_committed:
                commit(batch, batch_id)
            else:
                # The batch is being replayed after a crash. It must still run, or its state is not saved.
                batch.write.format("noop").mode("append").save()

        return self.start(name, writer.foreachBatch(commit_if_new), settings)

    def _progress(self, name: str) -> str:
        return f"{self.checkpoint}/{name}"

    def require_progress_of(self, name: str, output_path: str) -> None:
        """Raise if the output already contains data but the query has no checkpoint.

        A new checkpoint restarts batch IDs at 0, and a sink that already has those IDs would silently skip them.
        """
        checkpoint_path = self._progress(name)
        if FileSystem(self.spark, output_path).exists(
            f"{output_path}/*"
        ) and not FileSystem(self.spark, checkpoint_path).exists(checkpoint_path):
            raise MissingInputError(
                f"{output_path} was written under a checkpoint other than {checkpoint_path}"
            )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging batch progress. On the first failure, stop the rest and raise."""
    last_logged_batch_ids = dict.fromkeys((query.id for query in queries), -1)
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(_POLL_SECONDS):
                active_queries.append(query)
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_logged_batch_ids[query.id]
                    and "addBatch" in progress.durationMs
                ):
                    last_logged_batch_ids[query.id] = progress.batchId
                    _log_batch(progress)
    finally:
        for query in queries:
            query.stop()


def _log_batch(progress: StreamingQueryProgress) -> None:
    """Log a batch's input row count and any late updates dropped by the watermark.

    An update is the batch's aggregate for one window and key, so it represents one or more messages.
    """
    log.info(
        "%s batch %d: %d rows in",
        progress.name,
        progress.batchId,
        progress.numInputRows,
    )
    if n_dropped := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        log.warning(
            "%s batch %d: dropped %d late window updates",
            progress.name,
            progress.batchId,
            n_dropped,
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context so that it is read and parsed once across multiple actions."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
