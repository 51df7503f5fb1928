"""Replay of an archived topic through a streaming job, for backtests, recovery drills and release checks."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.numbers import floor_to_multiple
from riskflow.runtime import collect_bounded, new_scratch_dir, task_slots
from riskflow.sources.files import FileSystem
from riskflow.sources.topics import FolderTopic
from riskflow.streaming.runner import StreamRun

# Limit micro-batch size, and therefore the amount of work lost on failure.
FILES_PER_SLOT_AND_BATCH = 16
INSTALMENT_SPAN = timedelta(hours=4)

MAX_REPLAY_CHUNKS = 100_000


class Replay:
    """An archived topic and a new scratch directory on shared storage for a job's checkpoints and outputs.

    Order-independent jobs read ``archive`` in place. Other jobs run once per chunk yielded by
    ``instalments``, resuming from their checkpoint each time.
    """

    def __init__(self, spark: SparkSession, archive_path: str):
        self._folder = new_scratch_dir(spark, "replay")
        self.archive = FolderTopic(
            archive_path, files_per_batch=FILES_PER_SLOT_AND_BATCH * task_slots(spark)
        )
        self.run = StreamRun(spark, self.path("progress"))

    def path(self, name: str) -> str:
        """Return an output path in the scratch directory."""
        return f"{self._folder}/{name}"

    def topic(self, name: str) -> FolderTopic:
        """Return an output topic in the scratch directory."""
        return FolderTopic(self.path(name))

    def instalments(
        self, split_times: Sequence[datetime] | None = None
    ) -> Iterator[FolderTopic]:
        """Append messages to a topic in chunks ordered by ``broker_timestamp``, yielding the topic after each.

        Each split time is the exclusive end of a chunk. By default a chunk spans ``INSTALMENT_SPAN`` or half
        the archive's time range, whichever is shorter. Chunk boundaries determine which messages are late, so
        they depend only on broker time.
        """
        messages = self.archive.read(self.run.spark)
        boundaries = (
            self._even_cuts(messages)
            if split_times is None
            else [F.lit(split_time) for split_time in sorted(split_times)]
        )
        fs = FileSystem(self.run.spark, self._folder)
        topic = FolderTopic(fs.new_folder(self.path("arrived")))
        arrival_time = F.col("broker_timestamp")
        for start, end in zip([None, *boundaries], [*boundaries, None]):
            remaining_df = (
                messages if start is None else messages.filter(arrival_time >= start)
            )
            topic.append(
                remaining_df if end is None else remaining_df.filter(arrival_time < end)
            )
            yield topic
        fs.discard(topic.path)

    def in_order(self, job: Callable[..., DataFrame], **options) -> DataFrame:
        """Run ``job(run, source, table_path, **options)`` on each chunk in order and return its final table."""
        return [
            job(self.run, source, self.path("table"), **options)
            for source in self.instalments()
        ][-1]

    def _even_cuts(self, messages: DataFrame) -> list[Column]:
        arrival_micros = F.unix_micros("broker_timestamp")
        min_time, max_time = (
            messages.agg(F.min(arrival_micros), F.max(arrival_micros)).fillna(0).first()
        )
        chunk_micros = min(
            INSTALMENT_SPAN // timedelta(microseconds=1), (max_time - min_time) // 2 + 1
        )
        starts_df = (
            messages.select(
                min_time + floor_to_multiple(arrival_micros - min_time, chunk_micros)
            )
            .dropna()
            .distinct()
        )
        chunk_starts = sorted(
            collect_bounded(starts_df, MAX_REPLAY_CHUNKS, "instalments")
        )
        return [F.timestamp_micros(F.lit(start)) for (start,) in chunk_starts[1:]]
