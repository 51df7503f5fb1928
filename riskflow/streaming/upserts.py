"""Incremental micro-batch writes with compaction, avoiding both full table rewrites and one directory per batch.

The table is stored in parts of 1, 2, 4, ... batches, like the bits of a binary counter. A batch is compacted
only with the parts whose bits carry on increment, so each row is rewritten O(log n) times. A part that has
reached ``FULL_PART_BYTES`` is never rewritten, which bounds the work per batch.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskflow.sources.files import FileSystem
from riskflow.sources.versioned import VersionedTable, WriteMode
from riskflow.streaming.runner import RETAINED_BATCHES, StreamRun

FULL_PART_BYTES = 1 << 30


def _versions_covering_batches(batch_id: int) -> set[int]:
    """Return the versions that together cover batches 0 through ``batch_id`` without overlap."""
    versions, n_batches = set(), batch_id + 1
    while n_batches > 0:
        versions.add(n_batches - 1)
        n_batches &= n_batches - 1
    return versions


@dataclass
class CompactingWriter:
    """Commits micro-batch n as version n of a table, compacting earlier parts into it.

    ``one_per_key`` merges rows that share a key and must accept its own output as input. Readers also apply
    it, since a key can appear once in each part. If it is omitted, all rows are kept.
    """

    table: VersionedTable
    one_per_key: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    _recent_parts: list[set[int]] = field(default_factory=list, init=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version_paths = self.table.versions()
        fs = FileSystem(self.table.spark, self.table.path)
        parts = self._current_parts(version_paths)
        candidate_parts = parts & (
            _versions_covering_batches(batch_id - 1)
            - _versions_covering_batches(batch_id)
        )
        parts_to_compact = {
            part
            for part in candidate_parts
            if fs.size(version_paths[part]) < FULL_PART_BYTES
        }
        if parts_to_compact:
            batch = batch.unionByName(self.table.read_versions(parts_to_compact))
        output_df = self.one_per_key(batch) if self.one_per_key else batch
        self.table.write(
            output_df,
            batch_id,
            partition_by=self.partition_by,
            keeping=parts - parts_to_compact,
        )
        self._recent_parts = [
            *(self._recent_parts or [parts]),
            parts - parts_to_compact | {batch_id},
        ][-RETAINED_BATCHES - 1 :]
        self.table.keep_only(set().union(*self._recent_parts))

    def _current_parts(self, version_paths: dict[int, str]) -> set[int]:
        if not version_paths:
            return set()
        metadata = self.table.note(version_paths[max(version_paths)])
        return (
            set(version_paths)
            if metadata["mode"] == WriteMode.APPEND
            else {max(version_paths), *metadata["keeping"]}
        )


def upsert_batches(
    run: StreamRun,
    name: str,
    writer: DataStreamWriter,
    table_path: str,
    merge_by_key: Callable[[DataFrame], DataFrame],
    settings: Mapping[str, str] | None = None,
) -> None:
    """Upsert a stream into the table exactly once using a ``CompactingWriter``."""
    table = run.table(table_path)
    run.commit_batches(
        name, writer, table, CompactingWriter(table, merge_by_key), settings
    )
