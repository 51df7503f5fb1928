"""Versioned job outputs with atomic commits.

Spark's overwrite mode deletes the old data before it writes the new, so a failed run leaves nothing
to read. Here each write goes to a new directory ``version=<number>-<unique>`` and becomes visible only once its
``_COMMITTED`` marker exists. This makes reruns, crashes and retried micro-batches safe, including on
object stores. Each output supports only one writer at a time.
"""

import json
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskflow.errors import MissingInputError
from riskflow.sources.files import FileSystem

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PREFIX = "version="


class VersionedFolder:
    """A directory of numbered, immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        self._own_versions: dict[int, str] = {}

    def versions(self) -> dict[int, str]:
        """Return the directory of each committed version, in ascending version order."""
        version_dirs = map(
            posixpath.dirname,
            self._files.glob(f"{self.path}/{_VERSION_PREFIX}*/{_COMMIT_MARKER}"),
        )
        return {
            int(posixpath.basename(d).removeprefix(_VERSION_PREFIX).split("-")[0]): d
            for d in version_dirs
        }

    def last_version(self) -> int:
        """Return the highest committed version, or -1 if there is none."""
        return max(self.versions(), default=-1)

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        return self._committed()[-1]

    @contextmanager
    def publish(self, version: int | None = None, metadata: str = "") -> Iterator[str]:
        """Yield an empty directory and, if the block succeeds, commit it as ``version`` (by default the next)."""
        if version is None:
            version = self.last_version() + 1
        version_dir = self._files.new_folder(
            f"{self.path}/{_VERSION_PREFIX}{version:010d}"
        )
        try:
            yield version_dir
        except Exception:
            self._files.discard(version_dir)
            raise
        self._files.create_text(f"{version_dir}/{_COMMIT_MARKER}", metadata)
        self._own_versions[version] = version_dir

    def keep_only(self, retained_versions: Iterable[int]) -> None:
        """Delete the versions this instance wrote, except the given ones. Versions from earlier runs are kept."""
        for version in self._own_versions.keys() - set(retained_versions):
            self._files.discard(self._own_versions.pop(version))

    def drop_child(self, version: int, subdir: str) -> None:
        """Delete a subdirectory of a version, only if this instance wrote that version."""
        if version in self._own_versions:
            self._files.discard(f"{self._own_versions[version]}/{subdir}")

    def note(self, version_dir: str) -> dict:
        """Read the JSON metadata from a version's commit marker."""
        return json.loads(self._files.read_text(f"{version_dir}/{_COMMIT_MARKER}"))

    def _committed(self) -> list[str]:
        version_dirs = list(self.versions().values())
        if not version_dirs:
            raise MissingInputError(f"nothing has been published at {self.path}")
        return version_dirs


class WriteMode(StrEnum):
    """How a new version changes the table. ``APPEND`` must not be mixed with other modes on the same table."""

    REPLACE = "replace"
    APPEND = "append"
    REPLACE_PARTITIONS = "replace_partitions"


class VersionedTable(VersionedFolder):
    """A versioned Parquet table. Commit markers store the schema and write mode, so readers need not supply them."""

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        mode: WriteMode = WriteMode.REPLACE,
        partition_by: str | None = None,
        keeping: Iterable[int] = (),
    ) -> None:
        """Commit the rows as a version. In ``REPLACE`` mode, ``keeping`` lists earlier versions to retain."""
        metadata = {
            "mode": mode,
            "keeping": sorted(keeping),
            "schema": rows.schema.jsonValue(),
        }
        with self.publish(version, json.dumps(metadata)) as version_dir:
            rows.write.parquet(version_dir, mode="append", partitionBy=partition_by)

    def read(self) -> DataFrame:
        """Read the table as of its latest version."""
        schema, data_dirs = self._current()
        return self._read(schema, data_dirs)

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        """Read the rows written by the given versions."""
        version_dirs = self._folders(versions)
        return self._read(
            StructType.fromJson(self.note(version_dirs[-1])["schema"]), version_dirs
        )

    def current_folders(self) -> list[str]:
        """Return the Parquet directories of the current snapshot. Other data under the table path is obsolete."""
        return self._current()[1]

    def _current(self) -> tuple[StructType, list[str]]:
        committed_dirs = self._committed()
        metadata = self.note(committed_dirs[-1])
        if metadata["mode"] == WriteMode.APPEND:
            data_dirs = committed_dirs
        elif metadata["mode"] == WriteMode.REPLACE_PARTITIONS:
            data_dirs = self._newest_partitions(committed_dirs) or committed_dirs[-1:]
        else:
            data_dirs = [*self._folders(metadata["keeping"]), committed_dirs[-1]]
        return StructType.fromJson(metadata["schema"]), data_dirs

    def _newest_partitions(self, committed_dirs: list[str]) -> list[str]:
        latest_partitions: dict[str, str] = {}
        for version_dir in reversed(committed_dirs):
            for partition_dir in self._files.glob(f"{version_dir}/*=*"):
                latest_partitions.setdefault(
                    posixpath.basename(partition_dir), partition_dir
                )
            if self.note(version_dir)["mode"] == WriteMode.REPLACE:
                break
        return sorted(latest_partitions.values())

    def _folders(self, versions: Iterable[int]) -> list[str]:
        version_dirs, versions = self.versions(), sorted(versions)
        if missing := set(versions) - set(version_dirs):
            raise MissingInputError(f"{self.path} lacks the versions {sorted(missing)}")
        return [version_dirs[version] for version in versions]

    def _read(self, schema: StructType, data_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*data_dirs).select(*schema.names)


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the rows and read it back."""
    table = VersionedTable(rows.sparkSession, path)
    table.write(rows)
    return table.read()


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    table = VersionedTable(rows.sparkSession, path)
    # Rebalance to write few files per partition while still splitting skewed partitions.
    table.write(
        rows.hint("rebalance", partition_col),
        mode=WriteMode.REPLACE_PARTITIONS,
        partition_by=partition_col,
    )
    return table.read()
