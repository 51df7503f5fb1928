"""Indexed WARC archives that support reading selected pages without a full scan.

The writer indexes the file, offset, length, URL and digest of every record. A reader selects rows from the index,
and each task sorts its rows by offset and fetches neighbouring records with a single range request.

The folder may be any path or URI that both Spark and Arrow can open.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskflow.llm.batches import limit_arrow_batches, to_utf8_bytes
from riskflow.llm.warc_records import (
    CorruptArchiveError,
    PageRecord,
    build_warcinfo_member,
)
from riskflow.operators.joins import join_lookup, broadcast_if_small
from riskflow.sources.files import FileSystem
from riskflow.sources.workspace import Workspace

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30

_MAX_GAP_BYTES = 64 << 10
_MAX_REQUEST_BYTES = 1 << 20
_BYTES_PER_READER = 1 << 20
_BATCH_BYTES, _BYTES_PER_ROW = 8 << 20, 1 << 10
_SHARED_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(_SHARED_FIELDS | _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema(
    _SHARED_FIELDS | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return the index.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest id is written as a
    response and the others as revisits of it. Rows that tie for that id, and rows with a null id, are all responses.
    Null HTML becomes an empty payload, pages are never truncated, a null URL stays null in the index, and other
    columns are ignored. Empty input produces an empty index.

    Each task attempt writes its own files, and Spark commits index rows only for successful attempts, so orphaned
    files from a lost executor are never read.
    """
    spark = pages.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(_index_path(folder)):
        raise FileExistsError(f"{folder} already holds archives")
    archive_folder = filesystem.new_folder(f"{folder}/archives")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _write_files(_rows(batches), archive_folder, date, archive_bytes),
            _INDEX_SCHEMA,
        )

    limit_arrow_batches(spark)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        to_utf8_bytes("html").alias("payload"),
        F.sha2(to_utf8_bytes("html"), 256).alias("payload_digest"),
    )
    with Workspace(spark, "warc") as workspace:
        revisits = broadcast_if_small(
            workspace.store(_find_revisits(payloads, workspace))
        )
        # Including page_id in the join key avoids skew from heavily duplicated payloads.
        records = payloads.join(revisits, ["page_id", "payload_digest"], "left")
        records.mapInArrow(
            write_records, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(_index_path(folder))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with page id, URL, type, digest, referenced page, file, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        _index_path(folder)
    )


def read_records(index_rows: DataFrame) -> DataFrame:
    """Read the records for the given index rows. All columns except ``url`` come from the archives.

    For a revisit, ``payload`` is null, while ``payload_bytes`` and ``payload_digest`` describe the full payload.
    The job fails if a record is corrupt or does not match its index entry.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_read_files(_rows(batches)), _RECORD_SCHEMA)

    spark = index_rows.sparkSession
    limit_arrow_batches(spark)
    # Index rows are tiny compared with the records they point to, so AQE must not coalesce their partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = index_rows.select("url", "payload_digest", *_LOCATION_FIELDS)
    partitioned = entries.repartition(
        n_partitions, "file", F.floor(F.col("offset") / _BYTES_PER_READER)
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the index rows. A response is read once for all its revisits."""
    join_keys = ["holder", "payload_digest"]
    requested = index_rows.select(
        "page_id",
        "url",
        "payload_digest",
        F.coalesce("refers_to", "page_id").alias("holder"),
    )
    responses = (
        index.where("record_type = 'response'")
        .withColumnRenamed("page_id", "holder")
        .dropDuplicates(join_keys)
    )
    records = read_records(
        join_lookup(requested.select(*join_keys).distinct(), responses, join_keys)
    )
    html = F.col("payload").cast("string").alias("html")
    bodies = records.select(F.col("page_id").alias("holder"), "payload_digest", html)
    return join_lookup(requested, bodies, join_keys).select("page_id", "url", "html")


def coalesce_ranges(
    entries: Iterable[dict],
    max_gap: int = _MAX_GAP_BYTES,
    max_bytes: int = _MAX_REQUEST_BYTES,
) -> Iterator[list[dict]]:
    """Group one file's index entries into range requests. The entries must be sorted by offset."""
    request: list[dict] = []
    for entry in entries:
        exceeds_gap = request and entry["offset"] - _end(request[-1]) > max_gap
        exceeds_size = request and _end(entry) - request[0]["offset"] > max_bytes
        if exceeds_gap or exceeds_size:
            yield request
            request = []
        request.append(entry)
    if request:
        yield request


def _find_revisits(payloads: DataFrame, workspace: Workspace) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id. Only ids, URLs and digests are shuffled."""
    eligible = payloads.where(
        F.isnotnull("page_id") & (F.length("payload") >= MIN_REVISIT_BYTES)
    )
    digests = workspace.store(eligible.drop("payload"))
    aggregates = F.min(F.struct("page_id", "url")).alias("first"), F.max(
        "page_id"
    ).alias("last")
    id_ranges = digests.groupBy("payload_digest").agg(*aggregates)
    duplicates = join_lookup(
        digests, id_ranges.where("first.page_id < last"), ["payload_digest"]
    ).where("first.page_id < page_id")
    reference_columns = F.col("first.page_id").alias("refers_to"), F.col(
        "first.url"
    ).alias("referred_url")
    return duplicates.select("page_id", "payload_digest", *reference_columns).distinct()


def _write_files(
    pages: Iterator[dict], folder: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write the pages and yield their index rows, rolling over to a new archive at ``archive_bytes``."""
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.gz"
        filesystem, path = _resolve_hadoop_uri(f"{folder}/{name}")
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=_MAX_REQUEST_BYTES
        ) as archive:
            offset = archive.write(build_warcinfo_member(name, date))
            for page in chain([first_page], pages):
                payload = page["payload"] if page["refers_to"] is None else None
                payload_metadata = len(page["payload"]), page["payload_digest"]
                record = PageRecord(
                    page["page_id"], *payload_metadata, page["refers_to"], payload
                )
                length = archive.write(
                    record.to_member(page["url"], page["referred_url"], date)
                )
                location = {
                    "file": f"{folder}/{name}",
                    "offset": offset,
                    "length": length,
                }
                yield page | location | {
                    "record_type": record.record_type,
                    "payload": None,
                }
                offset += length
                if offset >= archive_bytes:
                    break


def _read_files(sorted_entries: Iterator[dict]) -> Iterator[dict]:
    for file, entries in groupby(sorted_entries, itemgetter("file")):
        filesystem, path = _resolve_hadoop_uri(file)
        with filesystem.open_input_file(path) as archive:
            for request in coalesce_ranges(entries):
                start = request[0]["offset"]
                data = memoryview(archive.read_at(_end(request[-1]) - start, start))
                for entry in request:
                    yield _checked(
                        entry, data[entry["offset"] - start : _end(entry) - start]
                    )


def _checked(entry: dict, member: bytes) -> dict:
    record = PageRecord.from_member(member)
    if record.payload_digest != entry["payload_digest"]:
        raise CorruptArchiveError(
            f"{entry['file']} has another record at offset {entry['offset']} than the index says"
        )
    return vars(record) | {"url": entry["url"], "record_type": record.record_type}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row["payload"] or b"") + _BYTES_PER_ROW
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _end(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _index_path(folder: str) -> str:
    return f"{folder}/index"


def _resolve_hadoop_uri(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path, handling Hadoop's local and S3 URI formats and its unescaped paths."""
    if hadoop_uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", hadoop_uri)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_uri), safe=":/@")
    )
