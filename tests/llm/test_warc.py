"""Tests for WARC round trips, file format and range reads, using synthetic pages."""

import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskflow.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import create_df, collect_sorted_tuples

FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 4
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((page_id, None, "é" * 50) for page_id in (22, 20, 20, 21, 21, None)),
    *(
        (page_id, "http://example.com/ä b\r\nWARC-Type: revisit", "s" * 99)
        for page_id in (30, 31)
    ),
    (40, "", FAKE_WARC_HEADERS),
    (41, "http://example.com/long", prose("long", 400_000)),
]


def make_pages_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["payload", "refers_to", "key", "offset"], F.lit("mine")
    )
    return create_df(spark, "page_id long, url string, html string", rows).withColumns(
        conflicting_columns
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('warc')}/with blank"
    write_archives(
        make_pages_df(spark, PAGES).coalesce(2),
        path,
        datetime(2024, 5, 1, tzinfo=UTC),
        archive_bytes=1500,
    )
    return path


def test_round_trip_preserves_all_pages(spark, folder):
    index_df = read_index(spark, folder)
    expected_df = make_pages_df(spark, PAGES).select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    )
    assert collect_sorted_tuples(
        read_pages(index_df, index_df)
    ) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(
        read_pages(index_df.filter("page_id = 22"), index_df)
    ) == [(22, None, "é" * 50)]


@pytest.mark.parametrize("without_broadcasts", [False, True])
def test_duplicate_payloads_meeting_size_threshold_become_revisit_records(
    spark, request, tmp_path, without_broadcasts
):
    if without_broadcasts:
        request.getfixturevalue("small_blocks")
    records_df = read_records(
        write_archives(make_pages_df(spark, PAGES), str(tmp_path))
    )
    digest = hashlib.sha256(("é" * 50).encode()).hexdigest()
    columns = "page_id", "refers_to", "payload_bytes", "payload_digest"
    revisits = collect_sorted_tuples(
        records_df.filter("record_type = 'revisit'"), *columns
    )
    assert revisits == [(page_id, 20, 100, digest) for page_id in (21, 21, 22)]
    assert (
        records_df.filter("record_type = 'response' AND refers_to IS NULL").count()
        == len(PAGES) - 3
    )


def test_archives_can_be_parsed_sequentially(folder):
    files = list(Path(folder).glob("*/*.warc.gz"))
    records = []
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode("ascii").split("\r\n")
            records.append(dict(line.split(": ", 1) for line in lines))
            length = int(records[-1]["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            remaining = remaining[length + 4 :]
    assert len(files) > 2 and len(records) == len(PAGES) + len(files)
    assert {record["WARC-Date"] for record in records} == {"2024-05-01T00:00:00Z"}
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert {
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    } < response_ids
    assert all(
        re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", record_id)
        for record_id in response_ids
    )


def test_coalesces_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 10, 25, 100, 110, 120, 130, 140)
    ]
    requests = [
        [entry["offset"] for entry in request]
        for request in coalesce_ranges(entries, max_gap=5, max_bytes=40)
    ]
    assert requests == [[0, 10, 10, 25], [100, 110, 120, 130], [140]]


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path):
    index_df = write_archives(
        make_pages_df(spark, PAGES[:4]).coalesce(1), str(tmp_path)
    )
    entry, (file,) = index_df.filter("page_id = 2").first(), tmp_path.glob(
        "*/*.warc.gz"
    )
    # Deliberately corrupt the record by flipping one byte.
    data = bytearray(file.read_bytes())
    data[entry.offset + entry.length // 2] ^= 0xFF
    file.write_bytes(data)
    assert len(read_records(index_df.filter("page_id != 2")).collect()) == 3
    with pytest.raises(Exception, match="not the record of a page"):
        read_records(index_df).collect()


def test_empty_input_writes_empty_index_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        read_records(write_archives(make_pages_df(spark, []), str(tmp_path))).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(tmp_path))
