"""Tests for reading, ingesting and merging CSV exports. All payments and malformed records are synthetic."""

import gzip

import pytest
from pyspark.sql import DataFrameWriter

from riskflow.errors import MissingInputError
from riskflow.jobs import history, ingest
from riskflow.sources.exports import (
    HEADER,
    RECORD_SCHEMA,
    bad_lines,
    parse_valid_records,
    read_export,
    restore_export,
)
from riskflow.sources.tables import read_parquet
from tests.support import create_df, payments, collect_sorted_tuples


def line(**fields) -> str:
    return ",".join(str(fields.get(name, "")) for name in RECORD_SCHEMA)


def export(spark, path, *lines):
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return read_export(spark, str(path))


def test_handles_quotes_blank_lines_and_empty_fields(spark, tmp_path):
    lines_df = export(
        spark,
        tmp_path / "july 1+2.csv",
        line(_c0=0, merchant='"Ash, ""Elm"" & Co"', amt='"1.5"'),
        "",
        HEADER,
        line(_c0=1, merchant=" back\\slash ", zip="+007"),
        line(_c0=2, merchant='""', is_fraud='"1'),
    )
    assert collect_sorted_tuples(
        parse_valid_records(lines_df),
        "_c0",
        "file_name",
        "merchant",
        "amt",
        "zip",
        "is_fraud",
    ) == [
        (0, "july 1+2.csv", 'Ash, "Elm" & Co', 1.5, None, None),
        (1, "july 1+2.csv", " back\\slash ", None, 7, None),
        (2, "july 1+2.csv", None, None, None, 1),
    ]
    assert bad_lines(lines_df).isEmpty()


def test_malformed_lines_report_rejection_reason(spark, tmp_path):
    errors_by_line = {
        line() + ",": ("field_count", None),
        line()[1:]: ("field_count", None),
        line(merchant='"never closed', amt="n/a"): ("field_count", None),
        " ": ("field_count", None),
        "," * 999: ("field_count", None),
        "," * 1000: ("field_count", None),
        '"a",' * 50_000: ("field_count", None),
        line(_c0="x", amt="n/a"): ("bad_number", "_c0"),
        line(cc_num="9.90E+15"): ("bad_number", "cc_num"),
        line(amt='"12,50"'): ("bad_number", "amt"),
        line(zip=2**31): ("bad_number", "zip"),
        line(unix_time=2**63): ("bad_number", "unix_time"),
        line(is_fraud="1 "): ("bad_number", "is_fraud"),
    }
    long_quoted_field = '"' + ',""' * 50_000 + '"'
    lines_df = export(
        spark,
        tmp_path / "export.csv",
        *errors_by_line,
        line(zip=2**31 - 1, unix_time=-(2**63), street=long_quoted_field),
    )
    assert {
        row.line: (row.reason, row.bad_column) for row in bad_lines(lines_df).collect()
    } == errors_by_line
    assert parse_valid_records(lines_df).count() == 1


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{line(is_fraud=1)}\r\n".encode())
    )
    assert collect_sorted_tuples(
        parse_valid_records(read_export(spark, f"{tmp_path}/*.gz")), "is_fraud"
    ) == [(1,)]


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines_df = export(
        spark, tmp_path / "export.csv", *(line(_c0=row_no) for row_no in range(300))
    )
    assert [
        row["_c0"] for row in parse_valid_records(lines_df).orderBy("line_id").collect()
    ] == list(range(300))


def test_uses_per_file_headers_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    short_header = 'is_fraud,"long",lat,note,amt,city_pop,category,gender,state,Job'
    swapped_header = HEADER.replace(",lat,long,", ",long,lat,")
    files = {
        "declared.csv": [HEADER, line(lat=1, long=-1, job="cook")],
        "swapped.csv": [
            swapped_header,
            *[line(lat=-2, long=2, job="cook")] * 60,
            swapped_header,
            line(lat="n/a"),
        ],
        "short.csv": ["", short_header, '0,-3,3,"a, b",,,,,,cook', line(), "," * 5000],
        "empty.csv": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    lines = read_export(spark, str(tmp_path))
    expected = [(1, -1, "cook"), *[(2, -2, "cook")] * 60, (3, -3, None)]
    assert (
        collect_sorted_tuples(parse_valid_records(lines), "lat", "long", "job")
        == expected
    )
    assert collect_sorted_tuples(
        bad_lines(lines), "file_name", "reason", "bad_column"
    ) == [
        ("short.csv", "field_count", None),
        ("short.csv", "field_count", None),
        ("swapped.csv", "bad_number", "long"),
    ]


def test_missing_required_columns_error_names_file_and_columns(spark, tmp_path):
    (tmp_path / "whole.csv").write_text(HEADER)
    (tmp_path / "lacking.csv").write_text(
        HEADER.replace("amt", "Amt").replace(",is_fraud", "")
    )
    with pytest.raises(MissingInputError, match="lacking.csv lacks amt, is_fraud"):
        read_export(spark, str(tmp_path))


def test_restore_export_round_trips_archived_lines(spark, tmp_path):
    rows = [
        (0, "", "a"),
        (1, "x=%/y.csv", "carriage\rreturn"),
        (10**9, "x=%/y.csv", ""),
        (-1, "007", " b "),
    ]
    archived_df = create_df(
        spark, "line_id bigint, file_name string, line string", rows
    )
    restore_export(archived_df, f"{tmp_path}/export")
    assert collect_sorted_tuples(
        read_export(spark, f"{tmp_path}/export"), "file_name", "line"
    ) == sorted(row[1:] for row in rows)


def test_missing_export_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no CSV export"):
        read_export(spark, f"{tmp_path}/absent.csv")


def test_ingest_is_idempotent(spark, tmp_path):
    lines_df = export(
        spark, tmp_path / "export.csv", line(_c0=0), line(_c0=0), line(amt="n/a")
    )
    for _ in range(2):
        ingested_df = ingest.ingest_export(
            lines_df, f"{tmp_path}/table", f"{tmp_path}/aside"
        )
        assert collect_sorted_tuples(ingested_df, "row_no") == [(0,), (0,)]
        assert collect_sorted_tuples(
            read_parquet(spark, f"{tmp_path}/aside/bad_lines"), "bad_column"
        ) == [("amt",)]


class TestMerge:
    JANUARY, FEBRUARY, MARCH = 1_704_067_200, 1_706_745_600, 1_709_251_200

    @pytest.fixture
    def paths(self, spark, tmp_path):
        existing = [
            ("a", 1.0, None),
            ("a", 2.0, self.JANUARY),
            ("b", 3.0, self.FEBRUARY),
            (None, 4.0, None),
        ]
        rows = [
            {"trans_num": key, "amt": amount, "unix_time": time, "job": "old"}
            for key, amount, time in existing
        ]
        paths = f"{tmp_path}/history", f"{tmp_path}/aside"
        history.initialize_history(payments(spark, rows), *paths)
        return paths

    @pytest.fixture
    def lines(self, spark, tmp_path):
        incoming = [
            ("b", 5, ""),
            ("b", 6, self.MARCH),
            ("b", "n/a", ""),
            ("c", 7, 2**62),
            ("", 8, ""),
        ]
        lines = [
            line(trans_num=key, amt=amount, unix_time=time)
            for key, amount, time in incoming
        ]
        return export(spark, tmp_path / "export.csv", *lines)

    def test_upserts_full_row_from_last_valid_line_and_is_idempotent(
        self, spark, paths, lines
    ):
        columns = "trans_num", "amt", "job"
        merged_rows = collect_sorted_tuples(
            history.merge_export(lines, *paths), *columns, "outcome"
        )
        assert merged_rows == [
            ("a", 2.0, "old", "kept"),
            ("b", 6.0, None, "updated"),
            ("c", 7.0, None, "inserted"),
        ]
        rerun_df = history.merge_export(lines, *paths)
        assert collect_sorted_tuples(rerun_df, *columns) == [
            row[:3] for row in merged_rows
        ]
        assert collect_sorted_tuples(rerun_df, "trans_num", "outcome") == [
            ("a", "kept"),
            ("b", "updated"),
            ("c", "updated"),
        ]
        assert collect_sorted_tuples(
            read_parquet(spark, f"{paths[1]}/unidentified_payments"), "amt"
        ) == [(4.0,)]
        assert collect_sorted_tuples(
            read_parquet(spark, f"{paths[1]}/unidentified_records"), "amt"
        ) == [(8.0,)]
        assert read_parquet(spark, f"{paths[1]}/bad_lines").count() == 1

    def test_rewrites_only_affected_partitions_and_reinitializing_resets_history(
        self, spark, paths, lines
    ):
        january_file, february_file = sorted(read_parquet(spark, paths[0]).inputFiles())
        files = history.merge_export(lines, *paths).inputFiles()
        assert january_file in files and february_file not in files

        history.initialize_history(payments(spark, []), *paths)
        assert collect_sorted_tuples(
            history.merge_export(lines, *paths), "trans_num"
        ) == [("b",), ("c",)]

    def test_write_failure_preserves_existing_history(
        self, spark, paths, lines, monkeypatch
    ):
        original_write = DataFrameWriter.parquet

        def write_then_fail(writer, path, **options):
            original_write(writer, path, **options)
            if paths[0] in path:
                raise OSError("disk full")

        monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
        with pytest.raises(OSError, match="disk full"):
            history.merge_export(lines, *paths)
        assert collect_sorted_tuples(
            read_parquet(spark, paths[0]), "trans_num", "amt"
        ) == [("a", 2.0), ("b", 3.0)]
