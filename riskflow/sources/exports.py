"""Read, validate and restore CSV exports of labelled payments.

Files are read line by line and parsed with ``from_csv``. Unlike ``spark.read.csv``, this preserves the raw
text and rejection reason of each malformed line, and handles headers repeated in the middle of a file.
Fields are not trimmed, embedded quotes are escaped by doubling, and empty fields are null.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.functions.text import DECIMAL_PATTERN, is_full_match, parse_strict_number
from riskflow.operators.joins import broadcast_if_small
from riskflow.runtime import collect_bounded, materialize, create_small_dataframe
from riskflow.schemas import FEATURES, LABEL_COLUMN, PAYMENT_SCHEMA, Schema, to_ddl
from riskflow.sources.files import FileSystem
from riskflow.sources.parsing import select_parsed

# The first field is the row number within the file and is unnamed in the header.
ROW_NUMBER = "_c0"
RECORD_SCHEMA: Schema = {ROW_NUMBER: "bigint", **PAYMENT_SCHEMA}
HEADER = ",".join(["", *PAYMENT_SCHEMA])

MAX_HEADERS = 10_000

_LINES_PER_PART = 50_000

_CORRUPT_RECORD = "_misfit"
# Remapped fields for lines from files with a non-standard header; only exports with such files have this column.
_MAPPED = "_mapped"
_LAYOUT_SCHEMA: Schema = {"_header": "string", "_width": "int", "_places": "array<int>"}
_MAX_COLUMNS = 1000
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD}
_FIELD_AND_COMMA = r'(?:(?:"[^"]*+"?+)*+[^,]*+,)'

# Fast-path patterns that match only valid fields. Longer numbers and unusual quoting go through full validation.
_PLAIN_FIELD_PATTERNS = {
    "int": r"\d{0,9}+",
    "bigint": r"\d{0,18}+",
    "double": f"(?:{DECIMAL_PATTERN})?+",
    "string": r'(?:(?:"[^"]*+")++|[^",]*+)',
}
_PLAIN_RECORD_PATTERN = ",".join(
    _PLAIN_FIELD_PATTERNS[data_type] for data_type in RECORD_SCHEMA.values()
)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at a path or glob as rows of ``line_id``, ``file_name`` and ``line``.

    ``line_id`` sorts by file, then by position within the file. Each file's first line is its header, and columns
    are resolved by exact name: unknown columns are ignored and missing ones are null. A file that lacks
    the label or any model feature raises ``MissingInputError``.

    A directory written by ``restore_export`` keeps its file names and, like the archive, follows ``RECORD_SCHEMA``.
    """
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise MissingInputError(f"no CSV export at {path}")
    is_restored = fs.exists(f"{path}/file_name=*")
    if is_restored:
        raw_df = spark.read.schema("value string, file_name string").text(
            path, lineSep="\n"
        )
        file_name = F.coalesce("file_name", F.lit(""))
    else:
        raw_df = spark.read.text(path)
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    lines_df = raw_df.select(
        line_id.alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line"),
    )
    return lines_df if is_restored else _map_fields_by_header(lines_df)


def _map_fields_by_header(lines_df: DataFrame) -> DataFrame:
    """Parse lines from files with a non-standard header and reorder their fields to match ``RECORD_SCHEMA``."""
    first_block_df = lines_df.filter(
        (F.col("line_id.file_block_start") == 0) & (F.col("line") != "")
    )
    by_file = first_block_df.groupBy(F.col("line_id.file_path").alias("_file"))
    headers_df = by_file.agg(F.min_by("line", "line_id.position").alias("_header"))
    nonstandard_df = materialize(headers_df.filter(F.col("_header") != HEADER))
    header_samples = collect_bounded(
        nonstandard_df.groupBy("_header").agg(F.min("_file")),
        MAX_HEADERS,
        "different CSV headers",
    )
    if not header_samples:
        return lines_df

    layouts = [
        (header, *_parse_header_layout(header, file_path))
        for header, file_path in header_samples
    ]
    layouts_df = create_small_dataframe(lines_df.sparkSession, layouts, _LAYOUT_SCHEMA)
    joined_df = lines_df.join(
        broadcast_if_small(nonstandard_df.join(layouts_df, "_header")),
        F.col("line_id.file_path") == F.col("_file"),
        "left",
    )
    split_names = {
        f"_split_{width}": [str(index) for index in range(width)]
        for _, width, _ in layouts
    }
    split_columns = {
        name: F.when(F.col("_width") == len(names), _parse_csv_line(names))
        for name, names in split_names.items()
    }
    data_lines_df = joined_df.filter(~F.col("line").eqNullSafe(F.col("_header")))
    parsed_df = select_parsed(
        data_lines_df, [*lines_df.columns, "_places"], split_columns
    )
    field_arrays = [
        F.when(F.isnotnull(name), F.array(f"{name}.*")) for name in split_names
    ]
    fields = [
        F.get("_texts", F.col("_places")[index]).alias(name)
        for index, name in enumerate([*RECORD_SCHEMA, _CORRUPT_RECORD])
    ]
    mapped_fields = F.when(F.isnotnull("_places"), F.struct(*fields))
    return parsed_df.withColumn("_texts", F.coalesce(*field_arrays)).select(
        *lines_df.columns, mapped_fields.alias(_MAPPED)
    )


def _parse_header_layout(header: str, file_path: str) -> tuple[int, list[int]]:
    """Return the field count and the indexes of the schema fields (-1 if missing) and the corrupt record column."""
    names = [
        name or ROW_NUMBER
        for name in next(csv.reader([header[: csv.field_size_limit()]]))
    ]
    if missing_columns := [
        name for name in (*FEATURES, LABEL_COLUMN) if name not in names
    ]:
        raise MissingInputError(
            f"the header of {file_path} lacks {', '.join(missing_columns)}"
        )
    return len(names), [
        *(names.index(name) if name in names else -1 for name in RECORD_SCHEMA),
        len(names),
    ]


def _parse_csv_line(field_names: Sequence[str]) -> Column:
    """Parse ``line`` into a struct of strings, plus a corrupt record field that is null if the field count matches."""
    # The parser fails the job above its column limit, so replace such lines with a short malformed placeholder.
    has_extra_fields = F.col("line").rlike(
        rf"\A{_FIELD_AND_COMMA}{{{len(field_names)}}}"
    )
    line = F.when(
        (F.octet_length("line") >= _MAX_COLUMNS) & has_extra_fields, ","
    ).otherwise(F.col("line"))
    options = _CSV_OPTIONS | {"maxColumns": str(_MAX_COLUMNS + len(field_names))}
    return F.from_csv(
        line, to_ddl(dict.fromkeys([*field_names, _CORRUPT_RECORD], "string")), options
    )


def restore_export(lines_df: DataFrame, path: str) -> None:
    """Write archived lines to a new directory as CSV, partitioned by file name; large files are split into parts."""
    partitioned_df = lines_df.repartition(
        "file_name", F.floor(F.col("line_id") / _LINES_PER_PART)
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_name", "line_id").select(
        "file_name", "line"
    )
    sorted_df.write.partitionBy("file_name").text(path)


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and headers, then add ``fields`` (a struct of strings) and ``has_all_fields``."""
    data_lines_df = lines_df.filter(~F.col("line").isin("", HEADER))
    fields = _parse_csv_line(list(RECORD_SCHEMA))
    if _MAPPED in lines_df.columns:
        fields = F.coalesce(_MAPPED, fields)
    parsed_df = select_parsed(data_lines_df, lines_df.columns, {"fields": fields})
    return parsed_df.withColumn("has_all_fields", F.isnull(f"fields.{_CORRUPT_RECORD}"))


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed fields of each data line, plus ``reason`` and ``bad_column`` for invalid lines."""
    raw_fields = {name: F.col(f"fields.{name}") for name in RECORD_SCHEMA}
    numeric_fields = {
        name: parse_strict_number(raw_fields[name], dtype)
        for name, dtype in RECORD_SCHEMA.items()
        if dtype != "string"
    }
    typed_df = split_fields(lines_df).withColumns(raw_fields | numeric_fields)
    first_bad_column = F.coalesce(
        *(
            F.when(F.isnotnull(raw_fields[name]) & F.isnull(name), name)
            for name in numeric_fields
        )
    )
    error_columns = {
        "reason": F.when(~F.col("has_all_fields"), "field_count").when(
            first_bad_column.isNotNull(), "bad_number"
        ),
        "bad_column": F.when(F.col("has_all_fields"), first_bad_column),
    }
    return select_parsed(
        typed_df,
        lines_df.columns,
        {name: F.col(name) for name in RECORD_SCHEMA} | error_columns,
    )


def parse_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return typed records for lines that have the expected field count and only valid numeric values."""
    return (
        _validate_lines(lines_df)
        .filter(F.isnull("reason"))
        .drop("line", "reason", "bad_column", _MAPPED)
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that fail validation, with ``reason`` and the leftmost ``bad_column``."""
    candidates_df = (
        lines_df
        if _MAPPED in lines_df.columns
        else lines_df.filter(~is_full_match(F.col("line"), _PLAIN_RECORD_PATTERN))
    )
    rejected_df = _validate_lines(candidates_df).filter(F.isnotnull("reason"))
    return rejected_df.select(*lines_df.columns, "reason", "bad_column").drop(_MAPPED)
