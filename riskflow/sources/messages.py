"""Parse and serialize the JSON payloads of topic messages.

A payload that is not exactly one UTF-8 JSON object yields all-null fields. Keys must match exactly, unknown
keys are ignored, and duplicate keys resolve to the last value. A field of the wrong type becomes null without
affecting the other fields. Malformed payloads never fail the reader.
"""

import math
import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.text import is_full_match
from riskflow.functions.times import parse_iso_instant
from riskflow.schemas import DECISION_SCHEMA, EVENT_SCHEMA, Schema, to_ddl
from riskflow.sources.parsing import select_parsed

IS_OBJECT = "is_object"
NUMERIC_TYPES = ("int", "bigint", "double")

# Randomized per process, because a producer that knew this key could close the envelope early or inject another.
_ENVELOPE = f"_{secrets.token_hex(12)}"
_CORRUPT_RECORD = "complaint"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}
_WRITE_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}

# JSON has no literals for these doubles, so ``to_json_value`` quotes them. No other string is accepted as a number.
_QUOTED_DOUBLES = ("NaN", "Infinity", "-Infinity")
# Events come from external producers, so a quoted infinity is a type mismatch like any other string.
EVENT_QUOTED_DOUBLES = ("NaN",)
# The parser's normalized format for a number with a decimal point or exponent that is read as a string.
_NORMALIZED_NUMBER_PATTERN = r"-?\d++\.\d++(?:E-?\d++)?"


def _parse_in_envelope(element_type: str) -> Column:
    """Parse ``value`` wrapped in an envelope: an array of the payload followed by a sentinel element.

    Spark's parser stops after the first complete value. Finding the sentinel as the second element
    verifies in the same pass that the payload has no trailing content.
    """
    payload = F.try_validate_utf8(F.col("value").cast("string"))
    wrapped = F.concat(
        F.lit(f'{{"{_ENVELOPE}":['), payload, F.lit(f',{{"{_ENVELOPE}":""}}]}}')
    )
    return F.from_json(
        wrapped,
        f"{_ENVELOPE} array<{element_type}>, {_CORRUPT_RECORD} string",
        _READ_OPTIONS,
    )


def _parse_fields(schema: Schema) -> Column:
    return _parse_in_envelope(f"struct<{to_ddl({**schema, _ENVELOPE: 'string'})}>")


def _unwrap_envelope(column_name: str) -> Column:
    items = F.col(column_name)[_ENVELOPE]
    return F.when(
        (F.size(items) == 2) & (F.get(items, 1)[_ENVELOPE] == ""), F.get(items, 0)
    )


def _variant_to_number(
    value: Column, data_type: str, quoted_doubles: Sequence[str]
) -> Column:
    """Cast a variant to int, bigint or double; return null if its JSON type is incompatible."""
    variant_type = F.schema_of_variant(value)
    is_compatible = variant_type == "BIGINT"
    if data_type == "double":
        is_compatible = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") | value.try_cast(
            "string"
        ).isin(*quoted_doubles)
    return F.when(is_compatible, value.try_cast(data_type))


def _restore_number_literal(text: Column, name: str) -> Column:
    """Restore the original literal from the payload if the parser normalized a decimal number in a string field."""
    literals = F.regexp_extract_all(
        F.col("value").cast("string"),
        F.lit(rf'"{name}"\s*+:\s*+(-?\d++[.eE][\d.eE+-]++)'),
    )
    matches = F.filter(
        literals, lambda literal: literal.try_cast("double") == text.try_cast("double")
    )
    return F.coalesce(
        F.when(
            is_full_match(text, _NORMALIZED_NUMBER_PATTERN),
            F.try_element_at(matches, F.lit(-1)),
        ),
        text,
    )


def parse_messages(
    messages: DataFrame, schema: Schema, quoted_doubles: Sequence[str] = _QUOTED_DOUBLES
) -> DataFrame:
    """Add one typed column per schema field, plus ``is_object``, to a batch or streaming DataFrame.

    Every payload is first parsed directly into the target types. Only those flagged as corrupt, or in which
    a quoted string may have been parsed as infinity, are reparsed as variants. That is slower but distinguishes
    a numeric type mismatch from malformed JSON.
    """
    numeric_fields = [
        name for name, data_type in schema.items() if data_type in NUMERIC_TYPES
    ]
    typed_schema = {
        name: data_type if name in numeric_fields else "string"
        for name, data_type in schema.items()
    }
    needs_reparse = F.col("_typed")[_CORRUPT_RECORD].isNotNull()
    for name in (name for name in numeric_fields if schema[name] == "double"):
        needs_reparse |= F.abs(F.get(F.col("_typed")[_ENVELOPE], 0)[name]).eqNullSafe(
            math.inf
        )
    parsed_df = messages.withColumn("_typed", _parse_fields(typed_schema)).withColumn(
        "_checked",
        F.when(needs_reparse, _parse_fields(dict.fromkeys(numeric_fields, "variant"))),
    )
    variant_struct = _unwrap_envelope("_checked")
    typed_struct = F.when(
        ~needs_reparse | variant_struct.isNotNull(), _unwrap_envelope("_typed")
    )
    parsed_df = parsed_df.withColumns(
        {"_fields": typed_struct, "_numbers": variant_struct}
    )

    def extract_field(name: str) -> Column:
        value = F.col(f"_fields.`{name}`")
        if name in numeric_fields:
            reparsed_value = _variant_to_number(
                F.col(f"_numbers.`{name}`"), schema[name], quoted_doubles
            )
            return F.when(F.isnull("_numbers"), value).otherwise(reparsed_value)
        return (
            parse_iso_instant(value)
            if schema[name] == "timestamp"
            else _restore_number_literal(value, name)
        )

    fields = {name: extract_field(name) for name in schema}
    return select_parsed(
        parsed_df, messages.columns, fields | {IS_OBJECT: F.isnotnull("_fields")}
    )


def parse_events(
    messages: DataFrame, fields: Iterable[str] = EVENT_SCHEMA
) -> DataFrame:
    """Parse the given fields from payment events; selecting fewer fields makes parsing cheaper."""
    return parse_messages(
        messages, {name: EVENT_SCHEMA[name] for name in fields}, EVENT_QUOTED_DOUBLES
    )


def parse_decisions(
    messages: DataFrame, fields: Iterable[str] = DECISION_SCHEMA
) -> DataFrame:
    """Parse the given fields from published decisions; selecting fewer fields makes parsing cheaper."""
    return parse_messages(messages, {name: DECISION_SCHEMA[name] for name in fields})


def parse_object_entries(
    objects_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and ``entries``, the top-level key-value pairs as strings.

    Every payload must be a valid JSON object. Duplicate keys resolve to the last value.
    """
    string_map = F.from_json(F.col("value").cast("string"), "map<string, string>")
    keys = F.reverse(F.map_keys("_texts"))
    entries = F.reverse(F.map_entries("_texts"))
    deduplicated_entries = F.filter(
        entries, lambda entry, index: F.array_position(keys, entry["key"]) == index + 1
    )
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size("_texts")
    return objects_df.withColumn("_texts", string_map).select(
        *passthrough_columns,
        F.when(has_duplicate_keys, deduplicated_entries)
        .otherwise(entries)
        .alias("entries"),
    )


def to_json_value(columns: Iterable[str]) -> Column:
    """Serialize the columns as a compact JSON object, omitting nulls; timestamps are UTC with millisecond precision."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)
