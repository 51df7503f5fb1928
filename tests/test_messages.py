"""Tests for JSON message parsing and serialization. All corrupted payloads are synthetic."""

import inspect
import json
import math
import random
import runpy

from riskflow.operators.audits import audit_fields
from riskflow.plans.evaluation.queries import publish_predictions_json
from riskflow.sources.messages import IS_OBJECT, parse_decisions, parse_events
from riskflow.sources.tables import read_table
from tests.support import at, make_message, messages, collect_sorted_tuples


def parse_message_values(spark, payloads, *fields):
    messages_df = messages(
        spark,
        [make_message(offset, 0, payload) for offset, payload in enumerate(payloads)],
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            parse_events(messages_df, fields), "topic_offset", IS_OBJECT, *fields
        )
    ]


def test_fields_are_null_unless_payload_is_single_valid_json_object(spark):
    payloads = [
        None,
        "",
        "  ",
        "null",
        "42",
        '"ping"',
        '[{"amt": 1}]',
        '{"amt": 1, "merchant": "cut',
        '{"amt": 1, "terminal": {"id": 2}',
        '{"amt": 1} trailing',
        '{"amt": 1}{"amt": 2}',
        '{"amt": 1},{"amt": 2}',
        '{"amt": 1},{}]}',
        '{"amt": 1}],"items":[{"amt": 2}',
        '{"amt": 1},{}],"more":[{}',
        '{"amt": 1},{"__envelope__":""}]} junk',
        '{"amt": 1}],"__envelope__":[{"amt": 2}',
        '{"amt": 1,}',
        "{'amt': 1}",
        '{"amt": 1, "merchant": "line\n, "zip": 2}',
        b'{"amt": 1, "merchant": "\xff"}',
    ]
    assert parse_message_values(spark, payloads, "amt", "merchant") == [
        (False, None, None)
    ] * len(payloads)
    assert parse_message_values(spark, payloads) == [(False,)] * len(payloads)


def test_envelope_key_is_unique_per_process():
    assert (
        len(
            {
                runpy.run_path(inspect.getfile(parse_events))["_ENVELOPE"]
                for _ in range(2)
            }
        )
        == 2
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        '{"amt": "3.5", "zip": 1, "merchant": "m"}': (None, 1, "m"),
        '{"amt": 2, "zip": "01234", "merchant": 17}': (2.0, None, "17"),
        '{"amt": 1e2, "zip": 5.0, "merchant": true}': (100.0, None, "true"),
        '{"amt": 0.1, "zip": 2147483648, "merchant": {"a": [1]}}': (
            0.1,
            None,
            '{"a":[1]}',
        ),
        '{"amt": [1], "zip": -2147483648, "merchant": "\\u00e9\\n"}': (
            None,
            -(2**31),
            "é\n",
        ),
        '{"amt": true, "zip": 1e2, "merchant": null}': (None, None, None),
        ' { "Amt": 1, "terminal": {"amt": 2, "zip": 3} }\n': (None, None, None),
        '{"amt": "+INF", "zip": 1, "merchant": 12345678901234567890.123}': (
            None,
            1,
            "12345678901234567890.123",
        ),
        '{"amt": "-INF", "merchant": 2.5, "merchant" : -1.5e+2, "x": {"merchant": 3.0}}': (
            None,
            None,
            "-1.5e+2",
        ),
        '{"amt": "-Infinity", "zip": "Infinity"}': (None, None, None),
        '{"amt": "Infinity", "zip": 1}': (None, 1, None),
        '{"amt": 1e999, "merchant": "1.0"}': (math.inf, None, "1.0"),
        "{}": (None, None, None),
    }
    assert parse_message_values(spark, cases, "amt", "zip", "merchant") == [
        (True, *fields) for fields in cases.values()
    ]


def test_duplicate_key_uses_last_value_even_on_type_mismatch(spark):
    payloads = [
        '{"amt": 1, "amt": 2}',
        '{"amt": "x", "amt": 2}',
        '{"amt": 1, "amt": "x"}',
        '{"amt": 1, "amt": null}',
    ]
    assert [amount for _, amount in parse_message_values(spark, payloads, "amt")] == [
        2.0,
        2.0,
        None,
        None,
    ]
    audit_df = audit_fields(
        messages(spark, [make_message(0, 0, payload) for payload in payloads])
    )
    assert collect_sorted_tuples(audit_df.filter("field_name = 'amt'")) == [
        ("amt", True, 0, 1, 1, 2)
    ]


def test_audit_checks_only_top_level_fields(spark):
    payload = '{"amt": {"a": 1, "a": 2}, "terminal": {"zip": 1, "zip": null}}'
    audit_df = audit_fields(messages(spark, [make_message(0, 0, payload)]))
    assert collect_sorted_tuples(audit_df.filter("absent_count = 0")) == [
        ("amt", True, 0, 0, 1, 0),
        ("terminal", False, 0, 0, 0, 1),
    ]


def test_nan_is_preserved_regardless_of_type_mismatch_in_other_fields(spark):
    payloads = [
        '{"amt": NaN}',
        '{"amt": "NaN"}',
        '{"amt": NaN, "zip": "x"}',
        '{"amt": "NaN", "zip": "x"}',
    ]
    assert all(
        math.isnan(amount)
        for _, amount, _ in parse_message_values(spark, payloads, "amt", "zip")
    )


def test_quoted_infinity_is_type_mismatch_in_events_but_valid_in_decisions(spark):
    messages_df = messages(spark, [make_message(0, 0, '{"amt": "-Infinity"}')])
    assert collect_sorted_tuples(
        audit_fields(messages_df).filter("field_name = 'amt'")
    ) == [("amt", True, 0, 0, 1, 0)]
    assert collect_sorted_tuples(parse_decisions(messages_df, ["amt"]), "amt") == [
        (-math.inf,)
    ]


def test_parsing_fuzzed_messages_matches_strict_json_parser(spark):
    rng = random.Random(3)
    valid_json = '{"merchant": "a \\"b\\"", "amt": -12.5, "terminal": {"ids": [1, null]}, "zip": 120, "job": "c"}'

    def make_fuzzed_payload() -> str:
        pos = rng.randrange(len(valid_json))
        return (
            valid_json[:pos]
            + rng.choice(["", *'"{}[],:\\ 0.e-'])
            + valid_json[pos + rng.choice([0, 1, 1, 9, 99]) :]
        )

    def parse_strict(payload: str) -> tuple:
        try:
            fields = json.loads(payload)
        except ValueError:
            fields = None
        if not isinstance(fields, dict):
            return False, None, None
        amount = fields.get("amt")
        zip_code = fields.get("zip")
        return (
            True,
            amount if type(amount) in (int, float) else None,
            zip_code if type(zip_code) is int else None,
        )

    payloads = [make_fuzzed_payload() for _ in range(3000)]
    assert [
        row[:3]
        for row in parse_message_values(spark, payloads, "amt", "zip", "merchant")
    ] == list(map(parse_strict, payloads))


def test_timestamp_fields_accept_only_iso_strings(spark):
    timestamps = ["2024-08-01T23:00:01.000+02:00", 1722546001, "soon"]
    messages_df = messages(
        spark,
        [
            make_message(n, 0, {"processing_timestamp": ts})
            for n, ts in enumerate(timestamps)
        ],
    )
    assert collect_sorted_tuples(
        parse_decisions(messages_df), "topic_offset", "processing_timestamp"
    ) == [(0, at(1)), (1, None), (2, None)]


def test_audit_lists_declared_fields_when_no_payload_is_json_object(spark):
    audit_rows = collect_sorted_tuples(
        audit_fields(messages(spark, [make_message(0, 0, "junk")]))
    )
    assert len(audit_rows) == 20
    assert {row[1:] for row in audit_rows} == {(True, 0, 0, 0, 0)}


def test_published_predictions_round_trip_through_json(spark, awkward_dir):
    def to_json_value(value):
        if isinstance(value, list):
            return list(map(to_json_value, value))
        if isinstance(value, float) and not math.isfinite(value):
            return json.dumps(value)
        if hasattr(value, "isoformat"):
            return value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        return value

    expected = [
        {name: to_json_value(value) for name, value in row.items() if value is not None}
        for row in read_table(spark, awkward_dir, "holdout_predictions")
        .toArrow()
        .to_pylist()
    ]
    published = publish_predictions_json(spark, awkward_dir).collect()
    assert sorted(json.dumps(json.loads(row.value)) for row in published) == sorted(
        map(json.dumps, expected)
    )
    for row in published:
        fields = json.loads(row.value)
        assert row[:3] == (fields["sample_id"], fields["model_version"], len(fields))
