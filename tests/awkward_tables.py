"""Generators for small edge-case test tables. All names, card numbers and malformed text are synthetic.

A third of the rows share a card, merchant, timestamp or ID, and timestamps fall on window boundaries.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskflow.schemas import (
    FOREST_NODE_SCHEMA,
    LABEL_REPORT_SCHEMA,
    MESSAGE_SCHEMA,
    PAYMENT_SCHEMA,
)
from riskflow.sources.exports import HEADER
from tests.support import INFINITY, NAN, at

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
_PREDICTION_SCHEMA = {
    "sample_id": "bigint",
    "model_version": "string",
    "trans_time": "timestamp",
    "category": "string",
    "gender": "string",
    "state": "string",
    "amt": "double",
    "is_fraud": "int",
    "probability": "array<double>",
    "prediction": "double",
}
_SESSION_SCHEMA = {
    "session_id": "bigint",
    "viewer": "string",
    "connected_at": "timestamp",
    "disconnected_at": "timestamp",
}
_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "line": "string"}

_EDGE_CASE_STRINGS = [
    "fuel",
    "fuel",
    "Fuel",
    " fuel",
    "",
    "café",
    "café",
    "Ａ",
    "\U0001f600",
    'a,"b"',
    None,
]
_TIMESTAMP_STRINGS = [
    "2024-02-29 23:59:59",
    "01/03/2023 00:00",
    "28/02/2023 12:30",
    "2023-02-29 10:00:00",
    "n/a",
    None,
]
_BIRTH_DATE_STRINGS = [
    "2000-02-29",
    "29/02/2000",
    "01/03/1960",
    "2030-01-01",
    "0000-00-00",
    " 1990-01-01",
    None,
]
_WINDOW_BOUNDARY_SECONDS = [
    0,
    1,
    3599,
    3600,
    3601,
    86399,
    86400,
    86401,
    604799,
    604800,
    604801,
]
_INVALID_PAYLOADS = [
    None,
    b"",
    b"not json",
    b"[]",
    b"42",
    b"null",
    b"{}",
    b'{"amt": 1.5, "lat',
    b"\xff\xfe",
    b'{"amt": 1} x',
]


def _random_amount(rng: random.Random) -> float | None:
    return (
        round(rng.uniform(-20, 900), 2)
        if rng.random() < 0.8
        else rng.choice([None, NAN, INFINITY, 0.0, -0.0])
    )


def _random_payment(rng: random.Random) -> dict:
    def random_coordinate(max_degrees: int) -> float | None:
        return (
            round(rng.uniform(-60, 60), 1)
            if rng.random() < 0.9
            else rng.choice([None, NAN, max_degrees + 0.5])
        )

    boundary_time = (
        1_704_067_200
        + 604_800 * rng.randrange(9)
        + rng.choice(_WINDOW_BOUNDARY_SECONDS)
    )
    return dict.fromkeys(PAYMENT_SCHEMA) | {
        "trans_date_trans_time": rng.choice(_TIMESTAMP_STRINGS),
        "cc_num": rng.choice([7, 7, -1, 2**62, rng.randrange(30), None]),
        "merchant": rng.choice(_EDGE_CASE_STRINGS),
        "category": rng.choice(_EDGE_CASE_STRINGS),
        "amt": _random_amount(rng),
        "gender": rng.choice(["F", "M", "f", None]),
        "state": rng.choice(_EDGE_CASE_STRINGS),
        "lat": random_coordinate(90),
        "long": random_coordinate(180),
        "city_pop": rng.choice([0, 500, 90_000, 2**31 - 1, -3, None]),
        "dob": rng.choice(_BIRTH_DATE_STRINGS),
        "trans_num": rng.choice(
            ["same", f"t{rng.randrange(200)}", f"T{rng.randrange(200)}", None]
        ),
        "unix_time": rng.choice(
            [
                1_704_067_200,
                boundary_time,
                boundary_time,
                -rng.choice(_WINDOW_BOUNDARY_SECONDS),
                None,
            ]
        ),
        "merch_lat": random_coordinate(90),
        "merch_long": random_coordinate(180),
        "is_fraud": rng.choice([0, 0, 0, 0, 0, 1, 2, None]),
    }


def _random_export_line(rng: random.Random, row_id: int) -> str:
    def format_csv_field(value) -> str:
        if isinstance(value, str):
            return (
                '"' + value.replace('"', '""') + '"'
                if "," in value or rng.random() < 0.1
                else value
            )
        return "" if value is None else json.dumps(value)

    fields = [
        format_csv_field(value) for value in (row_id, *_random_payment(rng).values())
    ]
    if rng.random() < 0.3:
        numeric_edge_cases = [
            "n/a",
            '"12,50"',
            "9.90E+15",
            "+7",
            " 7",
            "7.",
            "2147483648",
            "9223372036854775808",
            "1,2",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(numeric_edge_cases)
    line = ",".join(fields)
    return (
        line
        if rng.random() < 0.9
        else rng.choice(["", HEADER, line[:40], '"' + line.replace('"', "")])
    )


def _random_event(rng: random.Random, seconds: float) -> dict:
    sent_at = at(seconds - rng.choice([0, 1, 1, 299, 300, 301, 4000, -60])).isoformat(
        timespec="microseconds"
    )
    return {
        name: value
        for name, value in _random_payment(rng).items()
        if value is not None or rng.random() < 0.5
    } | {
        "transaction_id": rng.choice(
            ["same", f"x{rng.randrange(150)}", rng.randrange(40), None]
        ),
        "gender": rng.choice(["F", "M", "m", "F ", "", None]),
        "zip": rng.choice([12345, "01234", 5.0, 2**31, [1]]),
        "timestamp": rng.choice(
            [
                sent_at,
                sent_at[:-6],
                sent_at[:-6] + "Z",
                sent_at[:-6] + "+00:30",
                "unknown",
                None,
            ]
        ),
        rng.choice(["Amt", "terminal"]): {"amt": 1},
    }


def _random_decision(rng: random.Random, seconds: float) -> dict:
    processed_at = at(seconds - rng.choice([0, 0, 3000])).isoformat()
    return _random_event(rng, seconds) | {
        "ml_prediction": rng.choice([0, 1, 1.0, None]),
        "fraud_probability": rng.choice([rng.uniform(0, 100), NAN, "NaN", "12", None]),
        "fraud_status": rng.choice(
            ["LOW_RISK", "LOW_RISK", "HIGH_RISK", "low_risk", "", None]
        ),
        "recommended_action": rng.choice(
            ["BLOCK", "BLOCK", "BLOCK ", "HOLD_FOR_REVIEW", "APPROVE", None]
        ),
        "model_version": rng.choice(["a", "b", None]),
        "processing_timestamp": rng.choice(
            [processed_at, processed_at, processed_at, "soon", None]
        ),
    }


def _random_topic_rows(rng: random.Random, make_payload) -> list[tuple]:
    rows, offsets = [], {0: 0, 1: 2**40, 5: 17}
    for seconds in sorted(
        600 * rng.randrange(36) + rng.choice([0, 0, 59.999999, 60, 300])
        for _ in range(400)
    ):
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 10**6])
        value = json.dumps(
            make_payload(rng, seconds), ensure_ascii=rng.random() < 0.5
        ).encode()
        rows.append(
            (
                partition,
                offsets[partition],
                at(seconds),
                value if rng.random() < 0.9 else rng.choice(_INVALID_PAYLOADS),
            )
        )
    return rows


def _random_label_report(rng: random.Random) -> tuple:
    transaction_id = rng.choice(
        [
            "same",
            f"x{rng.randrange(150)}",
            f"X{rng.randrange(150)}",
            str(rng.randrange(40)),
            None,
        ]
    )
    return (
        transaction_id,
        rng.choice([0, 0, 1, 1, -1, None]),
        at(rng.choice([-1, 0, 0, 10**7])),
    )


def _random_predictions(rng: random.Random) -> list[tuple]:
    rows = []
    for sample_id in range(150):
        for model_version in rng.sample(["b", "a", "B", "no fraud"], 3):
            score = rng.choice(
                [
                    rng.random(),
                    rng.random(),
                    0.0,
                    0.3,
                    0.4,
                    0.5,
                    0.6,
                    0.7,
                    1.0,
                    NAN,
                    1.5,
                ]
            )
            row = (
                sample_id,
                model_version,
                rng.choice([at(10_799.999), at(10_800), None]),
                rng.choice(_EDGE_CASE_STRINGS),
                rng.choice(["F", None]),
                rng.choice(_EDGE_CASE_STRINGS),
                _random_amount(rng),
                0 if model_version == "no fraud" else rng.choice([0, 0, 0, 1, 2, None]),
                (
                    [1 - score, score]
                    if rng.random() < 0.9
                    else rng.choice([None, [], [0.5], [0.5, None]])
                ),
                rng.choice([0.0, 0.0, 1.0, 1.0, 0.5, None]),
            )
            rows += [row] * rng.choice([1, 1, 1, 2, 12])
    return rows


def random_forest_rows(
    rng: random.Random, model_version: str, trees: int = 5
) -> list[tuple]:
    """Generate node rows for unbalanced trees with random node IDs. The first tree is a single leaf."""
    splits = [
        ("amt", 0.0, ""),
        ("amt", 450.0, ""),
        ("lat", 10.0, ""),
        ("long", -5.5, ""),
        ("city_pop", 500.0, ""),
        ("category", 0.0, "fuel"),
        ("gender", 0.0, "F"),
        ("state", 0.0, ""),
        ("state", 0.0, "café"),
    ]
    rows = []

    def build_subtree(tree_id: int, unused_ids: list[int], depth: int) -> int:
        node_id = unused_ids.pop()
        if depth == 0:
            split, children = ("", 0.0, ""), (-1, -1)
        else:
            split = rng.choice(splits)
            children = build_subtree(
                tree_id, unused_ids, rng.randrange(depth)
            ), build_subtree(tree_id, unused_ids, depth - 1)
        rows.append(
            (
                model_version,
                tree_id,
                node_id,
                *split,
                *children,
                rng.uniform(1, 99),
                rng.uniform(1, 80),
            )
        )
        return node_id

    for tree_index in range(trees):
        build_subtree(tree_index * 3, rng.sample(range(1000), 100), depth=tree_index)
    return rows


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all eight tables as Parquet files with their rows in random order."""
    rng = random.Random(seed)
    sessions = [
        (-50, 600),
        (600, 600),
        (600, 1259.999999),
        (660, None),
        (660, 10**10),
        (900, 60),
        (10**6, None),
    ]
    tables = {
        "card_transactions": (
            {"row_id": "bigint", **PAYMENT_SCHEMA},
            [(n, *_random_payment(rng).values()) for n in range(500)],
        ),
        "export_lines": (
            _LINE_SCHEMA,
            [
                (
                    n,
                    rng.choice(["a b+c.csv", "2024", f"x/{n % 40}%.csv"]),
                    _random_export_line(rng, n),
                )
                for n in range(300)
            ],
        ),
        "raw_messages": (MESSAGE_SCHEMA, _random_topic_rows(rng, _random_event)),
        "scored_messages": (MESSAGE_SCHEMA, _random_topic_rows(rng, _random_decision)),
        "holdout_predictions": (_PREDICTION_SCHEMA, _random_predictions(rng)),
        "forest_nodes": (
            FOREST_NODE_SCHEMA,
            random_forest_rows(rng, "rf_v1")
            + random_forest_rows(rng, "rf_v2", trees=3),
        ),
        "viewer_sessions": (
            _SESSION_SCHEMA,
            [
                (n, rng.choice(["desk", None]), at(start), end and at(end))
                for n, (start, end) in enumerate(sessions)
            ],
        ),
        "confirmed_labels": (
            LABEL_REPORT_SCHEMA,
            [(n, *_random_label_report(random.Random(n))) for n in range(300)],
        ),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        columns = [
            pa.array(values, _ARROW_TYPES[dtype])
            for values, dtype in zip(zip(*rows), schema.values())
        ]
        pq.write_table(
            pa.table(columns, names=list(schema)), output_dir / f"{name}.parquet"
        )
