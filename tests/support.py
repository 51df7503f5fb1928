"""Shared test helpers."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.operators.joins import BROADCAST_BYTES_SETTING
from riskflow.operators.ordered import BLOCK_ROWS_SETTING
from riskflow.schemas import MESSAGE_SCHEMA, PAYMENT_SCHEMA, to_ddl

TABLES = (
    "card_transactions",
    "export_lines",
    "raw_messages",
    "scored_messages",
    "holdout_predictions",
    "forest_nodes",
    "viewer_sessions",
    "confirmed_labels",
)
NAN = float("nan")
INFINITY = float("inf")
START = datetime(2024, 8, 1, 21, tzinfo=UTC)

# Numeric features for a synthetic payment that any model can score.
SCORABLE = {"amt": 10.0, "lat": 40.0, "long": -100.0, "city_pop": 500}

# Settings that make a few hundred rows behave like a large table: many blocks, hot keys and no broadcasts.
SMALL_BLOCK_CONF = {
    BLOCK_ROWS_SETTING: "7",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-nested columns, with floats last so that rounding errors cannot change the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.type.id == right.type.id, f"{name}: {left.type} is not {right.type}"
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"{name}: nulls differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right.cast(left.type)), f"{name} differs"


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a small DataFrame from tuples or dicts, spread over a few partitions."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def payments(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a payment history DataFrame with sequential row IDs; omitted columns are null."""
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    return create_df(spark, f"row_id bigint, {to_ddl(PAYMENT_SCHEMA)}", rows_with_ids)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of the synthetic streams."""
    return START + timedelta(seconds=seconds)


def make_message(
    offset: int, seconds: float, value: Mapping | str | bytes | None, partition: int = 0
) -> tuple:
    """Build a topic message row, serializing a mapping value as JSON."""
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    return (
        partition,
        offset,
        at(seconds),
        payload.encode() if isinstance(payload, str) else payload,
    )


def messages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from topic message rows."""
    return create_df(spark, to_ddl(MESSAGE_SCHEMA), rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    column_names = list(columns or df.columns)
    table = df.select(*column_names).orderBy(*column_names).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def get_current_plan(df: DataFrame) -> str:
    """Return the current physical plan, including any changes made by adaptive query execution so far."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def execute_and_get_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return get_current_plan(df)


def prefetch_results(function: Callable, cases: Iterable[tuple]) -> Iterator[Callable]:
    """Run the function on all cases concurrently and yield a callable that waits for a given case's result.

    Intended for fixtures. Planning and scheduling dominate small queries, so running a few at once is much faster.
    """
    executor = ThreadPoolExecutor(4)
    futures = {case: executor.submit(function, *case) for case in cases}
    yield lambda *case: futures[case].result()
    executor.shutdown(cancel_futures=True)


def get_selected_cases(request, *param_names: str) -> list[tuple]:
    """Return the parameter values of the selected tests that use the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return [
        tuple(item.callspec.params[name] for name in param_names) for item in test_items
    ]


def compute_roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.sign(scores[labels == 1, np.newaxis] - scores[labels == 0]).mean() + 1)
        / 2
    )


@dataclass(frozen=True)
class AmountModel:
    """Stub model whose fraud score is the payment amount divided by 100."""

    version: str = "by-amount"

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", df["amt"] / 100)
