"""Synthetic corpora and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\0",
    "Ünï çödé 字 😀\N{NO-BREAK SPACE}end",
    "!!! ???",
    "y" * 5000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding ``conflicting_columns`` and ``extra.note`` as literals."""
    docs_df = create_df(spark, "doc_id long, text string", rows)
    return docs_df.withColumns(
        {name: F.lit("mine") for name in (*conflicting_columns, "extra.note")}
    )


def prose(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of ``n_words`` random words."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def corpus_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each corpus table in ``data_dir``."""
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark", "labels"):
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection
