"""Look up the predefined queries and their DuckDB reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "exports",
    "history",
    "features",
    "training",
    "evaluation",
    "streams",
    "monitoring",
)

# Matches an include directive, which expands to the CTEs in ``shared/<name>.sql``.
_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return all SQL statements by name, with includes expanded. They expect views named after the tables."""
    return {
        file.name.removesuffix(".sql"): expand_includes(
            file.read_text(encoding="utf-8")
        )
        for area in AREAS
        for file in sorted(
            (files(__package__) / area).iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql")
    }


def exact_statements() -> dict[str, str]:
    """Return the statements that reproduce a query's full result; the rest only bound approximate results."""
    queries = all_queries()
    return {
        name: statement
        for name, statement in sql_statements().items()
        if name in queries
    }


def expand_includes(statement: str) -> str:
    """Replace each include directive with the shared CTEs it references."""
    shared_dir = files(__package__) / "shared"
    return _INCLUDE_PATTERN.sub(
        lambda match: (shared_dir / f"{match[1]}.sql").read_text(encoding="utf-8"),
        statement,
    )
