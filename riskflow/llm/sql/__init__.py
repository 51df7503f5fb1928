"""Brute-force DuckDB SQL reference implementations of the corpus queries that have exact results."""

import re
from importlib.resources import files

# Include directive, replaced with the SQL of the named query.
_INCLUDE = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def statement(query_name: str) -> str:
    """Load a query's SQL and expand its includes. The SQL expects views named after the tables, with unique ids."""
    sql = (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: statement(match[1]), sql)
