"""Parsing helpers shared by the CSV and JSON readers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_parsed(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    parsed_columns: Mapping[str, Column],
) -> DataFrame:
    """Select ``passthrough_columns`` and ``parsed_columns``, ensuring that the source text is parsed only once.

    With a plain ``select``, Catalyst would push down later filters and re-evaluate the parser in every
    predicate. Using a generator blocks predicate pushdown on its output columns.
    """
    fields = F.struct(*(column.alias(name) for name, column in parsed_columns.items()))
    return df.select(*passthrough_columns, F.inline_outer(F.array(fields)))
