"""Handing whole texts to NumPy code in batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskflow.llm.arrays import find_runs

SPANS_TYPE = "array<struct<first: int, end: int>>"

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = 8 << 20
_BATCH_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def limit_arrow_batches(spark: SparkSession) -> None:
    """Keep the batches that Spark sends to Python small however long the texts are, unless the user set a size."""
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, str(_ARROW_BYTES))


def unique_column_name(rows: DataFrame, wish: str) -> str:
    """A name for a helper column that none of the rows' own columns has."""
    taken = {name.lower() for name in rows.columns}
    while wish in taken:
        wish += "_"
    return wish


def to_utf8_bytes(text: Column | str) -> Column:
    """The bytes of a text; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = _BATCH_BYTES
) -> Iterator[slice]:
    """Consecutive ranges of whole texts, each within ``batch_bytes`` but for its first text."""
    filled = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    for start, length in zip(*find_runs(filled // batch_bytes)):
        yield slice(int(start), int(start + length))


def map_text_batches(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    returns: str,
    text: Column | str = "text",
    more: Sequence[Column | str] = (),
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``returns`` declares, without a shuffle.

    ``compute`` gets a list of texts as bytes and a list for each column in ``more``, and gives one sequence per
    result column. No other column leaves the JVM.
    """
    limit_arrow_batches(rows.sparkSession)
    schema = StructType.fromDDL(returns)
    fields = list(to_arrow_type(schema))

    def over_batches(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(fields))]
        for batch in iter_batch_slices(columns[0], batch_bytes):
            results = compute(*(column[batch].to_pylist() for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            parts.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(parts)

    over_batches.__name__ = compute.__name__
    # Only for a function declared like this does Catalyst refrain from copying it into later filters.
    function = F.arrow_udf(over_batches, schema).asNondeterministic()
    result = unique_column_name(rows, "result")
    computed = rows.withColumn(result, function(to_utf8_bytes(text), *more))
    return computed.withColumns(
        {name: F.col(result)[name] for name in schema.names}
    ).drop(result)
