"""Grouping helpers that use map-side aggregation to do most of the work before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.runtime import task_slots
from riskflow.schemas import MESSAGE_ID_COLUMNS

_SKETCH_TASKS_PER_SLOT = 4


def _deduplicate_by_key(
    df: DataFrame,
    key: Column | str,
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    selected_row = agg_func(F.struct(*df.columns), F.struct(*order_by)).alias("_winner")
    return df.groupBy(key).agg(selected_row).select("_winner.*")


def first_per_key(
    df: DataFrame, key: Column | str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Each task shuffles one row per key, so duplicates do not cause skew."""
    return _deduplicate_by_key(df, key, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key: Column | str, order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Each task shuffles one row per key, so duplicates do not cause skew."""
    return _deduplicate_by_key(df, key, order_by, F.max_by)


def transaction_key() -> Column:
    """Build a grouping key from ``transaction_id``, falling back to the message ID columns when it is null."""
    fallback_cols = [
        F.when(F.isnull("transaction_id"), F.col(name)).alias(name)
        for name in MESSAGE_ID_COLUMNS
    ]
    return F.struct("transaction_id", *fallback_cols).alias("_transaction")


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce partitions so the number of partial sketches to merge is bounded by cluster size, not data size."""
    return df.coalesce(_SKETCH_TASKS_PER_SLOT * task_slots(df.sparkSession))
