"""Ordered per-key window computations that stay parallel under heavy key skew.

A window partitioned by model, card or topic partition sorts each key's rows in a single task. These helpers
instead sort the rows globally and split them into blocks of bounded size. Each block receives the small
amount of state it needs from preceding blocks, and the window runs per block.

Pass ``numbered=True`` when rows are ordered by a single integer column, such as topic offsets.
Blocks are then derived directly from that column, which avoids the global sort.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskflow.functions.sampling import SEED
from riskflow.runtime import materialize, task_slots

BLOCK_ROWS_SETTING = "spark.riskflow.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

_BLOCK = "_block"
_POSITION = "_position"
_SAMPLED_ROWS_PER_BLOCK = 50


def _get_rows_per_block(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def _assign_ordered_blocks(
    df: DataFrame, order_by: Sequence[Column | str], numbered: bool
) -> DataFrame:
    """Assign ordered positions and block IDs. Sorted rows are materialized because range bounds are sampled."""
    if numbered:
        indexed_df = df.withColumn(_POSITION, F.col(order_by[-1]))
    else:
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        indexed_df = materialize(
            sorted_df.withColumn(_POSITION, F.monotonically_increasing_id())
        )
    return indexed_df.withColumn(
        _BLOCK, F.expr(f"{_POSITION} div {_get_rows_per_block(df)}")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
    numbered: bool = False,
) -> DataFrame:
    """Add ``running_<measure>`` (including the current row) and ``total_<measure>`` columns per key.

    ``order_by`` must be unique within a key. ``agg_func`` must be able to merge its own partial results,
    like sum, min and max.
    """
    blocks_df = _assign_ordered_blocks(df, [*keys, *order_by], numbered)
    block_totals_df = blocks_df.groupBy(*keys, _BLOCK).agg(
        *(agg_func(name).alias(name) for name in measures)
    )
    block_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_state_df = block_totals_df.select(
        *keys,
        _BLOCK,
        *(agg_func(name).over(preceding_window).alias(name) for name in measures),
        *(agg_func(name).over(full_window).alias(f"total_{name}") for name in measures),
    )

    running_window = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(F.asc_nulls_first(_POSITION))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"running_{name}": agg_func(name).over(running_window) for name in measures
    }
    total_cols = {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in measures
    }
    combined_df = blocks_df.unionByName(initial_state_df, allowMissingColumns=True)
    return (
        combined_df.withColumns(running_cols | total_cols)
        .filter(F.isnotnull(_POSITION))
        .drop(_BLOCK, _POSITION)
    )


def _find_hot_keys(df: DataFrame, key: str) -> list:
    """Detect hot keys to split from a sample. The selection affects only performance, not results.

    At most ``task_slots`` keys are returned, since no remaining key can have more rows than an average task.
    """
    rows_per_block = _get_rows_per_block(df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_BLOCK / rows_per_block)
    counts_df = df.select(key).sample(fraction=fraction, seed=SEED).groupBy(key).count()
    hot_keys_df = counts_df.filter(F.col("count") > fraction * rows_per_block)
    top_keys_df = hot_keys_df.orderBy(F.desc("count")).limit(
        task_slots(df.sparkSession)
    )
    return [row[key] for row in top_keys_df.collect()]


def with_lookback(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    numbered: bool = False,
) -> DataFrame:
    """Add window columns that look back at most ``max_lookback`` rows within a key, such as ``lag``.

    ``key`` must not be null and ``order_by`` must be unique within it. Only hot keys incur the global sort
    into blocks; all other rows are shuffled once.
    """
    if numbered:
        needs_split = F.lit(True)
    elif hot_keys := _find_hot_keys(df, key):
        needs_split = F.col(key).isin(hot_keys)
    else:
        return df.withColumns(build_columns(Window.partitionBy(key).orderBy(*order_by)))

    blocks_df = _assign_ordered_blocks(
        df.filter(needs_split), [key, *order_by], numbered
    )
    reverse_row_number = F.row_number().over(
        Window.partitionBy(key, _BLOCK).orderBy(F.desc(_POSITION))
    )
    tails_df = (
        blocks_df.withColumn("_from_the_end", reverse_row_number)
        .filter(F.col("_from_the_end") <= max_lookback)
        .groupBy(key, _BLOCK)
        .agg(F.collect_list(F.struct(*df.columns)).alias("_tail"))
    )
    # A block may contain only one row for a key, so the lookback can span up to ``max_lookback`` blocks.
    preceding_window = (
        Window.partitionBy(key).orderBy(_BLOCK).rowsBetween(-max_lookback, -1)
    )
    lookback_df = tails_df.select(
        _BLOCK, F.flatten(F.collect_list("_tail").over(preceding_window)).alias("_rows")
    )

    base_df = blocks_df.drop(_POSITION).unionByName(
        df.filter(~needs_split), allowMissingColumns=True
    )
    overlap_df = lookback_df.select(
        _BLOCK, F.inline("_rows"), F.lit(True).alias("_borrowed")
    )
    return (
        base_df.unionByName(overlap_df, allowMissingColumns=True)
        .withColumns(build_columns(Window.partitionBy(key, _BLOCK).orderBy(*order_by)))
        .filter(F.isnull("_borrowed"))
        .drop(_BLOCK, "_borrowed")
    )
