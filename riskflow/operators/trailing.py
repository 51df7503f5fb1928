"""Trailing window aggregates for each row, covering ``time - duration`` through ``time - 1``.

Spark re-aggregates a sliding range frame for every row and processes all rows of a key in one task,
which is quadratic for a hot key such as a busy merchant. This module computes each window sum in linear
time as the difference of two cumulative sums. It also buckets time into periods and replicates each
period into the one a window duration later, so a key's periods can be processed in parallel.

The input must be pre-aggregated to one row per key and integer timestamp. The period length then bounds
the number of rows per period, regardless of how many payments the key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.numbers import floor_to_multiple, coalesce_zero
from riskflow.functions.times import MICROS_PER_SECOND

_PERIOD = "_period"
_IS_ORIGINAL = "_is_own"
_LARGE_UNIT = 2.0**32


def trailing_sums(
    df: DataFrame,
    key_col: str,
    time_col: str,
    windows: Mapping[str, int],
    measures: Sequence[str],
    occurrences: DataFrame | None = None,
) -> DataFrame:
    """Add ``<measure>_<window name>``, the sum over the key's earlier rows in the window, or 0 if there are none.

    If given, ``occurrences`` must contain the key, the time and exactly one value column. The exact distinct
    count of its non-null values over the longest window is added as ``<column>_<window name>``.
    """
    longest_window, max_duration = max(windows.items(), key=lambda item: item[1])
    rows = _replicate_to_periods(df, time_col, max_duration, max_duration)
    measure_windows = dict.fromkeys(measures, windows)
    if occurrences is not None:
        (value_col,) = set(occurrences.columns) - {key_col, time_col}
        rows = rows.unionByName(
            _distinct_count_deltas(
                occurrences, key_col, time_col, value_col, max_duration
            ),
            allowMissingColumns=True,
        )
        measure_windows[value_col] = {longest_window: max_duration}
    return _sum_trailing_windows(rows, key_col, time_col, measure_windows, df.columns)


def trailing_sums_of_micros(
    df: DataFrame,
    key_col: str,
    time_col: str,
    window_name: str,
    window_seconds: int,
    measures: Sequence[str],
) -> DataFrame:
    """Compute ``trailing_sums`` for microsecond timestamps, where a window can hold too many rows for one task.

    Uses one-second periods. The full seconds between a period and the one replicated into it are
    pre-aggregated and added to the period as one extra row.
    """
    duration = window_seconds * MICROS_PER_SECOND
    second_start = floor_to_multiple(F.col(time_col), MICROS_PER_SECOND)
    by_second = df.groupBy(key_col, second_start.alias(time_col)).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    gap_sums = trailing_sums(
        by_second,
        key_col,
        time_col,
        {"between": duration - MICROS_PER_SECOND},
        measures,
    ).select(
        key_col,
        F.col(time_col).alias(_PERIOD),
        (F.col(time_col) - 1).alias(time_col),
        *(F.col(f"{name}_between").alias(name) for name in measures),
    )
    rows = _replicate_to_periods(df, time_col, MICROS_PER_SECOND, duration).unionByName(
        gap_sums, allowMissingColumns=True
    )
    return _sum_trailing_windows(
        rows,
        key_col,
        time_col,
        dict.fromkeys(measures, {window_name: duration}),
        df.columns,
    )


def _replicate_to_periods(
    df: DataFrame, time_col: str, period_length: int, duration: int
) -> DataFrame:
    """Emit each row twice: in its original period and in the period ``duration`` later."""
    period_start = floor_to_multiple(F.col(time_col), period_length)
    replicated = df.withColumn(
        _PERIOD, F.explode(F.array(period_start, period_start + duration))
    )
    return replicated.withColumn(_IS_ORIGINAL, F.col(time_col) >= F.col(_PERIOD))


def _distinct_count_deltas(
    occurrences: DataFrame, key_col: str, time_col: str, value_col: str, duration: int
) -> DataFrame:
    """Build delta rows whose trailing sum equals the distinct count, without materializing a set of values.

    Within a period, a value gets one increment at its last occurrence in the previous period, if any. If it
    occurs in the current period, it gets one at its first occurrence or when the earlier increment expires,
    whichever is later. Each value in the window is therefore counted exactly once.
    """
    is_original = F.col(_IS_ORIGINAL)
    previous_last = F.max(F.when(~is_original, F.col(time_col)))
    current_first = F.min(F.when(is_original, F.col(time_col)))
    increment_time = F.when(
        current_first.isNotNull(), F.greatest(current_first, previous_last + duration)
    )
    return (
        _replicate_to_periods(
            occurrences.filter(F.isnotnull(value_col)), time_col, duration, duration
        )
        .groupBy(key_col, _PERIOD, value_col)
        .agg(F.array(previous_last, increment_time).alias("moments"))
        .select(key_col, _PERIOD, F.explode_outer("moments").alias(time_col))
        .filter(F.isnotnull(time_col))
        .groupBy(key_col, _PERIOD, time_col)
        .agg(F.count("*").alias(value_col))
    )


def _split_for_exact_sum(measure: str, data_type: str) -> list[Column]:
    """Split a double into fractional, low-order and high-order parts to be summed separately.

    Sums of the integer parts are exact, so a very large amount cannot cause precision loss in later windows.
    """
    value = F.col(measure)
    if data_type != "double":
        return [value]
    rounded = F.rint(value)
    high_part = F.rint(value / _LARGE_UNIT) * _LARGE_UNIT
    return [value - rounded, rounded - high_part, high_part]


def _sum_trailing_windows(
    df: DataFrame,
    key_col: str,
    time_col: str,
    measure_windows: Mapping[str, Mapping[str, int]],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Sum each measure over each of its windows using a single sort, and return only the original rows."""
    window_spec = Window.partitionBy(key_col, _PERIOD).orderBy(time_col)
    data_types = dict(df.dtypes)
    cumulative_cols: dict[str, Column] = {}

    def add_cumulative_sums(measure: str, offset: int) -> list[Column]:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, -offset)
        parts = _split_for_exact_sum(measure, data_types[measure])
        part_sums = {
            f"_{measure}_{offset}_{i}": coalesce_zero(F.sum(part).over(frame))
            for i, part in enumerate(parts)
        }
        cumulative_cols.update(part_sums)
        return list(map(F.col, part_sums))

    def build_window_sum(measure: str, duration: int) -> Column:
        return sum(
            end - start
            for end, start in zip(
                add_cumulative_sums(measure, 1),
                add_cumulative_sums(measure, duration + 1),
            )
        )

    window_sums = [
        build_window_sum(measure, duration).alias(f"{measure}_{name}")
        for measure, windows in measure_windows.items()
        for name, duration in windows.items()
    ]
    return (
        df.withColumns(cumulative_cols)
        .filter(_IS_ORIGINAL)
        .select(*passthrough_cols, *window_sums)
    )
