"""Tests for skew-handling operators, checked against brute-force results on data dominated by one hot key."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskflow.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    broadcast_if_small,
    join_intervals,
)
from riskflow.operators.ordered import BLOCK_ROWS_SETTING, running_totals, with_lookback
from riskflow.operators.trailing import trailing_sums, trailing_sums_of_micros
from tests.support import at, execute_and_get_plan, create_df, collect_sorted_tuples

ROW_SCHEMA = "key string, time bigint, x bigint"


def make_skewed_rows(times, keys=("hot",) * 6 + ("a", "z", "")):
    rng = random.Random(5)
    return [
        (rng.choice(keys), time, rng.choice([None, *range(-3, 9)]))
        for time in rng.sample(times, len(times))
    ]


def collect_by_key_and_time(df, *columns):
    return {
        row[:2]: row[2:] for row in collect_sorted_tuples(df, "key", "time", *columns)
    }


@pytest.mark.parametrize(("aggregate", "fold"), [(F.sum, sum), (F.max, max)])
def test_running_totals(spark, small_blocks, aggregate, fold):
    rows = make_skewed_rows(range(200), keys=("hot",) * 6 + ("a", "", None))

    def compute_expected(key, min_time):
        values = [
            x
            for row_key, time, x in rows
            if row_key == key and time >= min_time and x is not None
        ]
        return fold(values) if values else None

    totals_df = running_totals(
        create_df(spark, ROW_SCHEMA, rows), ["key"], [F.desc("time")], ["x"], aggregate
    )
    assert totals_df.count() == len(rows)
    assert collect_by_key_and_time(totals_df, "running_x", "total_x") == {
        (key, time): (compute_expected(key, time), compute_expected(key, 0))
        for key, time, _ in rows
    }


def test_running_totals_of_numbered_rows_avoid_global_sort(spark, small_blocks):
    df = create_df(spark, ROW_SCHEMA, make_skewed_rows([*range(-50, 50), 2**62]))
    totals_df = running_totals(df, ["key"], ["time"], ["x"], numbered=True)
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        running_totals(df, ["key"], ["time"], ["x"])
    )
    assert "rangepartitioning" not in execute_and_get_plan(totals_df)


@pytest.mark.parametrize("numbered", [False, True])
@pytest.mark.parametrize("block_rows", [1, 3, 40, 10_000])
def test_lookback_is_independent_of_block_boundaries(
    spark, small_blocks, configure, block_rows, numbered
):
    configure(BLOCK_ROWS_SETTING, block_rows)
    rows = make_skewed_rows(range(-100, 100))
    lookback_df = with_lookback(
        create_df(spark, ROW_SCHEMA, rows),
        "key",
        ["time"],
        5,
        lambda window: {
            "seen": F.collect_list("time").over(window.rowsBetween(-5, -1))
        },
        numbered,
    )
    assert lookback_df.count() == len(rows)
    assert collect_by_key_and_time(lookback_df, "seen") == {
        (key, time): (sorted(t for k, t, _ in rows if k == key and t < time)[-5:],)
        for key, time, _ in rows
    }


@pytest.mark.parametrize(
    "spread",
    [
        lambda df: running_totals(df, ["key"], ["time"], ["x"]),
        lambda df: with_lookback(
            df, "key", ["time"], 1, lambda window: {"y": F.lag("x").over(window)}
        ),
        lambda df: trailing_sums(df, "key", "time", {"short": 10, "long": 100}, ["x"]),
    ],
    ids=["running", "lookback", "trailing"],
)
def test_hot_key_is_distributed_across_partitions(
    spark, small_blocks, configure, spread
):
    configure(BLOCK_ROWS_SETTING, 100)
    df = spark.range(20_000).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key", "id AS time", "id AS x"
    )
    partition_sizes = spread(df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000


def compute_expected_trailing_sums(rows, spans):
    return {
        (key, time): tuple(
            math.fsum(x or 0 for k, t, x in rows if k == key and 0 < time - t <= s)
            for s in spans
        )
        for key, time, _ in rows
    }


@pytest.mark.parametrize(
    "spans",
    [{"a": 1, "b": 6, "c": 42}, {"b": 7, "a": 5}, {"longer_than_the_data": 1000}],
)
def test_trailing_sums(spark, spans):
    rows = make_skewed_rows(range(-101, 101))
    sums_df = trailing_sums(
        create_df(spark, ROW_SCHEMA, rows), "key", "time", spans, ["x"]
    )
    assert sums_df.count() == len(rows)
    assert collect_by_key_and_time(
        sums_df, *(f"x_{name}" for name in spans)
    ) == compute_expected_trailing_sums(rows, spans.values())


@pytest.mark.parametrize(("unit", "seconds"), [(60_000_000, 3600), (250_000, 3)])
def test_trailing_sums_of_micros(spark, unit, seconds):
    rows = make_skewed_rows(
        [step * unit + jitter for step in range(-100, 100) for jitter in (-1, 0, 1)]
    )
    sums_df = trailing_sums_of_micros(
        create_df(spark, ROW_SCHEMA, rows), "key", "time", "span", seconds, ["x"]
    )
    assert sums_df.count() == len(rows)
    assert collect_by_key_and_time(sums_df, "x_span") == compute_expected_trailing_sums(
        rows, [seconds * 1_000_000]
    )


def test_large_value_does_not_cause_precision_loss_in_later_windows(spark):
    df = create_df(
        spark,
        "key string, time bigint, x double",
        [("k", 0, 1e300), ("k", 11, 0.01), ("k", 12, 5.0)],
    )
    sums_df = trailing_sums(df, "key", "time", {"short": 10, "long": 100}, ["x"])
    assert collect_sorted_tuples(sums_df, "time", "x_short", "x_long") == [
        (0, 0, 0),
        (11, 0, 1e300),
        (12, 0.01, 1e300),
    ]


def test_trailing_sums_preserve_precision_across_magnitudes(spark):
    rng = random.Random(4)
    rows = [
        ("k", time, rng.uniform(-0.2, 1) * 10 ** rng.choice([-2, 0, 2, 2, 6, 11, 19]))
        for time in range(400)
    ]
    df = create_df(spark, "key string, time bigint, x double", rows)
    sums = collect_by_key_and_time(
        trailing_sums(df, "key", "time", {"a": 2, "b": 400}, ["x"]), "x_a", "x_b"
    )
    for key_and_time, expected in compute_expected_trailing_sums(
        rows, [2, 400]
    ).items():
        assert sums[key_and_time] == pytest.approx(expected, rel=1e-14, abs=1e-12)


def test_trailing_distinct_counts(spark):
    rows = make_skewed_rows(list(range(-60, 60)) * 2)
    events_df = create_df(spark, ROW_SCHEMA, rows)
    counts_df = trailing_sums(
        events_df.select("key", "time").distinct(),
        "key",
        "time",
        {"n": 7},
        [],
        events_df,
    )
    assert collect_by_key_and_time(counts_df, "x_n") == {
        (key, time): (
            len({x for k, t, x in rows if k == key and 0 < time - t <= 7} - {None}),
        )
        for key, time, _ in rows
    }


def test_join_lookup_allows_aqe_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, NULL) AS key"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in execute_and_get_plan(joined_df)
    assert collect_sorted_tuples(joined_df.select("count").distinct()) == [
        (1,),
        (54_000,),
    ]


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_SETTING, 1000)
    for length, is_broadcast in ((1, True), (1000, False)):
        lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), length))
        joined_df = spark.range(100).join(broadcast_if_small(lookup_df), "id")
        assert ("BroadcastHashJoin" in execute_and_get_plan(joined_df)) == is_broadcast


def test_join_intervals(spark):
    times = [0, 0.000001, 59.999999, 60, 61, 3600, 10**7]
    intervals = [
        (-5, 0),
        (0, 60),
        (60, 60),
        (60, None),
        (61, 10),
        (-(10**9), 10**10),
        (10**8, None),
    ]
    joined_df = join_intervals(
        create_df(spark, "n int, time timestamp", enumerate(map(at, times))),
        "time",
        create_df(
            spark,
            "m int, start timestamp, end timestamp",
            [
                (m, at(start), None if end is None else at(end))
                for m, (start, end) in enumerate(intervals)
            ],
        ),
        "start",
        "end",
    )
    assert "NestedLoop" not in execute_and_get_plan(joined_df)
    assert collect_sorted_tuples(joined_df, "n", "m") == [
        (n, m)
        for n, time in enumerate(times)
        for m, (start, end) in enumerate(intervals)
        if start <= time < (math.inf if end is None else end)
    ]
