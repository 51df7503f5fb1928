"""Tests for Maglev lookup table balance and stability, and for shard assignment."""

from collections import Counter

import pytest

from riskflow.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_maglev_table,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import execute_and_get_plan, collect_sorted_tuples


@pytest.mark.parametrize(
    ("n_shards", "size"), [(1, 2), (7, 7), (3, 101), (128, TABLE_SIZE)]
)
def test_slots_are_balanced_across_shards(n_shards, size):
    slot_counts = Counter(build_maglev_table(n_shards, size))
    assert set(slot_counts) == set(range(n_shards)) and slot_counts.total() == size
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_adding_shard_reassigns_few_slots():
    n_reassigned = sum(
        before != after
        for before, after in zip(build_maglev_table(50), build_maglev_table(51))
    )
    assert n_reassigned / TABLE_SIZE < 1.5 / 51


@pytest.mark.parametrize(
    ("n_shards", "size"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_sizes(n_shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(n_shards, size)


def test_assigned_shards_match_lookup_table(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "x"),
        (-(2**63), ""),
    ]
    sharded_df = assign_shards(documents(spark, rows, "Shard", "slot"), 5, size=101)
    lookup_table = build_maglev_table(5, 101)
    assert sharded_df.columns == ["doc_id", "text", "slot", "extra.note", "shard"]
    assert all(
        lookup_table[slot] == shard
        for slot, shard in collect_sorted_tuples(sharded_df, "slot", "shard")
    )
    assert sharded_df.count() == len(rows) and len(
        set(collect_sorted_tuples(sharded_df, "doc_id", "shard"))
    ) == len(dict(rows))
    assert assign_shards(documents(spark, [])).collect() == []


def test_int_and_bigint_ids_map_to_same_shard(spark):
    ids_df = spark.range(-20, 20, numPartitions=1)
    int_df, bigint_df = (
        assign_shards(ids_df.selectExpr(f"{dtype}(id) AS doc_id"), 5, size=101)
        for dtype in ("int", "bigint")
    )
    assert collect_sorted_tuples(int_df) == collect_sorted_tuples(bigint_df)


def test_shard_assignment_avoids_shuffles_and_python_udfs(spark, data_dir):
    plan = execute_and_get_plan(
        assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "Arrow", "RDD")
    )


def test_written_shards_are_balanced_and_contain_all_rows(spark, tmp_path):
    write_shards(spark.range(20_000).toDF("doc_id"), f"{tmp_path}/shards", n_shards=4)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert written_df.select("doc_id").distinct().count() == 20_000
    assert all(
        4700 < count < 5300
        for _, count in collect_sorted_tuples(written_df.groupBy("shard").count())
    )
