"""Tests for shuffling records from text batches (slabs) into buckets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskflow.llm.arrays import mix64
from riskflow.llm.packets import Buckets, as_records
from tests.llm.support import documents, prose
from tests.support import execute_and_get_plan, collect_sorted_tuples


def test_packets_are_shuffled_once_and_distributed_across_all_partitions(spark):
    docs = documents(spark, [(1, prose(1, 300_000))])
    buckets = Buckets.for_texts(docs, lambda records: records[0])
    packets = buckets.scatter(
        docs, lambda slab: as_records(mix64(np.arange(10_000)), -7)
    )
    totals_df = buckets.gather(
        packets, lambda records: pa.table({"total": [records[1].sum()]}), "total long"
    )
    assert execute_and_get_plan(totals_df).count("Exchange") == 1
    totals, partition_ids = zip(
        *totals_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert sum(totals) == -70_000 and set(partition_ids) == set(range(buckets.n_tasks))


def test_scatter_is_deterministic_on_retry_and_multi_stage_shuffle_is_lossless(
    spark, small_slabs
):
    def build_records(slab):
        return as_records(mix64(slab.doc_ids % 50), slab.doc_ids, slab.number)

    def build_bucket_table(records):
        return pa.table(
            {
                "doc_id": records[1],
                "bucket": np.full(records.shape[1], records[0].min()),
            }
        )

    docs = documents(spark, [(n, prose(n, 100)) for n in range(-200, 200)]).coalesce(1)
    buckets = Buckets.for_texts(docs, lambda records: records[0])
    packets = buckets.scatter(docs, build_records)
    assert buckets.bits > buckets.fan_out_bits
    assert collect_sorted_tuples(packets) == collect_sorted_tuples(
        buckets.scatter(docs.sortWithinPartitions(F.rand()), build_records)
    )
    gathered_rows = collect_sorted_tuples(
        buckets.gather(packets, build_bucket_table, "doc_id long, bucket long")
    )
    assert [doc_id for doc_id, _ in gathered_rows] == list(range(-200, 200))
    assert len({(doc_id % 50, bucket) for doc_id, bucket in gathered_rows}) == 50
