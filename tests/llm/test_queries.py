"""Test the corpus queries against their reference SQL, and the pipeline end to end."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskflow.llm import queries
from riskflow.llm.sql import statement
from riskflow.runtime import CHECKPOINT_SETTING
from riskflow.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, corpus_database, documents, prose
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    "name",
    [
        "substring_dedup",
        "benchmark_contamination",
        "near_duplicate_components",
        "near_duplicate_links",
        "warc_round_trip",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with corpus_database(data_dir) as database:
        expected = database.sql(statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10**6),
        (-1, "twice"),
        (-1, "twice"),
        (None, "no id"),
        (-2, prose(1, 100_000)),
    ]
    edge_case_df = documents(
        spark, edge_case_rows, "row", "score", "rate", "spans", "component_id"
    )
    docs = read_table(spark, data_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = collect_sorted_tuples(
            docs.filter(F.isnotnull("doc_id")), "doc_id"
        )

    with corpus_database(data_dir) as database:

        def get_expected_ids(input_stage, query_name, condition):
            input_sql = f"SELECT DISTINCT * FROM '{tmp_path}/{input_stage}/*.parquet' WHERE doc_id IS NOT NULL"
            database.execute(f"CREATE OR REPLACE VIEW documents AS {input_sql}")
            return database.sql(
                f"SELECT doc_id FROM ({statement(query_name)}) WHERE {condition} ORDER BY 1"
            ).fetchall()

        clean_ids, toxic_ids = (
            set(
                database.sql(
                    f"SELECT doc_id FROM labels WHERE toxic = {label}"
                ).fetchall()
            )
            for label in (0, 1)
        )
        assert len(clean_ids - set(ids_by_stage["toxicity"])) < 0.01 * len(clean_ids)
        assert len(toxic_ids - set(ids_by_stage["toxicity"])) > 0.7 * len(toxic_ids)
        assert ids_by_stage["near_duplicates"] == get_expected_ids(
            "toxicity", "near_duplicate_components", "doc_id = component_id"
        )
        assert ids_by_stage["decontamination"] == get_expected_ids(
            "near_duplicates", "benchmark_contamination", "NOT contaminated"
        )
    assert set() < set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert len(set(ids_by_stage["mixing"])) == len(ids_by_stage["mixing"])
    assert (
        ids_by_stage["sharding"] == ids_by_stage["mixing"]
        and docs.filter("shard IS NULL").isEmpty()
    )


def test_empty_corpus_returns_no_rows_and_keeps_only_final_checkpoint(
    spark, data_dir, tmp_path
):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, data_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "shard" in result_df.columns
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
