"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. ``sf_dir`` is the directory
containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage handles text of any length without
truncation, passes extra columns through regardless of name, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from riskflow.llm.decontamination import decontaminate
from riskflow.llm.jaccard_join import drop_near_duplicates
from riskflow.llm.mixing import sample_mixture
from riskflow.llm.queries import fit_corpus_mixture, fit_corpus_toxicity_model
from riskflow.llm.sharding import repartition_by_shard, assign_shards
from riskflow.llm.toxicity import drop_toxic
from riskflow.sources.tables import read_table
from riskflow.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic.

    Each row is classified on its full text only, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_toxic(
        docs, fit_corpus_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates.

    One row is kept per id. Rows with null text, no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and strip benchmark passages from the rest.

    Each row is checked independently on its full text. Rows with no overlap, including null texts, are unchanged.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains and sources. Nothing is upsampled, as that would reintroduce duplicates.

    A null source forms its own group, and null languages are excluded from classifier training. Null and empty texts
    count as zero tokens but are sampled normally. Duplicate rows are kept or dropped together.
    """
    return sample_mixture(
        docs,
        fit_corpus_mixture(docs, read_table(spark, sf_dir, "labels"), max_rate=1.0),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``slot`` and ``shard``, then repartition by shard.

    Assignment depends only on the id, so equal or null ids share a shard. Both columns are overwritten if present.
    """
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, keeping each result as Parquet in shared storage until the next stage has consumed it."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(previous_docs)
    return docs
