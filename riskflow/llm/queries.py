"""Predefined corpus queries. Each applies one operator to a whole table using its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.decontamination import find_contamination
from riskflow.llm.domains import fit_domain_classifier
from riskflow.llm.jaccard_join import jaccard_join, near_duplicate_groups
from riskflow.llm.main_text import with_main_text
from riskflow.llm.mixing import (
    MAX_RATE,
    Mixture,
    fit_mixture,
    tempered_source_weights,
    with_mixing_rates,
)
from riskflow.llm.sharding import assign_shards
from riskflow.llm.substring_dedup import remove_repeated_passages
from riskflow.llm.token_counts import with_token_counts
from riskflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from riskflow.llm.warc import read_records, write_archives
from riskflow.runtime import new_scratch_dir
from riskflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
LOW_QUALITY = "low quality"
# Target token shares: high-quality text by language, plus a small share of low-quality text.
DOMAIN_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.11, LOW_QUALITY: 0.02}


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its storage shard."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier documents, and hash the remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_corpus_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, and hash the ids of the matched items."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each domain and source its target token share."""
    docs = read_table(spark, data_dir, "documents")
    rates_df = with_mixing_rates(
        docs, fit_corpus_mixture(docs, read_table(spark, data_dir, "labels"))
    )
    posterior = F.array_max("posteriors").alias("posterior")
    return rates_df.select(
        "doc_id", "source", "domain", posterior, "n_tokens", "rate", "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it matches directly."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back through the index."""
    index = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_dir(spark, "page-archives")
    )
    return read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def fit_corpus_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the corpus toxicity classifier, holding out 20% of the labels for evaluation."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def fit_corpus_mixture(
    docs: DataFrame, labels: DataFrame, max_rate: float = MAX_RATE
) -> Mixture:
    """Train a domain classifier on the labels, then fit rates to ``DOMAIN_WEIGHTS`` and tempered source weights."""
    labelled_df = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    classifier = fit_domain_classifier(
        docs, labelled_df.select("doc_id", domain.alias("domain"))
    )
    return fit_mixture(
        docs,
        classifier,
        DOMAIN_WEIGHTS,
        tempered_source_weights(docs),
        max_rate=max_rate,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
