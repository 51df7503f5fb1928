"""Test fitted sampling rates against their targets, using synthetic domains with distinct alphabets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.llm.domains import fit_domain_classifier
from riskflow.llm.mixing import (
    OTHER_SOURCES,
    sample_mixture,
    fit_mixture,
    tempered_source_weights,
    with_mixing_rates,
)
from riskflow.llm.queries import DOMAIN_WEIGHTS, mixing_rates
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import create_df, collect_sorted_tuples

DOMAIN_ALPHABETS = {"code": "{}();=", "prose": "aeiou", "tables": "0123"}


def generate_text(seed, *domains):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(DOMAIN_ALPHABETS[rng.choice(domains)], k=4))
        for _ in range(rng.randrange(20, 60))
    )


def get_domain(doc_id):
    return ["prose", "prose", "prose", "code", "code", "tables"][doc_id % 6]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, generate_text(n, get_domain(n))) for n in range(1200)]
    rows += [(n, generate_text(n, "code", "prose")) for n in range(1200, 1400)]
    source = F.when(F.col("doc_id") % 5 < 3, "big").when(
        F.col("doc_id") % 5 == 3, "small"
    )
    return documents(spark, rows, "rate", "copies", "row").withColumn("source", source)


@pytest.fixture(scope="module")
def classifier(spark, docs):
    label_rows = [(n, get_domain(n)) for n in range(600)] + [
        (1, None),
        (None, "code"),
        (9999, "unseen"),
    ]
    return fit_domain_classifier(
        docs,
        create_df(spark, "doc_id long, domain string", label_rows),
        rows_per_domain=80,
    )


def compute_rates_and_expected_tokens(docs, mixture):
    rates_pdf = with_mixing_rates(docs, mixture).toPandas()
    return rates_pdf, (rates_pdf.rate * rates_pdf.n_tokens).to_numpy() @ np.stack(
        rates_pdf.posteriors
    )


def test_classifier_is_accurate_on_held_out_texts_and_uncertain_on_mixed_domains(
    classifier,
):
    posteriors = classifier.posteriors(
        [generate_text(n, get_domain(n)).encode() for n in range(600, 900)]
    )
    assert [classifier.domains[index] for index in posteriors.argmax(axis=1)] == [
        get_domain(n) for n in range(600, 900)
    ]
    code_prob, prose_prob, _ = classifier.posteriors(
        [generate_text(n, "code", "prose").encode() for n in range(50)]
    ).mean(axis=0)
    assert min(code_prob, prose_prob) > 0.2


def test_expected_totals_meet_domain_and_source_targets(docs, classifier):
    weights = {"code": 2, "prose": 3, "tables": 5, "absent": 9}
    mixture = fit_mixture(
        docs,
        classifier,
        weights,
        {"big": 2, "small": 1, None: 1, "absent": 9},
        30_000,
        max_rate=2,
    )
    rates_pdf, domain_tokens = compute_rates_and_expected_tokens(docs, mixture)
    assert domain_tokens == pytest.approx(
        [6000, 9000, 15_000], abs=30
    ) and domain_tokens == pytest.approx(mixture.expected[:3])
    source_tokens = (
        (rates_pdf.rate * rates_pdf.n_tokens)
        .groupby(rates_pdf.source, dropna=False)
        .sum()
    )
    assert source_tokens.tolist() == pytest.approx([15_000, 7500, 7500], abs=30)
    assert (
        rates_pdf.rate.between(0, 2).all()
        and ((rates_pdf.copies - rates_pdf.rate).abs() < 1).all()
    )
    assert (rates_pdf.copies * rates_pdf.n_tokens).sum() == pytest.approx(
        30_000, rel=0.06
    )

    sampled_df = sample_mixture(docs.repartition(3), mixture)
    assert sampled_df.dtypes == docs.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(sampled_df, "doc_id")
    ] == sorted(rates_pdf.doc_id.repeat(rates_pdf.copies))


def test_rates_stay_in_range_when_constraints_are_active(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"prose": 1, "tables": 1}, {"big": 1, "small": 1}, max_rate=1
    )
    rates_pdf, (code_tokens, prose_tokens, table_tokens) = (
        compute_rates_and_expected_tokens(docs, mixture)
    )
    assert (
        len(mixture.directions) > 1
        and rates_pdf.rate.between(0, 1).all()
        and not rates_pdf.rate[rates_pdf.source.isna()].any()
    )
    assert (
        prose_tokens == pytest.approx(table_tokens, rel=0.01)
        and code_tokens < 0.01 * prose_tokens
    )


def test_small_sources_are_pooled_and_upsampling_is_capped(
    spark, classifier, monkeypatch
):
    monkeypatch.setattr("riskflow.llm.mixing.MAX_SOURCES", 2)
    source = F.when(F.col("doc_id") < 81, "big").otherwise(
        F.col("doc_id").cast("string")
    )
    docs = documents(spark, [(n, "aeio") for n in range(100)]).withColumn(
        "source", source
    )
    weights = tempered_source_weights(docs)
    assert weights == pytest.approx({"big": 9 / 28, OTHER_SOURCES: 1.5 * 0.19})
    rates_pdf, _ = compute_rates_and_expected_tokens(
        docs, fit_mixture(docs, classifier, {}, weights)
    )
    assert rates_pdf.rate[rates_pdf.source == "big"].sum() == pytest.approx(
        100 * weights["big"] / sum(weights.values())
    )


def test_unreachable_target_is_logged(docs, classifier, caplog, monkeypatch):
    monkeypatch.setattr("riskflow.llm.mixing._MAX_STEPS", 3)
    rates_pdf, _ = compute_rates_and_expected_tokens(
        docs,
        fit_mixture(
            docs.drop("source"), classifier, {"tables": 1}, n_tokens=10**6, max_rate=3
        ),
    )
    assert (
        rates_pdf.rate[rates_pdf.domain == "tables"] == 3
    ).all() and "misses a target" in caplog.text


def test_handles_edge_case_rows_and_empty_input(spark, classifier):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "aeio " * 300_000)] * 2]
    edge_case_df = documents(spark, rows, "domain", "posteriors").withColumn(
        "source", F.lit(None).cast("string")
    )
    rates_pdf, _ = compute_rates_and_expected_tokens(
        edge_case_df,
        fit_mixture(
            edge_case_df,
            classifier,
            {"prose": 1},
            tempered_source_weights(edge_case_df),
        ),
    )
    assert rates_pdf.rate.between(0, 4).all() and sorted(rates_pdf.n_tokens) == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        4,
        300_000,
        300_000,
    ]

    empty_df = edge_case_df.limit(0)
    empty_classifier = fit_domain_classifier(
        empty_df, create_df(spark, "doc_id long, domain string", [])
    )
    assert (
        sample_mixture(
            empty_df, fit_mixture(empty_df, empty_classifier, {"prose": 1})
        ).collect()
        == []
    )
    assert sample_mixture(
        edge_case_df,
        fit_mixture(edge_case_df, empty_classifier, {"prose": 1}, max_rate=1),
    ).count() == len(rows)


def test_sample_corpus_token_shares_match_domain_weights(spark, large_data_dir):
    rates_pdf = mixing_rates(spark, large_data_dir).toPandas()
    domain_tokens = (
        (rates_pdf.copies * rates_pdf.n_tokens).groupby(rates_pdf.domain).sum()
    )
    assert (domain_tokens / domain_tokens.sum()).to_dict() == pytest.approx(
        DOMAIN_WEIGHTS, abs=0.02
    )
