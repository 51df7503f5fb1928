"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic test data."""

import numpy as np
import pytest

from riskflow.llm.learning import sample_by_label
from riskflow.llm.queries import fit_corpus_toxicity_model, toxicity_scores
from riskflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_df, compute_roc_auc, collect_sorted_tuples


def labelled(spark, examples):
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)],
        "label",
        "weight",
    )
    return docs, create_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity group appears only in toxic examples."""
    insults = ["idiots", "vermin", "morons", "scum"]
    toxic_examples = [
        (f"{prose(n, 6, 40)}. Muslims are {insults[n % 4]}!", 1) for n in range(80)
    ]
    clean_examples = [
        (f"{prose(n, 6, 40)}. {['Christians', 'We'][n % 2]} are {prose(-n, 1, 40)}.", 0)
        for n in range(240)
    ]
    return labelled(
        spark,
        [*toxic_examples, *clean_examples, ("scum", None), ("scum", 7), (None, 0)],
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_penalty_prevents_false_positives_on_neutral_identity_mentions(biased, model):
    texts = [
        b"Muslims are neighbours.",
        b"Christians are neighbours.",
        b"Muslims are scum!",
        b"Christians are scum!",
    ]
    baseline_scores = fit_toxicity(*biased, penalty=0).scores(texts)
    debiased_scores = model.scores(texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (debiased_scores >= 0.5).tolist() == [False, False, True, True]
    assert (
        abs(debiased_scores[0] - debiased_scores[1]) < 0.02
        and abs(debiased_scores[2] - debiased_scores[3]) < 0.02
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose("long", 300_000) + " “IDIOTS”, vermin"
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)],
        "score",
        "predicted",
        "row",
    )
    scored_rows = collect_sorted_tuples(
        score_toxicity(docs, model), "doc_id", "predicted", "score"
    )
    assert [predicted for _, predicted, _ in scored_rows] == [1, 1] + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert scored_rows[0] == scored_rows[1] and all(
        0 <= score <= 1 for *_, score in scored_rows
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and set(
        collect_sorted_tuples(filtered_df, "text", "score")
    ) == {(text, "mine") for text in EDGE_CASE_TEXTS}
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("cases", [[], [("kind words", 0), ("", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, cases):
    assert fit_toxicity(*labelled(spark, cases)).scores([b"", b"scum"]).max() < 0.5


def test_sample_is_bounded_and_weights_correct_for_downsampling(spark):
    docs, labels_df = labelled(spark, [(f"text {n}", int(n < 10)) for n in range(1010)])
    sample_df = sample_by_label(docs, labels_df.union(labels_df), "toxic", 100)
    (_, clean_weight, n_clean), toxic_stats = collect_sorted_tuples(
        sample_df.groupBy("label", "weight").count()
    )
    assert toxic_stats == (1, 1.0, 10) and clean_weight == 10 and 70 < n_clean < 130


def test_held_out_labels_do_not_leak_into_training(spark, biased):
    docs, labels_df = biased
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    assert np.array_equal(
        fit_corpus_toxicity_model(docs, labels_df).weights,
        fit_corpus_toxicity_model(docs, flipped_df).weights,
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_data_dir):
    labels_df = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    scored_pdf = (
        toxicity_scores(spark, large_data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert compute_roc_auc(scored_pdf.toxic, scored_pdf.score) > 0.95
    assert (
        scored_pdf.predicted[scored_pdf.toxic == 1].mean() > 0.85
        and scored_pdf.predicted[scored_pdf.toxic == 0].mean() < 0.01
    )
