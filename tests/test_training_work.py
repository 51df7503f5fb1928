"""Tests that training reuses computation across fits without changing the fitted models."""

from uuid import uuid4

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from riskflow.models import experiments
from riskflow.runtime import cached
from tests.support import SCORABLE, payments, collect_sorted_tuples

ROW_COUNT = 300


@pytest.fixture(scope="module")
def history(spark):
    """Return three months of synthetic payments, with fraud labels scattered enough to require deep trees."""
    rows = [
        {
            "amt": float(i % 97),
            "state": ["XA", "XB", None][i % 3],
            "is_fraud": int(i % 7 == 0),
            "unix_time": 25_000 * i,
        }
        for i in range(ROW_COUNT)
    ]
    return payments(spark, [SCORABLE | row for row in rows])


def with_row_counter(df, accumulator):
    @F.udf("boolean")
    def count_row(*_):
        accumulator.add(1)
        return True

    # Pass a unique literal so the Spark optimizer does not merge identical filters.
    return df.filter(count_row("row_id", F.lit(uuid4().hex)))


@pytest.fixture
def encoded_rows(spark, monkeypatch):
    """Return an accumulator that counts input rows to the first text encoding stage."""
    accumulator = spark.sparkContext.accumulator(0)
    original_transform = SQLTransformer.transform
    monkeypatch.setattr(
        SQLTransformer,
        "transform",
        lambda stage, df: original_transform(stage, with_row_counter(df, accumulator)),
    )
    return accumulator


def scores(model, df):
    return collect_sorted_tuples(model.score(df), "row_id", "score")


def test_cached_unpersists_only_when_outermost_context_exits_even_on_error(spark):
    df = spark.range(7)
    with pytest.raises(ValueError, match="made to fail"), cached(df):
        with cached(df):
            assert df.count() == 7
        assert df.storageLevel.useMemory
        raise ValueError("made to fail")
    assert not df.storageLevel.useMemory


def test_imbalance_strategies_with_same_training_rows_share_encoding(
    history, encoded_rows
):
    fit_counts = dict(
        collect_sorted_tuples(
            experiments.compare_imbalance_strategies(history), "strategy", "fit_count"
        )
    )
    fit_transform_row_count = 2 * (
        fit_counts["none"] + fit_counts["undersample"] + fit_counts["oversample"]
    )
    assert encoded_rows.value == fit_transform_row_count + 4 * (
        ROW_COUNT - fit_counts["none"]
    )


def test_baseline_and_engineered_feature_forests_share_text_encoding(
    history, encoded_rows
):
    scored_rows = experiments.compare_engineered_features(history).collect()
    fit_transform_row_count = 3 * sum(row.split == "train" for row in scored_rows)
    assert (
        len(scored_rows) == ROW_COUNT
        and encoded_rows.value == fit_transform_row_count + ROW_COUNT
    )
