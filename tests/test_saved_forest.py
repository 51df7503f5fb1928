"""Tests for random forests loaded from a node table."""

import pytest

from riskflow.errors import InvalidModelError, MissingInputError, TooLargeError
from riskflow.models import saved_forest
from riskflow.models.saved_forest import SavedForest
from riskflow.schemas import FEATURES, FOREST_NODE_SCHEMA, to_ddl
from tests.support import NAN, SCORABLE, create_df, payments, collect_sorted_tuples


def split(node_id, feature, value, left, right, tree=0, fraud_share=0.5):
    threshold, match = (0.0, value) if isinstance(value, str) else (value, "")
    return (
        "v",
        tree,
        node_id,
        feature,
        threshold,
        match,
        left,
        right,
        1 - fraud_share,
        fraud_share,
    )


def make_leaf(node_id, fraud_share, tree=0):
    return "v", tree, node_id, "", 0.0, "", -1, -1, 1 - fraud_share, fraud_share


def load(spark, nodes, version="v"):
    return SavedForest.load(
        create_df(spark, to_ddl(FOREST_NODE_SCHEMA), nodes), version
    )


STUMP = [split(9, "amt", 10.0, 1, 2), make_leaf(1, 0.25), make_leaf(2, 0.75)]


def test_values_above_threshold_and_matching_categories_go_right(spark):
    forest = load(
        spark,
        [
            *STUMP,
            split(0, "state", "", 1, 2, tree=1),
            make_leaf(1, 0.0, tree=1),
            make_leaf(2, 1.0, tree=1),
        ],
    )
    rows = [(10.0, None), (10.0, " "), (10.01, "unseen"), (10.0, "")]
    scored_df = forest.score(
        payments(
            spark, [SCORABLE | {"amt": amt, "state": state} for amt, state in rows]
        )
    )
    assert collect_sorted_tuples(scored_df, "row_id", "score") == [
        (0, 0.125),
        (1, 0.125),
        (2, 0.375),
        (3, 0.625),
    ]


def test_explain_attributes_score_to_features_on_decision_path(spark):
    nodes = [
        split(0, "amt", 10.0, 1, 2),
        make_leaf(1, 0.25),
        split(2, "state", "XA", 3, 4, fraud_share=0.625),
    ]
    forest = load(spark, [*nodes, make_leaf(3, 0.5), make_leaf(4, 1.0)])
    payments_df = payments(
        spark,
        [SCORABLE, SCORABLE | {"amt": 11.0}, SCORABLE | {"amt": 11.0, "state": "XA"}],
    )
    explained_df = forest.explain(payments_df)
    assert collect_sorted_tuples(
        explained_df, "row_id", "base_points", "amt_points", "state_points"
    ) == [
        (0, 50, -25, 0),
        (1, 50, 12.5, -12.5),
        (2, 50, 12.5, 37.5),
    ]
    unused_columns = [
        f"{name}_points" for name in FEATURES if name not in ("amt", "state")
    ]
    assert set(collect_sorted_tuples(explained_df, *unused_columns)) == {
        (0,) * len(unused_columns)
    }


@pytest.mark.parametrize(
    ("nodes", "fault"),
    [
        (STUMP[:2], "missing"),
        ([*STUMP, make_leaf(2, 0.5)], "listed twice"),
        ([*STUMP, make_leaf(3, 0.5)], "no root or several"),
        ([split(0, "amt", 1.0, 1, 1), make_leaf(1, 0.5)], "two parents"),
        ([split(0, "amt", 1.0, 0, 1), make_leaf(1, 0.5)], "no root or several"),
        ([*STUMP, split(3, "amt", 1.0, 3, 4), make_leaf(4, 0.5)], "cannot be reached"),
        ([split(9, "zip", 1.0, 1, 2), *STUMP[1:]], "unusable"),
        ([split(9, "amt", NAN, 1, 2), *STUMP[1:]], "unusable"),
        ([*STUMP[:2], make_leaf(2, 1.5)], "unusable"),
        ([*STUMP[:2], make_leaf(2, NAN)], "unusable"),
    ],
)
def test_load_rejects_invalid_forest(spark, nodes, fault):
    with pytest.raises(InvalidModelError, match=fault):
        load(spark, nodes)


def test_load_raises_on_missing_version(spark):
    with pytest.raises(MissingInputError, match="other"):
        load(spark, STUMP, "other")


def test_load_rejects_forest_too_large_to_send_to_executors(spark, monkeypatch):
    monkeypatch.setattr(saved_forest, "MAX_NODES", 2)
    with pytest.raises(TooLargeError):
        load(spark, STUMP)
