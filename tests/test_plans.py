"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from riskflow.models.saved_forest import SERVING_VERSION, SavedForest
from riskflow.operators.tier_metrics import minute_metrics, filter_tiered_decisions
from riskflow.plans.catalog import all_queries
from riskflow.sources.exports import parse_valid_records
from riskflow.sources.tables import read_table
from riskflow.streaming.scorer import Scorer
from tests.support import get_current_plan


@pytest.fixture
def plan(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: get_current_plan(all_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("risk_decisions", 0, "sample_id model_version probability prediction"),
        ("stable_train_test_split", 0, "row_id trans_num"),
        ("undersample_legitimate", 0, "row_id is_fraud amt"),
        ("time_and_age_features", 0, "row_id trans_date_trans_time dob"),
        ("classification_metrics", 1, "model_version is_fraud prediction"),
        ("card_spending_baseline", 1, "row_id cc_num unix_time amt"),
        ("card_velocity_features", 4, "row_id cc_num unix_time amt"),
    ],
)
def test_query_prunes_columns_and_has_expected_shuffle_count(
    plan, name, shuffles, columns
):
    plan_text = plan(name)
    scanned_columns = {
        column
        for scan in re.findall(r"ReadSchema: (.*)", plan_text)
        for column in re.findall(r"(\w+):", scan)
    }
    assert scanned_columns == set(columns.split())
    assert plan_text.count("Exchange ") == shuffles


def test_label_filter_is_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: \[.*In\(is_fraud, \[0,1\]\)", plan("threshold_sweep")
    )


def test_offset_audit_prunes_value_column(plan):
    assert "value" not in plan("offset_gap_audit")


@pytest.mark.parametrize(
    "name", ["card_velocity_features", "merchant_velocity_features"]
)
def test_trailing_windows_share_one_window_operator(plan, name):
    assert plan(name).count("Window [") == 1


def test_top_risk_limit_is_applied_before_first_shuffle(plan):
    before_first_shuffle = plan("top_risk_transactions").rpartition("Exchange ")[2]
    assert "WindowGroupLimit" in before_first_shuffle


def test_filters_do_not_duplicate_csv_parsing(spark, data_dir):
    records_df = parse_valid_records(
        read_table(spark, data_dir, "export_lines")
    ).filter("amt > 0 AND is_fraud = 1")
    assert get_current_plan(records_df).count("from_csv") == 1


def test_scoring_has_one_fallback_json_parse_and_evaluates_forest_once(spark, data_dir):
    forest = SavedForest.load(
        read_table(spark, data_dir, "forest_nodes"), SERVING_VERSION
    )
    decisions_df = Scorer(forest).decisions(read_table(spark, data_dir, "raw_messages"))
    assert "Exchange" not in get_current_plan(decisions_df)
    for df in (
        decisions_df,
        minute_metrics(filter_tiered_decisions(decisions_df), "broker_timestamp"),
    ):
        assert (
            get_current_plan(df).count("from_json"),
            get_current_plan(df).count("ArrowEvalPython"),
        ) == (2, 1)
