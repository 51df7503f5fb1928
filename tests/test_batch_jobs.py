"""Tests for the stored output and summary statistics of the batch jobs."""

import pytest

from riskflow.jobs.batch_scoring import score_history
from riskflow.jobs.publishing import backfill_minute_metrics
from riskflow.plans.catalog import sql_statements
from riskflow.plans.training.queries import train_model_job
from tests.support import (
    SCORABLE,
    AmountModel,
    at,
    connect_duckdb,
    make_message,
    messages,
    payments,
    collect_sorted_tuples,
)


def test_training_summary_accounts_for_all_records(spark, large_data_dir):
    summary = train_model_job(spark, large_data_dir).first()
    counts_sql = f"""
        SELECT count(*), count(*) FILTER (is_fraud = 0), count(*) FILTER (is_fraud = 1),
            count(*) FILTER (is_fraud IN (0, 1) AND isfinite(amt + lat + long + city_pop))
        FROM ({sql_statements()["ingest_csv_export"]})"""
    with connect_duckdb(large_data_dir) as conn:
        ((record_count, legit_count, fraud_count, usable_count),) = conn.sql(
            counts_sql
        ).fetchall()
    assert summary[:5] == (
        record_count,
        legit_count,
        fraud_count,
        legit_count / fraud_count,
        usable_count,
    )
    assert (
        summary.test_count
        == usable_count - summary.train_count
        == summary.tn + summary.fp + summary.fn + summary.tp
    )
    assert summary.test_count == pytest.approx(
        0.2 * usable_count, abs=2 * usable_count**0.5
    )
    assert summary.fraud_recall == summary.tp / (summary.tp + summary.fn)
    assert summary.num_trees in (30, 50) and summary.max_depth in (6, 8)
    assert summary.auc_roc > 0.8


def test_rescoring_overwrites_affected_days_and_reports_unscored_count(spark, tmp_path):
    def run_scoring(*rows):
        history_df = payments(
            spark,
            [SCORABLE | {"unix_time": time, "amt": amount} for time, amount in rows],
        )
        return score_history(history_df, AmountModel(), str(tmp_path))

    assert (
        run_scoring(
            (0, 1.0), (86_399, 2.0), (86_400, 3.0), (None, 4.0), (0, None)
        ).unscored_count
        == 1
    )
    rescored = run_scoring((5, 99.0))
    assert rescored.unscored_count == 0
    assert collect_sorted_tuples(rescored.decisions, "amt", "recommended_action") == [
        (3, "APPROVE"),
        (4, "APPROVE"),
        (99, "BLOCK"),
    ]


def test_backfill_overwrites_only_affected_days(spark, tmp_path):
    def run_backfill(*seconds):
        payloads = [
            {"fraud_status": "LOW_RISK", "processing_timestamp": at(s).isoformat()}
            for s in seconds
        ]
        archive_df = messages(
            spark,
            [
                make_message(offset, 0, payload)
                for offset, payload in enumerate(payloads)
            ],
        )
        return collect_sorted_tuples(
            backfill_minute_metrics(archive_df, str(tmp_path)),
            "window_start",
            "transaction_count",
        )

    assert run_backfill(0, 59.999999, 60, 86_400) == [
        (at(0), 2),
        (at(60), 1),
        (at(86_400), 1),
    ]
    assert run_backfill(120) == [(at(120), 1), (at(86_400), 1)]
