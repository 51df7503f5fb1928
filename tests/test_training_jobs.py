"""End-to-end tests for the training and feedback jobs, covering outputs and cleanup."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskflow.errors import TrainingDataError
from riskflow.jobs import promotion
from riskflow.jobs.promotion import ServingModel
from riskflow.jobs.train import train_on_export
from riskflow.plans.catalog import sql_statements
from riskflow.plans.training.queries import FEEDBACK_CUTOFF, retrain_and_promote_job
from riskflow.runtime import CHECKPOINT_SETTING
from riskflow.sources.exports import bad_lines
from riskflow.sources.tables import read_parquet, read_table, table_path
from tests.support import (
    SCORABLE,
    connect_duckdb,
    payments,
    compute_roc_auc,
    collect_sorted_tuples,
)


def list_scratch_paths(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    return set(checkpoint_dir.glob("*")) | set(checkpoint_dir.glob("*/rdd-*"))


def test_training_writes_reports_cleans_up_checkpoints_and_is_partition_independent(
    spark, data_dir, tmp_path, configure, caplog
):
    lines = (
        pq.read_table(table_path(data_dir, "export_lines"))
        .sort_by("line_id")["line"]
        .to_pylist()
    )
    (tmp_path / "export.csv").write_text("\n".join(lines), encoding="utf-8")
    initial_scratch_paths = list_scratch_paths(spark)
    summaries = []
    for max_partition_bytes in (1 << 27, 50_000):
        configure("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        paths = [f"{tmp_path}/{name}" for name in ("export.csv", "model", "reports")]
        summaries += collect_sorted_tuples(train_on_export(spark, *paths))
    assert (
        summaries[0] == pytest.approx(summaries[1])
        and list_scratch_paths(spark) == initial_scratch_paths
    )

    bad_line_count = bad_lines(read_table(spark, data_dir, "export_lines")).count()
    assert (
        read_parquet(spark, f"{tmp_path}/reports/bad_lines").count()
        == bad_line_count
        > 0
    )
    assert f"{bad_line_count} bad lines" in caplog.text
    assert read_parquet(spark, f"{tmp_path}/reports/sample_predictions").count() == 10


def test_feedback_job_evaluates_both_models_on_confirmed_payments_since_cutoff(
    spark, data_dir
):
    result = (
        retrain_and_promote_job(spark, data_dir)
        .toPandas()
        .sort_values("transaction_id")
    )
    with connect_duckdb(data_dir) as conn:
        live_rows = conn.sql(sql_statements()["confirmed_live_payments"]).fetchall()
        valid_count_sql = """
            SELECT count(*) FROM card_transactions WHERE is_fraud IN (0, 1) AND isfinite(amt + lat + long + city_pop)
        """
        [(history_count,)] = conn.sql(valid_count_sql).fetchall()
    holdout_labels = sorted(row[:2] for row in live_rows if row[2] >= FEEDBACK_CUTOFF)
    assert list(zip(result.transaction_id, result.is_fraud)) == holdout_labels
    assert set(result.train_count) == {
        history_count + len(live_rows) - len(holdout_labels)
    }
    for role in ("serving", "retrained"):
        assert result[f"{role}_auc"].to_numpy() == pytest.approx(
            compute_roc_auc(result.is_fraud, result[f"{role}_score"])
        )
    assert (result.is_promoted == (result.retrained_auc > result.serving_auc)).all()
    assert result.retrained_auc.min() > 0.8


def test_serving_model_is_replaced_only_when_retraining_succeeds_and_improves_auc(
    spark, data_dir, tmp_path
):
    def retrain(input_dfs, cutoff=FEEDBACK_CUTOFF):
        return promotion.retrain_and_promote(
            *input_dfs, cutoff, record_path, f"{tmp_path}/models", f"{tmp_path}/reports"
        )

    table_names = "card_transactions", "scored_messages", "confirmed_labels"
    tables = [read_table(spark, data_dir, name) for name in table_names]
    constant_score_nodes_df = read_table(spark, data_dir, "forest_nodes").withColumn(
        "fraud_weight", F.col("legit_weight")
    )
    constant_score_nodes_df.write.parquet(f"{tmp_path}/nodes")
    initial_model = ServingModel(f"{tmp_path}/nodes", "rf_v1", is_node_table=True)
    record_path = f"{tmp_path}/serving"
    initial_model.record(spark, record_path)
    initial_scratch_paths = list_scratch_paths(spark)

    with pytest.raises(TrainingDataError, match="no fraud"):
        retrain(
            [payments(spark, [SCORABLE | {"is_fraud": 0}]), *tables[1:]],
            FEEDBACK_CUTOFF - timedelta(days=9),
        )
    assert ServingModel.recorded(spark, record_path) == initial_model

    assert retrain(tables).first().is_promoted
    promoted_model = ServingModel.recorded(spark, record_path)
    rerun_result = retrain(tables).first()
    assert (
        rerun_result.serving_auc == pytest.approx(rerun_result.retrained_auc)
        and not rerun_result.is_promoted
    )
    assert (
        ServingModel.recorded(spark, record_path) == promoted_model != initial_model
        and list_scratch_paths(spark) == initial_scratch_paths
    )
    assert collect_sorted_tuples(
        read_parquet(spark, f"{tmp_path}/reports/verdict"), "role", "serves_next"
    ) == [
        ("retrained", False),
        ("serving", True),
    ]
