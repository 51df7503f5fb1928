"""End-to-end CLI tests, from CSV ingestion to the jobs downstream of the scorer."""

import pyarrow.parquet as pq
import pytest

from riskflow.cli import main
from riskflow.schemas import WINDOW_METRICS_SCHEMA
from riskflow.sources.exports import HEADER
from riskflow.sources.messages import parse_messages
from riskflow.sources.tables import read_parquet, table_path
from riskflow.sources.topics import FolderTopic
from tests.support import collect_sorted_tuples


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session and returns its exit status."""
    monkeypatch.setattr("riskflow.cli.build_session", lambda _: spark)

    def run_command(*args, **options):
        flags = [
            token
            for name, value in options.items()
            for token in (f"--{name.replace('_', '-')}", str(value))
        ]
        return main([*map(str, args), *flags])

    return run_command


@pytest.fixture
def export(data_dir, tmp_path):
    lines = (
        pq.read_table(table_path(data_dir, "export_lines"))
        .sort_by("line_id")["line"]
        .to_pylist()
    )
    (tmp_path / "export.csv").write_text("\n".join(lines), encoding="utf-8")
    return tmp_path / "export.csv"


def test_train_score_and_alert_end_to_end(spark, run, export, data_dir, tmp_path):
    model_dir = tmp_path / "model"
    reports_dir = tmp_path / "reports"
    decisions_dir = tmp_path / "decisions"
    assert run("train", export, model=model_dir, reports=reports_dir) == 0
    summary = read_parquet(spark, f"{reports_dir}/summary").first()
    confusion_rows = collect_sorted_tuples(
        read_parquet(spark, f"{reports_dir}/confusion_matrix"),
        "actual_label",
        "predicted_label",
        "row_count",
    )
    assert [count for *_, count in confusion_rows] == [
        summary.tn,
        summary.fp,
        summary.fn,
        summary.tp,
    ]
    assert (1, summary.fraud_count) in collect_sorted_tuples(
        read_parquet(spark, f"{reports_dir}/class_counts"), "is_fraud", "row_count"
    )
    assert read_parquet(spark, f"{reports_dir}/null_counts").count() == 23

    topics = {
        "events": table_path(data_dir, "raw_messages"),
        "decisions": decisions_dir,
        "metrics": tmp_path / "metrics",
    }
    assert (
        run("score", "--catch-up", model=model_dir, checkpoint=tmp_path / "a", **topics)
        == 0
    )
    assert (
        run(
            "alerts",
            "--catch-up",
            decisions=decisions_dir,
            output=tmp_path / "alerts",
            checkpoint=tmp_path / "b",
        )
        == 0
    )
    blocked_count = (
        FolderTopic(str(decisions_dir))
        .read(spark)
        .filter("""string(value) LIKE '%"BLOCK"%'""")
        .count()
    )
    assert FolderTopic(f"{tmp_path}/alerts").read(spark).count() == blocked_count > 0

    history_path = table_path(data_dir, "card_transactions")
    nodes_path = tmp_path / "nodes"
    assert (
        run(
            "export-forest",
            history_path,
            model=model_dir,
            model_version="july",
            output=nodes_path,
        )
        == 0
    )
    assert (
        run(
            "evaluate",
            history_path,
            forest=nodes_path,
            model_version="july",
            output=tmp_path / "quality",
        )
        == 0
    )


def test_batch_commands(spark, run, export, data_dir, tmp_path, capsys):
    history_path = table_path(data_dir, "card_transactions")
    forest_path = table_path(data_dir, "forest_nodes")
    quarantine_dir = tmp_path / "aside"
    assert (
        run("ingest", export, output=tmp_path / "typed", quarantine=quarantine_dir) == 0
    )
    assert (
        run(
            "merge",
            export,
            output=tmp_path / "history",
            quarantine=quarantine_dir,
            start_from=history_path,
        )
        == 0
    )
    assert (
        run(
            "score-history",
            tmp_path / "history",
            forest=forest_path,
            output=tmp_path / "scored",
        )
        == 0
    )
    assert (
        run(
            "evaluate",
            tmp_path / "history",
            forest=forest_path,
            model_version="rf_v2",
            output=tmp_path / "quality",
        )
        == 0
    )
    assert (
        run(
            "backfill",
            table_path(data_dir, "scored_messages"),
            output=tmp_path / "minutes",
        )
        == 0
    )
    assert (
        run("query", "class_distribution", data_dir, output=tmp_path / "classes") == 0
    )
    assert run("publish", tmp_path / "quality", tmp_path / "topic") == 0
    for output in (
        "typed",
        "history",
        "scored",
        "quality",
        "minutes",
        "classes",
        "topic",
    ):
        assert not read_parquet(spark, f"{tmp_path}/{output}").isEmpty()

    assert (
        run(
            "train",
            history=tmp_path / "history",
            model=tmp_path / "model",
            reports=tmp_path / "reports",
        )
        == 0
    )
    capsys.readouterr()
    assert run("locate", tmp_path / "history") == 0
    stored_count = sum(
        spark.read.parquet(path).count()
        for path in capsys.readouterr().out.splitlines()
    )
    assert (
        stored_count
        == read_parquet(spark, f"{tmp_path}/reports/summary").first().record_count
    )


@pytest.mark.parametrize(
    ("command", "inputs"),
    [
        ("dead-letters", {"events": "raw_messages"}),
        ("live-metrics", {"events": "raw_messages", "forest": "forest_nodes"}),
        ("encoded-events", {"events": "raw_messages", "history": "card_transactions"}),
        ("running-totals", {"decisions": "scored_messages"}),
        ("event-time-metrics", {"decisions": "scored_messages"}),
        (
            "decision-quality",
            {"decisions": "scored_messages", "labels": "confirmed_labels"},
        ),
        ("relay", {"decisions": "scored_messages", "sessions": "viewer_sessions"}),
    ],
)
def test_stream_commands(spark, run, awkward_dir, tmp_path, command, inputs):
    paths = {option: table_path(awkward_dir, table) for option, table in inputs.items()}
    assert (
        run(
            command,
            "--catch-up",
            output=tmp_path / "output",
            checkpoint=tmp_path / "progress",
            **paths,
        )
        == 0
    )
    assert not read_parquet(spark, f"{tmp_path}/output").isEmpty()
    if command == "event-time-metrics":
        assert run("late-messages", tmp_path / "progress", tmp_path / "output") == 0


def test_evaluate_loads_serving_model_after_retraining(
    spark, run, awkward_dir, tmp_path
):
    history_path = table_path(awkward_dir, "card_transactions")
    serving_path = tmp_path / "serving"
    forest_path = table_path(awkward_dir, "forest_nodes")
    assert (
        run(
            "serve",
            forest_path,
            "--node-table",
            model_version="rf_v2",
            serving=serving_path,
        )
        == 0
    )
    inputs = {"archive": "scored_messages", "labels": "confirmed_labels"}
    paths = {option: table_path(awkward_dir, table) for option, table in inputs.items()}
    paths |= {
        "serving": serving_path,
        "models": tmp_path / "models",
        "reports": tmp_path / "reports",
    }
    assert run("retrain", history_path, cutoff="2024-08-01T22:00", **paths) == 0
    assert (
        run("evaluate", history_path, serving=serving_path, output=tmp_path / "quality")
        == 0
    )
    selected_model_df = read_parquet(spark, f"{tmp_path}/reports/verdict").filter(
        "serves_next"
    )
    assert collect_sorted_tuples(
        read_parquet(spark, f"{tmp_path}/quality"), "model_version"
    ) == collect_sorted_tuples(selected_model_df, "model_version")


def test_train_and_score_with_cards(spark, run, awkward_dir, tmp_path):
    model_paths = {"model": tmp_path / "model", "cards": tmp_path / "cards"}
    assert (
        run(
            "train-with-cards",
            table_path(awkward_dir, "card_transactions"),
            **model_paths,
        )
        == 0
    )
    paths = {name: tmp_path / name for name in ("decisions", "output", "checkpoint")}
    assert (
        run(
            "score-with-cards",
            "--catch-up",
            events=table_path(awkward_dir, "raw_messages"),
            **model_paths,
            **paths,
        )
        == 0
    )
    published_df = FolderTopic(f"{tmp_path}/decisions").read(spark)
    assert published_df.count() == read_parquet(spark, f"{tmp_path}/output").count() > 0


def test_risk_thresholds_and_timestamp_source_are_configurable(
    spark, run, awkward_dir, tmp_path
):
    inputs = {
        "events": table_path(awkward_dir, "raw_messages"),
        "forest": table_path(awkward_dir, "forest_nodes"),
    }
    outputs = {"metrics": tmp_path / "metrics", "checkpoint": tmp_path / "progress"}
    thresholds = {"fraud_above": 100, "medium_risk_above": 0}
    assert (
        run(
            "score-metrics",
            "--catch-up",
            "--by-arrival",
            **inputs,
            **outputs,
            **thresholds,
        )
        == 0
    )
    metrics_df = parse_messages(
        FolderTopic(f"{tmp_path}/metrics").read(spark), WINDOW_METRICS_SCHEMA
    )
    assert {
        (start.year, tier)
        for start, tier in collect_sorted_tuples(
            metrics_df, "window_start", "fraud_status"
        )
    } == {(2024, "MEDIUM_RISK")}


def test_train_fails_on_missing_input_or_no_fraud_records(run, tmp_path, caplog):
    outputs = {"model": tmp_path / "model", "reports": tmp_path / "reports"}
    assert run("train", tmp_path / "absent.csv", **outputs) == 1
    assert "no CSV export" in caplog.text
    (tmp_path / "legit.csv").write_text(f"{HEADER}\n{',' * 22}0\n")
    assert run("train", tmp_path / "legit.csv", **outputs) == 1
    assert "no fraud" in caplog.text
    assert not (tmp_path / "model").exists()


def test_scorer_does_not_start_when_model_is_missing(run, tmp_path):
    assert (
        run("score", model=tmp_path / "absent", checkpoint=tmp_path / "progress") == 1
    )
    assert (
        run("score", forest=tmp_path / "absent", checkpoint=tmp_path / "progress") == 1
    )
    assert not (tmp_path / "progress").exists()
