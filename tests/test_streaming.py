"""Tests for streaming jobs covering restarts, crash recovery, late data and failures. All events are synthetic."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.plans.catalog import sql_statements
from riskflow.plans.streams import queries
from riskflow.schemas import (
    DECISION_SCHEMA,
    LABEL_REPORT_SCHEMA,
    MESSAGE_ID_COLUMNS,
    MONITOR_COLUMNS,
    WINDOW_METRICS_SCHEMA,
    to_ddl,
)
from riskflow.sources.messages import parse_decisions, parse_messages
from riskflow.sources.tables import stream_parquet
from riskflow.sources.topics import FolderTopic
from riskflow.sources.versioned import VersionedTable
from riskflow.streaming import (
    card_scorer,
    current_decisions,
    feeds,
    metrics,
    quality,
    replay,
    resends,
    scorer,
    upserts,
    velocity,
)
from riskflow.streaming.runner import StreamRun
from riskflow.streaming.scorer import Scorer
from tests.support import (
    SCORABLE,
    AmountModel,
    assert_same_rows,
    at,
    connect_duckdb,
    create_df,
    make_message,
    messages,
    payments,
    collect_sorted_tuples,
)

SESSION_SCHEMA = "session_id bigint, viewer string, connected_at timestamp, disconnected_at timestamp"


class StreamHarness:
    """Test harness with a source topic, sinks and a checkpoint in a temporary directory."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.run = StreamRun(spark, f"{folder}/progress")
        self.source = FolderTopic(f"{folder}/source")
        self.output = FolderTopic(f"{folder}/output")
        self.table = f"{folder}/table"

    def arrive(self, *rows):
        self.source.append(messages(self.spark, rows))

    def crash_before_last_commit(self):
        """Delete each checkpoint's latest commit to simulate a crash after the last batch was written."""
        for commits_dir in self.folder.glob("progress/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()

    def published(self, topic=None):
        return [
            json.loads(value)
            for (value,) in collect_sorted_tuples(
                (topic or self.output).read(self.spark), "value"
            )
        ]

    def minutes(self):
        windows_df = parse_messages(self.output.read(self.spark), WINDOW_METRICS_SCHEMA)
        return collect_sorted_tuples(windows_df, "window_start", "transaction_count")


@pytest.fixture
def stage(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_event(offset, seconds=0, partition=0, **fields):
    return make_message(offset, seconds, SCORABLE | fields, partition)


def make_decision(offset, seconds=0, **fields):
    return make_message(
        offset,
        seconds,
        {"fraud_status": "HIGH_RISK", "recommended_action": "BLOCK"} | fields,
    )


def test_scorer_publishes_decisions_exactly_once(stage):
    def run(version):
        scorer.publish_decisions(
            stage.run, stage.source, Scorer(AmountModel(version)), stage.output
        )
        return collect_sorted_tuples(
            parse_decisions(stage.output.read(stage.spark)),
            "topic_offset",
            "model_version",
        )

    stage.arrive(
        make_event(0),
        make_message(1, 0, "junk"),
        make_event(2, amt=None),
        make_event(7),
    )
    assert run("old") == [(0, "old"), (7, "old")]
    stage.crash_before_last_commit()
    stage.arrive(make_event(90))
    assert run("new") == run("newer") == [(0, "old"), (7, "old"), (90, "new")]


def test_scorer_keeps_training_columns_and_excludes_cardholder_name(spark):
    decisions_df = Scorer(AmountModel()).decisions(
        messages(spark, [make_event(0, dob="1990-01-01", last="Made-Up")])
    )
    assert collect_sorted_tuples(decisions_df, "dob", "trans_date_trans_time") == [
        ("1990-01-01", None)
    ]
    assert "last" not in decisions_df.columns


def test_run_scorer_publishes_all_fields_and_checkpoints_each_sink(stage):
    string_fields = dict.fromkeys(
        ["transaction_id", "merchant", "category", "gender", "state", "timestamp"], "x"
    )
    stage.arrive(make_event(0, amt=45.0, **string_fields))
    metrics_topic = FolderTopic(f"{stage.folder}/minutes")
    monitor_topic = FolderTopic(f"{stage.folder}/monitor")
    for _ in range(2):
        scorer.run_scorer(
            stage.run,
            stage.source,
            Scorer(AmountModel()),
            stage.output,
            metrics_topic,
            monitor_topic,
        )

    (decision,), (monitor_record,) = stage.published(), stage.published(monitor_topic)
    assert list(decision) == list(DECISION_SCHEMA)
    assert (decision["fraud_status"], decision["recommended_action"]) == (
        "MEDIUM_RISK",
        "FLAG",
    )
    assert monitor_record == {name: decision[name] for name in MONITOR_COLUMNS}
    assert {path.name for path in stage.folder.glob("progress/*")} == {
        "decisions",
        "metrics",
        "monitor",
    }


@pytest.mark.parametrize("by_arrival", [False, True])
def test_run_scorer_closes_windows_by_processing_or_arrival_time(
    stage, monkeypatch, capsys, by_arrival
):
    metrics_topic = FolderTopic(f"{stage.folder}/minutes")
    for offset, seconds in enumerate([10, 359, 360]):
        assert not offset or stage.published(metrics_topic) == []
        arrival_time, processing_time = (seconds, 9999) if by_arrival else (0, seconds)
        monkeypatch.setattr(
            F, "current_timestamp", lambda now=at(processing_time): F.lit(now)
        )
        stage.arrive(make_event(offset, arrival_time, merchant=f"shop {offset}"))
        scorer.run_scorer(
            stage.run,
            stage.source,
            Scorer(AmountModel(), by_arrival=by_arrival),
            stage.output,
            metrics_topic,
        )
    (window,) = stage.published(metrics_topic)
    assert list(window) == list(WINDOW_METRICS_SCHEMA)
    assert (window["window_start"], window["transaction_count"]) == (
        "2024-08-01T21:00:00.000Z",
        1,
    )
    assert "shop 2" in capsys.readouterr().out


def test_live_scorer_consumes_topic_until_any_sink_fails(stage):
    class FailingMonitor(FolderTopic):
        def publisher(self, df):
            value = F.when(F.col("topic_offset") < 1, F.col("value")).otherwise(
                F.raise_error("monitor is down")
            )
            return super().publisher(df.withColumn("value", value))

    stage.arrive(make_event(0))
    live_run = replace(stage.run, live=True, batch_interval="200 milliseconds")
    sinks = (
        stage.output,
        FolderTopic(f"{stage.folder}/minutes"),
        FailingMonitor(f"{stage.folder}/monitor"),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            scorer.run_scorer, live_run, stage.source, Scorer(AmountModel()), *sinks
        )
        try:
            deadline = time.monotonic() + 120
            while not (stage.folder / "progress/monitor/commits/0").exists():
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.1)
            stage.arrive(make_event(1))
            with pytest.raises(StreamingQueryException, match="monitor is down"):
                future.result(timeout=120)
            assert stage.spark.streams.active == []
        finally:
            for query in stage.spark.streams.active:
                query.stop()
    assert len(stage.published()) == 2


def test_open_windows_recover_from_crash_and_are_published_once(stage):
    def run():
        metrics.publish_arrival_metrics(stage.run, stage.source, stage.output)
        return stage.minutes()

    stage.arrive(make_decision(0, 0), make_decision(1, 30))
    assert run() == []
    stage.crash_before_last_commit()
    stage.arrive(
        make_decision(2, 59.999),
        make_decision(3, 60),
        make_decision(4, 359.999),
        make_message(5, 9999, "junk"),
    )
    assert run() == []
    stage.arrive(make_decision(6, 360))
    assert run() == [(at(0), 3)]
    stage.crash_before_last_commit()
    assert run() == [(at(0), 3)]


def test_late_messages_are_dropped_and_counted_and_future_timestamps_do_not_close_windows(
    stage,
):
    def run(*rows):
        fields = {"amt": 2.0, "ml_prediction": 1}
        stage.arrive(
            *(
                make_decision(
                    0, arrival_time, timestamp=at(event_time).isoformat(), **fields
                )
                for arrival_time, event_time in rows
            )
        )
        return metrics.publish_event_time_metrics(stage.run, stage.source, stage.output)

    assert run((10, 5), (20, 9999)) == 0 and stage.minutes() == []
    assert run((400, 400)) == 0 and stage.minutes() == [(at(0), 2)]
    stage.crash_before_last_commit()
    assert run(*[(410, 30)] * 100, (410, -1), (410, 100), (900, 900)) == 101
    windows_df = parse_messages(stage.output.read(stage.spark), WINDOW_METRICS_SCHEMA)
    totals = collect_sorted_tuples(
        windows_df,
        "window_start",
        "transaction_count",
        "predicted_fraud_count",
        "total_amount",
    )
    assert totals == [(at(0), 2, 2, 4.0), (at(60), 1, 1, 2.0), (at(360), 1, 1, 2.0)]
    late_report_df = VersionedTable(
        stage.spark, f"{stage.run.checkpoint}/{metrics.LATE_REPORT}"
    ).read()
    assert collect_sorted_tuples(late_report_df) == [
        (at(-60), "HIGH_RISK", 1),
        (at(0), "HIGH_RISK", 100),
    ]


def test_live_metrics_include_and_update_open_windows(stage):
    def run(*seconds):
        stage.arrive(*(make_event(0, arrival_time) for arrival_time in seconds))
        decisions_df = Scorer(AmountModel(), by_arrival=True).decisions(
            stage.source.subscribe(stage.spark)
        )
        metrics.refresh_live_metrics(stage.run, decisions_df, stage.table)
        return collect_sorted_tuples(
            metrics.read_live_metrics(stage.spark, stage.table),
            "window_start",
            "transaction_count",
        )

    assert run(0) == [(at(0), 1)]
    stage.crash_before_last_commit()
    assert run(59, 60) == [(at(0), 2), (at(60), 1)]
    assert run(61, 900) == [(at(0), 2), (at(60), 2), (at(900), 1)]


def test_running_totals_refresh_and_recover_from_crash(stage):
    def run():
        totals_df = metrics.refresh_running_totals(stage.run, stage.source, stage.table)
        return collect_sorted_tuples(totals_df, "transaction_count", "total_amount")

    stage.arrive(make_decision(0))
    assert run() == [(1, None)]
    stage.crash_before_last_commit()
    stage.arrive(make_decision(1, amt=5.0))
    assert run() == [(2, 5.0)]


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (metrics.refresh_running_totals, "table"),
        (feeds.record_dead_letters, "table"),
        (feeds.publish_alerts, "output"),
    ],
)
def test_rejects_new_checkpoint_for_sink_with_existing_batches(stage, job, output):
    stage.arrive(make_decision(0))
    job(stage.run, stage.source, getattr(stage, output))
    with pytest.raises(MissingInputError, match="checkpoint"):
        job(
            replace(stage.run, checkpoint=f"{stage.folder}/new"),
            stage.source,
            getattr(stage, output),
        )


def test_deduplicates_resends_across_restarts_and_crashes(stage):
    def run():
        return collect_sorted_tuples(
            resends.drop_resends(stage.run, stage.source, stage.table),
            "topic_offset",
            "transaction_id",
        )

    stage.arrive(
        make_event(0, 0, transaction_id="a", amt=None),
        make_event(2, 5, 1, transaction_id="a"),
        make_event(3, 6),
    )
    stage.arrive(make_event(1, 5, 0, transaction_id="a"))
    assert run() == [(1, "a"), (3, None)]
    stage.crash_before_last_commit()
    stage.arrive(
        make_event(4, 10**7, transaction_id="a"),
        make_event(5, 10**7, transaction_id="A"),
        make_event(6, 10**7),
    )
    assert run() == [(1, "a"), (3, None), (5, "A"), (6, None)]


def test_upsert_keeps_latest_decision_and_compacts_across_batches(stage, monkeypatch):
    monkeypatch.setattr(upserts, "RETAINED_BATCHES", 0)
    processing_times = [3, 1, 6, 2, 6, 0, 5]
    for offset, processing_time in enumerate(processing_times):
        decision = make_decision(
            offset,
            transaction_id="a",
            amt=offset,
            processing_timestamp=at(processing_time).isoformat(),
        )
        stage.source.append(messages(stage.spark, [decision]).coalesce(1))
    for _ in range(2):
        current_df = current_decisions.upsert_decisions(
            stage.run, replace(stage.source, files_per_batch=1), stage.table
        )
        assert collect_sorted_tuples(
            current_df, "transaction_id", "amt", "message_count"
        ) == [("a", 4.0, 7)]
        stage.crash_before_last_commit()
    assert list(VersionedTable(stage.spark, stage.table).versions()) == [3, 5, 6]
    assert collect_sorted_tuples(
        current_decisions.read_current_decisions(stage.spark, stage.table)
    ) == collect_sorted_tuples(current_df)


def test_merchant_activity_expires_after_one_hour(stage):
    def run(*rows):
        stage.arrive(
            *(
                make_event(offset, seconds, merchant="m", amt=2.0**offset)
                for offset, seconds in rows
            )
        )
        features_df = velocity.record_merchant_velocity(
            stage.run, stage.source, stage.table
        )
        return collect_sorted_tuples(
            features_df, "topic_offset", "count_1h", "amount_1h"
        )

    run((0, 0), (1, 1))
    stage.crash_before_last_commit()
    run()
    features = run((2, 1), (3, 3600), (4, 3600.000001))
    assert features == [
        (0, 0, 0),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 1 + 2 + 4),
        (4, 3, 2 + 4 + 8),
    ]
    assert run((5, 3601), (6, 3601.000001))[-2:] == [
        (5, 4, 2 + 4 + 8 + 16),
        (6, 3, 8 + 16 + 32),
    ]
    assert run((7, 9000))[-1] == (7, 0, 0)
    assert read_stored_activity_seconds(stage) == [9000]


def read_stored_activity_seconds(stage, version="*"):
    """Return the sorted activity timestamps on disk, in seconds since at(0), for one version or all versions."""
    files = stage.folder.glob(
        f"progress/merchant-activity/version={version}/*/kind=ticks/*.parquet"
    )
    epoch_micros = [
        micros
        for file in files
        for micros in pq.ParquetFile(file).read()["instant"].to_pylist()
    ]
    return sorted(micros / 1e6 - at(0).timestamp() for micros in epoch_micros)


def test_merchant_activity_is_written_once_expires_and_flags_out_of_order_events(
    stage, caplog
):
    def run(*seconds):
        stage.arrive(*(make_event(second, second, merchant="m") for second in seconds))
        features_df = velocity.record_merchant_velocity(
            stage.run, stage.source, stage.table
        )
        return collect_sorted_tuples(
            features_df, "topic_offset", "count_1h", "out_of_order"
        )

    run(*range(0, 10_000, 100))
    assert read_stored_activity_seconds(stage) == list(range(6300, 10_000, 100))
    run(*range(10_000, 20_000, 100))
    assert read_stored_activity_seconds(stage) == list(range(16_300, 20_000, 100))
    assert run(20_100)[-1] == (20_100, 35, False)
    assert (
        read_stored_activity_seconds(stage, "*02-*") == [20_100]
        and read_stored_activity_seconds(stage)[0] == 16_500
    )

    stage.run = replace(stage.run)
    assert run(20_050, 20_200)[-3:] == [
        (20_050, 35, True),
        (20_100, 35, False),
        (20_200, 36, False),
    ]
    assert "1 events arrived out of order" in caplog.text


@pytest.mark.parametrize("job", ["relay", "resends"])
def test_append_tables_are_compacted(stage, monkeypatch, job):
    monkeypatch.setattr(upserts, "RETAINED_BATCHES", 0)
    for offset in range(8):
        stage.source.append(messages(stage.spark, [make_event(offset)]).coalesce(1))
    source = replace(stage.source, files_per_batch=1)
    sessions_df = create_df(stage.spark, SESSION_SCHEMA, [(1, "desk", at(0), None)])
    if job == "relay":
        result_df = feeds.relay_to_viewers(
            stage.run, source, lambda: sessions_df, stage.table
        )
    else:
        result_df = resends.drop_resends(stage.run, source, stage.table)
    assert collect_sorted_tuples(result_df, "topic_offset") == [
        (offset,) for offset in range(8)
    ]
    assert len(list(Path(stage.table).iterdir())) == 1


def test_compaction_skips_parts_at_target_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "FULL_PART_BYTES", 50_000)
    table = VersionedTable(spark, str(tmp_path))
    for batch_id, row_count in enumerate([100_000, 1, 1, 1]):
        upserts.CompactingWriter(table)(spark.range(row_count), batch_id)
    assert (
        table.current_folders() == [table.versions()[0], table.versions()[3]]
        and table.read().count() == 100_003
    )


def test_late_and_corrected_labels_update_daily_quality_metrics(stage):
    def run(*reports):
        create_df(stage.spark, to_ddl(LABEL_REPORT_SCHEMA), reports).write.parquet(
            f"{stage.folder}/labels", mode="append"
        )
        labels_df = stream_parquet(
            stage.spark, f"{stage.folder}/labels", LABEL_REPORT_SCHEMA
        )
        quality_df = quality.refresh_decision_quality(
            stage.run, stage.source, labels_df, stage.table
        )
        stage.crash_before_last_commit()
        return [
            (day.day, *counts)
            for day, *counts in collect_sorted_tuples(
                quality_df, "decision_day", "unlabelled_count", "fp", "tp"
            )
        ]

    def make_block_decision(offset, transaction_id, seconds):
        processed_at = at(seconds).isoformat()
        return make_decision(
            offset,
            transaction_id=transaction_id,
            ml_prediction=1,
            processing_timestamp=processed_at,
        )

    stage.arrive(make_block_decision(0, "a", 0), make_block_decision(1, "b", 90_000))
    assert run((1, "c", 1, at(0))) == [(1, 1, 0, 0), (2, 1, 0, 0)]
    assert run((2, "a", 1, at(10**6)), (3, "a", None, at(10**7))) == [
        (1, 0, 0, 1),
        (2, 1, 0, 0),
    ]
    stage.arrive(
        make_block_decision(2, "b", 5),
        make_block_decision(3, "c", 6),
        make_block_decision(4, "a", 90_000),
    )
    assert run((4, "a", 0, at(10**6)), (5, "c", 0, at(-1))) == [(1, 1, 1, 1)]


def test_card_features_match_reference_and_large_amounts_score_higher(spark, data_dir):
    actual = queries.card_feature_stream_job(spark, data_dir).toArrow()
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql_statements()["live_card_features"]).to_arrow_table()
        amounts_pdf = conn.sql(sql_statements()["saved_forest_stream_job"]).df()[
            [*MESSAGE_ID_COLUMNS, "amt"]
        ]
    assert_same_rows(actual.drop_columns("fraud_probability"), expected)
    scored_pdf = actual.to_pandas().merge(amounts_pdf)
    mean_percentage = scored_pdf.groupby(scored_pdf.amt > 300).fraud_probability.mean()
    assert (
        scored_pdf.fraud_probability.between(0, 100).all()
        and mean_percentage[True] - mean_percentage[False] > 15
    )


def test_card_scorer_links_only_single_card_holders_and_uses_24h_window(stage):
    def make_cardholder(name):
        return {"first": name, "last": "Made-Up", "street": "1 Test Way"}

    def run(*rows):
        stage.arrive(
            *(
                make_event(offset, seconds, **make_cardholder(name))
                for offset, seconds, name in rows
            )
        )
        scored_df = card_scorer.score_with_cards(
            stage.run, stage.source, stage.table, *paths, stage.output
        )
        return collect_sorted_tuples(scored_df, "topic_offset", "cc_num", "count_24h")

    paths = f"{stage.folder}/model", f"{stage.folder}/cards"
    with pytest.raises(MissingInputError):
        run((0, 0, "One"), (1, 1, "Two"), (2, 2, None))
    cards = [("One", 1), ("One", None), ("Two", 2), ("Two", 3), (None, 4)]
    history = [
        SCORABLE | make_cardholder(name) | {"cc_num": card, "is_fraud": int(card == 1)}
        for name, card in cards
    ]
    card_scorer.train_card_model(payments(stage.spark, history), *paths)
    assert run() == [(0, 1, 0), (1, None, None), (2, None, None)]
    stage.crash_before_last_commit()
    assert run((3, 86_400, "One"), (4, 86_401, "One"))[3:] == [(3, 1, 1), (4, 1, 1)]
    assert [
        set(decision) <= set(DECISION_SCHEMA) for decision in stage.published()
    ] == [True] * 5


def test_relay_delivers_to_viewers_who_connect_mid_stream(stage):
    sessions = [(1, "desk", at(0), at(20))]

    def run():
        relayed_df = feeds.relay_to_viewers(
            stage.run,
            stage.source,
            lambda: create_df(stage.spark, SESSION_SCHEMA, sessions),
            stage.table,
        )
        return collect_sorted_tuples(relayed_df, "session_id", "topic_offset", "value")

    stage.arrive(make_message(0, -1, "{}"))
    assert run() == []
    stage.arrive(make_message(1, 0, '{"unknown": [1]}'), make_message(2, 1, b"\xff"))
    run()
    stage.crash_before_last_commit()
    sessions.append((2, "desk", at(10), None))
    stage.arrive(make_message(3, 10, "{}"), make_message(4, 20, "{}"))
    assert run() == [
        (1, 1, b'{"unknown": [1]}'),
        (1, 3, b"{}"),
        (2, 3, b"{}"),
        (2, 4, b"{}"),
    ]


def test_alerts_and_dead_letters_are_exactly_once(stage):
    for offset in (0, 10):
        stage.arrive(
            make_decision(offset, **SCORABLE), make_message(offset + 1, 0, b"\xff")
        )
        feeds.publish_alerts(stage.run, stage.source, stage.output)
        dead_letters_df = feeds.record_dead_letters(
            stage.run, stage.source, stage.table
        )
        stage.crash_before_last_commit()
    assert (
        stage.published()
        == [{"amt": 10.0, "fraud_status": "HIGH_RISK", "recommended_action": "BLOCK"}]
        * 2
    )
    assert collect_sorted_tuples(dead_letters_df, "topic_offset", "value") == [
        (1, b"\xff"),
        (11, b"\xff"),
    ]


def test_jobs_leave_session_config_unchanged(stage):
    conf_before = stage.spark.conf.getAll
    stage.arrive(make_event(0))
    resends.drop_resends(stage.run, stage.source, stage.table)
    metrics.publish_event_time_metrics(stage.run, stage.source, stage.output)
    assert stage.spark.conf.getAll == conf_before


def test_results_are_independent_of_micro_batch_boundaries(
    spark, awkward_dir, monkeypatch
):
    def assert_matches_reference(query_name):
        with connect_duckdb(awkward_dir) as conn:
            expected = conn.sql(sql_statements()[query_name]).to_arrow_table()
        assert_same_rows(
            getattr(queries, query_name)(spark.newSession(), awkward_dir).toArrow(),
            expected,
        )

    monkeypatch.setattr(replay, "INSTALMENT_SPAN", timedelta(minutes=75))
    query_names = [
        "stream_metrics_job",
        "merchant_block_bursts",
        "stream_merchant_velocity",
        "drop_resent_messages",
    ]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(assert_matches_reference, [*query_names, "latest_decision_upsert"])
        )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_event_time_metrics_count_all_on_time_messages(spark, request, folder):
    folder = request.getfixturevalue(folder)
    bounds_sql = sql_statements()["event_time_count_bounds"]
    windows_df = queries.event_time_window_metrics(spark, folder)
    metrics_by_key = {
        row[:2]: row[2:] for row in collect_sorted_tuples(windows_df.drop("window_end"))
    }
    assert len(metrics_by_key) == windows_df.count()
    with connect_duckdb(folder) as conn:
        for start, status, on_time_count, total_count, *expected_totals in conn.sql(
            bounds_sql
        ).fetchall():
            count, *actual_totals = metrics_by_key.pop((start, status), [0])
            assert on_time_count <= count <= total_count and (
                count < total_count or actual_totals == pytest.approx(expected_totals)
            )
    assert not metrics_by_key


def test_late_data_handling_is_independent_of_shuffle_partitions(
    spark, data_dir, configure
):
    results = []
    for num_partitions in (2, 40):
        configure("spark.sql.shuffle.partitions", num_partitions)
        windows_df = queries.event_time_window_metrics(spark, data_dir)
        results.append(
            collect_sorted_tuples(
                windows_df, "window_start", "fraud_status", "transaction_count"
            )
        )
    assert results[0] == results[1]


def test_live_metrics_account_for_every_decision(spark, data_dir):
    tier_counts_sql = f"SELECT fraud_status, count(*) FROM ({sql_statements()['saved_forest_stream_job']}) GROUP BY 1"
    windows_df = queries.wall_clock_window_metrics(spark, data_dir)
    with connect_duckdb(data_dir) as conn:
        expected = sorted(conn.sql(tier_counts_sql).fetchall())
    assert (
        collect_sorted_tuples(
            windows_df.groupBy("fraud_status")
            .sum("transaction_count")
            .toDF("tier", "count")
        )
        == expected
    )
    assert (
        abs(
            collect_sorted_tuples(windows_df, "window_end")[-1][0].timestamp()
            - time.time()
        )
        < 600
    )
